"""Formatting conversations whose turns hold typed content parts, with built-in functions only.

A turn becomes ``<s>role[SEP]content</s>``. Its content is its parts in order, a line each: text is
escaped, and an image, audio clip or document leaves a placeholder, for which the reference and the
number of tokens it will expand to are recorded.

Turns are rows of ``conv_id``, ``turn``, ``role`` and content. A null role, text or list of parts is
empty, and a null part is skipped. A part of unknown type counts as its text. Turns without a number
come last, ties are ordered by role and content, and repeated rows are all kept. Rows without a
``conv_id`` form one conversation. Other columns are ignored, and no rows give no rows.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.documents import materialize_lookup_table
from shelflife.llm.expressions import switch_case, let

BEGIN, SEPARATOR, END = "<s>", "[SEP]", "</s>"
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
# This template's marks, and the instruction marks that common tokenizers treat as special.
CONTROL_STRINGS = (BEGIN, SEPARATOR, END, *PLACEHOLDERS.values(), "[INST]", "[/INST]")

SEGMENT_TURNS = 256
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def escape(text: Column) -> Column:
    """Double each backslash, and put one after the first character of each control string."""
    openings = "|".join(
        f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in CONTROL_STRINGS
    )
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"\\|{openings}", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the given type; the ``PART_FIELDS`` that are not given are null."""
    given = {"type": kind, **fields}
    return F.struct(
        *(F.lit(given.get(n)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


@dataclass(frozen=True)
class PartVisitor:
    """Turns a part into what stands for it. Subclass it to price attachments another way.

    An attachment of unknown size counts as one patch, one second or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        attachments = {
            kind: getattr(self, f"visit_{kind}")(part) for kind in PLACEHOLDERS
        }
        return F.coalesce(switch_case(part["type"], attachments), self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        return self.flattened("text", escape(part["text"]), F.lit(None), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        across, down = (
            self._units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self.placeholder("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, self._units(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        return self.flattened(kind, F.lit(PLACEHOLDERS[kind]), part["ref"], tokens)

    @staticmethod
    def flattened(kind: str, text: Column, ref: Column, tokens: Column) -> Column:
        return F.struct(
            text.alias("text"),
            F.lit(kind).alias("type"),
            ref.cast("string").alias("ref"),
            tokens.cast("long").alias("tokens"),
        )

    @staticmethod
    def _units(amount: Column) -> Column:
        return F.greatest(F.ceil(amount), F.lit(1))


def format_turns(
    turns: DataFrame, parts: Column | None = None, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Per row, without a shuffle: ``conv_id``, ``turn``, ``role``, ``content``, ``attachments``.

    ``parts`` is an array of structs with ``PART_FIELDS``; by default, the column ``text`` alone.
    """
    if parts is None:
        parts = F.array(content_part("text", text=F.col("text")))
    present = F.coalesce(F.array_compact(parts), F.array())
    flat = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        escape(F.col("role")).alias("role"),
        F.transform(present, lambda part: visitor.visit(part)).alias("flat"),
    )
    attached = F.filter("flat", lambda part: part["type"] != "text")
    return flat.select(
        "conv_id",
        "turn",
        "role",
        F.array_join("flat.text", "\n").alias("content"),
        F.transform(attached, lambda part: part.dropFields("text")).alias(
            "attachments"
        ),
    )


def _loss_spans(turns: Column, trained_role: str) -> Column:
    """Where the content of each turn of ``trained_role`` lies in the joined turns."""

    def advance(state: Column, turn: Column) -> Column:
        start = state.offset + F.length(turn.role) + len(BEGIN + SEPARATOR)
        end = start + F.length(turn.content)
        span = F.struct(start.alias("start"), end.alias("end"))
        trained = turn.role == trained_role
        spans = F.when(trained, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct((end + len(END)).alias("offset"), spans.alias("spans"))

    no_spans = F.array().cast("array<struct<start: int, end: int>>")
    nothing = F.struct(F.lit(0).alias("offset"), no_spans.alias("spans"))
    return F.aggregate(turns, nothing, advance).spans


def _segment_id(segment_turns: int) -> Column:
    return F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(2**63 - 1)).alias(
        "segment"
    )


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One row per ``conv_id`` and ``segment`` of ``segment_turns`` consecutive turn numbers.

    A conversation is its segments in order, so an endless one is spread over tasks. Each has its
    ``formatted`` text, ``loss_spans`` (code points from 0, end exclusive), one of ``attachments``
    per placeholder in order, and the ``attachment_tokens`` that these expand to.
    """
    ordered = F.sort_array(
        F.collect_list(F.struct("turn", "role", "content", "attachments"))
    )
    rendered = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(BEGIN), t.role, F.lit(SEPARATOR), t.content, F.lit(END)
        ),
    )
    attachments = F.flatten("turns.attachments")
    tokens = F.aggregate(
        attachments, F.lit(0).cast("long"), lambda sum_, one: sum_ + one.tokens
    )
    return (
        format_turns(turns, parts, visitor)
        .groupBy("conv_id", _segment_id(segment_turns))
        .agg(ordered.alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.array_join(rendered, "").alias("formatted"),
            _loss_spans(F.col("turns"), trained_role).alias("loss_spans"),
            attachments.alias("attachments"),
            tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and unescaped ``text`` of each turn in a formatted text."""

    def fields(halves: Column) -> Column:
        return F.struct(
            unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text")
        )

    bodies = F.regexp_extract_all(formatted, F.lit(f"(?s){BEGIN}(.*?){END}"), 1)
    return F.transform(
        bodies, lambda body: let(F.split(body, re.escape(SEPARATOR)), fields)
    )


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    covered = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return unescape(F.array_join(covered, ""))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back, and give each one's counts and digests for an audit.

    SHA-256 cannot be merged from parts, so here one conversation has to fit into one row.
    """
    read_back = segments.withColumn("turns", parse_turns(F.col("formatted")))
    lines = F.transform(
        "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    )
    piece = F.struct(
        "segment",
        F.array_join(lines, "").alias("lines"),
        extract_masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    whole = read_back.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    loss = F.array_join("pieces.loss", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.lines", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def audit_formatting(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """The ``conversation_digests`` of all formatted turns.

    A conversation of one segment is finished where that is put together, so its text moves once.
    """
    beyond_first = turns.filter(_segment_id(segment_turns) != 0)
    long_ids = materialize_lookup_table(beyond_first.select("conv_id").distinct())
    is_long = turns["conv_id"].eqNullSafe(long_ids["conv_id"])
    short = turns.join(long_ids, is_long, "anti").repartition("conv_id")
    of_short, of_long = (
        conversation_digests(format_conversations(some, segment_turns=segment_turns))
        for some in (short, turns.join(long_ids, is_long, "semi"))
    )
    return of_short.union(of_long)
