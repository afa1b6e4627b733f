"""Encode documents to SentencePiece token ids and decode them, matching the library's output.

The SentencePiece library is only used to load the model. Rows are processed independently without
a shuffle, so document ids may be null or duplicated. Null text is treated as empty and encodes to
just the BOS and EOS ids. Texts are never truncated, other columns are ignored, and empty input
produces empty output.
"""

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from shelflife.llm.documents import select_texts
from shelflife.llm.prefix_table import PrefixTableEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"
# Each distinct word is encoded once per SHARED_BYTES of text; ids are built in PART_BYTES chunks.
SHARED_BYTES = 16 << 20
PART_BYTES = 1 << 20

# Detects unsupported models: normalization, whitespace trimming or a non-BPE model changes its ids.
_PROBE_TEXT = "  Unhelpfully,\tthe \ufb01rst  \uff21\u0301 misunderstandings \U0001d11e reappeared 2024 "


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback. Pieces are stored with spaces in place of ``SPACE_MARK``."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if the model normalizes text, has pieces that cross word boundaries,
        or is not a BPE model with byte fallback.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab_ids = range(processor.vocab_size())
        normal_ids = [
            n for n in vocab_ids if not any(check(n) for check in special_checks)
        ]
        ids = {processor.id_to_piece(n).replace(SPACE_MARK, " "): n for n in normal_ids}
        surface_by_id = {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
        surface_by_id |= {n: piece.encode() for piece, n in ids.items()}
        surfaces = [
            surface_by_id.get(n) or processor.decode([n]).encode() for n in vocab_ids
        ]
        scores = {piece: processor.get_score(n) for piece, n in ids.items()}
        model = cls(
            scores, ids, byte_ids, surfaces, processor.bos_id(), processor.eos_id()
        )

        no_cross_word_pieces = all(" " not in piece.lstrip(" ") for piece in ids)
        all_chars_in_vocab = set("".join(ids)) <= ids.keys()
        probe_matches = next(
            model.encoder().encode([f" {_PROBE_TEXT}"])
        ) == processor.encode(_PROBE_TEXT)
        if not (no_cross_word_pieces and all_chars_in_vocab and probe_matches):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps text as is"
            )
        return model

    def encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self.scores, self.ids, self.byte_ids)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and per-text offsets."""
    data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + sizes_to_offsets(has_text)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _repair_utf8(values: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped])


class _Codec:
    """Per-task token encoder and decoder."""

    def __init__(self, model: PieceModel):
        self._encoder = model.encoder()
        self._frame = np.int32([model.begin_id, model.end_id])
        # A text's first piece is decoded from a second copy of the surfaces, which strips the
        # prefix space added during encoding.
        stripped_surfaces = list(model.surfaces)
        for piece, token_id in model.ids.items():
            stripped_surfaces[token_id] = piece.removeprefix(" ").encode()
        self._surfaces = pa.array(model.surfaces + stripped_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in model.surfaces])

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, and each word's start offset and token count.

        Words are encoded in sorted order to maximize prefix reuse.
        """
        order = pc.sort_indices(words).to_numpy()
        ids, counts = array("i"), array("i")
        for word_ids in self._encoder.encode(
            words.take(order).to_numpy(zero_copy_only=False)
        ):
            ids.extend(word_ids)
            counts.append(len(word_ids))
        ranks = np.argsort(order)
        return (
            np.asarray(ids),
            sizes_to_offsets(counts)[ranks],
            np.asarray(counts)[ranks],
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` column, flattened token ids and row offsets for each chunk."""
        for batch in split_batches(batches, SHARED_BYTES):
            chunks = list(split_batches([batch], PART_BYTES))
            words, word_offsets = zip(
                *(_split_words(chunk["text"]) for chunk in chunks)
            )
            dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
            word_ids, starts, counts = self._encode_distinct(dict_array.dictionary)
            chunk_indices = np.split(
                dict_array.indices.to_numpy(), np.cumsum([len(arr) for arr in words])
            )
            for chunk, indices, boundaries in zip(chunks, chunk_indices, word_offsets):
                ids = word_ids[concat_ranges(starts[indices], counts[indices])]
                offsets = sizes_to_offsets(counts[indices])[boundaries]
                ids = np.insert(
                    ids, np.repeat(offsets, 2)[1:-1], np.tile(self._frame, len(chunk))
                )
                yield chunk["doc_id"], ids, offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            raise ValueError("an id lies outside the model's vocabulary")
        is_visible = self._is_visible[ids]
        visible_positions = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[first_visible[first_visible < offsets[1:]]] += len(
            self._is_visible
        )
        data, byte_offsets = flatten_bytes(self._surfaces.take(surface_indices))
        # Split at control tokens so that bytes on either side don't combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        data, run_offsets = flatten_bytes(
            _repair_utf8(binary_array(data, byte_offsets[boundaries]))
        )
        return binary_array(
            data, run_offsets[np.searchsorted(boundaries, offsets)]
        ).view(pa.string())


def encode(
    docs: DataFrame, model: PieceModel, packed: bool = False, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids``, including BOS and EOS.

    ``packed`` returns the ids as binary (little-endian int32) instead of an array.
    ``with_decoded`` adds a ``decoded`` column with the round-tripped text, in the same pass.
    """
    to_arrow, ids_type = (
        (binary_array, "binary") if packed else (list_array, "array<int>")
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model)
        for doc_ids, ids, offsets in codec.encode(batches):
            columns = {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "ids": to_arrow(ids, offsets),
            }
            if with_decoded:
                columns["decoded"] = codec.decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = (
        f"doc_id long, n_tokens long, ids {ids_type}"
        + ", decoded string" * with_decoded
    )
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` array, returning ``doc_id`` and ``text``.

    Null ids and control tokens produce no text, and each invalid UTF-8 byte becomes U+FFFD.
    An out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model)
        for batch in batches:
            ids = batch["ids"]
            text = codec.decode(
                ids.flatten().to_numpy(),
                sizes_to_offsets(ids.value_lengths().to_numpy()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    rows = encoded.select(F.col("doc_id").cast("long"), ids)
    return rows.mapInArrow(decode_batches, "doc_id long, text string")
