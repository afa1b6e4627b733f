"""Skew-resistant exact deduplication that never sends a large duplicate group to a single task.

A Misra-Gries summary finds candidate heavy-hitter digests. Their exact counts and surviving rows
are broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled.

Texts are duplicates if they differ only in runs of ASCII whitespace; null text is treated as empty.
Exactly one row per group is kept, the one with the smallest ``doc_id``, even if rows or ids are
repeated. Null ids sort last.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.documents import id_order, text_or_empty, select_texts
from shelflife.llm.expressions import let, split_into_runs
from shelflife.sources.scratch import checkpoint_to_parquet

NUM_COUNTERS = 4096
# A leaf summary covers 2**BLOCK_BITS consecutive rows; each merge combines about FAN_IN summaries.
BLOCK_BITS = 16
FAN_IN = 32


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each whitespace run to a single space."""
    # The pattern skips single spaces, which avoids one replacement per word.
    normalized = F.regexp_replace(
        text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.unhex(F.sha2(normalized, 256)).alias("digest")


def _merge_misra_gries(entries: Column, num_counters: int) -> Column:
    """Sum weights per item, then decrement them until at most ``num_counters`` items remain."""

    def sum_weights(run: Column) -> Column:
        weight = F.aggregate(
            run, F.lit(0).cast("long"), lambda acc, entry: acc + entry.weight
        )
        return F.struct(weight.alias("weight"), run[0].item.alias("item"))

    def decrement_and_prune(ranked: Column) -> Column:
        cutoff = F.coalesce(F.get(ranked, num_counters).weight, F.lit(0))
        return F.transform(
            F.filter(ranked, lambda entry: entry.weight > cutoff),
            lambda entry: F.struct(
                entry.item.alias("item"), (entry.weight - cutoff).alias("weight")
            ),
        )

    totals = F.transform(
        split_into_runs(F.sort_array(entries), lambda a, b: a.item == b.item),
        sum_weights,
    )
    return let(F.sort_array(totals, asc=False), decrement_and_prune).alias("summary")


def find_heavy_hitter_candidates(
    items: DataFrame, row_count: int, num_counters: int
) -> DataFrame:
    """Return at most ``num_counters`` candidate heavy hitters from the ``item`` column.

    The result includes every value that occurs in more than 1 / (num_counters + 1) of the rows.
    Per-block summaries are tree-merged, which preserves this guarantee (Agarwal et al., 2012).
    """
    unit_entries = F.transform(
        F.collect_list("item"),
        lambda item: F.struct(item.alias("item"), F.lit(1).alias("weight")),
    )
    block_id = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    summaries = (
        items.withColumn("block", block_id)
        .groupBy("block")
        .agg(_merge_misra_gries(unit_entries, num_counters))
    )
    # A summary has no more entries than its block has rows, so this many full ones hold them all.
    num_summaries = row_count // num_counters + 2
    while num_summaries > 1:
        num_summaries = -(-num_summaries // FAN_IN)
        merged = _merge_misra_gries(F.flatten(F.collect_list("summary")), num_counters)
        summaries = summaries.groupBy(
            F.pmod(F.xxhash64("block"), num_summaries).alias("block")
        ).agg(merged)
    return summaries.select(F.explode("summary.item").alias("item"))


def _build_digest_table(docs: DataFrame) -> DataFrame:
    """Return each row's ``digest`` and a unique ``rank`` that decides which duplicate is kept."""
    rank = F.struct(id_order(), F.monotonically_increasing_id().alias("row"), "doc_id")
    return checkpoint_to_parquet(
        select_texts(docs).select(rank.alias("rank"), text_digest())
    )


def _select_heavy_hitter_survivors(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return the surviving rank (``winner``) and ``group_size`` of each confirmed heavy hitter.

    The result has at most ``num_counters`` rows.
    """
    row_count = digests.count()
    items = digests.withColumn("item", F.xxhash64("digest"))
    candidates = checkpoint_to_parquet(
        find_heavy_hitter_candidates(items, row_count, num_counters)
    )
    survivors = (
        items.join(F.broadcast(candidates), "item", "semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, row_count // (num_counters + 1)))
    )
    return F.broadcast(checkpoint_to_parquet(survivors))


def find_exact_duplicates(
    docs: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    No shuffled digest accounts for more than 1 / (num_counters + 1) of the rows. The result does
    not depend on ``num_counters``. Other columns are ignored, and empty input returns no rows.
    """
    digests = _build_digest_table(docs)
    joined = digests.join(
        _select_heavy_hitter_survivors(digests, num_counters), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    non_skewed = joined.filter("winner IS NULL").withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return non_skewed.unionByName(joined.filter("winner IS NOT NULL")).select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Deduplicate, preserving all columns. Heavy-hitter duplicates are dropped before the shuffle."""
    survivors = _select_heavy_hitter_survivors(_build_digest_table(docs), num_counters)
    row_num = F.row_number().over(Window.partitionBy("digest").orderBy("id_order"))
    return (
        docs.select(F.struct("*").alias("row"), id_order(), text_digest())
        .join(survivors, "digest", "left")
        .filter("winner IS NULL OR id_order = winner.id_order")
        .select("row", row_num.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )
