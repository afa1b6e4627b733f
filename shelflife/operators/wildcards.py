"""Resolve wildcard references such as ``visits_2024*`` to the tables they match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.names import (
    DATASET_KEY,
    JOB_KEY,
    TABLE_KEY,
    is_wildcard,
    wildcard_prefix,
)
from shelflife.operators.accesses import get_raw_accesses
from shelflife.operators.layout import prepare_for_skew_join
from shelflife.sources.scratch import checkpoint


def match_wildcard_tables(tables: DataFrame, references: DataFrame) -> DataFrame:
    """Return each row of ``tables`` per matching wildcard in ``references``, as ``called_as``.

    To avoid comparing every table in a dataset with every wildcard, table names are truncated to
    each wildcard prefix length in the dataset and then equi-joined on the prefix.
    """
    wildcards = (
        references.filter(is_wildcard()).select(*DATASET_KEY, "table_id").distinct()
    )
    prefixes = wildcards.select(
        *DATASET_KEY,
        wildcard_prefix().alias("prefix"),
        F.col("table_id").alias("called_as"),
    )
    lengths = prefixes.select(
        *DATASET_KEY, F.length("prefix").alias("prefix_length")
    ).distinct()
    return (
        tables.join(lengths, DATASET_KEY)
        .filter("prefix_length <= length(table_id)")
        .withColumn("prefix", F.left("table_id", "prefix_length"))
        .join(prefixes, [*DATASET_KEY, "prefix"])
        .select(*tables.columns, "called_as")
    )


def with_reference_names(tables: DataFrame, references: DataFrame) -> DataFrame:
    """Explode ``tables`` into one row per candidate reference name, added as ``called_as``.

    Candidates are the table's own name and a matching wildcard for each prefix length used in its
    dataset. Joining the result with ``references`` keeps the actual matches while scanning
    ``tables`` only once.
    """
    length_set = F.collect_set(F.length(wildcard_prefix())).alias("prefix_lengths")
    lengths = prepare_for_skew_join(
        references.filter(is_wildcard()).groupBy(DATASET_KEY).agg(length_set)
    )
    wildcards_sql = """
        transform(filter(prefix_lengths, n -> n <= length(table_id)), n -> left(table_id, n) || '*')
    """
    called_as = F.expr(
        f"explode(array_union(array(table_id), ifnull({wildcards_sql}, array())))"
    )
    with_lengths = tables.join(lengths, DATASET_KEY, "left")
    return with_lengths.select(*tables.columns, called_as.alias("called_as"))


def _aggregate_wildcard_usage(accesses: DataFrame) -> DataFrame:
    """Return the job count and latest access date per wildcard.

    Wildcards subsumed by a broader one in the same job are excluded. A job's remaining wildcards
    never match the same table, so counts are additive per table and jobs never need to be joined
    to every matching shard.
    """
    prefix = wildcard_prefix().cast("binary")
    # 0xFF never occurs in UTF-8, so every string starting with a prefix sorts below prefix + 0xFF.
    preceding_rows = (
        Window.partitionBy("job", *DATASET_KEY)
        .orderBy(prefix)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    upper_bound = F.max(F.concat(prefix, F.lit(b"\xff"))).over(preceding_rows)
    return (
        accesses.withColumn("narrower", prefix < upper_bound)
        .filter("narrower IS NOT TRUE")
        .groupBy(TABLE_KEY)
        .agg(F.count("*").alias("jobs"), F.max("access_date").alias("access_date"))
    )


def compute_wildcard_access(jobs: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each wildcard-matched table's wildcard job count and last direct or wildcard access."""
    # Scan the log once, aggregating wildcard accesses per job and direct accesses per table.
    wildcard_job = F.when(is_wildcard(), F.struct(*JOB_KEY)).alias("job")
    max_date = F.max("access_date")
    grouped = get_raw_accesses(jobs, *JOB_KEY).groupBy(*TABLE_KEY, wildcard_job)
    accesses = checkpoint(grouped.agg(max_date.alias("access_date")))
    usage = checkpoint(_aggregate_wildcard_usage(accesses.filter(is_wildcard())))
    return (
        match_wildcard_tables(tables.select(TABLE_KEY), usage)
        .join(
            usage.withColumnRenamed("table_id", "called_as"),
            [*DATASET_KEY, "called_as"],
        )
        .groupBy(TABLE_KEY)
        .agg(F.sum("jobs").alias("wildcard_jobs"), max_date.alias("wildcard_date"))
        .join(
            accesses.groupBy(TABLE_KEY).agg(max_date.alias("direct_date")),
            TABLE_KEY,
            "left",
        )
        .withColumn("last_access_date", F.greatest("wildcard_date", "direct_date"))
    )
