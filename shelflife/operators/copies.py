"""Detect likely duplicate tables and tables with similar schemas."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.aggregates import first_by, set_fingerprint
from shelflife.functions.costs import monthly_cost
from shelflife.functions.names import (
    COLUMN_KEY,
    TABLE,
    TABLE_KEY,
    ascii_lower,
    normalize_catalog_name,
    full_name,
)
from shelflife.operators.layout import prepare_for_skew_join
from shelflife.operators.pairs import tiled_join
from shelflife.sources.scratch import checkpoint


def find_duplicate_tables(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Find stored tables with equal size, row count and schema; all but the oldest are redundant."""
    schemas = (
        columns.select(*COLUMN_KEY, "data_type")
        .distinct()
        .groupBy(TABLE_KEY)
        .agg(set_fingerprint("column_name", "data_type").alias("schema"))
    )
    stored_tables = tables.filter(
        f"type = {TABLE} AND size_bytes > 0 AND row_count IS NOT NULL"
    )
    candidates = checkpoint(stored_tables.join(schemas, TABLE_KEY))
    duplicate_key = ["size_bytes", "row_count", "schema"]
    table_ref = F.struct(*TABLE_KEY)
    groups = candidates.groupBy(duplicate_key).agg(
        first_by(table_ref, "creation_time", *TABLE_KEY).alias("original"),
        F.count("*").alias("group_size"),
    )
    original = F.col("original")
    return candidates.join(
        prepare_for_skew_join(groups.filter("group_size > 1")), duplicate_key
    ).select(
        *TABLE_KEY,
        full_name(original).alias("original_table"),
        "group_size",
        F.when(table_ref == original, 0.0)
        .otherwise(monthly_cost())
        .alias("spare_monthly_cost"),
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    return F.ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of different ``names`` arrays with a Jaccard similarity of at least ``threshold``.

    Uses exact prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008): with names sorted by
    ascending frequency, two similar sets must share a name in their prefixes. Common names such as
    ``id`` and ``status`` therefore generate no candidate pairs. Each name also flips one bit of its
    set's ``parity`` bitmap. Two sets differ in at least as many names as bits, which prunes most
    remaining candidates.
    """
    members = sets.select("set_id", F.explode("names").alias("name"))
    names_by_frequency = F.sort_array(F.collect_list(F.struct("count", "name")))["name"]
    parity = F.expr("bit_xor(1L << hash(name)) AS parity")
    sorted_sets = checkpoint(
        members.join(prepare_for_skew_join(members.groupBy("name").count()), "name")
        .groupBy("set_id")
        .agg(names_by_frequency.alias("names"), parity)
    )

    def explode_prefixes(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        size = F.size("names")
        prefix = F.slice("names", 1, size - _ceil_fraction(size, min_overlap_ratio) + 1)
        return sorted_sets.select(
            F.col("set_id").alias(f"set_{side}"),
            size.alias(f"size_{side}"),
            F.col("parity").alias(f"parity_{side}"),
            F.posexplode(prefix).alias(f"before_{side}", "name"),
        )

    overlap_ratio = threshold / (1 + threshold)
    min_overlap = _ceil_fraction(F.expr("size_a + size_b"), overlap_ratio)
    is_ordered_pair = F.expr("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
    positional_filter = (
        F.expr("least(size_a - before_a, size_b - before_b)") >= min_overlap
    )
    bitmap_filter = (
        F.expr("size_a + size_b - bit_count(parity_a ^ parity_b)") >= min_overlap * 2
    )
    prefixes_a = explode_prefixes("a", 2 * overlap_ratio)
    prefixes_b = explode_prefixes("b", threshold)
    return (
        tiled_join(
            prefixes_a,
            prefixes_b,
            "name",
            is_ordered_pair & positional_filter & bitmap_filter,
        )
        .select("set_a", "set_b", "size_a", "size_b")
        .distinct()
        .join(sorted_sets.selectExpr("set_id AS set_a", "names AS names_a"), "set_a")
        .join(sorted_sets.selectExpr("set_id AS set_b", "names AS names_b"), "set_b")
        .withColumn("shared", F.size(F.array_intersect("names_a", "names_b")))
        .filter(F.col("shared") >= min_overlap)
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def find_similar_schemas(columns: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find table pairs whose column names have a Jaccard similarity of ``min_similarity`` or more.

    Date shards count as one table, and column names are case-insensitive. Each distinct set of
    names is compared once, regardless of how many tables have it.
    """
    sorted_names = F.sort_array(F.collect_list("name"))
    tables = checkpoint(
        columns.select(normalize_catalog_name(full_name()), ascii_lower("column_name"))
        .toDF("table", "name")
        .distinct()
        .groupBy("table")
        .agg(set_fingerprint("name").alias("set_id"), sorted_names.alias("names"))
    )
    sets = tables.select("set_id", "names").distinct()
    self_pairs = sets.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size(names)", "1D"
    )
    set_pairs = _find_similar_sets(sets, Fraction(str(min_similarity))).union(
        self_pairs
    )
    side_a = checkpoint(
        set_pairs.join(tables.selectExpr("set_id AS set_a", "table AS a"), "set_a")
    )
    side_b = tables.selectExpr("set_id AS set_b", "table AS b")
    return tiled_join(
        side_a, side_b, "set_b", F.expr("set_a != set_b OR a < b")
    ).selectExpr(
        "least(a, b) AS table_a",
        "greatest(a, b) AS table_b",
        "bigint(shared) AS shared_columns",
        "similarity",
    )
