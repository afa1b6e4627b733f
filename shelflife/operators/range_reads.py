"""Extract table reads by jobs and views, with the range bounds implied by their filters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions import sql_names
from shelflife.functions.names import JOB_KEY, TABLE_KEY, full_name, split_full_name
from shelflife.functions.sql_blocks import with_query_blocks
from shelflife.functions.sql_filters import (
    PARTITION_COLUMN,
    SHARD_COLUMN,
    extract_filter_bounds,
    filter_text,
    extract_where_predicates,
)
from shelflife.operators import graph
from shelflife.operators.accesses import explode_references, start_date
from shelflife.operators.lineage import build_view_edges
from shelflife.sources.scratch import checkpoint_to_parquet


def _get_filter_text(query_col: str) -> Column:
    """Return normalized SQL to parse for bounds, or null if it mentions neither pseudo-column."""
    has_pseudo_column = F.col(query_col).rlike(f"(?i){SHARD_COLUMN}|{PARTITION_COLUMN}")
    return F.when(
        has_pseudo_column, sql_names.normalize_source_clauses(filter_text(query_col))
    ).alias("text")


def _get_view_readers(job_readers: DataFrame, views: DataFrame) -> DataFrame:
    """Return one reader per view read directly or through other views, dated by its last read."""
    view_edges = checkpoint_to_parquet(build_view_edges(views))
    reads_by_node = explode_references(job_readers, "access_date").groupBy(
        full_name().alias("node")
    )
    seeds = reads_by_node.agg(F.max("access_date").alias("value"))
    last_reads = graph.propagate(seeds, graph.reverse(view_edges), F.max).toDF(
        "dst", "access_date"
    )
    referenced_tables = F.collect_list(F.struct(*split_full_name("src"))).alias(
        "referenced_tables"
    )
    return (
        views.select(full_name().alias("dst"), _get_filter_text("view_definition"))
        .join(last_reads, "dst")
        .join(view_edges.groupBy("dst").agg(referenced_tables), "dst")
        .selectExpr("text", "referenced_tables", "access_date", "1L AS reads")
    )


def build_readers(jobs: DataFrame, views: DataFrame) -> DataFrame:
    """Assign a ``reader`` ID to each day's distinct statements, including views and null SQL."""
    statement_cols = [
        _get_filter_text("query"),
        "referenced_tables",
        start_date("access_date"),
    ]
    job_readers = checkpoint_to_parquet(
        jobs.filter("start_time IS NOT NULL")
        .select(*JOB_KEY, *statement_cols)
        .distinct()
        .groupBy("text", "referenced_tables", "access_date")
        .agg(F.count("*").alias("reads"))
    )
    readers = job_readers.unionByName(_get_view_readers(job_readers, views))
    return checkpoint_to_parquet(
        readers.withColumn("reader", F.monotonically_increasing_id())
    )


def get_table_reads(readers: DataFrame) -> DataFrame:
    """Return one row per ``reader`` and fully qualified table or wildcard that it references."""
    table_refs = F.inline(F.array_distinct("referenced_tables"))
    return readers.select("reader", "access_date", "reads", table_refs).dropna(
        subset=TABLE_KEY
    )


def with_bounds(reads: DataFrame, readers: DataFrame, pseudo_column: str) -> DataFrame:
    """Add ``low`` and ``high`` bounds on ``pseudo_column`` to the reads of all tables that have it.

    A read is bounded only if every query block that scans the table has that bound. An unqualified
    predicate applies only in a block that scans exactly one such table.
    """
    scans = (
        with_query_blocks(readers.filter(F.col("text").rlike(f"(?i){pseudo_column}")))
        .select("reader", F.inline_outer("blocks"))
        .withColumn("terms", extract_where_predicates("clauses"))
        .select(
            "reader",
            "scopes",
            "terms",
            F.inline_outer(sql_names.sources(F.col("clauses"))),
        )
    )
    is_scanned = F.concat(F.lit("."), full_name()).endswith(
        F.concat(F.lit("."), "name")
    )
    is_only_source = F.count("*").over(Window.partitionBy("reader", "scopes")) == 1
    low, high = extract_filter_bounds(
        "terms", pseudo_column, F.col("qualifiers"), "access_date"
    )
    bounds = (
        reads.join(scans, "reader")
        .filter(is_scanned)
        .withColumn("qualifiers", F.array("alias", F.when(is_only_source, "")))
        .select("reader", *TABLE_KEY, low.alias("low"), high.alias("high"))
        .groupBy("reader", *TABLE_KEY)
        .agg(
            F.expr("if(count(low) = count(*), min(low), NULL) AS low"),
            F.expr("if(count(high) = count(*), max(high), NULL) AS high"),
        )
    )
    return reads.join(bounds, ["reader", *TABLE_KEY], "left")
