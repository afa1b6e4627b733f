"""Co-access analysis: table pairs, table groups and column sets that are read together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.names import COLUMN_KEY, JOB_KEY, TABLE_KEY, full_name
from shelflife.operators.accesses import filter_dated_queries, start_date
from shelflife.operators.components import connected_components
from shelflife.operators.layout import prepare_for_skew_join, unnest
from shelflife.operators.pairs import pairs_in_array
from shelflife.operators.used_columns import extract_job_mentions
from shelflife.sources.scratch import checkpoint


def _build_table_baskets(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return basket items and per-``table`` stats. A basket is a distinct set of tables a job read.

    Each item has its basket's job count (``jobs``) and a ``basket`` id that sorts by basket size.
    The stats hold each table's job count (``all_jobs``), ``largest`` basket and ``last_access``.
    """
    table_names = F.transform("referenced_tables", full_name)
    tables = F.sort_array(F.array_distinct(F.array_compact(table_names))).alias(
        "tables"
    )
    last_access = F.max("last_access").alias("last_access")
    baskets = (
        filter_dated_queries(jobs)
        .select(*JOB_KEY, tables, start_date("last_access"))
        .distinct()
        .groupBy("tables")
        .agg(F.count("*").alias("jobs"), last_access)
        .withColumn(
            "basket", F.struct(F.size("tables"), F.monotonically_increasing_id())
        )
    )
    basket_items = checkpoint(unnest(baskets, "tables", "table").drop("tables"))
    table_stats = basket_items.groupBy("table").agg(
        F.sum("jobs").alias("all_jobs"), F.max("basket").alias("largest"), last_access
    )
    return basket_items.drop("last_access"), checkpoint(table_stats)


def _compute_table_pairs(basket_items: DataFrame, table_stats: DataFrame) -> DataFrame:
    """Compute the ``find_co_accessed_tables`` result from the ``_build_table_baskets`` outputs."""
    tables = table_stats.select("table", "all_jobs", "largest")
    pruned_baskets = (
        basket_items.join(tables, "table")
        .filter("jobs > 1 OR basket != largest")
        .groupBy("basket", "jobs")
        .agg(F.sort_array(F.collect_list("table")).alias("tables"))
    )
    candidate_pairs = (
        pairs_in_array(pruned_baskets.drop("basket"), "tables")
        .groupBy(F.expr("first AS table_a"), F.expr("second AS table_b"))
        .agg(F.sum("jobs").alias("paired_jobs"))
        .join(tables.toDF("table_a", "jobs_a", "largest_a"), "table_a")
        .join(tables.toDF("table_b", "jobs_b", "largest_b"), "table_b")
    )
    # Pruning can miss only one shared job: the smaller of the two tables' largest baskets.
    keyed_pairs = candidate_pairs.selectExpr(
        "*",
        "least(largest_a, largest_b) AS basket",
        "if(largest_a < largest_b, table_b, table_a) AS table",
    )
    return (
        keyed_pairs.join(basket_items.filter("jobs = 1"), ["basket", "table"], "left")
        .withColumn("shared_jobs", F.col("paired_jobs") + F.zeroifnull("jobs"))
        .filter("shared_jobs > 1")
        .select("table_a", "table_b", "shared_jobs", "jobs_a", "jobs_b")
        .withColumn("overlap", F.expr("shared_jobs / (jobs_a + jobs_b - shared_jobs)"))
    )


def find_co_accessed_tables(jobs: DataFrame) -> DataFrame:
    """Find table pairs accessed together by at least two jobs, with their Jaccard ``overlap``.

    Pairs are generated once per distinct set of tables. Since a pair needs two jobs, each table can
    also be skipped in the largest job that reads it (prefix filtering), so a one-off query over
    thousands of tables generates no pairs. Candidate pairs from other jobs are then joined back to
    the skipped job to correct their counts.
    """
    return _compute_table_pairs(*_build_table_baskets(jobs))


def find_co_access_groups(jobs: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Assign each accessed table to a connected component of pairs that meet ``min_overlap``."""
    basket_items, table_stats = _build_table_baskets(jobs)
    similar_pairs = _compute_table_pairs(basket_items, table_stats).filter(
        F.col("overlap") >= min_overlap
    )
    nodes = table_stats.selectExpr("table AS node", "last_access")
    edges = similar_pairs.selectExpr("table_a AS src", "table_b AS dst")
    components = checkpoint(connected_components(nodes, edges))
    groups = components.groupBy("label").agg(
        F.min("node").alias("group_table"),
        F.count("*").alias("group_size"),
        F.max("last_access").alias("group_last_access"),
    )
    return components.join(prepare_for_skew_join(groups), "label").selectExpr(
        "node AS full_table", "group_table", "group_size", "group_last_access"
    )


def _build_mention_baskets(jobs: DataFrame) -> DataFrame:
    """Return each table's distinct ``mentions`` sets with a basket id and access count."""
    return checkpoint(
        extract_job_mentions(filter_dated_queries(jobs), "referenced_tables")
        .select("mentions", F.inline(F.array_distinct("referenced_tables")))
        .groupBy(*TABLE_KEY, F.sort_array("mentions").alias("mentions"))
        .agg(F.count("*").alias("weight"))
        .withColumn("basket", F.monotonically_increasing_id())
    )


def _format_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
    column_names = F.concat_ws(",", *item_cols).alias("column_names")
    set_size = F.lit(len(item_cols)).alias("set_size")
    return itemsets.select(
        *TABLE_KEY, column_names, set_size, "access_count", "support"
    )


def find_frequent_column_sets(
    jobs: DataFrame,
    columns: DataFrame,
    min_accesses: int = 10,
    min_support: float = 0.2,
) -> DataFrame:
    """Find each table's column pairs and triples that its accesses frequently mention together.

    Uses Apriori (Agrawal and Srikant, 1994) over distinct, weighted baskets: only frequent columns
    are paired, and only frequent pairs are extended to triples.
    """
    baskets = _build_mention_baskets(jobs)
    table_cols = [*TABLE_KEY, "accesses"]
    basket_cols = [*table_cols, "basket", "weight"]

    def find_frequent_itemsets(candidates: DataFrame, *item_cols: str) -> DataFrame:
        counts = candidates.groupBy(*table_cols, *item_cols).agg(
            F.sum("weight").alias("access_count")
        )
        with_support = counts.withColumn("support", F.expr("access_count / accesses"))
        is_frequent = (F.col("access_count") >= min_accesses) & (
            F.col("support") >= min_support
        )
        return with_support.filter(is_frequent)

    totals = baskets.groupBy(TABLE_KEY).agg(F.sum("weight").alias("accesses"))
    eligible_baskets = baskets.join(
        prepare_for_skew_join(totals.filter(F.col("accesses") >= min_accesses)),
        TABLE_KEY,
    )
    items = eligible_baskets.select(
        *basket_cols, F.explode("mentions").alias("column_name")
    )
    frequent_items = find_frequent_itemsets(items, "column_name").join(
        columns, COLUMN_KEY, "semi"
    )
    pairs = checkpoint(
        items.join(prepare_for_skew_join(frequent_items.select(COLUMN_KEY)), COLUMN_KEY)
        .groupBy(basket_cols)
        .agg(F.sort_array(F.collect_list("column_name")).alias("names"))
        .transform(pairs_in_array, "names")
    )
    frequent_pairs = checkpoint(find_frequent_itemsets(pairs, "first", "second"))
    triples = (
        pairs.join(frequent_pairs, [*table_cols, "first", "second"], "semi")
        .groupBy(*basket_cols, F.col("first").alias("lead"))
        .agg(F.sort_array(F.collect_list("second")).alias("names"))
        .transform(pairs_in_array, "names")
    )
    frequent_triples = find_frequent_itemsets(triples, "lead", "first", "second")
    return _format_itemsets(frequent_pairs, "first", "second").union(
        _format_itemsets(frequent_triples, "lead", "first", "second")
    )
