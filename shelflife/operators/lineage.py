"""Table lineage from write jobs and views, with impact analysis and cleanup planning.

Graph nodes are fully qualified table names (``project.dataset.table``).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.costs import monthly_cost
from shelflife.functions.dates import QUARTER
from shelflife.functions.names import (
    DATASET_KEY,
    JOB_KEY,
    TABLE_KEY,
    full_name,
    is_fully_qualified,
    is_wildcard,
    split_full_name,
)
from shelflife.functions.sql_text import backquoted_names
from shelflife.operators import graph
from shelflife.operators.accesses import (
    get_last_access_dates,
    get_raw_accesses,
    explode_references,
    start_date,
    filter_started_since,
    filter_write_jobs,
)
from shelflife.operators.components import (
    compute_removal_waves,
    strongly_connected_components,
)
from shelflife.operators.layout import prepare_for_skew_join, with_presence
from shelflife.operators.pagerank import pagerank
from shelflife.operators.reach import count_reachable_by_depth
from shelflife.operators.wildcards import match_wildcard_tables
from shelflife.sources.scratch import checkpoint


def _extract_logged_flows(jobs: DataFrame) -> DataFrame:
    target = full_name(F.col("destination_table")).alias("dst")
    flows = explode_references(
        filter_write_jobs(jobs), *JOB_KEY, start_date("day"), target
    )
    return flows.select(*JOB_KEY, "day", full_name().alias("src"), "dst").filter(
        "src != dst"
    )


def build_write_edges(jobs: DataFrame) -> DataFrame:
    """Return distinct source-to-destination edges of write jobs, excluding self-loops."""
    return _extract_logged_flows(jobs).select("src", "dst").distinct()


def build_view_edges(views: DataFrame) -> DataFrame:
    """Return an edge to each view from each backquoted ``[project.]dataset.table`` in its SQL."""
    name = F.col("name")
    source = F.when(name.rlike(r"\A[^.]+\.[^.]+\.[^.]+\z"), name).when(
        name.rlike(r"\A[^.]+\.[^.]+\z"), F.concat_ws(".", "project_id", name)
    )
    references = views.withColumn(
        "name", F.explode(backquoted_names("view_definition"))
    )
    return (
        references.select(source.alias("src"), full_name().alias("dst"))
        .dropna()
        .distinct()
    )


def build_lineage_edges(jobs: DataFrame) -> DataFrame:
    """Return the write job count and date range for each source and target table pair."""
    flows = _extract_logged_flows(jobs).distinct()
    return flows.groupBy(
        F.expr("src AS source_table"), F.expr("dst AS target_table")
    ).agg(
        F.count("*").alias("job_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def find_view_dependencies(views: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each view's transitive dependencies and whether they exist in the catalog."""
    paths = graph.shortest_paths(checkpoint(graph.reverse(build_view_edges(views))))
    flagged = with_presence(
        paths, tables.select(full_name().alias("dst")), ["dst"], "in_catalog"
    )
    return flagged.selectExpr(
        "src AS view_table", "dst AS source_table", "depth", "in_catalog"
    )


def compute_view_aware_last_access(
    jobs: DataFrame, tables: DataFrame, views: DataFrame, as_of: date
) -> DataFrame:
    """Return each table's last access date, both direct and through downstream views."""
    direct_access = checkpoint(get_last_access_dates(jobs, "direct_date"))
    upstream_edges = checkpoint(graph.reverse(build_view_edges(views)))
    # Propagate only the latest date along each edge to avoid materializing the transitive closure.
    first_hop = upstream_edges.join(direct_access.withColumn("src", full_name()), "src")
    seeds = first_hop.groupBy(F.expr("dst AS node")).agg(
        F.max("direct_date").alias("value")
    )
    view_access = graph.propagate(seeds, upstream_edges, F.max).toDF(
        "node", "view_date"
    )

    def is_recent(date_col: str) -> Column:
        return (F.col(date_col) >= as_of - QUARTER).eqNullSafe(True)

    return (
        tables.join(direct_access, TABLE_KEY, "left")
        .withColumn("node", full_name())
        .join(view_access, "node", "left")
        .select(
            *TABLE_KEY,
            "direct_date",
            "view_date",
            F.greatest("direct_date", "view_date").alias("last_access_date"),
            (is_recent("view_date") & ~is_recent("direct_date")).alias(
                "used_only_through_views"
            ),
        )
    )


def compute_downstream_impact(jobs: DataFrame, as_of: date) -> DataFrame:
    """Return direct, total and active downstream table counts and max depth per write source."""
    active_nodes = get_raw_accesses(filter_started_since(jobs, as_of - QUARTER)).select(
        full_name().alias("node")
    )
    node_count = F.col("nodes")
    return (
        count_reachable_by_depth(build_write_edges(jobs), marked=active_nodes)
        .groupBy(F.col("src").alias("source_table"))
        .agg(
            total(F.when(F.col("depth") == 1, node_count)).alias("direct_tables"),
            total(node_count).alias("downstream_tables"),
            total(F.when(F.col("marked"), node_count)).alias("live_tables"),
            F.max("depth").alias("max_distance"),
        )
    )


def find_dead_end_tables(
    jobs: DataFrame, tables: DataFrame, views: DataFrame, as_of: date
) -> DataFrame:
    """Find tables recently read only by write jobs, with no recent read-only use downstream."""
    is_write = is_fully_qualified(F.col("destination_table")).alias("builds")
    recent_access = checkpoint(
        get_raw_accesses(filter_started_since(jobs, as_of - QUARTER), is_write)
        .groupBy(TABLE_KEY)
        .agg(
            F.max("access_date").alias("last_access_date"),
            F.bool_and("builds").alias("builds"),
        )
        .withColumn("node", full_name())
    )
    upstream_edges = graph.reverse(
        build_write_edges(jobs).union(build_view_edges(views))
    )
    required_nodes = graph.find_reachable_nodes(
        recent_access.filter("NOT builds"), upstream_edges
    )
    return (
        recent_access.join(required_nodes, "node", "anti")
        .join(tables, TABLE_KEY)
        .select(
            *TABLE_KEY,
            "last_access_date",
            F.zeroifnull(monthly_cost()).alias("monthly_cost"),
        )
    )


def _compute_drop_waves(
    unused: DataFrame, edges: DataFrame, existing: DataFrame
) -> DataFrame:
    candidates = checkpoint(unused.select(*TABLE_KEY, full_name().alias("node")))
    dependents = edges.filter("src != dst").distinct()
    dependents = dependents.join(
        existing.select(full_name().alias("dst")).distinct(), "dst"
    )
    return candidates.join(
        compute_removal_waves(candidates, dependents), "node"
    ).selectExpr(*TABLE_KEY, "out_degree AS dependent_count", "wave")


def _expand_wildcard_edges(edges: DataFrame, tables: DataFrame) -> DataFrame:
    """For each edge with a wildcard source, add an edge from every matching table."""
    edges = checkpoint(edges)
    wildcards = edges.filter(is_wildcard("src")).select(*split_full_name("src"), "dst")
    matches = match_wildcard_tables(tables.select(TABLE_KEY), wildcards).join(
        wildcards.withColumnRenamed("table_id", "called_as"),
        [*DATASET_KEY, "called_as"],
    )
    return edges.union(matches.select(full_name(), "dst"))


def compute_safe_drop_order(
    unused: DataFrame, jobs: DataFrame, tables: DataFrame, views: DataFrame
) -> DataFrame:
    """Assign each unused table a drop ``wave`` that comes after all of its dependents.

    The wave is null if a retained table or a cycle depends on the table.
    """
    return _compute_drop_waves(
        unused, build_write_edges(jobs).union(build_view_edges(views)), tables
    )


def build_cleanup_plan(
    unused: DataFrame,
    review_flags: DataFrame,
    jobs: DataFrame,
    tables: DataFrame,
    views: DataFrame,
) -> DataFrame:
    """Assign each unused table an ``action``: ``check`` if flagged, ``hold``, or ``drop`` by wave.

    A flagged table may still be in use, so it blocks its upstream tables like any retained table.
    A table built from a wildcard depends on every matching table, and a view with a definition
    blocks its sources even if it is missing from the table catalog.
    """
    flag_list = F.array_join(F.sort_array(F.collect_set("doubt")), ", ").alias("doubts")
    findings = checkpoint(
        unused.join(review_flags.groupBy(TABLE_KEY).agg(flag_list), TABLE_KEY, "left")
    )
    edges = _expand_wildcard_edges(
        build_write_edges(jobs).union(build_view_edges(views)), tables
    )
    existing = tables.select(TABLE_KEY).union(views.select(TABLE_KEY))
    drop_order = _compute_drop_waves(findings.filter("doubts IS NULL"), edges, existing)
    action = (
        F.when(F.col("doubts").isNotNull(), "check")
        .when(F.col("wave").isNull(), "hold")
        .otherwise("drop")
    )
    return findings.join(drop_order, TABLE_KEY, "left").select(
        *TABLE_KEY,
        action.alias("action"),
        "wave",
        "doubts",
        "annual_cost",
        "last_called_by",
    )


def find_lineage_cycles(jobs: DataFrame) -> DataFrame:
    """Group tables in cycles by strongly connected component and flag those with outgoing edges."""
    edges = checkpoint(
        _extract_logged_flows(jobs).groupBy("src", "dst").agg(F.max("day").alias("day"))
    )
    members = checkpoint(strongly_connected_components(edges.select("src", "dst")))
    is_internal_edge = F.expr("label <=> target_label")
    component_stats = (
        edges.join(members.selectExpr("node AS src", "label"), "src")
        .join(members.selectExpr("node AS dst", "label AS target_label"), "dst", "left")
        .groupBy("label")
        .agg(
            F.count_distinct("src").alias("group_size"),
            F.max(F.when(is_internal_edge, F.col("day"))).alias("last_date"),
            F.bool_or(~is_internal_edge).alias("feeds_outside"),
        )
    )
    return members.join(prepare_for_skew_join(component_stats), "label").selectExpr(
        "node AS full_table",
        "label AS group_table",
        "group_size",
        "last_date",
        "feeds_outside",
    )


def compute_table_importance(jobs: DataFrame) -> DataFrame:
    """Run PageRank on the reversed write graph, so sources of important tables score highly."""
    return pagerank(graph.reverse(build_write_edges(jobs))).toDF(
        "full_table", "importance"
    )
