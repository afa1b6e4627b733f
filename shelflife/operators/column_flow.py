"""Column usage, nested field usage and column-level lineage, derived from resolved queries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.names import (
    COLUMN_KEY,
    TABLE_KEY,
    ascii_lower,
    full_name,
    is_fully_qualified,
)
from shelflife.functions.record_types import field_paths
from shelflife.functions.sql_names import (
    ASSIGNMENT_MARKER,
    STAR,
    extract_insert_columns,
)
from shelflife.operators import graph
from shelflife.operators.column_resolution import (
    IN_RESULT,
    IN_SUBQUERY,
    bind_to_catalog,
    bind_to_tables,
    group_columns_by_table,
    get_distinct_statements,
    aggregate_job_statements,
    assign_statement_ids,
    trace_column_refs,
    get_view_statements,
)
from shelflife.operators.layout import union_all
from shelflife.sources.scratch import checkpoint_to_parquet


def compute_resolved_usage(jobs: DataFrame, columns: DataFrame) -> DataFrame:
    """Count reads of each queried catalog column by name and by ``*``, with the last read dates."""
    ref_cols = [*TABLE_KEY, "name", "excepted"]
    statements = assign_statement_ids(aggregate_job_statements(jobs))
    refs = (
        trace_column_refs(statements, columns)
        .select("statement_id", *ref_cols)
        .distinct()
        .join(statements, "statement_id")
        .groupBy(ref_cols)
        .agg(F.sum("jobs").alias("jobs"), F.max("last_date").alias("last_date"))
    )
    is_star = F.col("name") == STAR
    job_count = F.col("jobs")
    last_date = F.col("last_date")
    return (
        bind_to_catalog(refs, columns.select(COLUMN_KEY))
        .groupBy(COLUMN_KEY)
        .agg(
            total(F.when(~is_star, job_count)).alias("named_reads"),
            total(F.when(is_star, job_count)).alias("star_reads"),
            F.max(F.when(~is_star, last_date)).alias("last_named_date"),
            F.max(last_date).alias("last_read_date"),
        )
    )


def _explode_path_prefixes(paths: DataFrame, full_path_flag: str) -> DataFrame:
    """Explode each row into one row per prefix of ``fields``, from the empty to the full path.

    The boolean column named by ``full_path_flag`` marks the full path.
    """
    depth = F.explode(F.sequence(F.lit(0), F.size("fields")))
    return paths.withColumn("depth", depth).withColumns(
        {
            full_path_flag: F.expr("depth = size(fields)"),
            "fields": F.slice("fields", 1, "depth"),
        }
    )


def compute_nested_field_usage(jobs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each nested field of a struct column with its ``status`` and last named and read dates.

    A field is ``named`` if a query references it or a descendant explicitly, ``only with its
    record`` if queries only read an enclosing struct (by name or ``*``), and ``unread`` otherwise.
    """
    struct_columns = columns.filter(F.col("data_type").rlike("(?i)struct<"))
    statements = assign_statement_ids(aggregate_job_statements(jobs))
    refs = (
        trace_column_refs(statements, columns)
        .join(statements, "statement_id")
        .groupBy(*TABLE_KEY, "name", "excepted", "fields")
        .agg(F.max("last_date").alias("last_date"))
    )
    reads = (
        bind_to_catalog(refs, struct_columns.select(COLUMN_KEY))
        .groupBy(*COLUMN_KEY, "fields")
        .agg(F.max("last_date").alias("last_date"))
    )
    fields = (
        struct_columns.select(*COLUMN_KEY, "data_type")
        .distinct()
        .select(*COLUMN_KEY, F.explode(field_paths()).alias("field_path"))
        .withColumn("fields", F.split(ascii_lower("field_path"), r"\."))
    )
    # A read matches a field if either path is a prefix of the other.
    last_date = F.col("last_date")
    reads_by_prefix = (
        _explode_path_prefixes(reads, "whole_read")
        .groupBy(*COLUMN_KEY, "fields")
        .agg(
            F.max(last_date).alias("within"),
            F.max(F.when(F.col("whole_read"), last_date)).alias("entire"),
        )
    )
    last_named = F.max(F.when(F.col("whole_field"), F.col("within")))
    last_read = F.greatest(last_named, F.max("entire"))
    status = (
        F.when(last_named.isNotNull(), "named")
        .when(last_read.isNotNull(), "only with its record")
        .otherwise("unread")
    )
    return (
        _explode_path_prefixes(fields, "whole_field")
        .join(reads_by_prefix, [*COLUMN_KEY, "fields"], "left")
        .groupBy(*COLUMN_KEY, "field_path")
        .agg(
            status.alias("status"),
            last_named.alias("last_named_date"),
            last_read.alias("last_read_date"),
        )
    )


def _expand_star_positions(refs: DataFrame, tables: DataFrame) -> DataFrame:
    """Expand select lists that contain ``*`` to one row per column, with its output ``position``.

    The position is null if a star's column count or order is unknown. Later branches of a nested
    union inherit the first branch's position for the same output name.
    """
    stars = refs.filter(F.col("output") == STAR)
    star_columns = bind_to_tables(stars, tables).dropna(subset="ordinal_position")
    own_name, slot = F.col("own_name"), F.col("slot")
    expanded = star_columns.withColumns(
        {
            "name": own_name,
            "output": own_name,
            "filled": slot,
            "slot": F.array_append(slot, F.col("ordinal_position").cast("int")),
        }
    )
    select_window = Window.partitionBy("statement_id", "block", "leads")
    star_slots = F.collect_set(F.when(F.col("output") == STAR, slot)).over(
        select_window
    )
    all_stars_expanded = F.size(star_slots) == F.size(
        F.collect_set("filled").over(select_window)
    )
    is_position_known = (
        F.col("leads")
        & all_stars_expanded
        & F.bool_and(slot.isNotNull()).over(select_window)
    )
    output_name_window = Window.partitionBy("statement_id", "block", "output")
    return (
        union_all([refs, expanded])
        .repartition("statement_id")
        .withColumn("is_known", is_position_known)
        .filter(F.col("output") != STAR)
        .withColumn(
            "position",
            F.when(F.col("is_known"), F.dense_rank().over(select_window.orderBy(slot))),
        )
        .withColumn(
            "position",
            F.coalesce("position", F.min("position").over(output_name_window)),
        )
    )


def _resolve_use_destinations(
    statements: DataFrame, columns: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return distinct column references, with the ``destination`` and ``address`` of each copy.

    A copy is any value that a write or a view selects or assigns, and ``address`` identifies its
    column in the destination table. An INSERT maps values to its column list or, without one, to
    the target's columns by position (``#1``, ``#2``, ...). All other statements map by name.
    """
    statements = assign_statement_ids(statements)
    writes = statements.filter(is_fully_qualified(F.col("destination_table"))).select(
        "statement_id",
        F.lit(IN_RESULT).alias("place"),
        F.col("destination_table").alias("destination"),
        extract_insert_columns("text").alias("listed"),
    )
    traced_refs = trace_column_refs(statements, columns).filter(
        F.col("place") != IN_SUBQUERY
    )
    refs = checkpoint_to_parquet(
        traced_refs.join(writes, ["statement_id", "place"], "left")
    )
    needs_expansion = F.expr("listed IS NOT NULL AND has_star")
    positioned_refs = refs.filter(~needs_expansion).withColumn(
        "position", F.get("slot", 0)
    )
    output = F.col("output")
    address = (
        F.when(F.col("destination").isNull(), None)
        .when(output.startswith(ASSIGNMENT_MARKER), F.substr(output, F.lit(2)))
        .when(F.col("listed").isNull(), output)
        .when(F.size("listed") == 0, F.concat(F.lit("#"), "position"))
        .otherwise(F.try_element_at("listed", "position"))
    )
    return (
        union_all(
            [
                positioned_refs,
                _expand_star_positions(refs.filter(needs_expansion), tables),
            ]
        )
        .select(*TABLE_KEY, "name", "excepted", "destination", address.alias("address"))
        .dropna(subset="name")
        .distinct()
    )


def _build_column_flows(
    jobs: DataFrame, columns: DataFrame, views: DataFrame
) -> DataFrame:
    """Return each use of a ``source`` column with a ``copied`` flag and its ``target``, if known."""
    statements = union_all([get_distinct_statements(jobs), get_view_statements(views)])
    tables = group_columns_by_table(columns.select(*COLUMN_KEY, "ordinal_position"))
    bound_refs = checkpoint_to_parquet(
        bind_to_tables(
            _resolve_use_destinations(statements, columns, tables), tables
        ).select(
            F.struct(*COLUMN_KEY).alias("source"),
            F.col("destination").isNotNull().alias("copied"),
            "destination.*",
            F.expr("if(address = '*', own_name, address)").alias("address"),
        )
    )
    target_columns_sql = """filter(entries, entry -> address = entry.own_name
        OR startswith(address, '#') AND address = '#' || entry.ordinal_position).column_name"""
    # Exclude plain reads from the join: they have no destination and would skew it on the null key.
    copies = (
        bound_refs.filter("copied")
        .join(tables, TABLE_KEY, "left")
        .withColumn("column_name", F.explode_outer(F.expr(target_columns_sql)))
        .withColumn(
            "target", F.when(F.col("column_name").isNotNull(), F.struct(*COLUMN_KEY))
        )
    )
    flows = union_all([copies, bound_refs.filter("NOT copied")])
    return flows.select("source", "copied", "target").distinct()


def build_column_edges(
    jobs: DataFrame, columns: DataFrame, views: DataFrame
) -> DataFrame:
    """Build lineage edges from each catalog column to the others a write or view derives from it."""
    source, target = F.col("source"), F.col("target")
    return (
        _build_column_flows(jobs, columns, views)
        .filter(source != target)
        .select(
            full_name(source).alias("source_table"),
            source["column_name"].alias("source_column"),
            full_name(target).alias("target_table"),
            target["column_name"].alias("target_column"),
        )
    )


def compute_column_lineage(
    jobs: DataFrame, columns: DataFrame, views: DataFrame
) -> DataFrame:
    """Return each column copied by a write or view, with its direct target count and ``status``.

    The status is the first of these that applies:

    - ``read``: a statement returns the column, or filters, joins or groups by it.
    - ``feeds a read column``: a downstream column is read, at any depth.
    - ``leaves the catalog``: a copy goes to a target that cannot be traced.
    - ``only copied``: the column is only copied into other unused columns.
    """
    flows = checkpoint_to_parquet(_build_column_flows(jobs, columns, views))
    nodes = checkpoint_to_parquet(
        flows.groupBy(F.col("source").alias("node")).agg(
            F.count("target").alias("target_count"),
            F.bool_or("copied").alias("copied"),
            F.bool_or(~F.col("copied")).alias("is_read"),
            F.bool_or(F.col("target").isNull()).alias("is_end"),
        )
    )
    # A column that is read already has its final status, so only propagate to unread columns.
    unread_nodes = nodes.filter("NOT is_read").selectExpr("node AS dst")
    reverse_edges = flows.filter("target IS NOT NULL").selectExpr(
        "target AS src", "source AS dst"
    )
    edges_to_unread = checkpoint_to_parquet(
        reverse_edges.join(unread_nodes, "dst", "semi")
    )
    seeds = nodes.filter("is_end").join(
        edges_to_unread.selectExpr("src AS node"), "node", "semi"
    )
    downstream_reads = graph.propagate(
        seeds.selectExpr("node", "is_read AS value"), edges_to_unread, F.max
    )
    status = (
        F.when(F.col("is_read"), "read")
        .when(F.col("value"), "feeds a read column")
        .when(F.col("is_end") | ~F.col("value"), "leaves the catalog")
        .otherwise("only copied")
    )
    copied_nodes = nodes.filter("copied").join(downstream_reads, "node", "left")
    return copied_nodes.select("node.*", "target_count", status.alias("status"))
