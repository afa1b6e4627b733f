"""Resolve each column reference in a query to its source table.

Resolution runs once per distinct statement rather than once per job:

1. Split each statement into query blocks, with one row per column reference in each block.
2. Match each reference to its candidate sources, by alias or else by scope.
3. Join subquery references to the subquery's select list, repeating until they reach a table.
4. Join the column catalog to find the innermost candidate that has the column and to expand stars.

Column names are case-insensitive. Unparseable SQL yields fewer rows, never an error.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions import sql_names
from shelflife.functions.names import DATASET_KEY, TABLE_KEY, ascii_lower, full_name
from shelflife.functions.sql_blocks import RESULT_RELATION, is_flat, with_query_blocks
from shelflife.functions.sql_names import NO_FIELD, STAR
from shelflife.operators.accesses import filter_dated_queries, start_date
from shelflife.operators.layout import (
    split_content_by_digest,
    union_all,
    unnest,
    repartition_small_scan,
)
from shelflife.operators.wildcards import with_reference_names
from shelflife.sources.scratch import checkpoint_to_parquet

# Where a reference appears: in the top-level select list, in a subquery's select list, or in a
# filter, join, grouping or any other clause that consumes its value.
IN_RESULT = "result"
IN_SUBQUERY = "subquery"
IN_CONDITION = "condition"

# Fields that identify the referenced column and its source.
_LOOKUP_FIELDS = ["name", "fields", "excepted", "subquery", "table"]


def aggregate_job_statements(jobs: DataFrame) -> DataFrame:
    """Return the log's distinct statements with their job count (``jobs``) and ``last_date``."""
    text = sql_names.bare_text("query").alias("text")
    statement = F.struct(text, "job_project", "referenced_tables", "destination_table")
    return (
        split_content_by_digest(
            filter_dated_queries(jobs), statement, F.struct("job_id", start_date("day"))
        )
        .groupBy("digest")
        .agg(
            F.any_value("content", True).alias("content"),
            F.count("run").alias("jobs"),
            F.max("run.day").alias("last_date"),
        )
        .select("content.*", "jobs", "last_date")
    )


def get_distinct_statements(jobs: DataFrame) -> DataFrame:
    """Like ``aggregate_job_statements``, but without counts, to avoid shuffling a row per job."""
    text = sql_names.bare_text("query").alias("text")
    query_jobs = filter_dated_queries(jobs)
    return query_jobs.select(
        text, "job_project", "referenced_tables", "destination_table"
    ).distinct()


def get_view_statements(views: DataFrame) -> DataFrame:
    """Return each view definition as a statement with the view as its destination table."""
    return views.filter("view_definition IS NOT NULL").select(
        sql_names.bare_text("view_definition").alias("text"),
        F.col("project_id").alias("job_project"),
        F.struct(*TABLE_KEY).alias("destination_table"),
    )


def assign_statement_ids(statements: DataFrame) -> DataFrame:
    """Add a ``statement_id`` and checkpoint, so later steps only need to carry the ID."""
    text = sql_names.normalize_source_clauses(F.col("text"))
    statement_id = F.monotonically_increasing_id()
    normalized = statements.withColumns({"text": text, "statement_id": statement_id})
    return checkpoint_to_parquet(normalized.withColumn("is_flat", is_flat("text")))


def _resolve_table_name(name: Column) -> Column:
    """Return the candidate tables for a possibly unqualified table name.

    The name defaults to the job's project, unless it matches only other ``referenced_tables``.
    """
    suffix = F.concat(F.lit("."), name)
    matches = F.filter(
        "referenced_tables", lambda table: full_name(table).endswith(suffix)
    )
    parts = F.split(F.concat("job_project", suffix), r"\.")
    default_table = F.struct(
        *(
            F.try_element_at(parts, F.lit(n)).alias(k)
            for n, k in enumerate(TABLE_KEY, -3)
        )
    )
    is_foreign = (F.size(matches) > 0) & ~F.array_contains(matches, default_table)
    return F.when(is_foreign, F.array_distinct(matches)).otherwise(
        F.array(default_table)
    )


def _resolve_block_sources(block: Column, number: Column) -> Column:
    """Return a block's sources as structs with an ``alias`` and a ``table`` or ``subquery``."""

    def resolve_source(source: Column, position: Column) -> Column:
        relation = ascii_lower(source["name"])
        is_subquery = F.array_contains("blocks.relation", relation).eqNullSafe(True)
        return F.transform(
            _resolve_table_name(source["name"]),
            lambda table: F.struct(
                source["alias"].alias("alias"),
                number.alias("scope"),
                position.alias("order"),
                F.when(is_subquery, relation).alias("subquery"),
                F.when(~is_subquery, table).alias("table"),
            ),
        )

    return F.flatten(F.transform(sql_names.sources(block["clauses"]), resolve_source))


def _explode_select_blocks(statements: DataFrame) -> DataFrame:
    """Return one row per SELECT block with its ``visible`` sources, innermost scope first."""
    return (
        with_query_blocks(
            repartition_small_scan(statements, "statement_id"), flat=F.col("is_flat")
        )
        .withColumn("sources", F.transform("blocks", _resolve_block_sources))
        .select("statement_id", "sources", F.inline_outer("blocks"))
        .withColumn(
            "visible", F.flatten(F.transform("scopes", lambda n: F.get("sources", n)))
        )
    )


def _explode_column_refs(blocks: DataFrame) -> DataFrame:
    """Return one row per column reference or star (``path``) in each select ``item`` of a block.

    References in the block's other clauses belong to item 0. An item without references yields one
    row with a null path. A GROUP BY or ORDER BY name that matches an item's output name is not a
    column reference; that item is flagged ``is_consumed`` instead.
    """
    clauses = F.col("clauses")
    trailing_clauses = F.col("late_clauses")
    leading_clauses = F.left(
        "conditions", F.length("conditions") - F.length(trailing_clauses)
    )
    has_assignments = F.expr("size(items) = 0 AND conditions != clauses")
    assignments = F.when(has_assignments, sql_names.extract_assignments("clauses"))
    output_names = F.when(
        trailing_clauses != "",
        F.transform("items", lambda item: sql_names.output_name(item, item)),
    )
    # The columns of a union take their names from its first branch.
    first_branch_item = F.coalesce(F.get("first_items", F.col("item") - 1), "piece")
    fragment = F.col("piece")
    is_select_item = F.col("item") > 0
    trailing_refs = F.expr(
        "filter(late, path -> item = 0 AND NOT array_contains(outputs, path[0]))"
    )
    return (
        blocks.filter("size(items) > 0 OR size(visible) > 0")
        .withColumn("conditions", sql_names.strip_assignments("clauses"))
        .withColumn("late_clauses", sql_names.extract_trailing_clauses("conditions"))
        .withColumn("items", F.coalesce(assignments, "items"))
        .withColumn("unnested", sql_names.extract_unnested_arrays(F.col("clauses")))
        .withColumns(
            {
                "has_star": F.exists("items", sql_names.is_star_item),
                "merges_columns": clauses.contains("(")
                & clauses.rlike(r"(?i)\busing ?\("),
                "late": sql_names.extract_column_paths(trailing_clauses, "unnested"),
                "outputs": output_names,
            }
        )
        .select(
            "*",
            F.posexplode_outer(F.array_prepend("items", leading_clauses)).alias(
                "item", "piece"
            ),
        )
        .withColumn(
            "expression",
            F.when(is_select_item, sql_names.strip_alias(fragment)).otherwise(fragment),
        )
        .withColumns(
            {
                "output": F.when(~is_select_item, None)
                .when(sql_names.is_star_item(fragment), STAR)
                .otherwise(sql_names.output_name(first_branch_item, otherwise="piece")),
                "excepted": sql_names.extract_except_columns("piece"),
                "is_plain": sql_names.is_direct_reference(F.col("expression")),
                "is_consumed": F.expr(
                    "exists(late, path -> path[0] <=> get(outputs, item - 1))"
                ),
            }
        )
        .withColumn(
            "path",
            F.explode_outer(
                F.concat(
                    sql_names.extract_column_paths("expression", "unnested"),
                    trailing_refs,
                )
            ),
        )
    )


def _attach_candidate_sources(refs: DataFrame) -> DataFrame:
    """Pair each reference with the innermost source matching its qualifier, or all visible sources.

    A bare alias is ambiguous: it may name a column or its source's entire row.
    """
    candidates_expr = """concat(
        transform(
            filter(aliased, source -> source.scope = aliased[0].scope),
            source -> (if(size(path) = 1, array('*'), slice(path, 2, size(path))) AS rest,
                       source AS s)),
        transform(
            filter(visible, source -> (size(path) = 1 OR size(path) > 1 AND size(aliased) = 0)
                                      AND (path[0] != '*' OR source.scope = scopes[0])),
            source -> (path AS rest, source AS s)))"""
    return (
        refs.withColumn(
            "aliased", F.expr("filter(visible, source -> source.alias = path[0])")
        )
        .select("*", F.inline_outer(F.expr(candidates_expr)))
        .filter("item > 0 OR s IS NOT NULL")
        .selectExpr(
            *["statement_id", "relation", "item", "output", "excepted"],
            *["has_star", "merges_columns", "is_plain", "is_consumed"],
            "scopes[0] AS block",
            "first_items IS NULL AS is_first_branch",
            "get(visible, 0).scope != get(visible, size(visible) - 1).scope AS is_correlated",
            "xxhash64(path, rest) AS spelling",
            "rest[0] AS name",
            "array_remove(slice(rest, 2, size(rest)), '*') AS fields",
            "s.*",
        )
    )


def _resolve_subqueries(refs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replace each reference to a subquery column with references to the columns it derives from."""
    subquery_items = candidates.filter(
        (F.col("item") > 0) & (F.col("relation") != RESULT_RELATION)
    )
    select_lists = subquery_items.selectExpr(
        "statement_id", "relation subquery", "struct(*) inner"
    )
    match_condition = """
        CASE WHEN inner.output = '*' THEN NOT array_contains(inner.excepted, name)
             WHEN name = '*' THEN NOT array_contains(excepted, inner.output)
             ELSE name = inner.output END
    """
    # If the inner item is a star or a direct reference, append the requested path to its own.
    requested_path = """array_remove(concat(
        array(inner.name), inner.fields,
        CASE WHEN inner.output = '*' THEN array_prepend(fields, name)
             WHEN inner.is_plain THEN fields ELSE array() END), '*')"""
    column_updates = {
        "output": "if(output = '*', inner.output, output)",
        "slot": """CASE WHEN output != '*' THEN slot
                        WHEN inner.output != '*' THEN array_append(slot, inner.item)
                        WHEN inner.name = '*' AND NOT inner.merges_columns
                        THEN concat(slot, array(inner.item, inner.order)) END""",
        "leads": "leads AND inner.is_first_branch",
        "name": "if(size(asked) = 0, '*', asked[0])",
        "fields": "slice(asked, 2, size(asked))",
        "excepted": "if(inner.output = '*', array_union(excepted, inner.excepted), array())",
        "subquery": "inner.subquery",
        "table": "inner.table",
    }
    levels = [refs.withColumn("seen", F.array().cast("array<long>"))]
    # Skip visited (subquery, name) pairs so that recursive subqueries terminate.
    is_unresolved = (
        "subquery IS NOT NULL AND NOT array_contains(seen, xxhash64(subquery, name))"
    )
    while not (pending := levels[-1].filter(is_unresolved)).isEmpty():
        next_level = (
            pending.withColumn(
                "seen", F.expr("array_append(seen, xxhash64(subquery, name))")
            )
            .join(select_lists, ["statement_id", "subquery"])
            .filter(match_condition)
            .withColumn("asked", F.expr(requested_path))
            .withColumns(
                {name: F.expr(value) for name, value in column_updates.items()}
            )
        )
        levels.append(
            checkpoint_to_parquet(
                next_level.groupBy(refs.columns).agg(F.min("seen").alias("seen"))
            )
        )
    return union_all(levels).filter("subquery IS NULL")


def _filter_innermost_scope(refs: DataFrame, columns: DataFrame) -> DataFrame:
    """For references with candidates in several scopes, keep the innermost that has the column."""
    catalog = columns.select(*TABLE_KEY, ascii_lower("column_name").alias("name"))
    ambiguous = refs.filter("rivals IS NOT NULL")
    if ambiguous.isEmpty():
        return refs
    known_columns = with_reference_names(catalog, ambiguous).withColumn(
        "table_id", F.col("called_as")
    )
    innermost_scope = F.max("scope").over(
        Window.partitionBy("statement_id", "block", "rivals")
    )
    matched = ambiguous.join(known_columns, [*TABLE_KEY, "name"], "semi").withColumn(
        "nearest", innermost_scope
    )
    resolved = matched.filter("scope = nearest").select(refs.columns)
    return refs.filter("rivals IS NULL").union(resolved)


def trace_column_refs(statements: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per column reference or star and candidate source table.

    ``statements`` must come from ``assign_statement_ids``. Rows contain the ``statement_id`` and
    ``block``; the table as named in the query; the column ``name`` (or ``*``, minus the
    ``excepted`` names); the nested ``fields`` accessed; and where the reference appears
    (``place``). A constant in the result has neither table nor name.

    For references in the result, ``output`` is the output column name (``*`` if unchanged), and
    ``slot`` is a sort key for the output column order, or null if the order is unknown. Unless the
    block ``has_star``, it is just the position. ``leads`` is true unless the reference comes from
    a later union branch.
    """
    candidates = checkpoint_to_parquet(
        _attach_candidate_sources(
            _explode_column_refs(_explode_select_blocks(statements))
        )
    )
    primary_context = (
        F.when(F.expr("item = 0 OR relation IS NULL"), IN_CONDITION)
        .when(F.col("relation") == RESULT_RELATION, IN_RESULT)
        .otherwise(IN_SUBQUERY)
    )
    contexts = F.array_compact(
        F.array(primary_context, F.when(F.col("is_consumed"), IN_CONDITION))
    )
    # Inside a subquery, a star or a direct reference reads only what the outer query requests.
    is_passthrough = (F.col("place") == IN_SUBQUERY) & F.col("is_plain")
    fields = F.when(is_passthrough, F.array_append("fields", NO_FIELD)).otherwise(
        F.col("fields")
    )
    refs = (
        candidates.withColumn("place", F.explode(contexts))
        .filter(
            (F.col("place") == IN_RESULT) | F.expr("name != '*' OR NOT output <=> '*'")
        )
        .withColumn("fields", fields)
        .selectExpr(
            *[
                "statement_id",
                "block",
                "scope",
                "place",
                "output",
                "has_star",
                *_LOOKUP_FIELDS,
            ],
            "if(is_correlated AND name != '*', spelling, NULL) AS rivals",
            """CASE WHEN output != '*' THEN array(item)
                    WHEN name = '*' AND NOT merges_columns THEN array(item, order) END AS slot""",
            "true AS leads",
        )
    )
    resolved = _resolve_subqueries(refs, candidates).select("*", "table.*")
    return _filter_innermost_scope(resolved.drop("subquery", "table", "seen"), columns)


def group_columns_by_table(columns: DataFrame) -> DataFrame:
    """Return one row per table, with its distinct catalog rows collected into ``entries``.

    Each entry includes its lowercase column name as ``own_name``. Joins then shuffle the table key
    once instead of once per column, but row size grows with the table's column count.
    """
    non_key_columns = [name for name in columns.columns if name not in TABLE_KEY]
    entry = F.struct(*non_key_columns, ascii_lower("column_name").alias("own_name"))
    entries = columns.dropna(subset=TABLE_KEY).select(*TABLE_KEY, entry.alias("entry"))
    return checkpoint_to_parquet(
        entries.groupBy(TABLE_KEY).agg(F.collect_set("entry").alias("entries"))
    )


def bind_to_tables(refs: DataFrame, tables: DataFrame) -> DataFrame:
    """Join traced ``refs`` to the entries they read in the output of ``group_columns_by_table``.

    Wildcards and stars fan out here, so aggregate ``refs`` as much as possible beforehand.
    """
    refs = checkpoint_to_parquet(refs)
    matching_entries = """filter(entries, entry ->
        if(name = '*', NOT array_contains(excepted, entry.own_name), name = entry.own_name))"""
    return (
        refs.withColumnRenamed("table_id", "called_as")
        .join(with_reference_names(tables, refs), [*DATASET_KEY, "called_as"])
        .transform(unnest, F.expr(matching_entries), "entry")
        .select("*", "entry.*")
        .drop("entries", "entry")
    )


def bind_to_catalog(refs: DataFrame, columns: DataFrame) -> DataFrame:
    """Join traced ``refs`` to the distinct rows of ``columns`` that they read."""
    return bind_to_tables(refs, group_columns_by_table(columns)).drop("own_name")
