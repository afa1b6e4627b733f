"""Tests for column resolution, nested field usage and column lineage, using synthetic queries."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelflife import Warehouse
from shelflife.functions.names import COLUMN_KEY, JOB_KEY
from shelflife.functions.sql_blocks import is_flat, split_blocks, with_query_blocks
from shelflife.functions.sql_names import bare_text
from shelflife.operators import column_flow
from shelflife.operators.accesses import get_distinct_accesses
from shelflife.operators.column_resolution import bind_to_tables, group_columns_by_table
from shelflife.operators.used_columns import column_mentions
from tests.builders import columns, date_days_ago, make_job, view, write_warehouse
from tests.comparing import index_by_key, values

TABLES = {
    "a": ["id", "x", "y", "order", "unit price", "tags"],
    "b": ["id", "z", "x_alias"],
    "s_1": ["id", "old"],
    "s_2": ["id", "new"],
}
# Maps each query to the columns it reads. A trailing * marks a read through star expansion.
READ_CASES = {
    "SELECT x, z FROM d.a JOIN d.b USING (id)": "a.x, b.z, a.id, b.id",
    "SELECT t.id FROM d.a AS t JOIN `d.b` u ON t.x = u.z": "a.id, a.x, b.z",
    "SELECT b.id FROM d.a b, d.b a WHERE a.z > 0": "a.id, b.z",
    "SELECT a.X, B.Z FROM `d`.`a` LEFT JOIN d.b ON true": "a.x, b.z",
    "SELECT id AS x_alias, COUNT(*) z FROM d.b": "b.id",
    "SELECT x /* y */ FROM d.a WHERE x = 'it\\'s y' ORDER BY 1 -- id": "a.x",
    "SELECT `order`, t.`unit price` FROM d.a t": "a.order, a.unit price",
    "SELECT DISTINCT * FROM d.b": "b.id*, b.z*, b.x_alias*",
    "SELECT u.* EXCEPT (Z, id), y * 2 FROM d.a CROSS JOIN d.b AS u": "b.x_alias*, a.y",
    "SELECT z FROM (SELECT * FROM (SELECT * FROM d.b))": "b.z",
    "SELECT * EXCEPT (id) FROM (SELECT * EXCEPT (z) FROM d.b)": "b.x_alias*",
    "SELECT y FROM (SELECT x AS y FROM d.a)": "a.x",
    "WITH c AS (SELECT * FROM d.a), e AS (SELECT * FROM c) SELECT e.y FROM e": "a.y",
    "WITH a AS (SELECT z AS x FROM d.b) SELECT x FROM a": "b.z",
    "WITH RECURSIVE r AS (SELECT * FROM d.b UNION ALL SELECT * FROM r) SELECT z FROM r": "b.z",
    "SELECT id FROM d.a UNION ALL SELECT z FROM d.b": "a.id, b.z",
    "(SELECT t.x FROM d.a t) EXCEPT DISTINCT (SELECT t.id FROM d.b t)": "a.x, b.id",
    "SELECT x FROM d.a WHERE y IN (SELECT id FROM d.b)": "a.x, a.y, b.id",
    "SELECT 1 FROM d.a o WHERE EXISTS (SELECT * FROM d.b WHERE z = o.id)": "a.id, b.z",
    "SELECT (SELECT MAX(id) FROM d.b) AS m, EXTRACT(DAY FROM y) FROM d.a": "b.id, a.y",
    "SELECT tag FROM d.a, UNNEST(tags) AS tag": "a.tags",
    "SELECT x FROM d.a, UNNEST(tags) x": "a.tags",
    "SELECT (SELECT MAX(y) FROM UNNEST(tags) AS y) FROM d.a": "a.tags",
    "SELECT tags FROM d.a CROSS JOIN UNNEST(tags) tags": "a.tags",
    "SELECT tag FROM d.a t, t.tags tag": "a.tags",
    "SELECT id, new FROM `d.s_*`": "s_1.id, s_2.id, s_2.new",
    "INSERT INTO d.a (id, x) SELECT z, 1 FROM d.b": "b.z",
    "CREATE TABLE d.c AS (SELECT * EXCEPT (id, z) FROM d.b)": "b.x_alias*",
    "MERGE d.a t USING (SELECT z FROM d.b) s ON t.id = s.z WHEN NOT MATCHED THEN INSERT ROW": (
        "a.id, b.z"
    ),
    "SELECT x FROM d.a; SELECT id FROM d.b": "a.x, b.id",
    ")) SELECT x FROM d.a WHERE (( 'open": "a.x",
    "SELECT 1 FROM d.a WHERE EXISTS (SELECT 1 FROM d.b WHERE z = x AND id > 0)": "a.x, b.z, b.id",
    "SELECT TO_JSON_STRING(t) FROM d.b t": "b.id*, b.z*, b.x_alias*",
    "SELECT j FROM (SELECT TO_JSON_STRING(t) AS j FROM d.b t)": "b.id*, b.z*, b.x_alias*",
    "SELECT x, z FROM (d.a JOIN d.b USING (id))": "a.x, b.z, a.id, b.id",
    "SELECT id # don't\n, x FROM d.a WHERE y = 'k'": "a.id, a.x, a.y",
    "SELECT id x FROM d.a": "a.id",
    "SELECT NOT x, CASE WHEN id THEN 1 END y FROM d.a": "a.x, a.id",
    "SELECT id AS x FROM d.a ORDER BY x, y": "a.id, a.y",
    "SELECT id AS x FROM d.a WHERE x > 0": "a.id, a.x",
    "SELECT tags[OFFSET(id)] FROM d.a;": "a.tags, a.id",
    "SELECT x FROM d.missing": "",
    "": "",
}


@pytest.fixture(scope="module")
def reads_by_query(spark, tmp_path_factory) -> dict[str, set[str]]:
    """Resolve all queries in a single run, isolating each in its own project."""
    queries = {f"p{i}": query for i, query in enumerate(READ_CASES)}
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("queries"),
        job_log=[
            make_job(job_project=project, query=query)
            for project, query in queries.items()
        ],
        warehouse_columns=[
            row
            for project in queries
            for table_id, column_names in TABLES.items()
            for row in columns(f"{project}.d.{table_id}", *column_names)
        ],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    reads = defaultdict(set)
    for row in column_flow.compute_resolved_usage(
        warehouse.jobs(), warehouse.columns()
    ).collect():
        suffixes = [""] * bool(row.named_reads) + ["*"] * bool(row.star_reads)
        reads[queries[row.project_id]] |= {
            f"{row.table_id}.{row.column_name}{s}" for s in suffixes
        }
    return reads


@pytest.mark.parametrize("query", READ_CASES)
def test_resolves_columns_to_source_tables(reads_by_query, query):
    assert reads_by_query[query] == set(filter(None, READ_CASES[query].split(", ")))


def test_deduplicates_jobs_and_resolves_unqualified_names_to_referenced_project(
    warehouse_of,
):
    jobs = [
        make_job("q.d.a", age=9, query="SELECT x FROM d.a WHERE x > 1"),
        make_job("q.d.a", age=5, query="SELECT x FROM d.a WHERE x > 2"),
        make_job("q.d.a", age=3, query="SELECT * FROM a"),
    ]
    catalog = columns("q.d.a", "x") + columns("p.d.a", "x")
    warehouse = warehouse_of(job_log=jobs * 2, warehouse_columns=catalog * 2)
    assert values(
        column_flow.compute_resolved_usage(warehouse.jobs(), warehouse.columns())
    ) == [("q", "d", "a", "x", 2, 1, date_days_ago(5), date_days_ago(3))]


def test_unqualified_name_prefers_job_project(warehouse_of):
    query = "SELECT t.x FROM d.a t JOIN q.d.a u ON true"
    warehouse = warehouse_of(
        job_log=[make_job("q.d.a", "h.d.a", job_project="h", query=query)],
        warehouse_columns=columns("q.d.a", "x") + columns("h.d.a", "x"),
    )
    usage_df = column_flow.compute_resolved_usage(warehouse.jobs(), warehouse.columns())
    assert values(usage_df, "project_id") == [("h",)]


def test_native_split_of_flat_statements_matches_python_parser(spark, sample_folder):
    logs_df = spark.read.parquet(
        *(f"{sample_folder}/{prefix}job_log.parquet" for prefix in ("", "tool_"))
    )
    queries_df = (
        logs_df.select(F.rtrim(bare_text("query"), F.lit("; ")).alias("text"))
        .distinct()
        .dropna()
    )
    flat_rows = (
        with_query_blocks(queries_df.withColumn("is_flat", is_flat("text")))
        .filter("is_flat")
        .collect()
    )
    assert len(flat_rows) > 0.7 * queries_df.count()
    for text, _, native_blocks in flat_rows:
        actual, expected = (
            [(*b[:4], b[4].split()) for b in blocks]
            for blocks in (native_blocks, split_blocks(text))
        )
        assert actual == expected


def test_resolves_every_mentioned_column_in_single_table_queries(spark, sample_folder):
    warehouse = Warehouse(spark, sample_folder)
    jobs_df = warehouse.jobs().filter(
        "size(referenced_tables) = 1 AND query NOT ILIKE '%except%'"
    )
    mention_counts_df = (
        get_distinct_accesses(jobs_df)
        .join(column_mentions(jobs_df), JOB_KEY)
        .join(warehouse.columns(), COLUMN_KEY, "semi")
        .groupBy(COLUMN_KEY)
        .count()
    )
    joined_df = mention_counts_df.join(
        column_flow.compute_resolved_usage(jobs_df, warehouse.columns()),
        COLUMN_KEY,
        "left",
    )
    rows = joined_df.fillna(0).collect()
    assert len(rows) > 1000
    assert [row for row in rows if row["named_reads"] < row["count"]] == []


def test_classifies_nested_field_usage(warehouse_of):
    struct_type = "STRUCT<code STRING, Origin STRUCT<zone STRING, site INT64>>"
    queries = {
        "leaf": "SELECT t.info.ORIGIN.zone FROM (SELECT * FROM d.leaf) t",
        "branch": "SELECT info.origin FROM d.branch",
        "unnested": "SELECT o.site FROM d.unnested t, UNNEST(t.info) AS i, UNNEST(i.origin) o",
        "starred": "SELECT * FROM d.starred",
        "excepted": "SELECT * EXCEPT (info), code FROM d.excepted",
        "whole_row": "SELECT TO_JSON_STRING(t) FROM d.whole_row t",
        "subscript": "SELECT info[OFFSET(0)].code FROM d.subscript",
        "handed_on": "SELECT info.code FROM (SELECT info FROM d.handed_on)",
        "renamed": "WITH c AS (SELECT info.origin AS o FROM d.renamed) SELECT o.site FROM c",
    }
    warehouse = warehouse_of(
        job_log=[make_job(name, query=query) for name, query in queries.items()],
        warehouse_columns=[
            row for name in queries for row in columns(name, "code", info=struct_type)
        ],
    )
    usage_df = column_flow.compute_nested_field_usage(
        warehouse.jobs(), warehouse.columns()
    )
    read_via_parent = "only with its record"
    statuses = {
        "leaf": ["unread", "named", "named", "unread"],
        "branch": ["unread", "named", read_via_parent, read_via_parent],
        "unnested": ["unread", "named", "unread", "named"],
        "starred": [read_via_parent] * 4,
        "excepted": ["unread"] * 4,
        "whole_row": [read_via_parent] * 4,
        "subscript": ["named", "unread", "unread", "unread"],
        "handed_on": ["named", "unread", "unread", "unread"],
        "renamed": ["unread", "named", "unread", "named"],
    }
    fields = ["code", "Origin", "Origin.zone", "Origin.site"]
    assert values(usage_df, "table_id", "field_path", "status") == sorted(
        (name, *field_status)
        for name in statuses
        for field_status in zip(fields, statuses[name])
    )


def test_joins_column_references_to_one_catalog_row_per_table(spark, warehouse_of):
    catalog = columns("s_1", "Id", "old") * 2 + columns("s_2", "id", "new")
    tables_df = group_columns_by_table(
        warehouse_of(warehouse_columns=catalog).columns()
    )
    assert values(tables_df, "table_id") == [("s_1",), ("s_2",)]
    references_df = spark.sql("""
        SELECT 'p' AS project_id, 'd' AS dataset_id, *
        FROM VALUES ('s_*', 'id', array()), ('s_1', '*', array('id')), ('s_2', 'old', array())
        AS uses(table_id, name, excepted)""")
    assert values(
        bind_to_tables(references_df, tables_df), "called_as", "table_id", "column_name"
    ) == [("s_*", "s_1", "Id"), ("s_*", "s_2", "id"), ("s_1", "s_1", "old")]


@pytest.fixture
def flow_inputs(warehouse_of):
    subquery = "SELECT id, upper(a) AS b, junk, flag FROM d.raw WHERE flag"
    warehouse = warehouse_of(
        warehouse_columns=[
            *columns("raw", "id", "a", "junk", "flag", "sent", "untouched"),
            *columns("clean", "id", "b", "junk", "flag"),
            *columns("copy", "first", "second"),
            *columns("shown", "b", "junk"),
        ],
        job_log=[
            make_job(
                into="clean",
                query=f"CREATE TABLE d.clean AS SELECT * FROM ({subquery})",
            ),
            make_job(
                into="copy", query="INSERT INTO d.copy SELECT 1, junk FROM d.clean"
            ),
            make_job(into="raw", query="INSERT d.raw (junk) SELECT second FROM d.copy"),
            make_job(into="far.away.t", query="SELECT sent FROM d.raw"),
            make_job(query="SELECT b FROM d.shown"),
        ],
        view_definitions=[
            view(
                "shown",
                "SELECT b, junk FROM `d.clean` UNION ALL SELECT id, 1 FROM `p.d.clean`",
            )
        ],
    )
    return warehouse.jobs(), warehouse.columns(), warehouse.views()


def test_column_edges_map_by_name_position_and_column_list(flow_inputs):
    edges = {
        "{}.{} > {}.{}".format(*row)
        for row in values(column_flow.build_column_edges(*flow_inputs))
    }
    assert {edge.replace("p.d.", "") for edge in edges} == {
        "raw.id > clean.id",
        "raw.a > clean.b",
        "raw.junk > clean.junk",
        "raw.flag > clean.flag",
        "clean.junk > copy.second",
        "copy.second > raw.junk",
        "clean.b > shown.b",
        "clean.id > shown.b",
        "clean.junk > shown.junk",
    }


def test_lineage_cycle_does_not_mark_columns_as_used(flow_inputs):
    lineage_df = column_flow.compute_column_lineage(*flow_inputs)
    status_df = lineage_df.selectExpr(
        "table_id || '.' || column_name AS name", "status"
    )
    assert index_by_key(status_df, "name", "status") == {
        "raw.flag": "read",
        "raw.sent": "leaves the catalog",
        **dict.fromkeys(
            ["raw.id", "raw.a", "clean.id", "clean.b"], "feeds a read column"
        ),
        **dict.fromkeys(["raw.junk", "clean.junk", "copy.second"], "only copied"),
    }


def test_propagation_prunes_columns_that_cannot_affect_status(flow_inputs, monkeypatch):
    calls = []
    original_propagate = column_flow.graph.propagate

    def recording_propagate(seeds, edges, best):
        sources = values(edges, "dst.table_id", "dst.column_name")
        calls.append((values(seeds, "node.table_id", "node.column_name"), sources))
        return original_propagate(seeds, edges, best)

    monkeypatch.setattr(column_flow.graph, "propagate", recording_propagate)
    column_flow.compute_column_lineage(*flow_inputs)
    [(seeds, sources)] = calls
    assert seeds == [("shown", "b")] and ("raw", "flag") not in sources


MERGE_PREFIX = "MERGE d.t t USING d.s s ON false WHEN"
# Maps each write from s(a, b) and u(c) into t(b, a, k) to its expected source>target edges.
WRITE_CASES = {
    "INSERT INTO d.t SELECT * FROM d.s": "a>b b>a",
    "INSERT INTO d.t (k, b) SELECT * FROM d.s": "a>k b>b",
    "INSERT INTO d.t SELECT 1, * EXCEPT (a), a FROM d.s": "b>a a>k",
    "INSERT INTO d.t SELECT * FROM d.u, d.s": "c>b a>a b>k",
    "INSERT INTO d.t SELECT * FROM (SELECT NULL AS k, * FROM d.s)": "a>a b>k",
    "INSERT INTO d.t SELECT * FROM (SELECT a, b FROM d.s UNION ALL SELECT 1, c FROM d.u)": (
        "a>b b>a c>a"
    ),
    "INSERT INTO d.t SELECT * FROM d.unknown, d.s": "",
    "CREATE TABLE d.t AS SELECT * FROM d.s": "a>a b>b",
    f"{MERGE_PREFIX} MATCHED THEN UPDATE SET t.k = IF(s.a = 1, s.b, 0), b = s.b"
    " WHEN NOT MATCHED THEN INSERT (b, a) VALUES ('x', s.a)": "a>k b>k b>b a>a",
    f"{MERGE_PREFIX} NOT MATCHED THEN INSERT VALUES (1, 2, s.a)": "a>k",
    f"{MERGE_PREFIX} NOT MATCHED THEN INSERT ROW": "a>b b>a",
    "UPDATE d.t t SET k = s.b FROM d.s s WHERE t.a = s.a": "b>k",
}


def test_inserts_map_by_position_and_assignments_by_target_column(warehouse_of):
    queries = {f"p{i}": query for i, query in enumerate(WRITE_CASES)}
    warehouse = warehouse_of(
        job_log=[
            make_job(job_project=p, into=f"{p}.d.t", query=query)
            for p, query in queries.items()
        ],
        warehouse_columns=[
            row
            for project in queries
            for table_id, column_names in {"s": "ab", "u": "c", "t": "bak"}.items()
            for row in columns(f"{project}.d.{table_id}", *column_names)
        ],
    )
    actual = {query: set() for query in WRITE_CASES}
    edges_df = column_flow.build_column_edges(
        warehouse.jobs(), warehouse.columns(), warehouse.views()
    )
    for table, source, _, target in values(edges_df):
        actual[queries[table.split(".")[0]]].add(f"{source}>{target}")
    assert actual == {
        query: set(expected.split()) for query, expected in WRITE_CASES.items()
    }
