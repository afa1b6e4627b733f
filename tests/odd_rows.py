"""Generate a small random warehouse from low-cardinality values to force ties and edge cases.

The queries and export lines are synthetic, and many are intentionally malformed.
"""

import json
from datetime import date, timedelta
from itertools import product
from random import Random

from shelflife.functions.names import TABLE_KEY
from shelflife.sources.warehouse import CATALOG_KEY
from tests.builders import columns, make_job, timestamp_days_ago, table

PROJECTS = ["p", "P", "q-1"]
DATASETS = ["d", "d_20240101", "d_20240102", "é"]
TABLES = [
    *[
        "t",
        "T",
        "tmp",
        "t_v2",
        "t_2023",
        "top_10_x",
        "t%",
        "",
        "売上",
        "😀",
        "～",
        "a b",
    ],
    *[
        "t_20240101",
        "t_20240102",
        "t_20240105",
        "t_20240230",
        "t_202401151230",
        "_20240101",
    ],
]
WILDCARDS = ["*", "t*", "t_*", "t_2024*", "t_2024010*", "t%*", "売*", "t_**"]
COLUMNS = [
    "id",
    "ID",
    "amount",
    "status",
    "zone",
    "order",
    "unit price",
    "Größe",
    "a",
    "b",
]
USERS = [
    "ann@example.com",
    "Ann@Example.com",
    "bo@example.com",
    "É@example.com",
    "",
    None,
]
AGES = [
    -1,
    0,
    1,
    2,
    7,
    8,
    29,
    30,
    31,
    32,
    60,
    89,
    90,
    91,
    92,
    120,
    121,
    179,
    180,
    181,
    182,
    211,
]
SIZES = [None, -5, 0, 1, 5 * 10**8, 25 * 10**9, 25 * 10**9, 5 * 10**11, 2 * 10**14]
QUERY_FRAGMENTS = [
    *COLUMNS,
    *[
        "select",
        "SELECT DISTINCT",
        "from d.t",
        "JOIN `p.d.t_*` x",
        "as zone",
        "éas b",
        "*",
        "x.*",
    ],
    *[
        "count (a)",
        "x.id",
        "x.y.amount",
        "1e5",
        "7, 8 ,9",
        "'",
        '"',
        "'id, *'",
        "`",
        ",",
        ".",
        "(",
    ],
    *["/*", "*/", "/* b */", "--", "-", ";", "\n", "\r\n", "\v", " ", "?"],
]
ROUTINE_QUERY = "SELECT id, amount, status, zone"
EXPORT_REFERENCES = [[], [{}, {"table_id": 1}], [{}], None, "", {}, [1], [None]]
EXPORT_TIMES = [
    *[
        "2024-07-01T23:59:59Z",
        "2024-07-01T00:10:00.123456+05:30",
        "2024-04-06T14:30:00.5-00:45",
    ],
    *[
        None,
        "",
        "2024-02-30T00:00:00Z",
        "2024-07-01T24:00:00Z",
        "2024-07-01 00:00:00Z",
        17,
    ],
    *["2024-07-01T00:00:00", "2024-07-01T00:00:00.1234567Z"],
]


def generate_edge_case_warehouse(
    seed: int, job_count: int = 600
) -> dict[str, list[dict]]:
    """Return rows for every input table. Keys are non-null; rows sharing a key are identical."""
    rng = Random(seed)
    table_keys = list(product(PROJECTS, DATASETS, TABLES))
    rng.shuffle(table_keys)
    catalog_tables = [
        _random_table(rng, key) for key in table_keys if rng.random() < 0.8
    ]
    dormant_tables = [
        table(f"dormant_{age}.t", age, size_bytes=None) for age in (90, 91)
    ]
    jobs = [_random_job(rng, index, table_keys) for index in range(job_count)]
    jobs += [
        make_job(into="abandoned", age=age, job_id=f"w{age}")
        for age in (28, 27, 24, 21, 20)
    ]
    jobs += [make_job("abandoned", age=age, job_id=f"r{age}") for age in (14, 13, 2)]
    catalog_columns = columns(".".join(table_keys[0]), *COLUMNS)
    catalog_columns += [
        row for key in table_keys[1:] for row in _random_columns(rng, key)
    ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    return {
        "job_log": add_duplicates(jobs),
        "warehouse_tables": [*catalog_tables, *dormant_tables, table("abandoned")],
        "warehouse_columns": add_duplicates(catalog_columns),
        "warehouse_projects": [
            {"project_id": p, "project_number": 1} for p in ["p", "P", "idle"]
        ],
        "warehouse_datasets": [
            {
                "project_id": project,
                "dataset_id": dataset,
                "data_location": rng.choice(["US", "us", "EU", None]),
                "environment": rng.choice(["prod", "prod", "Prod", "prod ", None]),
            }
            for project, dataset in product(PROJECTS, [*DATASETS[1:], "empty"])
        ],
        "view_definitions": [
            _random_view(rng, key, table_keys[10:90]) for key in table_keys[30:70]
        ],
        "table_snapshots": add_duplicates(
            [row for key in table_keys for row in _history(rng, key)]
        ),
        "job_export_lines": [
            {
                "line_id": line_id,
                "file_name": "export.json",
                "payload": _random_payload(rng),
            }
            for line_id in rng.sample(range(1000), 300)
        ],
    }


def _random_reference(rng: Random, table_keys: list[tuple]) -> dict | None:
    key_parts = list(table_keys[int(rng.random() ** 4 * len(table_keys))])
    variant = rng.random()
    if variant < 0.08:
        key_parts[2] = rng.choice(WILDCARDS)
    elif variant < 0.12:
        key_parts[rng.randrange(3)] = rng.choice([None, "gone"])
    return None if variant > 0.99 else dict(zip(TABLE_KEY, key_parts))


def _random_job(rng: Random, index: int, table_keys: list[tuple]) -> dict:
    start = timestamp_days_ago(rng.choice(AGES)) + timedelta(
        microseconds=rng.choice([0, 0, 1, -1])
    )
    query = rng.choice([" ", ""]).join(
        rng.choices(QUERY_FRAGMENTS, k=rng.randrange(12))
    )
    references = [
        _random_reference(rng, table_keys)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3, 9]))
    ]
    return {
        "job_id": f"j{index // 2}",
        "job_project": ["p", rng.choice(["q-1", "other"])][index % 2],
        "user_email": rng.choice(USERS),
        "job_type": rng.choice(["QUERY", "QUERY", "LOAD", None]),
        "start_time": None if rng.random() < 0.05 else start,
        "end_time": rng.choice([None, start, start - timedelta(seconds=1)]),
        "query": rng.choice(
            [query, query, query, ROUTINE_QUERY, ROUTINE_QUERY, "SELECT *", None]
        ),
        "referenced_tables": None if rng.random() < 0.03 else references,
        "destination_table": (
            _random_reference(rng, table_keys) if rng.random() < 0.3 else None
        ),
        "total_bytes_processed": rng.choice([None, 0, 1000, 7 * 10**12]),
        "error_reason": rng.choice([None, None, None, "timeout"]),
        "logged_at": start + timedelta(days=rng.choice([0, 0, 1, 45])),
    }


def _random_table(rng: Random, table_key: tuple) -> dict:
    overrides = {
        "size_bytes": rng.choice(SIZES),
        "row_count": rng.choice([None, 1, 1, 1]),
        "type": rng.choice([1, 1, 1, 1, 2, 3, 4, None]),
    }
    age = rng.choice([*AGES, 400, 400, 400, 20000]) - rng.choice([0, 0.9999999])
    return table("t", age, **overrides, **dict(zip(TABLE_KEY, table_key)))


def _random_columns(rng: Random, table_key: tuple) -> list[dict]:
    column_names = rng.choice(
        [[], COLUMNS[:5], COLUMNS, rng.sample(COLUMNS, rng.randrange(1, 10))]
    )
    data_type = rng.choice(["STRING", None])
    return [
        {
            **dict(zip(CATALOG_KEY, table_key)),
            "column_name": column,
            "data_type": data_type,
        }
        for column in column_names
    ]


def _random_view(rng: Random, view_key: tuple, sources: list[tuple]) -> dict:
    templates = ["`{}.{}.{}`"] * 2 + [
        "`{1}.{2}`",
        "-- `{}.{}.{}`\n",
        "'`{1}.{2}`'",
        "`{2}`",
        "'",
    ]
    fragments = [
        rng.choice(templates).format(*rng.choice(sources))
        for _ in range(rng.randrange(6))
    ]
    return {
        **dict(zip(CATALOG_KEY, view_key)),
        "view_definition": " ".join(fragments) or None,
    }


def _history(rng: Random, table_key: tuple) -> list[dict]:
    rows, state = [], _random_table(rng, table_key)
    for month in (1, 2, 3, 5, 6):
        next_states = [
            state,
            state,
            {**state, "size_bytes": rng.choice(SIZES)},
            _random_table(rng, table_key),
        ]
        state = rng.choice(next_states)
        if rng.random() < 0.8 and (table_key[0], month) != ("P", 2):
            rows.append({**state, "snapshot_date": date(2024, month, 1)})
    return rows


def _random_payload(rng: Random) -> str | None:
    fields = {
        "job_id": rng.choice([*"abcdefghij", 7, "7", "", None]),
        "job_project": rng.choice([*PROJECTS, *PROJECTS, " ", None]),
        "user_email": rng.choice(USERS),
        "start_time": rng.choice(rng.choice([EXPORT_TIMES, EXPORT_TIMES[:4]])),
        "query": rng.choice([' SELECT "é"\n', None, 42]),
        "referenced_tables": rng.choice(EXPORT_REFERENCES),
        "JOB_ID": {"unknown": [1]},
    }
    sampled_fields = rng.sample(list(fields.items()), rng.choice([6, 7]))
    line = json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)
    malformed = [None, " ", "null", "42", line[:-1], f"[{line}]", line + "x", line * 2]
    malformed += [f"{line},{line}", line + "]", line.replace('"', "'")]
    return rng.choice([line, line, f" {line}\r\n", rng.choice(malformed)])
