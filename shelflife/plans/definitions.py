"""Reference DuckDB queries that the tests use to verify each plan's output.

Each file in ``sql`` is one query over the metadata tables, written for clarity rather than scale.
A ``-- uses: a, b`` line makes other files' queries available as CTEs with those names.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load each ``.sql`` file in ``folders`` as a standalone query, keyed by file stem."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders or [SQL_FOLDER]
        for file in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = re.search(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE)
        direct_deps = uses_match[1].split(", ") if uses_match else []
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in [*resolve_dependencies(dep), dep]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_query(name) for name in sql_by_name}
