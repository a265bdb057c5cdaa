"""DuckDB SQL reference implementations of the queries, using views named after the input tables.

Each ``sql/<query>.sql`` file contains one query and can reference the shared CTEs in ``sql/steps`` by file name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, including the CTEs it depends on."""
    available_ctes = {
        path.stem: path.read_text("utf-8")
        for path in sorted((_SQL_DIR / "steps").glob("*.sql"))
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name, cte_sql in available_ctes.items():
            if name not in required_ctes and re.search(
                rf"\b(?:FROM|JOIN) {name}\b", sql
            ):
                resolve_dependencies(cte_sql)
                required_ctes[name] = cte_sql

    body = (_SQL_DIR / f"{query_name}.sql").read_text("utf-8")
    resolve_dependencies(body)
    if not required_ctes:
        return body
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in required_ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"
