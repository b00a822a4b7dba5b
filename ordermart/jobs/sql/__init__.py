"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each file contains one query, written for clarity rather than scale, and may reference other files
by name as if they were tables. The name ``<statement>__<orders>`` resolves to ``<statement>`` with
the ``<orders>`` statement substituted for ``clean_orders``. Tests compare job output against these
queries.
"""

from __future__ import annotations

import re
from pathlib import Path


def statement_names() -> set[str]:
    """Return all statement names. A statement named after a job defines its expected output."""
    return set(_find_sql_files())


def sql_for(name: str, *extra_dirs: Path) -> str:
    """Build the query ``name`` with its dependencies as CTEs, ready to run on the input tables."""
    sql_files = _find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        stem, _, orders_table = cte_name.partition("__")
        sql = sql_files[stem].read_text(encoding="utf-8").strip()
        if orders_table:
            sql = (
                f"SELECT * FROM {orders_table}"
                if stem == "clean_orders"
                else suffix_table_refs(sql, orders_table)
            )
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table.partition("__")[0] in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    def suffix_table_refs(sql: str, suffix: str) -> str:
        return re.sub(
            rf"\b((?:FROM|JOIN)\s+(?:{'|'.join(sql_files)}))\b", rf"\1__{suffix}", sql
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        file.stem: file for directory in search_dirs for file in directory.glob("*.sql")
    }
