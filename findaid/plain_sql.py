"""Reference implementations of the jobs in plain DuckDB SQL over the input tables, used to test the jobs.

Each statement is a file in a `sql/` directory next to the jobs. It may select from another statement by file name,
and `name(a, b)` expands to that file with the tables `a` and `b` substituted for `$1` and `$2`.
"""

import re
from pathlib import Path

STATEMENTS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
}


def load_statement(name: str) -> str:
    """Return the named statement as a runnable query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _render_sql(cte_name)
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in STATEMENTS and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _render_sql(name: str, *tables: str) -> str:
    sql = re.sub(
        r"\$(\d)",
        lambda match: tables[int(match[1]) - 1],
        STATEMENTS[name].read_text(encoding="utf-8"),
    )
    call_pattern = rf"\b({'|'.join(STATEMENTS)})\(([\w, ]+)\)"
    return re.sub(
        call_pattern,
        lambda match: f"({_render_sql(match[1], *match[2].split(', '))})",
        sql,
    )
