"""Reference implementations of the jobs in plain DuckDB SQL, which the tests compare results against.

The statements are stored in `sql` folders next to the jobs. They are written to be easy to verify and ignore
skew and scale. A `-- uses: a, b` directive makes other statements available as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_sql_statement(name: str) -> str:
    """Build the query for statement `name` with its dependencies as CTEs, to run over views of the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements()[cte_name]
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
