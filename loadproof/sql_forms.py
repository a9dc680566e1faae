"""Load the reference SQL queries that define each job's expected output.

A ``.sql`` file next to a job expresses its result in DuckDB SQL, over views named after the staging
tables. Each query is kept simple and written independently of the Spark code, so tests can compare the
two. A ``${name}`` placeholder references the query in another file.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql`` and expand its references."""
    return expand_sql_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the query in ``<name>.sql``, as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_sql(name)}\n)" for name in template.get_identifiers()}
    ).strip()
