"""Reference implementations of each query in DuckDB SQL, used by tests to verify results.

Each package keeps these statements in its `sql` directory, one file per query. A `$name`
placeholder expands to the shared SQL fragment in `forecourt/sql/<name>.sql`.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def _expand_template(sql: str) -> str:
    template = Template(sql.strip())
    shared_dir = files("forecourt") / "sql"
    names = template.get_identifiers()
    fragments = {
        name: _expand_template((shared_dir / f"{name}.sql").read_text("utf-8"))
        for name in names
    }
    return template.substitute(fragments)


def load_query_sql(package: str, query: str) -> str:
    """Load the reference SQL for a subpackage's query. Table names match their data file names."""
    return _expand_template(
        (files(f"forecourt.{package}") / "sql" / f"{query}.sql").read_text("utf-8")
    )
