"""CSV exports that round-trip losslessly.

Nulls are written as empty fields and empty strings as `""`. Quotes are escaped by doubling.
Leading and trailing whitespace, backslashes and line breaks are preserved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from forecourt.schemas import Table
from forecourt.sources.releases import ReleaseStore

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, table: Table, store: ReleaseStore) -> str:
    """Publish `df` as a CSV export that supersedes the previous one, and return its path."""
    with store.new() as release:
        folder = f"{release}/{table.name}"
        table.conform(df).write.options(**_CSV_OPTIONS).csv(folder)
    return folder


def read_export(table: Table, store: ReleaseStore) -> DataFrame:
    """Read the current export with its declared schema."""
    folders = store.current(table.name)
    if not folders:
        raise FileNotFoundError(f"{store.root} holds no export of {table.name}")
    # Spark reads any string equal to `nullValue` as null, which by default includes quoted empty
    # strings. A random sentinel ensures that only unquoted empty fields become null.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return store.spark.read.schema(table.schema).options(**options).csv(folders)
