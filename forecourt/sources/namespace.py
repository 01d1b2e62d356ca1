"""Typed Parquet tables in a catalog namespace: create, read by name, append and replace."""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import Table
from forecourt.session import run_concurrently
from forecourt.sources import files
from forecourt.sources.releases import OUTPUT_GLOB, ReleaseStore
from forecourt.sources.scratch import create_scratch_folder

# Writes a DataFrame as a table and returns a DataFrame backed by the written files.
TableWriter = Callable[[Table, DataFrame], DataFrame]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A catalog namespace whose tables are stored under `location`.

    The files are the source of truth and the catalog only points to them, so a new session
    recovers the latest complete release, even after an interrupted publish.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.releases = ReleaseStore(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Return a new, empty namespace in scratch storage for a dry run of a job."""
        return cls(spark, f"forecourt_{uuid.uuid4().hex}", create_scratch_folder(spark))

    def qualified_name(self, table: Table) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table.name)}"

    def create(self, *tables: Table) -> None:
        """Create the namespace and tables if they do not exist. Existing data is preserved."""
        for table in tables:
            [folder] = self.releases.current(table.name) or [
                f"{self.releases.root}/{table.name}"
            ]
            self._point(table, folder)

    def read(self, table: Table) -> DataFrame:
        """Read an existing table by its qualified name."""
        return self.spark.table(self.qualified_name(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` by column name, coercing values to the table's types.

        Columns missing from `df` get their default value, or null if they have none. Explicit
        nulls are preserved.
        """
        self.create(table)
        # Hadoop commits all completed task files under a job's attempt id, including those left by
        # a killed job. A unique attempt id keeps this append from committing those orphaned files.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbelow(2**31)}'"
        )
        insert_sql = (
            f"INSERT INTO {self.qualified_name(table)} WITH ({attempt_option}) BY NAME"
        )
        self.spark.sql(insert_sql + " SELECT * FROM {rows}", rows=df)

    @contextmanager
    def replacing(self) -> Iterator[TableWriter]:
        """Yield a writer that stages replacement tables, then publish them together on exit.

        Until then, readers see the old tables, so the new ones can be derived from them. If the
        block raises, nothing is replaced.
        """
        staged_folders: dict[Table, str] = {}
        with self.releases.new() as release:

            def write(table: Table, df: DataFrame) -> DataFrame:
                folder = staged_folders[table] = f"{release}/{table.name}"
                table.conform(df).write.parquet(folder)
                return self.spark.read.schema(table.schema).parquet(folder)

            yield write
        for table, folder in staged_folders.items():
            self._point(table, folder)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table and return its stored rows."""
        with self.replacing() as write:
            return write(table, df)

    def start_from(self, tables: Mapping[Table, DataFrame]) -> None:
        """Publish copies of `tables` as the initial release, unless one is already published."""
        if not self.releases.published():
            with self.replacing() as write:
                run_concurrently(
                    self.spark, *(partial(write, *entry) for entry in tables.items())
                )

    def superseded_folders(self) -> list[str]:
        """List the folders that no table uses anymore. Deleting them is left to the caller."""
        return self.releases.unused(self.releases.current(OUTPUT_GLOB))

    def _folder_in_catalog(self, table: Table) -> str | None:
        """Return the table's location from the catalog, or None if it is not registered.

        Raises ValueError if the location is outside this namespace's root.
        """
        name = self.qualified_name(table)
        if not self.spark.catalog.tableExists(name):
            return None
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )
        folder = files.qualify_path(self.spark, unquote(details["location"]))
        if not folder.startswith(f"{self.releases.root}/"):
            raise ValueError(f"{name} exists at {folder}, outside {self.releases.root}")
        return folder

    def _point(self, table: Table, folder: str) -> None:
        """Set the table's catalog location to `folder`, creating the table if needed."""
        name = self.qualified_name(table)
        location = _quote_literal(folder)
        if current_folder := self._folder_in_catalog(table):
            if current_folder != folder:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            # Another session may have appended since this one last listed the files.
            self.spark.catalog.refreshTable(name)
            return
        columns_ddl = ", ".join(
            f"{_quote_identifier(column)} {dtype.simpleString()}"
            + (f" DEFAULT {table.defaults[column]}" if column in table.defaults else "")
            for column, dtype in table.types.items()
        )
        files.make_folder(self.spark, folder)
        root = _quote_literal(self.releases.root)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {root}"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {location}"
        )
