"""Helpers for reading tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import Table


def read_path(
    spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or folder in a self-describing format (Parquet, ORC, JSON) as `table`."""
    return (
        spark.read.schema(table.schema)
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `table` from a folder containing one `<full name>.parquet` per table."""
    return read_path(spark, f"{data_dir}/{table.full_name}.parquet", table)


def read_folders(
    spark: SparkSession, folders: Sequence[str], table: Table
) -> DataFrame:
    """Read Parquet folders as a single `table`, or return an empty DataFrame if none are given."""
    if not folders:
        return create_local_dataframe(spark, [], table.schema)
    return spark.read.schema(table.schema).parquet(*folders)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and does
    not need to start a Python worker to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
