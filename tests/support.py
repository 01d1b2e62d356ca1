"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile
from threading import Lock
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrameWriter

from forecourt.audits import integrity
from forecourt.operators.sizing import SMALL_TABLE_SETTING
from forecourt.rules import warehouse_rules
from forecourt.schemas import WAREHOUSE_TABLES
from forecourt.sources.tables import create_local_dataframe
from forecourt.warehouse import Warehouse
from tests.samples import ALL_TABLES, TODAY

# Force large-table query plans on small inputs: no broadcasts or single-task execution.
LARGE_TABLE_SETTINGS = {
    SMALL_TABLE_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_table(spark, table, rows):
    return create_local_dataframe(spark, rows, table.schema)


def make_warehouse(spark, **rows_by_table):
    """Build a warehouse from rows keyed by table name, leaving unspecified tables empty."""
    return Warehouse.of(
        {
            t: make_table(spark, t, rows_by_table.get(t.name, []))
            for t in WAREHOUSE_TABLES
        }
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return value


def to_multiset(rows):
    """Convert a list of rows or a DataFrame to a multiset for order-insensitive comparison.

    Doubles are rounded to 11 significant digits, and NaNs compare equal.
    """
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def assert_constraints_hold(warehouse):
    assert (
        collect_tuples(
            integrity.summary(warehouse, warehouse_rules(TODAY)).filter("NOT passed")
        )
        == []
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def capture_plans(job):
    """Run a job and return the physical plan of each Parquet write, then that of its result."""
    plans = []
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def record_and_write(writer, path):
        # Plans are captured from stdout, which is shared by all of the job's writer threads.
        with stdout_lock:
            plans.append(explain_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        result_df = job()
    return [*plans, explain_plan(result_df)]


def measure_shuffle_bytes(spark, job):
    """Return the total uncompressed shuffle bytes for a job's Parquet writes and its result."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def sum_shuffle_bytes(node):
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    def measure(df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        shuffle_sizes.append(sum_shuffle_bytes(plan))

    def measure_and_write(writer, path):
        measure(writer._df)
        original_write(writer, path)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with patch.object(DataFrameWriter, "parquet", measure_and_write):
            measure(job())
    return sum(shuffle_sizes)


def count_rows_read(spark, action):
    """Return the number of rows read from files across all stages of an action."""
    sc = spark.sparkContext
    scala_sc = sc._jsc.sc()
    empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)

    def iter_stages():
        scala_sc.listenerBus().waitUntilEmpty()
        stages_newest_first = (
            scala_sc.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(lambda s: s.stageId() > last_stage_id, iter_stages())
    )


def run_sql(data_dir, statement):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = f"{data_dir}/{table.full_name}.parquet"
            conn.execute(
                f"CREATE TABLE {table.full_name} AS FROM read_parquet(?)", [path]
            )
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def sql_rows(data_dir, statement):
    return run_sql(data_dir, statement)[1]
