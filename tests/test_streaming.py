"""Tests for streaming jobs across micro-batches, restarts, failures and compaction."""

from __future__ import annotations

import re
import shutil
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators.sizing import SMALL_TABLE_SETTING
from forecourt.plain_sql import load_query_sql
from forecourt.plans.feed import FIELDS
from forecourt.schemas import ARRIVALS, CUSTOMERS
from forecourt.sources.tables import read_table
from forecourt.streaming import monitors, normalize, prices, staging
from forecourt.streaming.inbox import read_inbox, replay
from forecourt.streaming.queries import stream_feed_health, stream_normalize_feed
from forecourt.streaming.store import StreamStore
from tests.samples import TODAY, message, write_parquet
from tests.support import (
    assert_constraints_hold,
    assert_same_rows,
    explain_plan,
    capture_plans,
    count_rows_read,
    settings,
    sql_rows,
    make_table,
    collect_tuples,
)


class StreamHarness:
    """Test inbox and store. Each delivery restarts the job; compaction runs every second one."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.store = StreamStore(spark, str(folder / "store"), compact_after=2)
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def deliver(self, job, *messages):
        if messages:
            file_index = len(list(self.inbox.iterdir()))
            write_parquet(self.inbox / f"{file_index}.parquet", ARRIVALS, messages)
        self.store.start(
            job, read_inbox(self.spark, str(self.inbox))
        ).awaitTermination()

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash just after it was published."""
        for commit_file in (self.folder / "store" / "checkpoint" / "commits").iterdir():
            if commit_file.name.lstrip(".").split(".")[0] == str(batch_id):
                commit_file.unlink()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_replay_delivers_all_messages_in_multiple_batches(spark, tmp_path, odd_dir):
    arrivals_df = read_table(spark, odd_dir, ARRIVALS)
    batches = []
    stream_df = replay(arrivals_df, str(tmp_path / "inbox"), 3)
    store = StreamStore(spark, str(tmp_path / "store"))
    store.start(
        lambda df, _: batches.append(df.collect()), stream_df
    ).awaitTermination()
    assert len(batches) == 3
    assert_same_rows(sum(batches, []), arrivals_df)


def test_replay_into_same_folder_is_idempotent(spark, tmp_path, odd_dir):
    expected = sql_rows(odd_dir, load_query_sql("streaming", "stream_feed_health"))
    for _ in range(2):
        assert_same_rows(stream_feed_health(spark, odd_dir, str(tmp_path)), expected)


def test_late_arriving_message_does_not_overwrite_newer_record(stream):
    latest_msg = message(5, 9, price=None)
    other_id_msg = message(6, 1, id=13)
    null_id_msg = message(7, 1, id=None)
    stream.deliver(staging.upsert_staging, message(1, 2), null_id_msg)
    stream.deliver(staging.upsert_staging, latest_msg)
    stream.deliver(staging.upsert_staging, message(4, 9), other_id_msg, null_id_msg)
    stream.deliver(staging.upsert_staging, message(9, 8))
    superseded = stream.store.superseded_folders()
    assert len(superseded) == 4 and len(stream.store.folders("staging")) == 2
    for folder in superseded:
        shutil.rmtree(folder.removeprefix("file:"))
    assert_same_rows(
        stream.store.read(staging.CURRENT_ROWS), [latest_msg, other_id_msg]
    )
    assert collect_tuples(stream.store.read(staging.REJECTED_MESSAGES)) == [
        (*null_id_msg, "no_id")
    ]


def test_batch_is_applied_exactly_once_across_failures(stream):
    def fail_after_writing(messages_df, batch):
        monitors.update_health(messages_df, batch)
        raise InterruptedError

    first_msg = message(1, 1, date="2025-01-01")
    stream.deliver(monitors.update_health, first_msg)
    with pytest.raises(StreamingQueryException):
        stream.deliver(
            fail_after_writing,
            first_msg,
            first_msg,
            message(2, 1, phone=None, discount="?"),
        )
    assert collect_tuples(stream.store.read(monitors.DAILY_HEALTH)) == [
        (date(2025, 1, 1), 1, 0, 0, 0, 0)
    ]

    stream.deliver(monitors.update_health)
    stream.forget_commit(1)
    stream.deliver(monitors.update_health)
    assert collect_tuples(stream.store.read(monitors.DAILY_HEALTH)) == [
        (date(2025, 1, 1), 2, 2, 1, 1, 1)
    ]


def test_raises_when_tables_are_ahead_of_checkpoint(spark, stream):
    empty_df = make_table(spark, ARRIVALS, [])
    stream.store.apply(staging.upsert_staging, empty_df, 4)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        stream.store.apply(staging.upsert_staging, empty_df, 0)


def test_corrections_update_average_price_after_each_batch(stream):
    steps = [
        ([message(1, 2, id=1, price=10.0), message(2, 2, id=2, price=10.0)], [(1, 10)]),
        ([message(3, 3, id=2, price=20.0), message(4, 3, id=3, price=None)], [(3, 15)]),
        ([message(5, 4, id=1, phone=None), message(6, 1, id=2, price=99.0)], [(2, 20)]),
        (
            [message(7, 5, id=2, date="soon"), message(1, 2, id=1, price=10.0)],
            [(1, None)],
        ),
        ([message(8, 6, id=3, auto=None)], []),
    ]
    for messages, expected in steps:
        stream.deliver(prices.update_prices, *messages)
        report_df = stream.store.read(prices.BRAND_YEAR_PRICES)
        assert collect_tuples(report_df.select("sale_count", "price_avg")) == expected


def test_phone_conflict_alerts_only_on_first_occurrence(spark, stream):
    customers_df = make_table(
        spark, CUSTOMERS, [(8, "Zoe", "Elm", "1"), (4, None, None, "1")]
    )
    job = partial(monitors.alert_phone_conflicts, customers=customers_df)
    names = ["Zoe Elm", None, "Zoe Oak"]
    messages = [
        message(n, 1, phone="1", person_name=name) for n, name in enumerate(names)
    ]
    stream.deliver(job, *messages, message(3, 1, phone="2"))
    assert collect_tuples(stream.store.read(monitors.PHONE_ALERTS)) == [
        ("1", "Zoe", "Oak", 4)
    ]
    stream.deliver(job, *messages, message(4, 2, phone="1", person_name="Zoe"))
    expected = [("1", "Zoe", "Oak", 4), ("1", "Zoe", "", 4)]
    assert_same_rows(stream.store.read(monitors.PHONE_ALERTS), expected)


def test_late_arriving_message_updates_attributes_and_preserves_ids(stream):
    job = partial(normalize.normalize_feed, today=TODAY)
    invalid_msg = message(2, 5, price=-1.0)
    stream.deliver(job, message(1, 5), invalid_msg)
    (first_sale,) = collect_tuples(normalize.read_warehouse(stream.store).sales)

    late_msg = message(
        3, 1, brand_origin=None, gasoline_consumption="7", person_name="Zoe Oak"
    )
    stream.deliver(job, late_msg, invalid_msg)
    stream.deliver(
        job, message(4, 9, auto="Abbot One, blue", phone="+0"), message(5, 9)
    )
    warehouse = normalize.read_warehouse(stream.store)
    assert_same_rows(warehouse.brands, [(1, "Aster", None), (2, "Abbot", "Japan")])
    assert_same_rows(warehouse.models, [(1, "City", 1, 7.0), (2, "One", 2, 6.5)])
    assert_same_rows(warehouse.colors, [(1, "red"), (2, "blue")])
    assert_same_rows(
        warehouse.customers, [(1, "Zoe", "Oak", "+33-0199"), (2, "Zoe", "Elm", "+0")]
    )
    assert_same_rows(warehouse.sales, [first_sale, (2, 2, 2, 2, *first_sale[4:])])
    assert_constraints_hold(warehouse)
    rejected_df = stream.store.read(staging.REJECTED_MESSAGES)
    assert collect_tuples(rejected_df) == [(*invalid_msg, "sales.chk_price_positive")]


def test_batch_scans_customers_once_and_assigns_contiguous_ids(spark, stream):
    def apply_batch(batch_id, *messages):
        job = partial(normalize.normalize_feed, today=TODAY)
        stream.store.apply(job, make_table(spark, ARRIVALS, messages), batch_id)
        return normalize.read_warehouse(stream.store).sales

    null_date_msg = message(1, 5, id=None, phone="2", price=None, date=None)
    apply_batch(0, null_date_msg, null_date_msg)
    new_messages = [
        message(n, 6, phone=phone) for n, phone in enumerate(["3", "1", "1", None], 2)
    ]
    with settings(spark, {SMALL_TABLE_SETTING: "-1"}):
        plans = "".join(
            capture_plans(lambda: apply_batch(1, null_date_msg, *new_messages))
        )
    assert (
        len(re.findall(r"FileScan parquet \[customer_id#\w+,first_name#", plans)) == 1
    )

    warehouse = normalize.read_warehouse(stream.store)
    customer_ids_df = warehouse.customers.select("customer_id", "phone")
    assert_same_rows(customer_ids_df, [(1, "2"), (2, "1"), (3, "3")])
    assert_same_rows(
        warehouse.sales.select("sale_id", "customer_id"), [(1, 1), (2, 2), (3, 3)]
    )


@pytest.mark.parametrize(
    "fixtures",
    [["dealer_dir"], ["odd_dir", "as_if_large"], ["empty_dir"]],
    ids="-".join,
)
def test_normalized_stream_matches_reference_sql(spark, request, fixtures):
    data_dir, *_ = map(request.getfixturevalue, fixtures)
    rows = stream_normalize_feed(spark, data_dir).collect()
    expected = sql_rows(
        data_dir, load_query_sql("streaming", "normalized_sales_without_ids")
    )
    assert_same_rows([tuple(row[field] for field in FIELDS) for row in rows], expected)
    assert len({row.sale_id for row in rows}) == len(rows)
    for key_pairs in (
        {(row.model_id, (row.brand_name, row.model_name)) for row in rows},
        {(row.color_id, row.color_name) for row in rows},
        {(row.customer_id, row.phone) for row in rows},
    ):
        assert (
            len(dict(key_pairs)) == len(set(dict(key_pairs).values())) == len(key_pairs)
        )


@pytest.mark.parametrize("name", ["prices", "normalize", "health", "alerts"])
def test_small_batch_scans_small_fraction_of_history(spark, tmp_path, name):
    def generate_messages(start, stop, customer_name):
        return spark.range(start, stop, numPartitions=1).selectExpr(
            "id AS arrival_id",
            "TIMESTAMP_NTZ '2025-01-01' AS sent_at",
            "id",
            "'Aster City, red' AS auto",
            "'6.5' AS gasoline_consumption",
            "100D AS price",
            "string(date_add(DATE '2015-01-01', int(id / 100))) AS date",
            f"'{customer_name}' AS person_name",
            "string(id) AS phone",
            "'0' AS discount",
            "'Japan' AS brand_origin",
        )

    def build_alerts_job():
        columns = "id AS customer_id", "'A' AS first_name", "'B' AS last_name", "phone"
        customers_df = monitors.cluster_by_phone(history_df.selectExpr(*columns))
        return partial(monitors.alert_phone_conflicts, customers=customers_df)

    num_rows = 100_000
    history_df = generate_messages(0, num_rows, "Zoe Elm")
    store = StreamStore(spark, str(tmp_path), 1)
    jobs = {"prices": prices.update_prices, "normalize": normalize.normalize_feed}
    job = (
        build_alerts_job()
        if name == "alerts"
        else jobs.get(name, monitors.update_health)
    )
    store.apply(job, history_df.filter("id % 2 = 0"), 0)
    store.apply(job, history_df.filter("id % 2 = 1"), 1)
    small_batch_df = generate_messages(num_rows - 1, num_rows + 1, "Zoe Oak")
    with settings(spark, {SMALL_TABLE_SETTING: "100000"}):
        rows_read = count_rows_read(spark, lambda: store.apply(job, small_batch_df, 2))
    assert 0 < rows_read < num_rows / 4


def test_read_shuffles_only_changed_keys(spark, stream, as_if_large):
    initial_messages = [message(n, 1, id=n) for n in range(50)]
    update_msg = message(99, 2, id=0)
    stream.deliver(staging.upsert_staging, *initial_messages)
    assert "Exchange" not in explain_plan(stream.store.read(staging.CURRENT_ROWS))
    stream.deliver(staging.upsert_staging, update_msg)
    current_df = stream.store.read(staging.CURRENT_ROWS)
    assert "FileScan" in explain_plan(current_df).split("Exchange")[0]
    assert_same_rows(current_df, [update_msg, *initial_messages[1:]])
