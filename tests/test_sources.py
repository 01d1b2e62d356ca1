"""Test scratch storage, releases, catalog tables and CSV files."""

from __future__ import annotations

import math
import threading
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from forecourt.incremental.exports import FLAT_SALES
from forecourt.schemas import BRANDS, COLORS, SALES, STAGING
from forecourt.session import run_concurrently
from forecourt.sources.csv_export import read_export, write_export
from forecourt.sources.feed_files import HEADER, parse_lines, read_lines, restore_files
from forecourt.sources.namespace import Namespace
from forecourt.sources.releases import ReleaseStore
from forecourt.sources.scratch import materialize, scratch_scope, shared_folder
from forecourt.sources.tables import create_local_dataframe, read_path
from tests.samples import SMALL_FEED, write_parquet
from tests.support import assert_same_rows, make_table, collect_tuples


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert first_file(materialize(spark.range(3))).is_relative_to(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: first_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2)

    def action(name):
        context.setLocalProperty("own", name)
        barrier.wait(timeout=30)
        return context.getLocalProperty("own"), context.getLocalProperty("inherited")

    context.setLocalProperty("inherited", "yes")
    results = run_concurrently(spark, lambda: action("a"), lambda: action("b"))
    assert results == [("a", "yes"), ("b", "yes")]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_feed_round_trips_in_each_file_format(spark, tmp_path, file_format):
    make_table(spark, STAGING, SMALL_FEED).write.format(file_format).save(
        str(tmp_path / "feed")
    )
    assert_same_rows(
        read_path(spark, str(tmp_path / "feed"), STAGING, file_format), SMALL_FEED
    )


def test_append_defaults_missing_discount_to_zero_and_preserves_explicit_null(
    spark, target
):
    target.append(
        SALES, create_local_dataframe(spark, [(1.005, 1)], "price double, sale_id int")
    )
    target.append(
        SALES,
        create_local_dataframe(spark, [(None, 2), (5, 3)], "discount int, sale_id int"),
    )
    sales = spark.table(f"{target.name}.sales")
    assert sales.dtypes == make_table(spark, SALES, []).dtypes
    assert_same_rows(
        sales.select("sale_id", "price", "discount"),
        [(1, Decimal("1.01"), 0.0), (2, None, None), (3, None, 5.0)],
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, target):
    target.append(COLORS, make_table(spark, COLORS, [(1, "red")]))
    data_file = first_file(target.read(COLORS))
    stale_task_dir = (
        data_file.parent / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    write_parquet(stale_task_dir / "part-00000-killed.parquet", COLORS, [(2, "blue")])
    target.append(COLORS, make_table(spark, COLORS, [(2, "blue")]))
    assert_same_rows(target.read(COLORS), [(1, "red"), (2, "blue")])


def test_append_rejects_unknown_column(spark, target):
    with pytest.raises(AnalysisException):
        target.append(
            COLORS,
            create_local_dataframe(spark, [(1, "red")], "color_id int, colour string"),
        )


def test_tables_are_replaced_atomically(spark, target):
    with target.replacing() as write:
        write(COLORS, make_table(spark, COLORS, [(1, "red")]))
        write(BRANDS, make_table(spark, BRANDS, [(1, "Aster", None)]))
    with pytest.raises(InterruptedError), target.replacing() as write:
        write(COLORS, make_table(spark, COLORS, [(1, "blue")]))
        raise InterruptedError
    target.create(COLORS, BRANDS)
    assert collect_tuples(target.read(COLORS)) == [(1, "red")]

    target.replace(
        COLORS, target.read(COLORS).selectExpr("color_id + 1 AS color_id", "color_name")
    )
    assert collect_tuples(target.read(COLORS)) == [(2, "red")]
    assert collect_tuples(target.read(BRANDS)) == [(1, "Aster", None)]


def test_namespace_is_seeded_only_once(spark, target):
    for color_id in (2, 3):
        target.start_from({COLORS: make_table(spark, COLORS, [(1, "red")])})
        target.append(COLORS, make_table(spark, COLORS, [(color_id, "blue")]))
    assert_same_rows(target.read(COLORS), [(1, "red"), (2, "blue"), (3, "blue")])


def test_second_namespace_reads_existing_data_from_path_with_special_characters(
    spark, tmp_path
):
    location = str(tmp_path / "dealer's tables é")
    first = Namespace(spark, "first_catalog", location)
    first.replace(COLORS, make_table(spark, COLORS, [(1, "red")]))
    first.append(COLORS, make_table(spark, COLORS, [(2, "blue")]))
    second = Namespace(spark, "second_catalog", location)
    second.create(COLORS)
    assert_same_rows(second.read(COLORS), [(1, "red"), (2, "blue")])
    first.append(COLORS, make_table(spark, COLORS, [(3, "teal")]))
    second.create(COLORS)
    assert second.read(COLORS).count() == 3


def test_create_rejects_existing_table_outside_namespace_location(
    spark, target, tmp_path
):
    target.append(COLORS, make_table(spark, COLORS, [(1, "red")]))
    with pytest.raises(ValueError, match="outside"):
        Namespace(spark, target.name, str(tmp_path / "mistyped")).create(COLORS)
    assert collect_tuples(target.read(COLORS)) == [(1, "red")]


def test_export_round_trips_and_replaces_previous_export(spark, tmp_path):
    texts = [None, "", " a ", "null", "\\N", '"', '""', "a,b"]
    texts += ["\\", 'a\\"', "a\r\nb", "\n", "#", "𠀋"]
    numbers = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, 5.0] * 2
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)] * 4
    rows = [
        (n, text, number, Decimal("-0.10"), sale_date, text, text, number, text)
        for n, (text, number, sale_date) in enumerate(zip(texts, numbers, dates))
    ]
    target = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_export(FLAT_SALES, target)
    write_export(make_table(spark, FLAT_SALES, rows[:3]), FLAT_SALES, target)
    write_export(make_table(spark, FLAT_SALES, rows), FLAT_SALES, target)
    exported = read_export(FLAT_SALES, target)
    assert_same_rows(exported, rows)
    assert first_file(exported).read_text().startswith(",".join(FLAT_SALES.columns))


def test_parse_lines_distinguishes_null_empty_string_and_null_string(spark):
    long_text = 'a""' * 50_000
    line = f' +1 ,"A, b",,1e2,"", x\\,null,"{long_text}",'
    (row,) = parse_lines(
        create_local_dataframe(spark, [(line,)], "line_text string")
    ).collect()
    assert row[1:] == (
        1,
        "A, b",
        None,
        100.0,
        "",
        " x\\",
        "null",
        'a"' * 50_000,
        None,
        None,
    )


def test_parse_lines_reports_reason_for_each_malformed_line(spark):
    # Synthetic test lines, deliberately malformed.
    expected_reasons = {
        '1,a"b,,,,,,,': "bad_quoting",
        '1,"a"b,,,,,,,': "bad_quoting",
        '1,,,,,,,,"cut': "bad_quoting",
        "1,,,,,,,": "wrong_field_count",
        "1,,,,,,,,,": "wrong_field_count",
        ",,,,,,,,": "bad_id",
        "1.0,,,,,,,,": "bad_id",
        '1,,,"",,,,,': "bad_price",
        "1,,,NaN,,,,,": "bad_price",
        "1,,,,,,,,": None,
    }
    texts = [*expected_reasons, "", None, HEADER]
    lines = create_local_dataframe(
        spark, [(text,) for text in texts], "line_text string"
    )
    assert (
        dict(collect_tuples(parse_lines(lines).select("line_text", "reason")))
        == expected_reasons
    )


def test_read_lines_uses_relative_path_as_file_name(spark, tmp_path):
    folder = tmp_path / "in box"
    (folder / "north").mkdir(parents=True)
    (folder / "north" / "a+b 5%.csv").write_bytes(b"one\r\ntwo\n")
    file_name = "north/a+b 5%.csv"
    assert_same_rows(
        read_lines(spark, str(folder)), [(file_name, "one"), (file_name, "two")]
    )


def test_restore_files_preserves_file_names(spark, tmp_path):
    lines = [("a.csv", "one"), ("b.csv", "t\rwo")]
    folder = str(tmp_path / "files")
    restore_files(
        create_local_dataframe(spark, lines, "file_name string, line_text string"),
        folder,
    )
    assert_same_rows(read_lines(spark, folder, line_end="\n"), lines)
