"""End-to-end CLI tests, from CSV ingestion to reports."""

from __future__ import annotations

import csv
import shutil

from forecourt.cli import main
from forecourt.schemas import ARRIVALS, STAGING
from forecourt.streaming.monitors import PHONE_ALERTS
from forecourt.streaming.store import StreamStore
from tests.samples import SMALL_FEED, message, write_parquet


def test_pipeline_runs_from_csv_to_reports(spark, tmp_path, capsys):
    def run_cli(*args):
        target_args = [
            "--location",
            str(tmp_path / "tables"),
            "--namespace",
            "from_files",
        ]
        return main([*map(str, args), *target_args]), capsys.readouterr().out

    csv_dir = tmp_path / "files"
    arrivals_dir = tmp_path / "inbox"
    csv_dir.mkdir()
    arrivals_dir.mkdir()
    with open(csv_dir / "feed.csv", "w", newline="") as file:
        csv.writer(file).writerows([STAGING.columns, *SMALL_FEED, ["cut off"]])
    write_parquet(
        arrivals_dir / "late.parquet", ARRIVALS, [message(1, 1, phone="+1-0101")]
    )

    assert "wrong_field_count" in run_cli("import", csv_dir)[1]
    assert run_cli("refresh")[0] == run_cli("audit")[0] == 0
    assert run_cli("audit", "--today", "2021-12-31")[0] == 1
    assert "22000.01" in run_cli("report")[1]

    run_cli("stream", "alerts", arrivals_dir)
    alerts_df = StreamStore(spark, str(tmp_path / "tables/streams/alerts")).read(
        PHONE_ALERTS
    )
    assert alerts_df.count() == 1

    assert "inserted" in run_cli("upsert", arrivals_dir)[1]
    exit_code, output = run_cli("refresh")
    assert exit_code == 1 and "unique" in output
    exit_code, output = run_cli("refresh", "--quarantine")
    assert exit_code == 0 and "customer_outvoted" in output

    assert "rows_added" in run_cli("load", arrivals_dir)[1]
    assert run_cli("audit")[0] == 0

    report = run_cli("report")
    superseded_dirs = run_cli("superseded")[1].split()
    for path in superseded_dirs:
        shutil.rmtree(path.removeprefix("file:"))
    assert superseded_dirs and run_cli("report") == report


def test_query_writes_full_result(spark, tmp_path, dealer_dir):
    assert (
        main(
            [
                "query",
                "avg_price_by_month",
                dealer_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 12


def test_batch_commands_read_streaming_output(spark, tmp_path, capsys):
    def run_cli(*args):
        target_args = [
            "--location",
            str(tmp_path / "tables"),
            "--namespace",
            "from_streams",
        ]
        assert main([*map(str, args), *target_args]) == 0
        return capsys.readouterr().out

    arrivals_dir = tmp_path / "inbox"
    arrivals_dir.mkdir()
    write_parquet(
        arrivals_dir / "first.parquet", ARRIVALS, [message(1, 1, price=123.45)]
    )
    run_cli("stream", "normalize", arrivals_dir)
    assert "123.45" in run_cli("report", "--cars-per-row", 10)

    write_parquet(
        arrivals_dir / "second.parquet", ARRIVALS, [message(2, 2, price=678.9)]
    )
    run_cli("stream", "staging", arrivals_dir)
    assert "678.9" in run_cli("show", "staging") and "123.45" not in run_cli(
        "show", "staging"
    )
    run_cli("refresh")
    assert "678.90" in run_cli("report") and "123.45" in run_cli("report", "--streamed")
