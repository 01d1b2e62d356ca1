"""Tests for boilerplate line removal, using synthetic pages."""

from __future__ import annotations

from forecourt.llm.lines import find_boilerplate_lines, drop_boilerplate
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def test_detects_boilerplate_per_host(spark, either_size):
    cases = [
        ((1, "Menu\nfirst\n\nMenu", "a"), "first\n", 2),
        ((2, " Menu\t\r\nsecond\n\nsecond", "a"), "second\n\nsecond", 1),
        ((2, "other\nMenu", "a"), "other", 1),
        ((None, "Menu", "a"), "", 1),
        ((3, None, "a"), None, 0),
        ((4, "", "a"), "", 0),
        ((5, "Menu\nMenu\nMenu", "b"), "Menu\nMenu\nMenu", 0),
        ((6, "Home\nx", None), "x", 1),
        ((6, "Home\nx", None), "x", 1),
        ((7, "Home\nMenu", None), "Menu", 1),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, [row for row, *_ in cases], DOCUMENTS_SCHEMA)
    )
    result = drop_boilerplate(docs, ratio=0.5)
    assert result.columns == [*docs.columns, "lines_dropped"]
    expected = [(row[0], text, count, "extra") for row, text, count in cases]
    assert_same_rows(result.select("doc_id", "text", "lines_dropped", "host"), expected)


def test_document_frequency_must_exceed_ratio(spark):
    docs = documents(spark, ["half\nmost"] * 3 + ["most", "x", "y"])
    assert collect_tuples(
        find_boilerplate_lines(docs, ratio=0.5).select("host", "pages")
    ) == [("site", 4)]


def test_removes_all_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(50_000))
    result = drop_boilerplate(
        documents(spark, [f"{boilerplate}\nend {n}" for n in range(3)])
    )
    assert_same_rows(result, [(n, f"end {n}", "site", 50_000) for n in range(3)])


def test_empty_table_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, [])).isEmpty()
