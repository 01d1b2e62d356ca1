"""Tests for benchmark decontamination, using synthetic questions."""

from __future__ import annotations

from forecourt.llm import queries
from forecourt.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    build_templates,
)
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

TEMPLATE = (
    "{} walks {} to the lake and {} rides twice as far as {}, so how much further "
    "than {} does {} travel if {} rests on the way?"
)
QUESTION = TEMPLATE.format("Ann", "3 km", "Bob", "Ann", "Ann", "Bob", "Ann")
SHORT_QUESTION = "which river crosses the old town?"


def benchmark(spark, *texts):
    return create_local_dataframe(spark, enumerate(texts), "item_id long, text string")


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    row = build_templates(
        documents(spark, ["Zoë paid $1,200.50 for TWO laps of 3km in 東京"])
    ).first()
    expected = (
        "<name> paid <unit> <number> for <number> laps of <number> <unit> in 東 京"
    )
    assert row.template == expected.split()


def test_detects_copies_and_consistent_substitutions(spark, either_size):
    cases = {
        QUESTION: (0, 0),
        f"{prose(1)} {QUESTION} {prose(2)}": (0, 0),
        QUESTION.upper(): (0, 0),
        QUESTION.replace("s ", "s%%% "): (0, 0),
        QUESTION.lower().replace(" ", " ,\n"): (0, 0),
        " ".join(QUESTION.split()[5:20]): (0, 0),
        QUESTION.replace("so how", "so now how"): (0, 0),
        TEMPLATE.format("Kim", "twelve miles", "Lou", "Kim", "Kim", "Lou", "Kim"): (
            0,
            4,
        ),
        f"{prose(3)} {SHORT_QUESTION}": (1, 0),
        TEMPLATE.format("Kim", "9 km", "Lou", "Max", "Ned", "Oli", "Pam"): (None, 0),
        " ".join(QUESTION.split()[:9]): (None, 0),
        "7 8 9 10 11 12 13 14 15 16 17 18 19 20 21": (None, 0),
        prose(4): (None, 0),
    }
    docs = documents(spark, cases)
    leaks = find_leaks(
        docs, benchmark(spark, QUESTION, SHORT_QUESTION, QUESTION, "1 " * 20, None, "")
    )
    report = build_contamination_report(docs, leaks).orderBy("doc_id").collect()
    assert {
        text: (row.item_id, row.slots_changed) for text, row in zip(cases, report)
    } == cases
    assert all(
        row.contaminated == (row.item_id is not None) == row.n_items for row in report
    )


def test_detects_questions_dominated_by_numbers_units_or_names(spark, either_size):
    items = [
        "Convert 3 hours 25 minutes and 40 seconds to seconds.",
        "Find the median of 12, 15, 18, 21, 24, 27, 30, 33, 36 and 39.",
        "Who wrote The Old Man and the Sea?",
        "What is the mean of 52, 55, 58, 61, 64, 67, 70, 73, 76, 79, 82, 85?",
        "Define osmotic pressure.",
        "17 * 23",
    ]
    cases = {text: (n, 1.0, 0) for n, text in enumerate(items)}
    cases |= {
        f"{prose(n)} {text} {prose(-n)}": (n, 1.0, 0) for n, text in enumerate(items)
    }
    cases |= {
        "Who Wrote the old Man And The SEA": (2, 1.0, 0),
        "Convert 7 hours 10 minutes and 5 seconds to seconds.": (0, 1.0, 3),
        "Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10.": (1, 1.0, 10),
        "Who wrote The Big Cat and the Hat?": (2, 1.0, 3),
        "What is the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12?": (3, 1.0, 12),
        "Walk 2 km 30 meters and 5 feet to miles": (None, 0.0, 0),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 and 19": (None, 0.0, 0),
        "Ann Bob Kim Lou Max Ned and the Others": (None, 0.0, 0),
        "Measure osmotic pressure.": (None, 0.0, 0),
    }
    docs = documents(spark, cases)
    report = build_contamination_report(
        docs, find_leaks(docs, benchmark(spark, *items))
    )
    actual = (
        report.orderBy("doc_id")
        .select("item_id", "coverage", "slots_changed")
        .collect()
    )
    assert dict(zip(cases, map(tuple, actual))) == cases


def test_rows_with_duplicate_or_null_ids_are_filtered_by_text(spark):
    clean_rows = [(1, text, None) for text in EDGE_CASE_TEXTS]
    contaminated_rows = [(1, QUESTION, None)] * 2 + [
        (None, f"{prose(5, 100_000)} {QUESTION}", None)
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, clean_rows + contaminated_rows, DOCUMENTS_SCHEMA)
    )
    clean_docs = drop_contaminated(docs, find_leaks(docs, benchmark(spark, QUESTION)))
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text", "source"), clean_rows)


def test_empty_tables_have_no_leaks(spark):
    without_documents = find_leaks(documents(spark, []), benchmark(spark, QUESTION))
    without_items = find_leaks(documents(spark, [QUESTION]), benchmark(spark))
    assert all(df.isEmpty() for df in (*without_documents, *without_items))


def test_shared_passage_does_not_explode_into_document_item_pairs(spark):
    instruction = prose("instruction", 15)
    items = [f"{instruction} {prose(f'item {n}', 15)}" for n in range(200)]
    pages = [
        f"{prose(n, n % 30)} {instruction} {prose(f'end {n}', 5)}" for n in range(300)
    ]
    docs = documents(spark, [*pages, items[7]])
    leaks = find_leaks(docs, benchmark(spark, *items))
    assert (leaks.holders.count(), leaks.items.count()) == (301, 2 * 200)
    expected = [(n, True, 200, 0, 0.5, 0) for n in range(300)] + [
        (300, True, 200, 7, 1.0, 0)
    ]
    assert_same_rows(build_contamination_report(docs, leaks), expected)


def test_items_matching_at_same_offset_produce_one_row(spark):
    docs = documents(spark, [prose(6, 20)])
    leaks = find_leaks(docs, benchmark(spark, prose(6, 20), prose(6, 5)))
    assert_same_rows(build_contamination_report(docs, leaks), [(0, True, 2, 0, 1.0, 0)])


def test_flagged_documents_are_consistent_with_naive_ngram_search(spark, dealer_dir):
    def get_ngrams(text, ngram_size):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        return set(zip(*(words[start:] for start in range(ngram_size))))

    def find_matching_doc_ids(ngram_size):
        benchmark_ngrams = set().union(
            *(
                get_ngrams(item["text"], ngram_size)
                for item in read_table_rows(dealer_dir, "benchmark")
            )
        )
        docs = (doc for doc in read_table_rows(dealer_dir, "documents"))
        return {
            doc["doc_id"]
            for doc in docs
            if benchmark_ngrams & get_ngrams(doc["text"], ngram_size)
        }

    report = queries.benchmark_contamination(spark, dealer_dir).filter("contaminated")
    assert (
        set()
        < find_matching_doc_ids(13)
        <= {row.doc_id for row in report.collect()}
        <= find_matching_doc_ids(8)
    )
