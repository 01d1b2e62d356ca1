"""Shared test data and reference implementations for the training-data operator tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from forecourt.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Synthetic inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two\twords \r\n",
    "nul\x00byte and\x0bvertical\x0ctab",
    "no\xa0break  em 　 \u0085 spaces",
    "naïve é ́ İSTANBUL ΟΔΟΣ 東京タワー 𓀀𠀋 🙂",
    "<s> </s> <|endoftext|> <0x41> it's  we'll",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    """id version host line number page doc row rank count window tokens template start
    digest component bucket n value message label order""".split()
)


def documents(spark, texts, source="site"):
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return create_local_dataframe(
        spark,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df):
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in [*CLASHING_COLUMNS, "a.b"]
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def prose(seed, words=60):
    """Generate random lowercase words that are effectively unique to `seed`."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(words))


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
