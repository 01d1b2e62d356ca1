"""Detects benchmark contamination, including copies with altered numbers, names or units.

Documents and benchmark items are normalized to templates that replace those tokens with typed
placeholders: "Ann walks 3 km" and "Bob walks 12 miles" both become "<name> walks <number> <unit>".
Sliding windows (n-grams) of the templates are joined on their hash, and a match counts if its slot
substitutions are consistent. Windows that are mostly placeholders are also joined on their literal
tokens. The module uses only built-in DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join, split_by_bloom_filter
from forecourt.sources.scratch import keeping_result, materialize
from forecourt.sources.tables import union_by_name

# English number words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, speed and currency, plus percentages and degrees.
UNITS = """mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches
    foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces pound pounds
    lb lbs ton tons ml liter liters litre litres gallon gallons cup cups second seconds minute
    minutes hour hours day days week weeks month months year years mph kph cent cents dollar
    dollars euro euros yen $ € £ ¥ percent % degree degrees °""".split()

# Matches a word, a number, a unit symbol next to a number, or a single CJK character.
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^\u3040-\u9fff]]+|[0-9]+(?:[.,][0-9]+)*+"
    r"|[$€£¥%°](?:(?=[0-9])|(?<=[0-9] ?.))|[\u3040-\u9fff]"
)

_DOCUMENT_KEYS = ["doc_id", "version"]
_ITEM_KEYS = ["item_id", "spelling", "item_tokens"]


class Leaks(NamedTuple):
    """Contaminated documents and leaked items, linked by excerpt rather than stored as pairs.

    An excerpt identifies a document's entire overlap with the benchmark. `holders` has (doc_id,
    version, excerpt) for each contaminated document, where `version` is the xxhash64 of its text.
    `items` has (excerpt, item_id, tokens_matched, coverage, slots_changed) for each leaked item.
    """

    holders: DataFrame
    items: DataFrame


def _placeholder_or_word(token: Column) -> Column:
    """Replace numerals and names with placeholders, and lowercase all other tokens.

    Every capitalised word is treated as a name so that templates are independent of context.
    """
    starts_with_digit = F.ascii(token).between(ord("0"), ord("9"))
    starts_lowercase = F.ascii(token).between(ord("a"), ord("z"))
    return (
        F.when(starts_with_digit, "<number>")
        .when(~starts_lowercase & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), "<name>")
        .otherwise(F.lower(token))
    )


def _to_typed_placeholder(word: Column) -> Column:
    placeholder = F.when(word.isin(NUMBER_WORDS), "<number>").when(
        word.isin(UNITS), "<unit>"
    )
    return placeholder.otherwise(word)


def build_templates(df: DataFrame) -> DataFrame:
    """Replace `text` with a `tokens` array and a `template` array with one entry per token."""
    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
    )
    template = F.transform(
        F.transform("tokens", _placeholder_or_word), _to_typed_placeholder
    )
    # Exploding a single-element array stops downstream filters from recomputing these arrays.
    df = df.withColumn("tokens", F.explode(F.array(tokens))).drop("text")
    return df.withColumn("template", F.explode(F.array(template)))


def _build_token_windows(df: DataFrame, width: int) -> DataFrame:
    """Return each window of `width` tokens with its `start`, original `words` and `window` hash.

    The hash is computed from the template. A window with placeholders also gets a second row,
    flagged `literal`, with the hash of its lowercased tokens.
    """
    df = df.withColumn("lowered", F.explode(F.array(F.transform("tokens", F.lower))))
    last = F.size("template") - width
    starts = df.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    template_hash, literal_hash = (
        F.xxhash64(*(F.col(column)[F.col("start") + offset] for offset in range(width)))
        for column in ("template", "lowered")
    )
    hash_variants = F.posexplode(F.array("typed", literal_hash)).alias(
        "literal", "window"
    )
    hashed = starts.withColumn("typed", template_hash).select("*", hash_variants)
    words = F.slice("tokens", F.col("start") + 1, width)
    return (
        hashed.filter("literal = 0 OR window <> typed")
        .withColumns({"literal": F.col("literal") == 1, "words": words})
        .drop("lowered", "typed")
    )


def _build_item_templates(benchmark: DataFrame, width: int) -> DataFrame:
    """Build templates for each distinct item, plus a lowercase variant for lowercased copies."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    case_variants = items.select(
        "item_id",
        F.posexplode(F.array("text", F.lower("text"))).alias("spelling", "text"),
    )
    return build_templates(case_variants).withColumn(
        "width", F.least(F.size("tokens"), F.lit(width))
    )


def _build_item_windows(items: DataFrame, width: int, min_words: int) -> DataFrame:
    """Index all item windows by template hash, and `sparse` windows by literal hash as well.

    A window is sparse if it has fewer than `min_words` non-placeholder tokens.
    """
    windows = _build_token_windows(
        items.filter(F.col("width") == width), width
    ).selectExpr(
        "window",
        "literal",
        "item_id",
        "spelling",
        "size(tokens) AS item_tokens",
        "start AS item_start",
        "words AS item_words",
        "filter(sequence(0, width - 1), n -> startswith(template[start + n], '<')) AS slots",
        "filter(sequence(0, width - 1), n -> template[start + n] <> '<number>') AS wording",
    )
    is_sparse = F.size("item_words") - F.size("slots") < min_words
    return windows.withColumn("sparse", is_sparse).filter("sparse OR NOT literal")


def _with_excerpts(hits: DataFrame) -> DataFrame:
    """Make `start` relative to each document's first hit and add `excerpt`, a digest of its hits.

    Duplicates and pages that only quote the same passage share an excerpt. An instruction that
    prefixes every item and appears on many pages is thus aligned once per item, not once per page.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS)
    relative_hits = hits.distinct().withColumn(
        "start", F.col("start") - F.min("start").over(doc_window)
    )
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "start", "window", "words"))
        for seed in range(2)
    )
    return relative_hits.withColumn(
        "excerpt", F.concat_ws(":", *(part.over(doc_window) for part in digest_parts))
    )


def _alignment_offset() -> Column:
    return (F.col("start") - F.col("item_start")).alias("offset")


def _extend_sparse_matches(
    matches: DataFrame, excerpts: DataFrame, index: DataFrame
) -> DataFrame:
    """For items with sparse windows, find all matching windows at the offset of an existing match.

    Joining on position avoids pairing a table of numbers with every list of numbers.
    """
    sparse_items = materialize(index.filter("sparse").select(*_ITEM_KEYS).distinct())
    windows = materialize(
        lookup_join(index, sparse_items, _ITEM_KEYS, "left_semi", ["item_id"])
    )
    offsets = lookup_join(matches, sparse_items, _ITEM_KEYS, "left_semi", ["item_id"])
    offsets = materialize(
        offsets.select("excerpt", *_ITEM_KEYS, _alignment_offset()).distinct()
    )
    expected = lookup_join(
        offsets, windows, _ITEM_KEYS, "inner", ["item_id"]
    ).withColumns(
        {"start": F.col("offset") + F.col("item_start"), "literal": F.lit(False)}
    )
    return expected.drop("offset").join(excerpts, ["excerpt", "start", "window"])


def _score_alignments(matches: DataFrame) -> DataFrame:
    """Group matching windows by alignment offset and score their slot consistency.

    Consistency is 1 when each value in the item always maps to the same replacement, and decreases
    with each additional replacement. `words_kept` counts the distinct words, names and units that
    are unchanged. The size of the collected arrays is bounded by the item's length.
    """
    substitutions_expr = (
        "transform(slots, n -> (lower(item_words[n]) AS was, lower(words[n]) AS now))"
    )
    unchanged_expr = "filter(wording, n -> lower(item_words[n]) = lower(words[n]))"
    by_alignment = matches.groupBy(
        "excerpt", *_ITEM_KEYS, "literal", _alignment_offset()
    )
    alignments = by_alignment.agg(
        _collect_array_union(
            "sequence(item_start, item_start + size(words) - 1)"
        ).alias("covered"),
        _collect_array_union(substitutions_expr).alias("fillings"),
        F.size(
            _collect_array_union(f"transform({unchanged_expr}, n -> lower(words[n]))")
        ).alias("words_kept"),
    )
    value_count_expr = "size(array_distinct(fillings.was))"
    return alignments.withColumns(
        {
            "consistency": F.expr(
                f"coalesce(try_divide({value_count_expr}, size(fillings)), 1)"
            ),
            "slots_changed": F.expr(
                "size(filter(fillings, slot -> slot.was <> slot.now))"
            ),
        }
    )


def _collect_array_union(array_expr: str) -> Column:
    return F.expr(f"array_distinct(flatten(collect_set({array_expr})))")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
    min_words: int = 4,
) -> Leaks:
    """Find the items of `benchmark` (item_id, text) that have leaked into `docs` (doc_id, text).

    An item has leaked if matching windows of `width` tokens meet `min_consistency` and cover at
    least `min_tokens` tokens or a `min_coverage` fraction of it. An item shorter than `width` must
    match in full. Case, punctuation and whitespace are ignored.

    The template of a window with fewer than `min_words` non-placeholder tokens would match any list
    of names or table of numbers. Such a window counts if it matches literally. With substituted
    values, it counts only within a passage that retains `min_words` distinct words, names or units
    from the item, including a non-placeholder token or an entire window.

    Texts with no tokens never match. Items with identical text are deduplicated to the smallest id,
    and duplicate documents are counted once.
    """
    doc_templates = build_templates(
        docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    )
    with keeping_result(docs.sparkSession) as keep_result:
        items = materialize(_build_item_templates(benchmark, width))
        width_rows = (
            items.filter(F.col("width") > 0).select("width").distinct().collect()
        )
        widths = sorted({width, *(row.width for row in width_rows)})
        index = materialize(
            union_by_name(
                _build_item_windows(items, size, min_words) for size in widths
            )
        )

        windows = union_by_name(
            _build_token_windows(doc_templates, size) for size in widths
        )
        windows = windows.select(*_DOCUMENT_KEYS, "start", "window", "words")
        candidates = materialize(split_by_bloom_filter(windows, index, ["window"])[0])
        index_hashes = index.select("window").distinct()
        hits = materialize(
            _with_excerpts(
                lookup_join(candidates, index_hashes, ["window"], "left_semi")
            )
        )
        excerpts = materialize(hits.drop(*_DOCUMENT_KEYS).distinct())
        anchors = index.filter(
            "literal OR NOT sparse OR size(slots) < size(item_words)"
        )
        matches = lookup_join(excerpts, anchors, ["window"], "inner")
        direct = _score_alignments(matches.filter("literal OR NOT sparse"))
        extended = _score_alignments(_extend_sparse_matches(matches, excerpts, index))
        alignments = direct.union(extended.filter(F.col("words_kept") >= min_words))
        variant_matches = (
            alignments.filter(F.col("consistency") >= min_consistency)
            .groupBy("excerpt", *_ITEM_KEYS)
            .agg(
                F.size(_collect_array_union("covered")).alias("tokens_matched"),
                F.max("slots_changed").alias("slots_changed"),
            )
            .withColumn("coverage", F.col("tokens_matched") / F.col("item_tokens"))
            .filter(
                (F.col("tokens_matched") >= min_tokens)
                | (F.col("coverage") >= min_coverage)
            )
        )
        best_match = F.max(
            F.struct("tokens_matched", "coverage", "slots_changed")
        ).alias("best")
        leaked_items = variant_matches.groupBy("excerpt", "item_id").agg(best_match)
        leaked_items = keep_result(leaked_items.select("excerpt", "item_id", "best.*"))
        doc_excerpts = hits.select(*_DOCUMENT_KEYS, "excerpt").distinct()
        leaked_excerpts = leaked_items.select("excerpt").distinct()
        return Leaks(
            keep_result(
                lookup_join(doc_excerpts, leaked_excerpts, ["excerpt"], "left_semi")
            ),
            leaked_items,
        )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("version")
    )


def build_contamination_report(docs: DataFrame, leaks: Leaks) -> DataFrame:
    """Report the contamination flag, leaked item count and highest-coverage item per row of `docs`.

    Coverage ties are broken by the smallest item id. Uncontaminated rows have a null item id.
    """
    top_leak = F.min_by(
        F.struct("item_id", "coverage", "slots_changed"),
        F.struct(-F.col("coverage"), "item_id"),
    )
    excerpt_stats = leaks.items.groupBy("excerpt").agg(
        F.count("*").alias("n"), top_leak.alias("leak")
    )
    doc_stats = lookup_join(leaks.holders, excerpt_stats, ["excerpt"], "inner")
    return lookup_join(
        _with_document_keys(docs), doc_stats, _DOCUMENT_KEYS, null_safe=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "leak.item_id",
        "coalesce(leak.coverage, 0) AS coverage",
        "coalesce(leak.slots_changed, 0) AS slots_changed",
    )


def drop_contaminated(docs: DataFrame, leaks: Leaks) -> DataFrame:
    """Return the uncontaminated rows of `docs`, preserving all columns."""
    clean_docs = lookup_join(
        _with_document_keys(docs),
        leaks.holders,
        _DOCUMENT_KEYS,
        "left_anti",
        ["doc_id"],
    )
    return clean_docs.select("doc.*")
