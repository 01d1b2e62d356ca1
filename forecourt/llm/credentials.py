"""Detects secrets and uses corpus-wide ownership to distinguish live ones from copied examples.

A tutorial key appears under many owners, whereas a leaked key appears under a single owner, however
often it is repeated. Only digests of the candidates are stored or shuffled. Implemented entirely
with built-in DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.sources.scratch import keeping_result, materialize


class Detector(NamedTuple):
    """A regex rule for detecting secrets.

    The capture `group` must end where the match ends. Its value is a candidate secret if it has at
    least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Candidates from these detectors are reported regardless of ownership.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)

# Matches any long token mixing uppercase, lowercase and digits. Reported only if classified live.
OPAQUE_DETECTOR = Detector(
    "opaque",
    r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
)
DETECTORS = (*BASE_DETECTORS, OPAQUE_DETECTOR)

# Matches common placeholder values, or the same character six times in a row.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|123456|(.)\1{5}"
)
_MIN_DISTINCT_CHARACTERS = 6

_DOCUMENT_KEYS = ["doc_id", "version"]


def _is_likely_secret(value: Column) -> Column:
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_varied_chars
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract a detector's matches in `text`, with each end offset relative to the previous one."""
    pattern = F.lit(detector.pattern)

    def build_match_struct(match: Column, match_index: Column) -> Column:
        value = F.regexp_extract(match["found"], detector.pattern, detector.group)
        return F.struct(
            F.lit(detector_index).alias("rank"),
            match_index.alias("number"),
            (F.length(match["gap"]) + F.length(match["found"])).alias("advance"),
            F.length(match["found"]).alias("match_length"),
            value.alias("value"),
            (F.length(value) >= detector.min_length).alias("passes"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        pairs = F.zip_with(
            matches, gaps, lambda a, b: F.struct(a.alias("found"), b.alias("gap"))
        )
        return F.when(
            F.size(matches) > 0, F.transform(pairs, build_match_struct)
        ).otherwise(F.array())

    return F.flatten(
        F.transform(F.array(F.regexp_extract_all("text", pattern, 0)), locate_matches)
    )


def _find_candidate_secrets(
    docs: DataFrame, repository_col: str, owner_col: str
) -> DataFrame:
    matches = F.concat(
        *(_extract_matches(i, detector) for i, detector in enumerate(DETECTORS))
    )
    versioned_docs = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("version"),
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
    )
    candidates = versioned_docs.select(
        *_DOCUMENT_KEYS, "repository", "owner", F.inline(matches)
    )
    derived_columns = {
        "length": F.length("value"),
        "digest": F.sha2("value", 256),
        "looks_live": _is_likely_secret(F.col("value")),
    }
    return candidates.withColumns(derived_columns).drop("value")


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Return (digest, n_repositories, n_owners).

    Each step uses partial aggregation before its shuffle to limit skew from hot digests.
    """
    locations = (
        candidates.filter("passes").select("digest", "owner", "repository").distinct()
    )
    repos_per_owner = locations.groupBy("digest", "owner").count().groupBy("digest")
    return repos_per_owner.agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Return one row per candidate secret in the `text` of `docs`, omitting the secret value.

    Columns: doc_id, version (the xxhash64 of the text), kind, start and end (zero-based code point
    offsets, end exclusive), match_start, digest (SHA-256), n_repositories, n_owners and verdict.
    `start` is the offset of the value, and `match_start` is the offset of the full match, which for
    an assignment begins at its keyword. The verdict is `example` if the value appears under at
    least `min_example_owners` owners, or in at least `min_example_repositories` repositories across
    multiple owners. Otherwise it is `live` if the value looks random, and `placeholder` if not.

    Null text yields no candidates, a null owner or repository counts as one distinct value, and
    duplicate rows count once.
    """
    with keeping_result(docs.sparkSession) as keep_result:
        candidates = materialize(
            _find_candidate_secrets(docs, repository_col, owner_col)
        )
        match_window = Window.partitionBy(*_DOCUMENT_KEYS, "rank").orderBy("number")
        matches = candidates.drop("repository", "owner").distinct()
        spans = matches.withColumn("end", F.sum("advance").over(match_window)).filter(
            "passes"
        )
        spans_with_counts = lookup_join(
            spans,
            _count_repositories_and_owners(candidates),
            ["digest"],
            "inner",
            keys_like=candidates,
        )

        n_owners = F.col("n_owners")
        n_repositories = F.col("n_repositories")
        is_widely_copied = (n_owners > 1) & (n_repositories >= min_example_repositories)
        verdict = F.when((n_owners >= min_example_owners) | is_widely_copied, "example")
        verdict = verdict.when(F.col("looks_live"), "live").otherwise("placeholder")
        return keep_result(
            spans_with_counts.select(
                *_DOCUMENT_KEYS,
                F.lit([detector.kind for detector in DETECTORS])[F.col("rank")].alias(
                    "kind"
                ),
                (F.col("end") - F.col("length")).alias("start"),
                "end",
                (F.col("end") - F.col("match_length")).alias("match_start"),
                "digest",
                "n_repositories",
                "n_owners",
                verdict.alias("verdict"),
            )
        )


def build_secret_report(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Summarise the output of `find_secrets` as counts and spans for each row of `docs`.

    `base_spans` is a comma-separated list of the base detectors' full matches as kind:start:end,
    sorted by start offset and then by detector order. `spans` also includes an `owned` span for the
    value of each live secret. Rows without candidates have zero counts and empty lists.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    kind_order = F.lit([*base_kinds, "owned"])

    def collect_spans(
        condition: Column, kind: Column, start_col: str = "start"
    ) -> Column:
        rank = F.array_position(kind_order, kind).alias("rank")
        span = F.struct(F.col(start_col).alias("start"), rank, "end", kind)
        return F.collect_set(F.when(condition, span))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            F.sort_array(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.concat_ws(",", formatted)

    counts = {f"n_{kind}": F.count_if(F.col("kind") == kind) for kind in base_kinds}
    secrets_by_doc = secrets.groupBy(*_DOCUMENT_KEYS).agg(
        *(count.alias(name) for name, count in counts.items()),
        collect_spans(
            F.col("kind").isin(base_kinds), F.col("kind"), "match_start"
        ).alias("base"),
        collect_spans(F.col("verdict") == "live", F.lit("owned").alias("kind")).alias(
            "owned"
        ),
        F.collect_set(F.when(F.col("verdict") == "example", F.col("start"))).alias(
            "examples"
        ),
    )
    doc_versions = docs.select("doc_id", F.xxhash64("text").alias("version"))
    return lookup_join(
        doc_versions, secrets_by_doc, _DOCUMENT_KEYS, null_safe=["doc_id"]
    ).select(
        "doc_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        format_spans(F.col("base")).alias("base_spans"),
        format_spans(F.concat("base", "owned")).alias("spans"),
        F.coalesce(F.array_size("owned"), F.lit(0)).cast("long").alias("n_live"),
        F.coalesce(F.array_size("examples"), F.lit(0)).cast("long").alias("n_examples"),
    )
