"""Staging table imports and upserts, and a preview of how corrections affect the next refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import (
    lookup_join,
    apply_bloom_filter,
    distinct_anti_join,
)
from forecourt.plans.feed import (
    PURCHASE_KEY,
    latest_versions,
    parse_feed,
    get_uncorrected_rows,
)
from forecourt.schemas import ARRIVALS, STAGING, TEXT, Table
from forecourt.session import run_concurrently
from forecourt.sources.feed_files import parse_lines, read_lines
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import union_by_name

# The staging table plus each row's outcome from the last merge.
MERGED_STAGING = Table(STAGING.name, {**STAGING.types, "outcome": TEXT})
REJECTED_LINES = Table(
    "rejected_lines", {"file_name": TEXT, "line_text": TEXT, "reason": TEXT}
)
REJECTED_MESSAGES = Table("rejected_messages", {**ARRIVALS.types, "reason": TEXT})


def get_missing_id_rejects(arrivals: DataFrame) -> DataFrame:
    """Return the distinct messages with a null id, with `reason` set to no_id."""
    return arrivals.filter("id IS NULL").distinct().withColumn("reason", F.lit("no_id"))


def _split_new_and_rejected(
    lines: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new records to append to `existing` and the rejected lines."""
    record = F.struct(*STAGING.columns)
    valid_lines = lines.filter("reason IS NULL")
    candidates = union_by_name(
        [
            valid_lines,
            apply_bloom_filter(existing, valid_lines, ["id"]).withColumn(
                "held", record
            ),
        ]
    )
    by_id = materialize(
        candidates.groupBy("id").agg(
            F.min(record).alias("record"),
            (F.min(record) != F.max(record)).alias("disputed"),
            F.max("held").alias("held"),
        )
    )
    id_conflicts = materialize(by_id.filter("disputed").select("id", "held"))
    conflicting_lines = lookup_join(valid_lines, id_conflicts, ["id"], "inner").filter(
        ~record.eqNullSafe(F.col("held"))
    )
    rejected = union_by_name(
        [
            lines.filter("reason IS NOT NULL"),
            conflicting_lines.fillna({"reason": "id_clash"}),
        ]
    )
    accepted = by_id.filter("NOT disputed AND held IS NULL").select("record.*")
    return accepted, REJECTED_LINES.conform(rejected)


def import_files(
    folder: str, target: Namespace, line_end: str | None = None
) -> DataFrame:
    """Append records from the CSV files under `folder` to staging and return that table.

    The primary key is enforced. Identical records are deduplicated and existing ones are skipped.
    New records that share an id with a different record, existing or new, are rejected.
    Rejected lines go to REJECTED_LINES. Both appends skip existing rows, so reimporting the same
    files, for example after an interruption, is idempotent.
    """
    target.create(STAGING, REJECTED_LINES)
    with scratch_scope(target.spark):
        lines = materialize(parse_lines(read_lines(target.spark, folder, line_end)))
        accepted, rejected = _split_new_and_rejected(lines, target.read(STAGING))
        rejected = distinct_anti_join(
            rejected, target.read(REJECTED_LINES), REJECTED_LINES.columns
        )
        run_concurrently(
            target.spark,
            lambda: target.append(STAGING, accepted),
            lambda: target.append(REJECTED_LINES, rejected),
        )
    return target.read(STAGING)


def upsert(staging: DataFrame, arrivals: DataFrame, target: Namespace) -> DataFrame:
    """Upsert the latest message per id into `staging` and write the result to `target`.

    Values are not parsed, and messages without an id go to REJECTED_MESSAGES. `staging` may be
    the table being overwritten. Returns the written rows with their `outcome`: inserted, replaced
    or kept.
    """
    existing_ids = staging.selectExpr("id", "'replaced' AS outcome")
    upserts = (
        latest_versions(arrivals)
        .join(existing_ids, "id", "left")
        .fillna({"outcome": "inserted"})
    )
    unchanged = get_uncorrected_rows(staging, arrivals).withColumn(
        "outcome", F.lit("kept")
    )
    target.create(STAGING)
    with target.replacing() as write:
        merged, _ = run_concurrently(
            target.spark,
            lambda: write(MERGED_STAGING, union_by_name([unchanged, upserts])),
            lambda: write(REJECTED_MESSAGES, get_missing_id_rejects(arrivals)),
        )
    return merged


def refresh_changes(staging: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the purchases that a refresh would add or remove after merging `arrivals`.

    Purchases are identified by natural key because every refresh reassigns surrogate keys. A
    purchase is removed only if no other row still contains it. The old and new feeds are parsed
    and grouped in a single pass.
    """
    incoming_ids = arrivals.select("id", F.lit(False).alias("in_new")).distinct()
    existing = staging.join(incoming_ids, "id", "left").withColumn(
        "in_old", F.lit(True)
    )
    combined = union_by_name([existing, latest_versions(arrivals)]).fillna(
        {"in_old": False, "in_new": True}
    )
    return (
        filter_without_pushdown(parse_feed(combined, "in_old", "in_new"), "is_purchase")
        .groupBy(*PURCHASE_KEY)
        .agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
        .filter("in_old <> in_new")
        .selectExpr("if(in_new, 'added', 'removed') AS change_type", *PURCHASE_KEY)
    )
