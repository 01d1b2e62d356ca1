"""Monthly sales as of each month-end close, and restatements made by later closes.

To avoid replaying the feed for every close, each row version is added at the first close that
includes it and retracted at the close that supersedes it. Cumulative sums then give the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import mean_price
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.picking import latest
from forecourt.plans.feed import PURCHASE_KEY, parse_feed
from forecourt.schemas import COUNT, DAY, MONEY, SENT_ORDER, Table
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name

MONTH_END_REPORTS = Table(
    "month_end_reports",
    {
        "close_month": DAY,
        "sale_month": DAY,
        "sale_count": COUNT,
        "price_avg": MONEY,
        "previous_count": COUNT,
        "previous_avg": MONEY,
    },
)


def _build_version_history(staging: DataFrame, messages: DataFrame) -> DataFrame:
    """Return row versions valid from `close_month` (null for staging rows) to `until`."""
    keyed_messages = messages.filter("id IS NOT NULL")
    valid_to = F.lead("close_month").over(
        Window.partitionBy("id").orderBy("close_month")
    )
    message_versions = latest(
        keyed_messages, ["id", "close_month"], SENT_ORDER
    ).withColumn("until", valid_to)
    first_updates = keyed_messages.groupBy("id").agg(
        F.min("close_month").alias("until")
    )
    return union_by_name([staging.join(first_updates, "id", "left"), message_versions])


def _compute_close_deltas(versions: DataFrame) -> DataFrame:
    """Compute the change in purchases, priced purchases and revenue per sale month and close."""
    parsed = parse_feed(versions, "close_month", "until")
    changelog = filter_without_pushdown(
        parsed, "is_purchase AND sale_date IS NOT NULL"
    ).selectExpr(
        *PURCHASE_KEY, "stack(2, close_month, 1, until, -1) AS (close_month, weight)"
    )
    changelog = changelog.filter("weight = 1 OR close_month IS NOT NULL")
    # Pre-aggregate duplicate purchases so that each window partition has one row per close.
    net_weights = changelog.groupBy(*PURCHASE_KEY, "close_month").agg(
        F.sum("weight").alias("weight")
    )
    active_count = F.sum("weight").over(
        Window.partitionBy(*PURCHASE_KEY).orderBy("close_month")
    )
    change = (active_count > 0).cast("int") - (active_count > F.col("weight")).cast(
        "int"
    )
    return (
        net_weights.withColumn("change", change)
        .groupBy(F.trunc("sale_date", "month").alias("sale_month"), "close_month")
        .agg(
            F.expr("sum(change) AS sales"),
            F.expr("sum(if(price IS NULL, 0, change)) AS priced"),
            F.expr("sum(price * change) AS revenue"),
        )
    )


def month_end_reports(staging: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each sale month's count and mean price as of each close and the previous close.

    Every calendar month in which a message was sent has a close, identified by the month's first
    day. A close covers the distinct dated purchases in `staging` after upserting the latest message
    per id up to that close. The baseline before the first close is `staging` alone. Sale months
    with no purchases at either close are omitted.
    """
    messages = arrivals.withColumn(
        "close_month", F.expr("trunc(date(sent_at), 'month')")
    )
    close_months = [
        row.close_month for row in messages.select("close_month").distinct().collect()
    ]
    deltas = materialize(
        _compute_close_deltas(_build_version_history(staging, messages))
    )
    exploded_closes = F.explode(F.lit(close_months).cast("array<date>")).alias(
        "close_month"
    )
    grid = union_by_name(
        [deltas, deltas.select("sale_month").distinct().select("*", exploded_closes)]
    )
    grid = grid.groupBy("sale_month", "close_month").agg(
        *(F.sum(name).alias(name) for name in ("sales", "priced", "revenue"))
    )

    def running_total(col_name: str, frame_end: int) -> Column:
        window = Window.partitionBy("sale_month").orderBy("close_month")
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.zeroifnull(F.sum(col_name).over(cumulative_window))

    metrics = grid.select(
        "close_month",
        "sale_month",
        running_total("sales", 0).alias("sale_count"),
        mean_price(running_total("revenue", 0), running_total("priced", 0)).alias(
            "price_avg"
        ),
        running_total("sales", -1).alias("previous_count"),
        mean_price(running_total("revenue", -1), running_total("priced", -1)).alias(
            "previous_avg"
        ),
    )
    return metrics.filter("close_month IS NOT NULL AND sale_count + previous_count > 0")


def find_restatements(reports: DataFrame) -> DataFrame:
    """Return the `month_end_reports` rows whose metrics changed since the previous close."""
    return reports.filter(
        "sale_count <> previous_count OR NOT price_avg <=> previous_avg"
    )
