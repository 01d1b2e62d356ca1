"""Incrementally maintain the average price by brand and year as sales and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.money import mean_price
from forecourt.plans.feed import PURCHASE_KEY, latest_versions, parse_feed
from forecourt.schemas import COUNT, MONEY, MONEY_TOTAL, SENT_ORDER, TEXT, YEAR
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import union_by_name
from forecourt.streaming.ledger import PurchaseLedger
from forecourt.streaming.store import BatchContext, StreamTable

LEDGER = PurchaseLedger(PURCHASE_KEY)
BRAND_YEAR_PRICES = StreamTable(
    "brand_year_prices",
    {
        "brand_name": TEXT,
        "year": YEAR,
        "sale_count": COUNT,
        "price_avg": MONEY,
        "priced_count": COUNT,
        "revenue": MONEY_TOTAL,
    },
)


def update_prices(messages: DataFrame, batch: BatchContext) -> None:
    """Incrementally update BRAND_YEAR_PRICES from a batch.

    The report covers the distinct purchases in the latest message for each id. A correction
    retracts the previous version, even if it is not a purchase itself. Only the ids and purchases
    affected by the batch are re-aggregated, and the deltas are applied to the running totals.
    """
    purchase = F.when(F.col("is_purchase"), F.struct(*PURCHASE_KEY)).alias("purchase")
    parsed_df = parse_feed(latest_versions(messages), "id", *SENT_ORDER)
    incoming_df = materialize(parsed_df.select("id", *SENT_ORDER, purchase))
    deltas = LEDGER.enter(incoming_df, batch).selectExpr(
        "brand_name",
        "year(sale_date) AS year",
        "change AS sale_count",
        "if(price IS NULL, 0, change) AS priced_count",
        "price * change AS revenue",
    )
    totals = (
        union_by_name([batch.earlier_rows(BRAND_YEAR_PRICES), deltas])
        .groupBy("brand_name", "year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("sale_count", "priced_count", "revenue")
            )
        )
        .filter("sale_count > 0")
    )
    avg_price = mean_price(F.col("revenue"), F.col("priced_count"))
    batch.replace(BRAND_YEAR_PRICES, totals.withColumn("price_avg", avg_price))
