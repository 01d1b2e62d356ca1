"""Link a customer's phone numbers using corrections in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components
from forecourt.operators.filters import filter_without_pushdown
from forecourt.operators.joins import lookup_join
from forecourt.plans.feed import HAS_BUYER, NAME_COLUMNS
from forecourt.sources.scratch import materialize


def link_phones(parsed_feed: DataFrame) -> DataFrame:
    """Group the phones that corrections link, directly or transitively, to the same customer.

    Two phones are linked if they appear in rows with the same id and full name. Each group is
    identified by its smallest phone. Unlinked phones are omitted.
    """
    buyers = filter_without_pushdown(parsed_feed, f"id IS NOT NULL AND {HAS_BUYER}")
    sale_key = ["id", *NAME_COLUMNS]
    phone_bounds = buyers.groupBy(*sale_key).agg(
        F.min("phone").alias("least"), F.max("phone").alias("most")
    )
    corrected_sales = materialize(phone_bounds.filter("least <> most").drop("most"))
    edges = lookup_join(buyers, corrected_sales, sale_key, "inner").select(
        "phone", "least"
    )
    return connected_components(edges).toDF("phone", "group_phone", "group_size")
