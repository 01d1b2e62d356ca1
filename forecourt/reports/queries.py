"""Built-in report queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.feed import read_parsed_staging
from forecourt.reports import (
    buyers,
    closes,
    estimates,
    feed_prices,
    pack,
    prices,
    sales,
    standard,
)
from forecourt.rules import REPORTING_DAY
from forecourt.schemas import ARRIVALS, STAGING
from forecourt.sources.namespace import Namespace
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse


def refresh_and_report(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
    cars_per_row: int | None = None,
) -> DataFrame:
    """Run the full pipeline: load the five tables from staging and build the six standard reports."""
    feed = read_table(spark, data_dir, STAGING)
    target = target or Namespace.scratch(spark)
    return pack.refresh_and_report(feed, target, today, cars_per_row=cars_per_row)


def refresh_and_report_known_origin(
    spark: SparkSession,
    data_dir: str,
    target: Namespace | None = None,
    today: date = REPORTING_DAY,
    cars_per_row: int | None = None,
) -> DataFrame:
    """Run the full pipeline for brands with a known origin, applying discounts to the averages."""
    feed = read_table(spark, data_dir, STAGING)
    target = target or Namespace.scratch(spark)
    return pack.refresh_and_report(
        feed,
        target,
        today,
        require_origin=True,
        discounted=True,
        cars_per_row=cars_per_row,
    )


def report_restatements(
    spark: SparkSession, data_dir: str, target: Namespace | None = None
) -> DataFrame:
    """Report how late-arriving sales and corrections changed monthly metrics between closes."""
    staging, arrivals = (
        read_table(spark, data_dir, table) for table in (STAGING, ARRIVALS)
    )
    target = target or Namespace.scratch(spark)
    reports = target.replace(
        closes.MONTH_END_REPORTS, closes.month_end_reports(staging, arrivals)
    )
    return closes.find_restatements(reports)


def missing_consumption_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of models with no fuel consumption value."""
    return standard.missing_consumption_pct(Warehouse.in_folder(spark, data_dir))


def avg_price_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price paid by brand and year."""
    return standard.avg_price_by_brand_year(Warehouse.in_folder(spark, data_dir))


def avg_discounted_price_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price by brand and year after applying the discount."""
    return standard.avg_price_by_brand_year(
        Warehouse.in_folder(spark, data_dir), discounted=True
    )


def avg_price_by_month(
    spark: SparkSession, data_dir: str, year: int = standard.REPORT_YEAR
) -> DataFrame:
    """Return the mean price paid in each month of `year`."""
    return standard.avg_price_by_month(Warehouse.in_folder(spark, data_dir), year)


def avg_discounted_price_by_month(
    spark: SparkSession, data_dir: str, year: int = standard.REPORT_YEAR
) -> DataFrame:
    """Return the mean price in each month of `year` after applying the discount."""
    return standard.avg_price_by_month(
        Warehouse.in_folder(spark, data_dir), year, discounted=True
    )


def cars_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cars that each customer bought as a single string."""
    return standard.cars_by_customer(Warehouse.in_folder(spark, data_dir))


def cars_by_customer_in_parts(
    spark: SparkSession, data_dir: str, cars_per_row: int = 1000
) -> DataFrame:
    """List the cars that each customer bought in numbered chunks of bounded length."""
    return standard.cars_by_customer_in_parts(
        Warehouse.in_folder(spark, data_dir), cars_per_row
    )


def list_price_range_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum price before discount by brand origin."""
    return standard.list_price_range_by_origin(Warehouse.in_folder(spark, data_dir))


def customers_by_phone_prefix(
    spark: SparkSession, data_dir: str, prefix: str = standard.USA_PREFIX
) -> DataFrame:
    """Count the customers whose phone number starts with `prefix`."""
    return standard.customers_by_phone_prefix(
        Warehouse.in_folder(spark, data_dir), prefix
    )


def feed_avg_price_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price by brand and year directly from the staging table."""
    return feed_prices.avg_price_by_brand_year(read_parsed_staging(spark, data_dir))


def revision_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brand-year mean prices with legacy ones that require origins and reapply discounts."""
    return feed_prices.compare_with_legacy_prices(read_parsed_staging(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, buyers and revenue by country, brand and model, with subtotals."""
    return sales.rollup(Warehouse.in_folder(spark, data_dir))


def top_models_by_year(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each year's best-selling models and their best-selling colors."""
    return sales.top_models_by_year(Warehouse.in_folder(spark, data_dir), top_n)


def monthly_brand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly sales and mean price month over month and year over year."""
    return sales.monthly_brand_trend(Warehouse.in_folder(spark, data_dir))


def electric_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric share of sales and mean fuel consumption by brand origin and year."""
    return sales.electric_share_by_year(Warehouse.in_folder(spark, data_dir))


def discount_cost_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost of discounts by brand and year."""
    return prices.discount_cost_by_brand_year(Warehouse.in_folder(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    """Find sales whose price is an outlier relative to their model's median that year."""
    return prices.find_price_outliers(Warehouse.in_folder(spark, data_dir), factor)


def mix_adjusted_price_index(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Compute a monthly price index that controls for the mix of models sold."""
    return prices.mix_adjusted_index(Warehouse.in_folder(spark, data_dir), today)


def car_counts_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by customer and car."""
    return buyers.car_counts(Warehouse.in_folder(spark, data_dir))


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchase counts, spend, date range and longest purchase gap."""
    return buyers.purchase_summary(Warehouse.in_folder(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often buyers stay with a brand or switch on their next purchase."""
    return buyers.brand_switching(Warehouse.in_folder(spark, data_dir))


def approx_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's row count after a refresh."""
    return estimates.estimate_table_sizes(read_parsed_staging(spark, data_dir))


def approx_frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that account for a large share of staging rows."""
    return estimates.frequent_phones(read_parsed_staging(spark, data_dir))


def approx_buyers_by_brand_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's yearly and cumulative distinct buyers."""
    return estimates.buyers_by_brand_year(Warehouse.in_folder(spark, data_dir))


def approx_list_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of list price by brand origin."""
    return estimates.list_price_quantiles(Warehouse.in_folder(spark, data_dir))
