"""The six standard reports as one table, and the end-to-end job that builds it from a flat feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from forecourt.plans.refresh import refresh
from forecourt.reports import standard
from forecourt.schemas import MONEY_TOTAL, TEXT, YEAR, Table
from forecourt.sources.namespace import Namespace
from forecourt.sources.tables import union_by_name
from forecourt.warehouse import Warehouse

REPORT_PACK = Table(
    "report_pack",
    {
        "report": IntegerType(),
        "label": TEXT,
        "year": YEAR,
        "month": IntegerType(),
        "amount": MONEY_TOTAL,
        "amount_min": MONEY_TOTAL,
        "cars": TEXT,
    },
)

# For each report, a mapping from REPORT_PACK column to source column.
_REPORT_COLUMN_MAPPINGS = {
    "missing_consumption_pct": {"amount": "nulls_percentage_gasoline_consumption"},
    "avg_price_by_brand_year": {
        "label": "brand_name",
        "year": "year",
        "amount": "price_avg",
    },
    "avg_price_by_month": {"year": "year", "month": "month", "amount": "price_avg"},
    "cars_by_customer": {"label": "person", "amount": "car_count", "cars": "cars"},
    "list_price_range_by_origin": {
        "label": "brand_origin",
        "amount": "price_max",
        "amount_min": "price_min",
    },
    "customers_by_phone_prefix": {"amount": "persons_from_usa_count"},
}

# Report number of the sentinel row returned when a refresh fails validation.
REFUSED_REPORT_NUMBER = 0


def _build_section(number: int, rows: DataFrame, **source_exprs: str) -> DataFrame:
    source_exprs["report"] = str(number)
    select_exprs = (
        f"CAST({source_exprs.get(column, 'NULL')} AS {data_type.simpleString()}) AS {column}"
        for column, data_type in REPORT_PACK.types.items()
    )
    return rows.selectExpr(
        *select_exprs, *(["customer_id", "part"] if "part" in rows.columns else [])
    )


def report_pack(
    warehouse: Warehouse, discounted: bool = False, cars_per_row: int | None = None
) -> DataFrame:
    """Union the six standard reports, numbered 1 to 6, with unused columns set to null.

    With `cars_per_row`, each customer's car list is split into chunks identified by two extra
    columns, customer_id and part. Use it when one customer may have tens of millions of cars.
    """
    reports = standard.all_reports(warehouse, discounted, cars_per_row=cars_per_row)
    numbered_reports = enumerate(reports.items(), 1)
    return union_by_name(
        _build_section(number, df, **_REPORT_COLUMN_MAPPINGS[name])
        for number, (name, df) in numbered_reports
    )


def refresh_and_report(
    feed: DataFrame,
    target: Namespace,
    today: date | None = None,
    require_origin: bool = False,
    discounted: bool = False,
    cars_per_row: int | None = None,
) -> DataFrame:
    """Create the tables in `target`, load them from `feed` and read them by name to build reports.

    If validation fails, the violations are logged and a single REFUSED_REPORT_NUMBER row is
    returned, because reports on the stale tables could be mistaken for reports on this feed.
    """
    if not refresh(feed, target, today, require_origin).published:
        return _build_section(REFUSED_REPORT_NUMBER, target.spark.range(1))
    return report_pack(Warehouse(target.read), discounted, cars_per_row)
