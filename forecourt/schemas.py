"""Explicit schemas for the feed and warehouse tables. No job uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
NUMBER = DoubleType()
DAY = DateType()
YEAR = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(38, 2)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and column types.

    `prefix` distinguishes feed tables from warehouse tables stored in the same folder.
    `defaults` maps a column to the SQL literal used when an appended batch omits it.
    """

    name: str
    types: Mapping[str, DataType] = field(repr=False)
    prefix: str = field(default="", repr=False)
    defaults: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def full_name(self) -> str:
        return self.prefix + self.name

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name, matching the schema's order and types."""
        return df.select(*self.columns).to(self.schema)


STAGING = Table(
    "staging",
    {
        "id": ID,
        "auto": TEXT,
        "gasoline_consumption": TEXT,
        "price": NUMBER,
        "date": TEXT,
        "person_name": TEXT,
        "phone": TEXT,
        "discount": TEXT,
        "brand_origin": TEXT,
    },
    prefix="feed_",
)
ARRIVALS = Table(
    "arrivals",
    {"arrival_id": ID, "sent_at": TIMESTAMP_NTZ, **STAGING.types},
    prefix="feed_",
)
LINES = Table(
    "lines", {"line_id": ID, "file_name": TEXT, "line_text": TEXT}, prefix="feed_"
)

# Sort key that orders feed messages from earliest to latest.
SENT_ORDER = ("sent_at", "arrival_id")

BRANDS = Table(
    "brands",
    {"brand_id": ID, "brand_name": TEXT, "origin_country": TEXT},
    prefix="car_",
)
MODELS = Table(
    "models",
    {
        "model_id": ID,
        "model_name": TEXT,
        "brand_id": ID,
        "gasoline_consumption": NUMBER,
    },
    prefix="car_",
)
COLORS = Table("colors", {"color_id": ID, "color_name": TEXT}, prefix="car_")
CUSTOMERS = Table(
    "customers",
    {"customer_id": ID, "first_name": TEXT, "last_name": TEXT, "phone": TEXT},
    prefix="car_",
)
SALES = Table(
    "sales",
    {
        "sale_id": ID,
        "model_id": ID,
        "customer_id": ID,
        "color_id": ID,
        "price": MONEY,
        "discount": NUMBER,
        "sale_date": DAY,
    },
    prefix="car_",
    defaults={"discount": "0"},
)

# In dependency order: parent tables precede the tables that reference them.
DIMENSIONS = (BRANDS, MODELS, COLORS, CUSTOMERS)
WAREHOUSE_TABLES = (*DIMENSIONS, SALES)


def get_column_types(*columns: str) -> dict[str, DataType]:
    """Look up the data types of `columns` across all warehouse tables."""
    all_types = {
        name: dtype for table in WAREHOUSE_TABLES for name, dtype in table.types.items()
    }
    return {column: all_types[column] for column in columns}
