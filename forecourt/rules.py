"""Warehouse table constraints. Each table's first column is implicitly its primary key."""

from __future__ import annotations

from datetime import date

from forecourt.operators.constraints import Constraints
from forecourt.schemas import BRANDS, COLORS, CUSTOMERS, MODELS, SALES, Table

# Built-in queries use this in place of the current date so their results are reproducible.
REPORTING_DAY = date(2025, 12, 31)

Rules = dict[Table, Constraints]


def _not_blank(column: str) -> str:
    return f"trim({column}) <> ''"


def warehouse_rules(today: date | None = None, require_origin: bool = False) -> Rules:
    """Return the constraints for the five warehouse tables.

    No sale may be dated after `today`, which defaults to the session's current date.
    `require_origin` enables the optional check that origin_country is not blank.
    """
    max_sale_date = f"DATE '{today.isoformat()}'" if today else "current_date()"
    brand_checks = {"chk_brand_name_not_empty": _not_blank("brand_name")}
    if require_origin:
        brand_checks["chk_origin_country_not_empty"] = _not_blank("origin_country")
    # Constraint names and length limits match those declared in the warehouse schema.
    return {
        BRANDS: Constraints(
            not_null=["brand_name"],
            unique=["brand_name"],
            max_lengths={"brand_name": 30, "origin_country": 50},
            checks=brand_checks,
        ),
        MODELS: Constraints(
            not_null=["model_name", "brand_id"],
            unique=["brand_id", "model_name"],
            foreign_keys={"brand_id": BRANDS},
            max_lengths={"model_name": 50},
            checks={
                "chk_model_name_not_empty": _not_blank("model_name"),
                "chk_gasoline_positive": "gasoline_consumption > 0",
            },
        ),
        COLORS: Constraints(
            not_null=["color_name"],
            unique=["color_name"],
            max_lengths={"color_name": 20},
            checks={
                "chk_color_name_trim": "color_name <> '' AND color_name = trim(color_name)"
            },
        ),
        CUSTOMERS: Constraints(
            unique=["phone"],
            max_lengths={"first_name": 50, "last_name": 50, "phone": 25},
            checks={
                "chk_name_present": "coalesce(first_name, last_name) IS NOT NULL",
                "chk_names_not_empty": f"{_not_blank('first_name')} AND {_not_blank('last_name')}",
            },
        ),
        SALES: Constraints(
            foreign_keys={
                "model_id": MODELS,
                "color_id": COLORS,
                "customer_id": CUSTOMERS,
            },
            checks={
                "chk_price_positive": "price > 0",
                "chk_discount_range": "discount BETWEEN 0 AND 100",
                "chk_sale_date_not_future": f"sale_date <= {max_sale_date}",
            },
        ),
    }
