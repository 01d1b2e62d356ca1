"""Insert new brands, models and colors from the feed into the dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.keys import assign_ids_to_new_rows
from forecourt.operators.picking import earliest
from forecourt.plans.normalize import CATALOG_FIELDS, KEY_ORDER, with_brand_id
from forecourt.schemas import BRANDS, COLORS, MODELS, Table
from forecourt.session import run_concurrently
from forecourt.sources.namespace import Namespace
from forecourt.sources.scratch import materialize, scratch_scope
from forecourt.sources.tables import union_by_name
from forecourt.warehouse import Warehouse

# For each dimension: its natural key and the predicate that selects eligible feed rows.
_SOURCES = {
    BRANDS: (["brand_name"], "brand_name IS NOT NULL"),
    MODELS: (
        ["brand_name", "model_name"],
        "model_name IS NOT NULL AND NOT bad_consumption",
    ),
    COLORS: (["color_name"], "color_name IS NOT NULL"),
}


def merge(parsed_feed: DataFrame, warehouse: Warehouse, target: Namespace) -> DataFrame:
    """Merge the feed's new natural keys into the three dimensions and return the inserted rows.

    Existing rows and ids are unchanged. New ids start above the existing ones, including those
    referenced by models. If feed rows conflict on a new brand's origin or a new model's
    consumption, the row with the lowest id takes precedence.
    """
    with scratch_scope(target.spark), target.replacing() as write:
        entries = materialize(
            parsed_feed.groupBy(*CATALOG_FIELDS).agg(F.min("id").alias("first_id"))
        )

        def build_new_rows(
            table: Table, referencing_dfs: Sequence[DataFrame] = ()
        ) -> DataFrame:
            key, predicate = _SOURCES[table]
            candidates = entries.filter(predicate).select(*KEY_ORDER[table], "first_id")
            deduplicated = earliest(candidates, key, ["first_id"])
            existing = warehouse.named(table)
            return assign_ids_to_new_rows(
                deduplicated, existing, key, table.id_column, referencing_dfs
            )

        def write_dimension(table: Table, new_rows: DataFrame) -> DataFrame:
            return write(table, union_by_name([warehouse[table], new_rows]))

        def write_brands_and_models() -> tuple[DataFrame, DataFrame]:
            brands = write_dimension(BRANDS, build_new_rows(BRANDS, [warehouse.models]))
            return brands, write_dimension(
                MODELS, with_brand_id(build_new_rows(MODELS), brands)
            )

        (brands, models), colors = run_concurrently(
            target.spark,
            write_brands_and_models,
            lambda: write_dimension(COLORS, build_new_rows(COLORS)),
        )

    merged = Warehouse.of({BRANDS: brands, MODELS: models, COLORS: colors})
    inserted = union_by_name(
        merged.named(table)
        .join(warehouse[table], table.id_column, "left_anti")
        .withColumns(
            {"table_name": F.lit(table.full_name), "new_id": F.col(table.id_column)}
        )
        for table in _SOURCES
    )
    return inserted.select(
        "table_name",
        "new_id",
        "brand_name",
        "model_name",
        "color_name",
        "origin_country",
        "gasoline_consumption",
    )
