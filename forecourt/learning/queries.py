"""Query entry points that run the ML models on a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import prices, recommendations, repeat_buyers, segments
from forecourt.warehouse import Warehouse

# The default year to predict. Models are trained only on earlier sales.
FORECAST_YEAR = 2024


def predict_sale_price(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Predict the price of each sale that is dated in `year` or has a null price."""
    return prices.predict_prices(Warehouse.in_folder(spark, data_dir), year)


def predict_repeat_buyers(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Predict the probability that each previous buyer purchases again in `year`."""
    return repeat_buyers.predict_repeat_buyers(
        Warehouse.in_folder(spark, data_dir), year
    )


def recommend_models(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Recommend five car models to each previous buyer for `year`."""
    return recommendations.recommend_models(
        Warehouse.in_folder(spark, data_dir), date(year, 1, 1)
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's behavioral features and assign one of five segments."""
    return segments.segment_customers(Warehouse.in_folder(spark, data_dir))
