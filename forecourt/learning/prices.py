"""Car price prediction, used to validate recent prices and impute missing ones."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.reports.standard import sold_in
from forecourt.session import run_concurrently
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

# Log of the fraction of the price left after discount; null for a missing or out-of-range discount.
_LOG_SHARE = "if(discount >= 0 AND discount < 100, ln(1 - discount / 100), NULL)"
_VARIABLES = ("log_price", "years", "log_share")

# Prices are bucketed into log2 bands. A price at least this many bands from its car model's
# median is treated as a data entry error and excluded from training.
_OUTLIER_BAND_DISTANCE = 3

# Shrinkage priors: the amount of data at which an estimate gets half weight. Units are sales times
# years squared (per-model trend), sales (monthly seasonality) and squared logs (discount effect).
_TREND_PRIOR = 20.0
_SEASON_PRIOR = 50.0
_DISCOUNT_PRIOR = 0.05

# Limits on how far a trend is extrapolated from the cutoff.
_YEARS_BACK = 50.0
_YEARS_AHEAD = 3.0

# The range of prices that the sales table can store.
_PRICE_RANGE = (0.01, 99_999_999.99)


def _clamp(value: Column, lowest: float, highest: float) -> Column:
    return F.greatest(F.least(value, F.lit(highest)), F.lit(lowest))


def _years_from(cutoff: date) -> Column:
    """Return the clamped number of years from `cutoff` to sale_date, or 0 if the date is null."""
    years = F.zeroifnull(F.datediff("sale_date", F.lit(cutoff)) / 365.25)
    return _clamp(years, -_YEARS_BACK, _YEARS_AHEAD)


def _aggregate_sales_cells(sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute the count `n` and variable means by car model, month, price band and discount bucket.

    Outlier bands are dropped. d_<variable> is the cell mean centered on its car model's mean.
    Each car model has a bounded number of cells, so windows partitioned by model_id are safe.
    """
    observations = sales.filter(
        (F.col("sale_date") < cutoff) & (F.col("price") > 0)
    ).select(
        "model_id",
        F.trunc("sale_date", "month").alias("sale_month"),
        F.ln("price").alias("log_price"),
        _years_from(cutoff).alias("years"),
        F.expr(f"zeroifnull({_LOG_SHARE}) AS log_share"),
    )
    price_band = F.expr("floor(log_price / ln(2)) AS band")
    discount_bucket = F.expr("rint(log_share * 8)")
    cells = observations.groupBy(
        "model_id", "sale_month", price_band, discount_bucket.alias("step")
    ).agg(F.count("*").alias("n"), *(F.avg(name).alias(name) for name in _VARIABLES))
    model_window = "OVER (PARTITION BY model_id)"
    is_upper_half = f"2 * sum(n) OVER (PARTITION BY model_id ORDER BY band) >= sum(n) {model_window}"
    centered_exprs = (
        f"{v} - sum(n * {v}) {model_window} / sum(n) {model_window} AS d_{v}"
        for v in _VARIABLES
    )
    return (
        cells.withColumn("upper_half", F.expr(is_upper_half))
        .withColumn(
            "median_band", F.expr(f"min(if(upper_half, band, NULL)) {model_window}")
        )
        .filter(f"abs(band - median_band) < {_OUTLIER_BAND_DISTANCE}")
        .selectExpr(
            "model_id", "month(sale_month) AS month", "n", *_VARIABLES, *centered_exprs
        )
    )


def _fit_shared_effects(cells: DataFrame) -> tuple[float, float]:
    """Fit the global yearly trend and discount effect by ridge regression within car models."""
    cross_products = [
        f"zeroifnull(sum(n * d_{a} * d_{b}))"
        for a in _VARIABLES[1:]
        for b in _VARIABLES
    ]
    sums = np.reshape(cells.selectExpr(*cross_products).first(), (2, 3))
    priors = np.diag([1.0, _DISCOUNT_PRIOR])
    trend, discount_effect = np.linalg.solve(
        sums[:, 1:] + priors, sums[:, 0] + priors @ [0, 1]
    )
    return float(trend), float(np.clip(discount_effect, 0, 1))


@dataclass(frozen=True)
class PriceModel:
    """Log-linear price model with an intercept (level) and trend for each car model.

    log_price = level + trend * years + season + discount_effect * log_share

    discount_effect is close to 1 when prices are net of discount, and close to 0 for list prices.
    A car model with no sales falls back to its brand's mean level, then to the global level.
    """

    cutoff: date
    lines: DataFrame
    seasons: DataFrame
    level: float | None
    trend: float
    discount_effect: float
    usual_log_share: float | None

    @classmethod
    def fit(cls, sales: DataFrame, models: DataFrame, cutoff: date) -> PriceModel:
        """Fit on the `sales` before `cutoff` that have a positive price, scanning them once."""
        cells = materialize(_aggregate_sales_cells(sales, cutoff))
        trend, discount_effect = _fit_shared_effects(cells)
        n = F.col("n")
        years = F.col("years")
        d_years = F.col("d_years")
        log_list_price = F.col("log_price") - discount_effect * F.col("log_share")
        d_log_list_price = F.col("d_log_price") - discount_effect * F.col("d_log_share")
        residual = d_log_list_price - trend * d_years

        def estimate_intercept(slope: Column | float) -> Column:
            return (
                (F.sum(n * log_list_price) - slope * F.sum(n * years)) / F.sum(n)
            ).alias("level")

        trend_precision = F.sum(n * d_years * d_years) + _TREND_PRIOR
        model_trend = trend + F.sum(n * d_years * residual) / trend_precision
        model_estimates = cells.groupBy("model_id").agg(
            estimate_intercept(model_trend), model_trend.alias("trend")
        )
        coefficients = models.select("model_id", "brand_id").join(
            model_estimates, "model_id", "full"
        )
        brand_levels = coefficients.groupBy("brand_id").agg(
            F.avg("level").alias("brand_level")
        )
        coefficients = lookup_join(coefficients, brand_levels, ["brand_id"]).selectExpr(
            "model_id", "coalesce(level, brand_level) AS level", "trend"
        )
        seasonal_effect = F.sum(n * residual) / (F.sum(n) + _SEASON_PRIOR)
        seasonality = cells.groupBy("month").agg(seasonal_effect.alias("season"))
        global_stats = cells.agg(
            estimate_intercept(trend), F.expr("sum(n * log_share) / sum(n)")
        )
        coefficients, seasonality, (level, mean_log_share) = run_concurrently(
            cells.sparkSession,
            lambda: materialize(coefficients),
            lambda: materialize(seasonality),
            global_stats.first,
        )
        return cls(
            cutoff,
            coefficients,
            seasonality,
            level,
            trend,
            discount_effect,
            mean_log_share,
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add predicted_price from car model, date and discount; null without training data."""
        features = lookup_join(sales, self.lines, ["model_id"]).withColumn(
            "month", F.month("sale_date")
        )
        log_price = (
            F.coalesce("level", F.lit(self.level))
            + F.coalesce("trend", F.lit(self.trend)) * _years_from(self.cutoff)
            + F.zeroifnull("season")
            + F.coalesce(F.expr(_LOG_SHARE), F.lit(self.usual_log_share))
            * self.discount_effect
        )
        price = F.exp(_clamp(log_price, *map(math.log, _PRICE_RANGE)))
        predicted_price = F.when(log_price.isNotNull(), price).alias("predicted_price")
        return lookup_join(features, self.seasons, ["month"]).select(
            *sales.columns, predicted_price
        )


def predict_prices(warehouse: Warehouse, year: int) -> DataFrame:
    """Predict the price of each sale in `year` or with a null price, training on earlier years."""
    sales = warehouse.distinct_sales("model_id", "price", "discount", "sale_date")
    model = PriceModel.fit(sales, warehouse.models, date(year, 1, 1))
    sales_to_score = sales.filter(sold_in(year) | F.isnull("price"))
    return model.predict(sales_to_score).select("sale_id", "price", "predicted_price")
