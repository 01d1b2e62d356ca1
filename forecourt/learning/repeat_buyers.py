"""Predicts the probability that each existing customer buys again within a year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.reports.standard import sold_in
from forecourt.sources.scratch import materialize
from forecourt.warehouse import Warehouse

# Expected effect size of each log-transformed feature. Scaling by it lets purchase count dominate
# on small samples, while the other features contribute more as the training data grows.
_FEATURES = {"sales": 1.0, "recent_sales": 0.1, "years_idle": 0.1, "years_known": 0.1}
_RECENT_YEARS = 2

# Bins per unit used to quantize the log features for training. Customers with the same bins and
# label become one weighted row, so the training set does not grow with the number of customers.
_NUM_ITERATIONS = 8


def _aggregate_purchase_history(year: int) -> Column:
    """Aggregate a customer's sales into point-in-time features as of the start of `year`."""
    cutoff = date(year, 1, 1)
    prior_sale_date = F.when(F.col("sale_date") < cutoff, F.col("sale_date"))
    return F.struct(
        F.count(prior_sale_date).alias("sales"),
        F.count_if(prior_sale_date >= date(year - _RECENT_YEARS, 1, 1)).alias(
            "recent_sales"
        ),
        (F.datediff(F.lit(cutoff), F.max(prior_sale_date)) / 365.25).alias(
            "years_idle"
        ),
        (F.datediff(F.lit(cutoff), F.min(prior_sale_date)) / 365.25).alias(
            "years_known"
        ),
    )


def _fit_predict_log_odds(customers: DataFrame) -> Column:
    """Fit a logistic regression of `returned` on `before` and return the log-odds for `now`."""
    binned_features = (
        (
            F.rint(F.log1p(f"before.{name}") * _NUM_ITERATIONS)
            / _NUM_ITERATIONS
            * scale
        ).alias(name)
        for name, scale in _FEATURES.items()
    )
    label = F.expr("double(returned) AS label")
    bins = materialize(
        customers.filter("before.sales > 0").groupBy(label, *binned_features).count()
    )
    class_counts = dict(bins.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        # Fitting requires both classes. Fall back to the smoothed odds scaled by purchase count.
        odds = (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
        return F.ln(F.col("now.sales") * odds)

    training_data = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(bins)
    reg_param = 1 / sum(class_counts.values())
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False
    )
    model = estimator.fit(training_data)
    terms = (
        F.log1p(f"now.{name}") * float(scale * coefficient)
        for (name, scale), coefficient in zip(_FEATURES.items(), model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def predict_repeat_buyers(warehouse: Warehouse, year: int) -> DataFrame:
    """Predict the probability of a purchase in `year` for each customer with earlier sales.

    A logistic regression is trained on frequency and recency features, labeled by whether the
    customer bought again in the previous year. Undated sales and sales from `year` on are excluded.
    """
    sales = warehouse.distinct_sales("customer_id", "sale_date").filter(
        F.isnotnull("customer_id") & (F.col("sale_date") < date(year, 1, 1))
    )
    customers = materialize(
        sales.groupBy("customer_id").agg(
            _aggregate_purchase_history(year - 1).alias("before"),
            F.bool_or(sold_in(year - 1)).alias("returned"),
            _aggregate_purchase_history(year).alias("now"),
        )
    )
    probability = 1 / (1 + F.exp(-_fit_predict_log_odds(customers)))
    return customers.select(
        "customer_id",
        F.col("now.sales").alias("prior_sales"),
        probability.alias("probability"),
    )
