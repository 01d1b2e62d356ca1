"""Tests for the ML models against baselines on a holdout year, and on edge-case and sparse data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.learning import queries
from forecourt.learning.prices import predict_prices
from forecourt.learning.recommendations import recommend_models
from forecourt.learning.repeat_buyers import predict_repeat_buyers
from forecourt.learning.segments import segment_customers
from forecourt.schemas import MODELS, SALES
from forecourt.warehouse import Warehouse
from tests.samples import make_sale
from tests.support import assert_same_rows, sql_rows, collect_tuples, make_warehouse

CUTOFF = date(2024, 1, 1)
DISTINCT_SALES_SQL = "(SELECT DISTINCT * FROM car_sales)"


@pytest.fixture(params=["dealer_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_sale_price,
        queries.predict_repeat_buyers,
        queries.recommend_models,
        queries.segment_customers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_price_predictions_outperform_mean_price_per_car_model(spark, data_dir):
    sql = f"""
        WITH past AS (FROM {DISTINCT_SALES_SQL} WHERE sale_date < '{CUTOFF}' AND price > 0)
        SELECT sale_id, coalesce((SELECT avg(price) FROM past WHERE model_id = s.model_id),
                                 (SELECT avg(price) FROM past))
        FROM {DISTINCT_SALES_SQL} s WHERE year(sale_date) = 2024 OR price IS NULL"""
    baseline = dict(sql_rows(data_dir, sql))
    rows = collect_tuples(queries.predict_sale_price(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(baseline)
    assert all(0 < row[2] < math.inf for row in rows)
    relative_errors = [
        (abs(predicted / float(price) - 1), abs(baseline[sale_id] / float(price) - 1))
        for sale_id, price, predicted in rows
        if price and price > 0
    ]
    model_error, baseline_error = np.median(relative_errors, axis=0)
    assert model_error < baseline_error


def test_price_model_captures_trend_discount_and_brand_despite_outlier(spark):
    def get_list_price(day):
        return 20000 * 1.05 ** ((day - CUTOFF).days / 365.25)

    days = [
        date(year, month, 15) for year in range(2018, 2024) for month in range(1, 13)
    ]
    training_sales = [
        make_sale(n, price=f"{get_list_price(day):.2f}", day=day)
        for n, day in enumerate(days)
    ]
    training_sales += [
        make_sale(100, price="2000000"),
        make_sale(101, model=3, price="900"),
    ]
    holdout_date = date(2024, 6, 1)
    holdout_sales = [
        make_sale(200, price="1", discount=20.0, day=holdout_date),
        make_sale(201, model=2, day=holdout_date),
    ]
    models = [(1, "sold", 7, None), (2, "unsold", 7, None), (3, "cheap", 8, None)]
    predictions_df = predict_prices(
        make_warehouse(spark, models=models, sales=training_sales + holdout_sales), 2024
    )
    expected = {
        200: 0.8 * get_list_price(holdout_date),
        201: get_list_price(holdout_date),
    }
    assert {row[0]: row[2] for row in predictions_df.collect()} == pytest.approx(
        expected, rel=0.01
    )


def test_predicted_price_is_null_without_training_data(spark):
    warehouse = make_warehouse(
        spark, sales=[make_sale(1, day=CUTOFF), make_sale(2, price=None)]
    )
    assert_same_rows(predict_prices(warehouse, 2024), [(1, 100, None), (2, None, None)])


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (len(labels) - positive_count))


def test_repeat_buyer_scores_rank_well_and_are_calibrated(spark, dealer_dir):
    sql = f"""
        SELECT customer_id, count(*) FILTER (sale_date < '{CUTOFF}') AS n,
               bool_or(year(sale_date) = 2024)
        FROM {DISTINCT_SALES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING n > 0 ORDER BY 1"""
    ground_truth = pd.DataFrame(
        sql_rows(dealer_dir, sql), columns=["id", "prior", "returned"]
    )
    rows = sorted(collect_tuples(queries.predict_repeat_buyers(spark, dealer_dir)))
    assert [row[:2] for row in rows] == list(zip(ground_truth.id, ground_truth.prior))
    scores = pd.Series([row[2] for row in rows])
    baseline_auc = area_under_curve(ground_truth.prior, ground_truth.returned)
    assert area_under_curve(scores, ground_truth.returned) > baseline_auc - 0.02
    assert scores.mean() == pytest.approx(ground_truth.returned.mean(), abs=0.05)


@pytest.mark.parametrize("years", [[2023], [2020], [2020, 2023]], ids=str)
def test_repeat_buyer_model_handles_fewer_than_two_training_classes(spark, years):
    sales = [make_sale(year, day=date(year, 1, 1)) for year in years]
    scores_df = predict_repeat_buyers(make_warehouse(spark, sales=sales), 2024)
    ((_, prior_purchases, probability),) = collect_tuples(scores_df)
    assert prior_purchases == len(years) and 0 < probability < 1


def test_future_and_undated_sales_do_not_leak_into_training(spark, odd_dir):
    full_warehouse = Warehouse.in_folder(spark, odd_dir)
    training_df = full_warehouse.sales.where(F.col("sale_date") < CUTOFF)
    training_warehouse = Warehouse.of(
        {SALES: training_df, MODELS: full_warehouse.models}
    )
    assert_same_rows(
        predict_repeat_buyers(full_warehouse, 2024),
        predict_repeat_buyers(training_warehouse, 2024),
    )
    assert_same_rows(
        recommend_models(full_warehouse, CUTOFF),
        recommend_models(training_warehouse, CUTOFF),
    )


def models_by_buyer(data_dir, year_condition):
    sql = f"""SELECT customer_id, list(model_id)
                    FROM car_sales JOIN car_models USING (model_id)
                    WHERE customer_id IS NOT NULL AND year(sale_date) {year_condition} GROUP BY 1"""
    return {customer_id: set(models) for customer_id, models in sql_rows(data_dir, sql)}


def recommendations(spark, data_dir):
    recommended = defaultdict(list)
    for customer_id, rank, model in sorted(
        collect_tuples(queries.recommend_models(spark, data_dir))
    ):
        recommended[customer_id].append(model)
        assert rank == len(recommended[customer_id])
    return recommended


def test_recommends_up_to_five_unpurchased_models_per_customer(
    spark, odd_dir, either_size
):
    purchased = models_by_buyer(odd_dir, "< 2024")
    recommended = recommendations(spark, odd_dir)
    sold_models = set().union(*purchased.values())
    assert set(recommended) <= set(purchased)
    for customer_id, models in purchased.items():
        assert set(recommended[customer_id]) <= sold_models - models
        assert (
            len(set(recommended[customer_id]))
            == len(recommended[customer_id])
            == min(5, len(sold_models - models))
        )


def test_top_five_recommendations_match_full_ranking(spark, odd_dir):
    warehouse = Warehouse.in_folder(spark, odd_dir)
    ranking_df = recommend_models(warehouse, CUTOFF, places=warehouse.models.count())
    assert_same_rows(
        recommend_models(warehouse, CUTOFF), ranking_df.where("place <= 5")
    )


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    models = [(1, "a", 1, None), (2, "b", None, None), (3, "unsold", 1, None)]
    sales = [
        make_sale(1),
        make_sale(2, model=2, price=None),
        make_sale(3, model=2, customer=2, price=None),
    ]
    recommendations_df = recommend_models(
        make_warehouse(spark, models=models, sales=sales), CUTOFF
    )
    assert collect_tuples(recommendations_df) == [(2, 1, 1)]


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, dealer_dir):
    purchased = models_by_buyer(dealer_dir, "< 2024")
    holdout = models_by_buyer(dealer_dir, "= 2024")
    recommended = recommendations(spark, dealer_dir)
    buyer_counts = Counter(model for models in purchased.values() for model in models)
    bestsellers = sorted(buyer_counts, key=lambda model: (-buyer_counts[model], model))
    hits = baseline_hits = 0
    for customer_id in purchased.keys() & holdout.keys():
        baseline = [
            model for model in bestsellers if model not in purchased[customer_id]
        ][:5]
        hits += not holdout[customer_id].isdisjoint(recommended[customer_id])
        baseline_hits += not holdout[customer_id].isdisjoint(baseline)
    assert hits > 1.5 * baseline_hits


def assert_well_segmented(rows):
    segments_pdf = pd.DataFrame(
        rows, columns=["id", "count", "price", "discount", "segment"]
    )
    features = segments_pdf[["price", "discount"]].assign(
        count=np.log(segments_pdf["count"])
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    price_quintiles = pd.qcut(segments_pdf.price.rank(method="first"), 5, labels=False)
    assert compute_inertia(segments_pdf.segment) <= compute_inertia(price_quintiles)


def test_segment_inertia_does_not_exceed_price_quintile_baseline(spark, data_dir):
    sql = f"""
        SELECT customer_id, count(*), avg(ln(price::DOUBLE)), avg(discount) FROM {DISTINCT_SALES_SQL}
        WHERE customer_id IS NOT NULL AND price > 0 AND discount BETWEEN 0 AND 100 GROUP BY 1"""
    rows = collect_tuples(queries.segment_customers(spark, data_dir))
    expected_features = {
        row[0]: pytest.approx(row[1:]) for row in sql_rows(data_dir, sql)
    }
    assert {row[0]: row[1:4] for row in rows} == expected_features
    assert_well_segmented(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_segments_customers_when_only_price_varies(spark, seed):
    rng = random.Random(seed)
    sales = [
        make_sale(n, customer=n, price=f"{math.exp(9 + rng.random()):.2f}")
        for n in range(1000)
    ]
    assert_well_segmented(
        collect_tuples(segment_customers(make_warehouse(spark, sales=sales)))
    )


def test_identical_customers_share_one_segment(spark):
    warehouse = make_warehouse(
        spark, sales=[make_sale(n, customer=n) for n in range(3)]
    )
    assert [row.segment for row in segment_customers(warehouse).collect()] == [1, 1, 1]


def test_all_segments_are_used_despite_outlier(spark):
    discounts = [n / 10_000 for n in range(200)] + [100.0]
    sales = [
        make_sale(n, customer=n, discount=discount)
        for n, discount in enumerate(discounts)
    ]
    assert_well_segmented(
        collect_tuples(segment_customers(make_warehouse(spark, sales=sales)))
    )
