"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from forecourt.reports import queries
from tests.support import sql_rows, collect_tuples

SALES_JOIN_SQL = (
    "car_sales JOIN car_models USING (model_id) JOIN car_brands USING (brand_id)"
)


@pytest.fixture(params=["dealer_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_frequent_phones_match_exact_counts(spark, data_dir):
    statement = """SELECT trim(phone, ' ') AS p, count(*) FROM feed_staging
                   WHERE p NOT IN ('', 'null') GROUP BY p"""
    counts = dict(sql_rows(data_dir, statement))
    total = sum(counts.values())
    expected = {phone: count for phone, count in counts.items() if 100 * count >= total}
    assert (
        dict(collect_tuples(queries.approx_frequent_phones(spark, data_dir)))
        == expected
    )


def test_buyers_by_brand_and_year_within_tolerance(spark, data_dir):
    statement = f"""
        SELECT DISTINCT brand_name, year(sale_date),
               count(DISTINCT customer_id) OVER (PARTITION BY brand_name, year(sale_date)),
               count(DISTINCT customer_id) OVER (PARTITION BY brand_name ORDER BY year(sale_date))
        FROM {SALES_JOIN_SQL} WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL"""
    counts = sql_rows(data_dir, statement)
    expected = {row[:2]: pytest.approx(row[2:], rel=0.03, abs=1) for row in counts}
    estimates = collect_tuples(queries.approx_buyers_by_brand_year(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_list_price_quantiles_within_rank_error(spark, data_dir):
    statement = f"""SELECT origin_country, list_sort(list(price::DOUBLE / (1 - discount / 100)))
                    FROM {SALES_JOIN_SQL} WHERE price > 0 AND discount >= 0 AND discount < 100 GROUP BY 1"""
    sorted_prices = dict(sql_rows(data_dir, statement))
    rows = collect_tuples(queries.approx_list_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        origin: len(v) for origin, v in sorted_prices.items()
    }
    for origin, count, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_prices[origin][min_rank - 1]
                <= estimate
                <= sorted_prices[origin][max_rank - 1]
            )
