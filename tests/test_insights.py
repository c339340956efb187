"""Analyses on hand-worked rows."""

from __future__ import annotations

import pytest

from dispatchlens.plans.insights import category_review_gap, review_latency_correlation, review_score_model
from dispatchlens.plans.lineage import payments_vs_items


@pytest.mark.parametrize("points", [[(1, 4.0), (2, 4.0)], [(3, 1.0), (3, 5.0)], [(3, 1.0)], []])
def test_constant_inputs_have_no_correlation(spark, points):
    df = spark.createDataFrame(points, "latency_days long, review_score double")
    assert review_latency_correlation(df).first().correlation is None
    assert review_score_model(df).first().r_squared is None


def test_one_cent_apart_still_matches(spark):
    # made-up amounts that differ by exactly one cent, and by two
    orders = spark.createDataFrame([("a",), ("b",), ("c",)], "order_id string")
    items = spark.createDataFrame([("a", 100.0, 0.0), ("b", 10.0, 0.0), ("c", 10.0, 0.0)], "order_id string, price double, freight_value double")
    paid = spark.createDataFrame([("a", 100.01), ("b", 10.01), ("c", 10.02)], "order_id string, payment_value double")
    assert {r.order_id: r.matched for r in payments_vs_items(orders, items, paid).collect()} == {"a": True, "b": True, "c": False}


def test_review_gap_counts_an_order_once_per_category(spark):
    points = spark.createDataFrame([("a", 2, 1.0), ("b", -1, 5.0), ("c", 0, 4.0), ("d", 3, 2.0)], "order_id string, latency_days long, review_score double")
    items = spark.createDataFrame(
        [("a", "p"), ("a", "p"), ("a", "q"), ("b", "p"), ("c", "q"), ("d", "n"), ("d", "unknown")], "order_id string, product_id string"
    )
    products = spark.createDataFrame(
        [("p", "toys"), ("p", "toys"), ("q", "toys"), ("n", None)], "product_id string, product_category_name_en string"
    )
    rows = {tuple(r) for r in category_review_gap(points, items, products).collect()}
    assert rows == {("toys", 1, 2, 1.0, 4.5, 3.5), (None, 1, 0, 2.0, None, None)}
