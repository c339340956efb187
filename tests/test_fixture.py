"""The hand-worked marketplace: staging, marts, datasets and checks, value by value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchlens.plans import marts, quality, reports, staging
from tests.compare import assert_same_rows
from tests.fixture import Fixture


@pytest.fixture(scope="module")
def fx(spark):
    return Fixture(spark)


@pytest.fixture(scope="module")
def staged(fx):
    return staging.stg_orders(fx.orders), staging.stg_order_items(fx.items)


def test_stg_orders_fills_delivered_only(staged):
    orders, _ = staged
    rows = {r.order_id: r for r in orders.collect()}
    assert len(rows) == 15
    assert rows["o03"].order_delivered_customer_ts_utc == dt.datetime(2018, 2, 9)
    assert rows["o13"].order_delivered_customer_ts_utc is None


def test_stg_order_items_rules(staged):
    _, items = staged
    kept = sorted((r.order_id, r.order_item_id) for r in items.collect())
    assert len(kept) == 8
    assert ("o03", 1) not in kept and ("o04", 1) not in kept
    assert ("o02", 1) in kept and ("o99", 1) in kept


def test_stg_products_fallback(fx):
    rows = {r.product_id: r.product_category_name_en for r in staging.stg_products(fx.products, fx.translation).collect()}
    assert rows == {"p1": "furniture", "p2": "jogos", "p3": None}


def test_logistics_trims_the_slow_order(staged):
    le = marts.logistics_efficiency(*staged)
    got = {r.order_id: r for r in le.collect()}
    assert "o05" not in got and len(got) == 11
    o = got["o01"]
    assert (o.delivery_days_actual, o.delivery_days_estimated, o.latency_days) == (4.0, 9.0, -4.0)
    assert (o.latency_score, o.items_price_total, o.freight_total) == (1.0, 250.0, 25.0)
    assert o.freight_ratio == pytest.approx(0.1)
    assert got["o02"].latency_score == pytest.approx(7 / 9)
    assert got["o03"].freight_ratio is None and got["o03"].delivery_days_actual == 8.0
    assert got["o04"].latency_score is None and got["o04"].delivery_days_estimated == 0.0
    assert got["o06"].latency_score == pytest.approx(-1.5)
    assert got["o08"].freight_ratio is None


def test_review_vs_latency_and_scatter(fx, staged):
    rvl = marts.review_vs_latency(marts.logistics_efficiency(*staged), fx.reviews)
    scores = {r.order_id: r.review_score for r in rvl.collect()}
    assert len(scores) == 11
    assert scores["o01"] == 5.0 and scores["o02"] == 1.5 and scores["o08"] is None
    assert sorted(r.order_id for r in reports.review_latency(rvl).collect()) == ["o01", "o02", "o06", "o07"]


def test_geo_delay_sorted(fx, staged):
    geo = marts.geo_delivery_delay(staged[0], fx.customers)
    rows = [tuple(r) for r in reports.geo_delay(geo).collect()]
    assert_same_rows(rows, [("AM", 190.0, 1), ("RJ", 7 / 3, 3), ("SP", -4.0, 8)], ordered=True)


def test_funnel_and_sankey(staged):
    flow = marts.order_status_flow(staged[0])
    rows = [tuple(r) for r in reports.sankey_data(flow).collect()]
    assert rows == [("purchased", "shipped", 13), ("shipped", "delivered", 12)]


def test_funnel_empty_input_gives_null_counts(spark, staged):
    rows = marts.order_status_flow(staged[0].where(F.lit(False))).collect()
    assert [r.order_count for r in rows] == [None, None]


def test_seller_performance_counts_review_fanout(fx, staged):
    got = {r.seller_id: tuple(r)[1:] for r in marts.seller_performance(*staged, fx.reviews).collect()}
    assert_same_rows(
        [(k, *v) for k, v in got.items()],
        [
            ("s1", 5.0, 4.5, 1, 1, 2),
            ("s2", 8 / 3, 28 / 3, 3, 2, 3),
            ("s3", None, 200.0, 4, 3, 1),
            ("s4", 5.0, 7.0, 2, 1, 1),
        ],
    )


def test_seller_ranks_distributed_path_agrees(fx, staged):
    from dispatchlens.operators import ranking

    per_seller = marts.seller_performance(*staged, fx.reviews)
    forced = ranking.dense_rank(per_seller.drop("fulfillment_speed_rank"), "avg_delivery_days", "fulfillment_speed_rank")
    a = sorted((r.seller_id, r.fulfillment_speed_rank) for r in per_seller.collect())
    b = sorted((r.seller_id, r.fulfillment_speed_rank) for r in forced.collect())
    assert a == b


def test_customer_retention_gaps(fx, staged):
    got = {r.customer_unique_id: r for r in marts.customer_retention(staged[0], fx.customers).collect()}
    assert len(got) == 6 and "u8" not in got
    assert got["u1"].days_to_second_purchase == 29.0
    assert got["u3"].days_to_second_purchase == 14.0
    assert got["u7"].days_to_second_purchase == 0.0
    assert [got[u].has_second_purchase for u in ("u4", "u5", "u6")] == [False, False, False]


def test_quality_report_on_fixture(spark, fx, staged):
    orders, items = staged
    le = marts.logistics_efficiency(orders, items)
    models = {
        "staging.orders": orders,
        "staging.order_items": items,
        "staging.products": staging.stg_products(fx.products, fx.translation),
        "mart.logistics_efficiency": le,
        "mart.review_vs_latency": marts.review_vs_latency(le, fx.reviews),
        "mart.geo_delivery_delay": marts.geo_delivery_delay(orders, fx.customers),
        "mart.order_status_flow": marts.order_status_flow(orders),
        "mart.seller_performance": marts.seller_performance(orders, items, fx.reviews),
        "mart.customer_retention": marts.customer_retention(orders, fx.customers),
    }
    report = quality.quality_report(spark, models, raw_orders="fixture_missing.orders").collect()
    assert len(report) == 43
    failed = {(r.table_name, r.check_name, r.column_name): r.violations for r in report if not r.passed}
    assert failed == {
        ("staging.order_items", quality.ITEMS_HAVE_ORDERS, None): 1,
        ("mart.logistics_efficiency", "positive", "delivery_days_estimated"): 1,
        ("raw.tables_ready", quality.TABLE_EXISTS, None): 1,
    }


def test_checks_fail_on_broken_input(spark, fx):
    raw_items = staging.typed_items(fx.items)
    assert quality.freight_le_price(raw_items).first().violations == 1
    bad = fx.orders.union(
        spark.createDataFrame([("o01", "c01", "lost", None, None, None, None, None)], fx.orders.schema)
    )
    orders = staging.stg_orders(bad)
    assert quality.accepted_values(orders).first().violations == 1
    nn = quality.column_checks("t", orders, not_null=["order_purchase_ts_utc"], unique=["order_id"]).collect()
    assert [r.violations for r in nn] == [1, 1]
    unfilled = staging.stg_orders(
        spark.createDataFrame([("x", "c", "delivered", "2018-01-01 00:00:00", None, None, None, None)], fx.orders.schema)
    )
    assert quality.delivered_has_ts(unfilled).first().violations == 1
    untrimmed = marts.delivery_durations(staging.stg_orders(fx.orders))
    assert quality.no_outliers(untrimmed, staging.stg_orders(fx.orders)).first().violations == 1


def test_strict_parse_raises_and_lenient_gives_null(spark, fx):
    junk = spark.createDataFrame([("x", "c", "delivered", "junk", None, None, None, None)], fx.orders.schema)
    assert staging.stg_orders(junk, strict=False).first().order_purchase_ts_utc is None
    with pytest.raises(Exception):
        staging.stg_orders(junk).collect()


def test_one_delivered_order_keeps_its_row(spark, fx):
    one = spark.createDataFrame(
        [("x", "c", "delivered", "2018-01-01 00:00:00", None, None, "2018-01-03 00:00:00", "2018-01-05 00:00:00")],
        fx.orders.schema,
    )
    assert marts.logistics_efficiency(staging.stg_orders(one), staging.stg_order_items(fx.items)).count() == 1
