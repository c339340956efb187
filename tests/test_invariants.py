"""Laws the marts obey whatever the data: partitioning, subsets, funnel order, rank gaps."""

from __future__ import annotations

import pytest

from dispatchlens import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", ["logistics_efficiency", "seller_performance", "customer_retention", "purchase_sequence"])
def test_results_do_not_depend_on_partitioning(spark, folder_of, name):
    path = folder_of("odd")
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(job(spark, path))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _rows(job(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_orders_are_logistics_orders(spark, folder_of, folder):
    path = folder_of(folder)
    le = {r.order_id for r in jobs.logistics_efficiency(spark, path).select("order_id").collect()}
    rvl = {r.order_id for r in jobs.review_vs_latency(spark, path).select("order_id").collect()}
    assert rvl <= le


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_first_edge_at_least_second(spark, folder_of, folder):
    rows = {(r.source_status, r.target_status): r.order_count for r in jobs.order_status_flow(spark, folder_of(folder)).collect()}
    assert rows[("purchased", "shipped")] >= rows[("shipped", "delivered")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seller_ranks_have_no_gaps(spark, folder_of, folder):
    rows = jobs.seller_performance(spark, folder_of(folder)).collect()
    for col in ("fulfillment_speed_rank", "review_score_rank"):
        ranks = sorted({getattr(r, col) for r in rows})
        assert ranks == list(range(1, len(ranks) + 1))


def test_sorted_datasets_are_sorted(spark, folder_of):
    path = folder_of("sf0.01")
    delays = [r.avg_delay_days for r in jobs.geo_delay(spark, path).collect()]
    assert delays == sorted(delays, reverse=True)
    edges = [(r.source, r.target) for r in jobs.sankey_data(spark, path).collect()]
    assert edges == sorted(edges)
