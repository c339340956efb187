"""Physical plans of the order-level jobs stay JVM-side and never funnel into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dispatchlens import jobs

ORDER_LEVEL = [
    "stg_orders",
    "logistics_efficiency",
    "review_vs_latency",
    "geo_delivery_delay",
    "order_status_flow",
    "customer_retention",
    "customer_lifetime_value",
    "category_delivery_performance",
    "delivery_distance",
    "payments_vs_items",
    "check_no_outliers",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ORDER_LEVEL)
def test_no_python_and_no_global_window(spark, folder_of, name):
    plan = _plan(getattr(jobs, name)(spark, folder_of("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\],", plan)


def test_scan_reads_only_needed_columns_and_pushes_status(spark, folder_of):
    plan = _plan(jobs.geo_delivery_delay(spark, folder_of("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    assert "order_approved_at" not in plan and "customer_city" not in plan


def test_bucketed_order_tables_join_without_shuffle(spark, folder_of):
    from dispatchlens.plans import marts
    from dispatchlens.sources import catalog

    folder = folder_of("sf0.001")
    le = jobs.logistics_efficiency(spark, folder)
    catalog.write_table(le, "plan_test", "logistics_efficiency", ("order_id", 4))
    catalog.write_table(spark.read.parquet(f"{folder}/order_reviews.parquet"), "plan_test", "order_reviews", ("order_id", 4))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rvl = marts.review_vs_latency(
            catalog.read_table(spark, "plan_test", "logistics_efficiency"),
            catalog.read_table(spark, "plan_test", "order_reviews"),
        )
        plan = _plan(rvl)
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        assert rvl.count() == jobs.review_vs_latency(spark, folder).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
