"""Predicted delivery days against the median on later orders, and what a prediction may know."""

from __future__ import annotations

import math
import statistics

from dispatchlens import jobs
from dispatchlens.plans import models
from dispatchlens.tables import Tables


def test_predictions_beat_the_median_on_later_orders(spark, folder_of):
    known = {r.order_id: r for r in jobs.logistics_efficiency(spark, folder_of("sf0.01")).collect() if r.delivery_days_actual is not None and r.order_purchase_ts_utc}
    later = {i: r.delivery_days_actual for i, r in known.items() if r.order_purchase_ts_utc.year >= 2023}
    usual = statistics.median(r.delivery_days_actual for i, r in known.items() if i not in later)
    found = {r.order_id: r.predicted_days for r in jobs.delivery_time_model(spark, folder_of("sf0.01")).collect()}
    assert found.keys() == later.keys() and len(later) >= 1000
    assert all(math.isfinite(p) and p >= 0 for p in found.values())
    assert sum(abs(found[i] - days) for i, days in later.items()) <= 0.93 * sum(abs(usual - days) for days in later.values())


def test_history_holds_only_what_had_arrived_before_the_month(spark):
    rows = [("s", "2022-01-05", "2022-01-20", 1.0), ("s", "2022-01-25", "2022-03-02", 5.0), ("s", "2022-05-01", "2022-05-09", 9.0)]
    examples = spark.createDataFrame(rows, "seller_id string, bought string, arrived string, took double").selectExpr(
        "seller_id", "took", "to_timestamp(bought) AS order_purchase_ts_utc", "to_timestamp(arrived) AS order_delivered_customer_ts_utc"
    )
    found = {r.month - 2022 * 12: (r.h_sum, r.h_n) for r in models._known_by_month(examples, ("seller_id",), "h").collect()}
    assert found == {2: (1.0, 1), 3: (1.0, 1), 4: (6.0, 2), 5: (6.0, 2), 6: (15.0, 3)}


def test_odd_rows_and_nothing_to_learn_from(spark, folder_of):
    t = Tables(spark, folder_of("sf0.001"))
    customers = t.customers.selectExpr("customer_id", "customer_state", "'AB12' AS customer_zip_code_prefix")
    marts = jobs.logistics(t), customers.limit(0), jobs.staged_items(t).limit(0), t.sellers.limit(0)
    found = models.delivery_time_model(*marts).collect()
    assert found and all(r.predicted_days >= 0 for r in found)
    assert {r.predicted_days for r in models.delivery_time_model(*marts, split="1999-01-01 00:00:00").collect()} == {0.0}
