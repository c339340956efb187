"""Spans of months answered from summaries, against all orders of each span."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dispatchlens import jobs
from dispatchlens.plans import rolling
from dispatchlens.tables import Tables


@pytest.mark.parametrize("months", [12, 3])
def test_spans_equal_the_orders_within_them(spark, folder_of, months):
    t = Tables(spark, folder_of("odd"))
    summaries = rolling.monthly_summaries(jobs.staged_orders(t), t.customers)
    found = {(r.month, r.customer_state): r for r in rolling.rolling_spans(summaries, months).collect()}
    rows = jobs.delivered_with_customer(spark, folder_of("odd")).where("order_purchase_ts_utc is not null")
    took = F.expr("unix_seconds(order_delivered_customer_ts_utc) - unix_seconds(order_purchase_ts_utc)").alias("seconds")
    rows = rows.select("customer_state", "customer_unique_id", F.year("order_purchase_ts_utc").alias("y"), F.month("order_purchase_ts_utc").alias("m"), took).collect()
    last = max(r.y * 12 + r.m - 1 for r in rows)
    spans = defaultdict(list)
    for r in rows:
        own = r.y * 12 + r.m - 1
        for month in range(own, min(last, own + months - 1) + 1):
            spans[f"{month // 12}-{month % 12 + 1:02d}", r.customer_state].append((float(int(r.seconds / 86400)), r.customer_unique_id))
    assert found.keys() == spans.keys()
    for key, own in spans.items():
        r, n, days = found[key], len(own), sorted(d for d, _ in own)
        assert r.delivered_orders == n
        assert r.approx_persons == pytest.approx(len({p for _, p in own}), rel=0.05)
        for value, q in ((r.p50_days, 0.5), (r.p90_days, 0.9)):
            ranks = [i + 1 for i, d in enumerate(days) if d == value]
            assert min(abs(rank / n - q) for rank in ranks) <= 0.01 + 1 / n
