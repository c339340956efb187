"""Approximate, sampled and learnt queries against exact brute-force answers."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dispatchlens import jobs
from dispatchlens.plans import lineage, models


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_persons_within_five_percent(spark, folder_of, folder):
    path = folder_of(folder)
    got = {r.customer_state: r for r in jobs.approx_distinct_buyers_by_state(spark, path).collect()}
    cust = spark.read.parquet(f"{path}/customers.parquet")
    exact = cust.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_unique_id").alias("persons")
    )
    for r in exact.collect():
        g = got[r.customer_state]
        assert g.customer_rows == r.rows
        assert abs(g.approx_persons - r.persons) <= 0.05 * r.persons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_condition(spark, folder_of, folder):
    path = folder_of(folder)
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, path).collect()}
    t = jobs._tables(spark, path)
    from dispatchlens.plans.marts import delivered_with_customer
    from dispatchlens.functions import elapsed_days

    d = delivered_with_customer(jobs.staged_orders(t), t.customers).where(F.col("order_purchase_ts_utc").isNotNull())
    per_state = {}
    for r in d.select("customer_state", elapsed_days("order_purchase_ts_utc", "order_delivered_customer_ts_utc").alias("d")).collect():
        per_state.setdefault(r.customer_state, []).append(r.d)
    for state, values in per_state.items():
        values.sort()
        n = len(values)
        g = got[state]
        assert g.delivered_orders == n
        for q, v in ((0.5, g.p50_days), (0.9, g.p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01 + 1 / n


def test_sample_is_deterministic_and_sized(spark, folder_of):
    path = folder_of("sf0.1")
    full = jobs.review_latency(spark, path)
    n = full.count()
    a = sorted(r.order_id for r in jobs.review_latency_sample(spark, path).collect())
    b = sorted(r.order_id for r in jobs.review_latency_sample(spark, path).collect())
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 0.01 * n) <= max(10, 4 * math.sqrt(0.01 * n))
    assert set(a) <= {r.order_id for r in full.select("order_id").collect()}


def _brute_trim(values, sigmas=3.0):
    out, cur = [], list(values)
    while cur:
        mu = sum(cur) / len(cur)
        if len(cur) < 2:
            out.append((len(cur), mu, None, None, 0))
            break
        sd = statistics.stdev(cur)
        cut = mu + sigmas * sd
        kept = [v for v in cur if v <= cut]
        out.append((len(cur), mu, sd, cut, len(cur) - len(kept)))
        if len(kept) == len(cur):
            break
        cur = kept
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_iterative_trim_matches_brute_force(spark, folder_of, folder):
    path = folder_of(folder)
    got = jobs.iterative_outlier_trim(spark, path).orderBy("iteration").collect()
    hist = lineage.delivery_days_histogram(jobs.staged_orders(jobs._tables(spark, path))).collect()
    values = [r.days for r in hist for _ in range(r.rows)]
    want = _brute_trim(values)
    assert len(got) == len(want) and got[-1].rows_removed == 0
    for g, (n, mu, sd, cut, removed) in zip(got, want):
        assert g.rows_in == n and g.rows_removed == removed
        assert g.mean_days == pytest.approx(mu, rel=1e-12)
        assert (g.stddev_days is None) == (sd is None)
        if sd is not None:
            assert g.stddev_days == pytest.approx(sd, rel=1e-9)
            assert g.cutoff_days == pytest.approx(cut, rel=1e-9)


def test_late_delivery_model_held_out_auc(spark, folder_of):
    t = jobs._tables(spark, folder_of("sf0.01"))
    scored = models.late_delivery_model(jobs.logistics(t), t.customers, jobs.staged_items(t))
    rows = scored.select("late_probability").collect()
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.70


def test_city_names_differing_in_accents_case_space_share_a_name(spark):
    # made-up spellings of one city
    df = spark.createDataFrame([("São Paulo",), ("SAO  PAULO ",), (" sao paulo",), ("São Paulo",)], "c string")
    from dispatchlens.functions import normalize_city

    assert {r.n for r in df.select(normalize_city(F.col("c")).alias("n")).collect()} == {"sao paulo"}
