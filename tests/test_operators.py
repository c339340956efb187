"""Distributed ranks, numbering and salted joins against plain single-window versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dispatchlens.operators.ranking import dense_rank, first_n, number_within_groups
from dispatchlens.operators.relational import salted_join, seller_orders
from dispatchlens.operators.stats import trim_upper_outliers
from dispatchlens.plans.marts import review_vs_latency


def _rows_with_hot_key(spark):
    # made-up purchases: person "hot" holds a third of all rows, with tied times
    rows = [("hot", i // 3, f"h{i}") for i in range(300)]
    rows += [(f"p{i % 97}", i % 11, f"o{i}") for i in range(600)]
    rows += [(None, 5, "n1"), (None, 5, "n2"), ("p1", None, "nullts")]
    return spark.createDataFrame(rows, "person string, ts long, order_id string")


def test_number_within_groups_equals_row_number(spark):
    df = _rows_with_hot_key(spark)
    got = number_within_groups(df, "person", ["ts", "order_id"], "n", num_partitions=7)
    w = Window.partitionBy("person").orderBy(F.col("ts").asc_nulls_first(), "order_id")
    want = df.withColumn("n", F.row_number().over(w).cast("long"))
    assert sorted(map(tuple, got.select("person", "ts", "order_id", "n").collect()), key=str) == sorted(
        map(tuple, want.select("person", "ts", "order_id", "n").collect()), key=str
    )


def test_dense_rank_paths_equal_window(spark):
    # made-up averages with many repeats and NULLs
    vals = [(f"s{i}", None if i % 17 == 0 else float(i % 13) / 2) for i in range(400)]
    df = spark.createDataFrame(vals, "seller string, v double")
    for descending in (False, True):
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
        want = sorted(
            map(tuple, df.withColumn("r", F.dense_rank().over(Window.orderBy(order)).cast("long")).collect())
        , key=str)
        for partitions in (1, 5):
            got = dense_rank(df, "v", "r", descending=descending, num_partitions=partitions)
            assert sorted(map(tuple, got.select("seller", "v", "r").collect()), key=str) == want


def test_first_n_keeps_two_earliest(spark):
    df = _rows_with_hot_key(spark).where(F.col("ts").isNotNull())
    got = first_n(df, "person", ["ts"], 2).groupBy("person").agg(F.count(F.lit(1)).alias("c"))
    assert {r.c for r in got.collect()} <= {1, 2}


def test_salted_join_equals_plain_join(spark):
    facts = _rows_with_hot_key(spark)
    dim = spark.createDataFrame([("hot", "SP"), ("p1", "RJ"), ("p2", None)], "person string, state string")
    a = sorted(map(tuple, salted_join(facts, dim, "person", "left", salts=4).collect()), key=str)
    b = sorted(map(tuple, facts.join(dim, "person", "left").collect()), key=str)
    assert a == b


def test_salted_join_never_broadcasts_the_repeated_side(spark):
    facts = _rows_with_hot_key(spark)
    dim = spark.createDataFrame([("hot", "SP"), ("p1", "RJ")], "person string, state string")
    for how in ("inner", "left"):
        plan = salted_join(facts, dim, "person", how)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _shuffles(spark, build):
    """How many shuffles a plan has when its tables are too large for a broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return build()._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_seller_orders_are_distinct_and_shuffled_once(spark):
    # made-up items: one order with two sellers, repeated items, and a NULL seller
    items = spark.createDataFrame([("s1", "o1"), ("s1", "o1"), ("s2", "o1"), (None, "o1"), (None, "o1"), ("s1", "o2")], "seller_id string, order_id string")
    got = seller_orders(items)
    assert got.columns == ["seller_id", "order_id"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, items.distinct().collect()), key=str)
    assert _shuffles(spark, lambda: seller_orders(items).join(items.select("order_id"), "order_id")) == 2


def test_reviewed_orders_are_shuffled_once(spark):
    # made-up rows: a repeated order, one with two delays, and one without a review
    late = spark.createDataFrame([("o1", 2), ("o1", 2), ("o2", 1), ("o2", 3), ("o3", 0), ("o4", None)], "order_id string, latency_days int")
    reviews = spark.createDataFrame([("o1", 5), ("o1", 4), ("o2", 1)], "order_id string, review_score int")
    got = review_vs_latency(late, reviews)
    assert sorted(map(tuple, got.collect())) == [("o1", 4.5, 2), ("o2", 1.0, 1), ("o2", 1.0, 3), ("o3", None, 0)]
    assert _shuffles(spark, lambda: review_vs_latency(late, reviews)) == 2


def test_trim_keeps_nulls_and_uses_baseline(spark):
    # made-up delivery days: one very slow value among many alike
    df = spark.createDataFrame([(float(x),) for x in [5] * 10 + [200]] + [(None,)], "d double")
    kept = [r.d for r in trim_upper_outliers(df, "d").collect()]
    assert 200.0 not in kept and None in kept and len(kept) == 11
