"""Marts kept current batch by batch equal marts built from all rows, and a small batch reads and writes few parts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from dispatchlens.plans import incremental, refresh
from dispatchlens.sources import catalog
from dispatchlens.tables import PARQUET_NAMES, Tables
from tests.compare import assert_same_rows

PARTS = 6


def cut(df, n):
    """A table in ``n`` batches by a hash, so that orders, their customers and their items arrive in different ones."""
    at = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(at == i) for i in range(n)]


@pytest.fixture(scope="module")
def layers(spark, folder_of):
    t, own = Tables(spark, folder_of("odd")), uuid.uuid4().hex[:8]
    raw, mart, state = f"raw_{own}", f"mart_{own}", f"state_{own}"
    batches = {name: cut(getattr(t, name), 3) for name in incremental.BATCH_TABLES}
    for name in PARQUET_NAMES:
        catalog.write_table(batches[name][0] if name in batches else getattr(t, name), raw, name)
    incremental.start(spark, raw, mart, state, PARTS)
    for i in (1, 2):
        incremental.apply_batch(spark, {name: rows[i] for name, rows in batches.items()}, f"batch-{i}", raw, mart, state)
    return raw, mart, state


def assert_marts_equal_a_full_build(spark, raw, mart):
    refresh.mart_refresh(spark, raw, f"{mart}_full", f"{mart}_meta")
    for name in refresh.MART_NAMES:
        full = catalog.read_table(spark, f"{mart}_full", name)
        assert spark.table(f"{mart}.{name}").dtypes == full.dtypes
        assert_same_rows(spark.table(f"{mart}.{name}").collect(), full.collect())


def test_marts_after_batches_equal_a_full_build(spark, layers):
    assert_marts_equal_a_full_build(spark, *layers[:2])


def test_a_small_batch_touches_few_parts_and_counts_once(spark, layers):
    raw, mart, state = layers
    order = catalog.read_table(spark, raw, "orders").where("order_status = 'shipped'").limit(1)
    row = order.collect()
    review = spark.createDataFrame([("new", row[0].order_id, 1)], "review_id string, order_id string, review_score long")
    reviews = catalog.read_table(spark, raw, "order_reviews")
    review = review.select(*(F.col(c).cast(kind) if c in review.columns else F.lit(None).cast(kind).alias(c) for c, kind in reviews.dtypes))
    batch = {"orders": spark.createDataFrame(row, order.schema), "order_reviews": review}
    for _ in range(2):
        incremental.apply_batch(spark, batch, "late", raw, mart, state)
    for table in ("scored_orders", "reviewed_orders", "sellers", "persons"):
        written = {r._part for r in spark.table(f"{state}.{table}").where("_load = 'late'").select("_part").distinct().collect()}
        assert len(written) <= 1, table
    assert catalog.read_table(spark, raw, "order_reviews").count() == reviews.count()
    assert_marts_equal_a_full_build(spark, raw, mart)


def test_a_layer_in_use_is_not_started_again(spark, layers):
    with pytest.raises(ValueError, match="in use"):
        incremental.start(spark, layers[0], layers[1], layers[2])


def test_stored_state_holds_only_what_the_marts_read(spark, layers):
    unread = {"order_approved_ts_utc", "order_delivered_carrier_ts_utc"}
    for table, more in (("orders", set()), ("customer_orders", {"order_id"}), ("purchases", {"order_id", "customer_id"})):
        assert not (unread | more) & set(spark.table(f"{layers[2]}.{table}").columns), table
