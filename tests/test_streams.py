"""Streams over a table stored as one file or as a folder of part files, and over runs without new files."""

from __future__ import annotations

import pytest

from dispatchlens import jobs
from dispatchlens.session import new_work_dir
from dispatchlens.streaming import streams
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def split(spark, folder_of, tmp_path_factory):
    """The small tables, with orders and items in several part files."""
    out = str(tmp_path_factory.mktemp("split"))
    for table, parts in (("shop_orders", 3), ("order_items", 3), ("customers", 1)):
        spark.read.parquet(f"{folder_of('sf0.001')}/{table}.parquet").repartition(parts).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize(("stream", "batch"), [("status_flow_stream", "order_status_flow"), ("geo_delay_stream", "geo_delivery_delay")])
def test_stream_equals_batch_for_either_layout(spark, folder_of, split, stream, batch):
    want = getattr(jobs, batch)(spark, folder_of("sf0.001"))
    for folder in (folder_of("sf0.001"), split):
        got = getattr(jobs, stream)(spark, folder)
        assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_restart_without_new_files_keeps_the_result(spark, split):
    work = new_work_dir(spark, "restart")
    run = lambda: streams.status_flow_stream(
        spark, streams.parquet_stream(spark, split, "shop_orders", streams.ORDERS_SCHEMA), f"{work}/result", f"{work}/checkpoint"
    ).collect()
    first = run()
    assert len(first) == 2
    assert_same_rows(run(), first)


def test_items_stream_keeps_one_row_per_order_line(spark, split):
    lines = spark.read.parquet(f"{split}/order_items.parquet").select("order_id", "order_item_id").distinct().count()
    assert jobs.items_stream_dedup(spark, split).count() == lines
