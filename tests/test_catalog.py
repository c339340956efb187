"""Stored tables: repeated appends, replaced buckets and order files that arrive in two waves."""

from __future__ import annotations

import pytest

from dispatchlens.session import new_work_dir
from dispatchlens.sources import catalog
from dispatchlens.streaming.streams import ORDERS_SCHEMA, ingest_order_files


def _ids(spark, name):
    return sorted(r.id for r in catalog.read_table(spark, "stored", name).collect())


@pytest.mark.parametrize("buckets", [None, ("id", 3)])
def test_named_load_is_appended_once(spark, buckets):
    name = "loads_bucketed" if buckets else "loads"
    catalog.write_table(spark.range(4), "stored", name, buckets)
    for load, start in (("monday", 4), ("monday", 4), ("tuesday", 6), ("monday", 4)):
        catalog.append_table(spark.range(start, start + 2), "stored", name, load)
    assert _ids(spark, name) == list(range(8))
    assert catalog.read_table(spark, "stored", name).where("id = 5").count() == 1


def test_load_stopped_partway_is_completed_by_a_repetition(spark):
    catalog.write_table(spark.range(1), "stored", "half_loaded")
    catalog.append_table(spark.range(1, 9).repartition(4), "stored", "half_loaded", "batch")
    # a run that stopped early would leave fewer rows
    catalog.append_table(spark.range(1, 3), "stored", "half_loaded", "batch")
    assert _ids(spark, "half_loaded") == [0, 1, 2]
    catalog.append_table(spark.range(1, 9).repartition(4), "stored", "half_loaded", "batch")
    catalog.append_table(spark.range(9, 11), "stored", "half_loaded")
    assert _ids(spark, "half_loaded") == list(range(11))
    catalog.write_table(spark.range(2), "stored", "half_loaded")
    assert _ids(spark, "half_loaded") == [0, 1]


def test_load_names_are_checked(spark):
    catalog.write_table(spark.range(1), "stored", "named")
    with pytest.raises(ValueError, match="name for a load"):
        catalog.append_table(spark.range(1), "stored", "named", "../else")


def test_bucketed_table_is_replaced_by_new_rows(spark):
    for n, buckets in ((3, 2), (5, 2), (7, 4)):
        catalog.write_table(spark.range(n), "stored", "bucketed", ("id", buckets))
        assert _ids(spark, "bucketed") == list(range(n))


def test_order_files_reach_the_stored_orders_once(spark):
    work = new_work_dir(spark, "landing")
    catalog.write_table(spark.createDataFrame([("old", *[None] * 7)], ORDERS_SCHEMA), "stored", "orders")
    for wave in ("a", "b"):
        rows = spark.createDataFrame([(f"{wave}{i}", "c", *[None] * 6) for i in range(3)], ORDERS_SCHEMA)
        rows.coalesce(1).write.option("header", True).csv(f"{work}/landing/{wave}")
        for _ in range(2):
            got = ingest_order_files(spark, f"{work}/landing/*", f"{work}/checkpoint", "stored")
    assert sorted(r.order_id for r in got.collect()) == ["a0", "a1", "a2", "b0", "b1", "b2", "old"]


@pytest.mark.parametrize("buckets", [None, ("id", 2)])
def test_stored_tables_are_compressed_whoever_adds_rows(spark, buckets):
    name = "small_bucketed" if buckets else "small"
    catalog.write_table(spark.range(4), "stored", name, buckets)
    catalog.append_table(spark.range(4, 6), "stored", name)
    catalog.append_table(spark.range(6, 8), "stored", name, "later")
    files = catalog.read_table(spark, "stored", name).inputFiles()
    assert files and all(".zstd." in f for f in files)
    assert _ids(spark, name) == list(range(8))
