"""Keys that were added, removed or changed between two versions, and the report of a refresh."""

from __future__ import annotations

from dispatchlens.plans import refresh
from dispatchlens.plans.changes import changed_keys
from dispatchlens.sources import catalog
from dispatchlens.tables import PARQUET_NAMES, Tables

KIND = "k string, n long, x double"


def test_keys_are_compared_with_all_their_rows(spark):
    old = [("same", 1, 0.1), ("near", 1, 1.0), ("gone", 1, 1.0), (None, 1, None), ("twice", 1, 1.0), ("twice", 1, 1.0), ("moved", 1, 2.0), ("moved", 2, 1.0)]
    new = [("same", 1, 0.1), ("near", 1, 1.0 + 1e-12), ("come", 1, 1.0), (None, 1, None), ("twice", 1, 1.0), ("moved", 1, 1.0), ("moved", 2, 2.0)]
    a, b = spark.createDataFrame(old, KIND), spark.createDataFrame(new, KIND)
    assert tuple(changed_keys(a, b, ["k"]).first()) == (1, 1, 2, 3)
    assert tuple(changed_keys(b, a, ["k"]).first()) == (1, 1, 2, 3)
    assert tuple(changed_keys(a, a, ["k"]).first()) == (0, 0, 0, 6)
    assert tuple(changed_keys(a.limit(0), b, ["k"]).first()) == (6, 0, 0, 0)
    assert tuple(changed_keys(a, a.withColumn("more", a.n), ["k"]).first()) == (0, 0, 6, 0)
    assert tuple(changed_keys(a.select("k"), a.select("k"), ["k"]).first()) == (0, 0, 0, 6)


def test_a_refresh_reports_what_it_changes(spark, folder_of):
    t = Tables(spark, folder_of("sf0.001"))
    for name in PARQUET_NAMES:
        catalog.write_table(getattr(t, name), "compared_raw", name)
    first = refresh.mart_change_report(spark, "compared_raw", "compared").collect()
    assert all(r.keys_added > 0 and r.keys_removed == r.keys_changed == r.keys_unchanged == 0 for r in first)
    again = {r.table_name: r for r in refresh.mart_change_report(spark, "compared_raw", "compared").collect()}
    assert all(r.keys_unchanged > 0 and r.keys_added == r.keys_removed == r.keys_changed == 0 for r in again.values())
    states = t.customers.where("customer_state = 'SP'").select("customer_id")
    catalog.write_table(t.orders.join(states, "customer_id", "left_anti"), "compared_raw", "orders")
    less = {r.table_name: r for r in refresh.mart_change_report(spark, "compared_raw", "compared").collect()}
    assert tuple(less["compared.geo_delivery_delay"])[1:4] == (0, 1, 0)
    assert less["compared.order_status_flow"].keys_changed == 2
