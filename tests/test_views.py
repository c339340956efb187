"""Staging views hold what the staging models return, and follow their tables without being published again."""

from __future__ import annotations

import pytest

from dispatchlens.plans import refresh, staging
from dispatchlens.session import new_work_dir
from dispatchlens.sources import catalog
from dispatchlens.tables import Tables
from tests.compare import assert_same_rows

TABLES = ("orders", "order_items", "products", "product_category_name_translation")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_equal_the_models_after_their_tables_were_replaced(spark, folder_of, folder):
    t = Tables(spark, folder_of(folder))
    for name in TABLES:
        catalog.write_table(getattr(t, name).limit(0), "viewed", name)
    published = refresh.publish_staging(spark, "viewed")
    assert [df.count() for df in published.values()] == [0, 0, 0]
    for name in TABLES:
        catalog.write_table(getattr(t, name), "viewed", name)
    models = {
        "staging_orders": staging.stg_orders(t.orders),
        "staging_order_items": staging.stg_order_items(t.order_items),
        "staging_products": staging.stg_products(t.products, t.product_category_name_translation),
    }
    for view, model in models.items():
        assert spark.table(view).schema.simpleString() == model.schema.simpleString()
        assert_same_rows(spark.table(view).collect(), model.collect())
    catalog.append_table(t.orders, "viewed", "orders")
    assert spark.table("staging_orders").count() == 2 * t.orders.count()


def test_a_view_of_files_sees_files_that_are_added(spark, folder_of):
    orders = Tables(spark, folder_of("sf0.001")).orders
    path = f"{new_work_dir(spark, 'viewed')}/orders"
    orders.write.parquet(path)
    catalog.publish_view(spark, "orders_of_files", staging.orders_query(f"parquet.`{path}`"))
    orders.write.mode("append").parquet(path)
    assert spark.table("orders_of_files").count() == 2 * orders.count()
