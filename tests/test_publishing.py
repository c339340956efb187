"""Marts that fail their checks keep the rows they had."""

from __future__ import annotations

import pytest

from dispatchlens.plans import refresh
from dispatchlens.sources import catalog
from tests.fixture import Fixture


@pytest.fixture(scope="module")
def stored(spark):
    """The hand-worked marketplace as a raw layer of its own, without the order that was promised within a day."""
    fx = Fixture(spark)
    frames = {
        "orders": fx.orders.where("order_id != 'o04'"), "order_items": fx.items, "customers": fx.customers, "order_reviews": fx.reviews, "products": fx.products,
        "product_category_name_translation": fx.translation,
    }
    for name in ("order_payments", "sellers", "geolocation"):
        frames[name] = spark.range(0)
    for name, df in frames.items():
        catalog.write_table(df, "shop", name)
    return frames


def test_refused_marts_keep_their_rows(spark, stored):
    def publish():
        return {r.table_name.removeprefix("shown."): (r.failed_checks, r.published, r.row_count) for r in refresh.checked_mart_publish(spark, "shop", "shown").collect()}

    first = publish()
    assert first == publish()
    assert all(published for _, published, _ in first.values()), first
    before = {name: sorted(map(str, catalog.read_table(spark, "shown", name).collect())) for name in refresh.MART_NAMES}
    # an order delivered on the day it was bought has no positive delivery time
    quick = ("o90", "c01", "delivered", "2018-05-01 00:00:00", None, None, "2018-05-01 09:00:00", "2018-05-09 00:00:00")
    catalog.append_table(spark.createDataFrame([quick], stored["orders"].schema), "shop", "orders")
    second = publish()
    assert {name for name, (_, published, _) in second.items() if not published} == {"logistics_efficiency", "review_vs_latency"}
    assert second["logistics_efficiency"][0] == 1 and second["review_vs_latency"][0] == 0
    for name in refresh.MART_NAMES:
        now = sorted(map(str, catalog.read_table(spark, "shown", name).collect()))
        assert len(now) == second[name][2]
        if not second[name][1]:
            assert now == before[name]
    assert catalog.read_table(spark, "shown", "order_status_flow").where("target_status = 'delivered'").first().order_count == 12
