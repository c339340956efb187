"""Hubs lie near the buyers, serve every order once, and go to different postcodes."""

from __future__ import annotations

import math

import pytest

from dispatchlens.plans import hubs
from dispatchlens.tables import Tables


def mean_distance(places, chosen):
    """Mean distance in km of all orders to the nearest of the ``chosen`` places."""

    def km(a, b):
        p, q = math.radians(a.lat), math.radians(b.lat)
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.lng - a.lng) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    return sum(a.orders * min(km(a, b) for b in chosen) for a in places) / sum(a.orders for a in places)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hubs_beat_the_busiest_postcodes_and_serve_all_orders(spark, folder_of, folder):
    t = Tables(spark, folder_of(folder))
    places = hubs.buyers_by_postcode(t.orders, t.customers, t.geolocation).collect()
    total = sum(p.orders for p in places)
    rows = hubs.delivery_hub_sites(t.orders, t.customers, t.geolocation).collect()
    assert len({r.hub_zip_code_prefix for r in rows}) == len(rows) == 5
    assert sum(r.orders for r in rows) == total
    mean = sum(r.orders * r.avg_distance_km for r in rows if r.orders) / total
    assert mean == pytest.approx(mean_distance(places, [p for p in places if p.prefix in {r.hub_zip_code_prefix for r in rows}]))
    busiest = sorted(places, key=lambda p: (-p.orders, p.prefix))[:5]
    assert mean <= 0.75 * mean_distance(places, busiest)


def test_separate_towns_get_a_hub_each(spark):
    # made-up towns: one large, four small and far away, each with a few postcodes around its middle one
    towns = [(0.0, 0.0, 5000), (-20.0, 10.0, 40), (15.0, -30.0, 40), (-5.0, 40.0, 40), (25.0, 25.0, 40)]
    rows = [(f"{i}{j}", lat + d, lng, n) for i, (lat, lng, n) in enumerate(towns) for j, d in enumerate((-0.1, 0.0, 0.1))]
    places = spark.createDataFrame(rows, "prefix string, lat double, lng double, orders long")
    assert sorted(r.prefix for r in hubs.hub_sites(places)) == ["01", "11", "21", "31", "41"]


def test_few_places_are_all_hubs_and_no_places_none(spark):
    orders = spark.createDataFrame([("a", "c1"), ("a", "c1"), ("b", "c2"), ("d", "c3"), ("e", "unknown")], "order_id string, customer_id string")
    customers = spark.createDataFrame([("c1", "100"), ("c2", "050"), ("c3", "999")], "customer_id string, customer_zip_code_prefix string")
    points = [("100", 1.0, 2.0), ("050", 1.0, 2.0)]
    geolocation = spark.createDataFrame(points, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    # both places are one point: the smaller postcode serves all orders
    found = hubs.delivery_hub_sites(orders, customers, geolocation).collect()
    assert sorted(map(tuple, found)) == [("050", 2, 0.0), ("100", 0, None)]
    assert hubs.delivery_hub_sites(orders.limit(0), customers, geolocation).count() == 0
