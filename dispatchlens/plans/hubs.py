"""Where to put delivery hubs: postcodes that lie as near to all buyers as possible.

Orders are counted per postcode first, so the search runs over one row for each postcode however many orders there are. It improves
several starts at once, each pass being one aggregate that returns a row for each hub.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dispatchlens.functions import haversine_km
from dispatchlens.plans.insights import postcode_points
from dispatchlens.session import checkpointed

STARTS = 8
PASSES = 8
#: Added to distances (in earth radii, about 6 km) when hubs move, so that a hub doesn't stick to the postcode where it stands.
BLUR = 1e-3
AXES = ("x", "y", "z")
SITE = ("prefix", "lat", "lng")
SITES = "array<struct<prefix: string, lat: double, lng: double>>"


def buyers_by_postcode(orders: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``prefix``, its mean point and its distinct ``orders``, whatever their status; postcodes without a point are left out."""
    bought = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    counts = bought.join(customers, "customer_id").groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).agg(F.count(F.lit(1)).alias("orders"))
    placed = counts.join(postcode_points(geolocation), "zip_code_prefix").where("lat is not null and lng is not null")
    return placed.select(F.col("zip_code_prefix").alias("prefix"), "lat", "lng", "orders")


def _gap(hub: Column) -> Column:
    """Straight-line distance between a place and a hub on the unit sphere."""
    return F.sqrt(sum((F.col(a) - hub[a]) * (F.col(a) - hub[a]) for a in AXES))


def _constant(value: list, kind: str) -> Column:
    """A list as a constant column, which Spark evaluates once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _served(places: DataFrame, hubs: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each place with the nearest of ``hubs`` (prefix, lat, lng); of equally near ones that with the smallest prefix."""
    near = F.array_min(
        F.transform(hubs, lambda h: F.struct(haversine_km(F.col("lat"), F.col("lng"), h["lat"], h["lng"]).alias("km"), h["prefix"].alias("hub")))
    )
    return places.select(*keep, "orders", near.alias("near")).select(*keep, "orders", "near.*")


def hub_sites(places: DataFrame, hubs: int = 5) -> list[Row]:
    """The rows of ``places`` to build hubs at: as many as asked for, or all if there are fewer.

    Each start draws places one by one, by their orders times the distance to those drawn before. A pass then gives every place to its
    nearest hub and moves each hub towards the point with the smallest total distance to its orders. In the end each hub goes to the
    nearest postcode that is still free, and the start with the smallest mean distance wins. The draw depends on the postcodes alone, so that a repeated run chooses the same.
    """
    few = places.select("prefix", "lat", "lng").limit(hubs + 1).collect()
    if len(few) <= hubs:
        return few
    lat, lng = F.radians("lat"), F.radians("lng")
    ball = places.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})
    centres: dict[tuple[int, int], Row] = {}

    def by_start() -> DataFrame:
        """Each place once for every start, with the hubs that this start has so far."""
        found = [{"start": s, "hubs": [{"hub": h, **{a: r[a] for a in AXES}} for (t, h), r in centres.items() if t == s]} for s in range(STARTS)]
        return ball.select("*", F.inline(_constant(found, "array<struct<start: int, hubs: array<struct<hub: int, x: double, y: double, z: double>>>>")))

    for hub in range(hubs):
        luck = (F.pmod(F.xxhash64("prefix", "start", F.lit(hub)), F.lit(1 << 40)) + 1) / (1 << 40)
        gap = F.greatest(F.coalesce(F.array_min(F.transform("hubs", _gap)), F.lit(1.0)), F.lit(1e-9))
        drawn = F.min_by(F.struct(*AXES), F.struct(-F.log(luck) / F.col("orders") / gap, "prefix")).alias("at")
        centres |= {(r.start, hub): r for r in by_start().groupBy("start").agg(drawn).select("start", "at.*").collect()}
    for _ in range(PASSES):
        near = F.array_min(F.transform("hubs", lambda h: F.struct(_gap(h).alias("gap"), h["hub"].alias("hub"))))
        pull = by_start().select("start", *AXES, "orders", near.alias("near")).withColumn("pull", F.col("orders") / (F.col("near.gap") + BLUR))
        moved = pull.groupBy("start", F.col("near.hub").alias("hub")).agg(*((F.sum(F.col("pull") * F.col(a)) / F.sum("pull")).alias(a) for a in AXES))
        centres |= {(r.start, r.hub): r for r in moved.collect()}
    # of the postcodes nearest to a hub, as many as there are hubs: one of them is free
    each = by_start().withColumn("at", F.explode("hubs")).select("prefix", "lat", "lng", "start", "at.hub", _gap(F.col("at")).alias("gap"))
    rank = F.row_number().over(Window.partitionBy("start", "hub").orderBy("gap", "prefix"))
    nearest = each.withColumn("rank", rank).where(F.col("rank") <= hubs).collect()
    chosen: list[dict[int, Row]] = [{} for _ in range(STARTS)]
    for r in sorted(nearest, key=lambda r: (r.start, r.hub, r.rank)):
        if r.hub not in chosen[r.start] and all(r.prefix != other.prefix for other in chosen[r.start].values()):
            chosen[r.start][r.hub] = r
    options = [{"start": s, "sites": [{c: r[c] for c in SITE} for r in taken.values()]} for s, taken in enumerate(chosen)]
    tried = _served(places.select("*", F.inline(_constant(options, f"array<struct<start: int, sites: {SITES}>>"))), F.col("sites"), ("start",))
    best = tried.groupBy("start").agg(F.sum(F.col("orders") * F.col("km")).alias("km")).orderBy("km", "start").first().start
    return list(chosen[best].values())


def delivery_hub_sites(orders: DataFrame, customers: DataFrame, geolocation: DataFrame, hubs: int = 5) -> DataFrame:
    """Per chosen hub: the orders it serves, being the nearest one, and their mean distance to it in km."""
    places = checkpointed(buyers_by_postcode(orders, customers, geolocation))
    sites = [{c: r[c] for c in SITE} for r in hub_sites(places, hubs)]
    served = _served(places, _constant(sites, SITES)).groupBy(F.col("hub").alias("hub_zip_code_prefix")).agg(
        F.sum("orders").alias("orders"), (F.sum(F.col("orders") * F.col("km")) / F.sum("orders")).alias("avg_distance_km")
    )
    chosen = places.where(F.col("prefix").isin([s["prefix"] for s in sites])).select(F.col("prefix").alias("hub_zip_code_prefix"))
    return chosen.join(served, "hub_zip_code_prefix", "left").select("hub_zip_code_prefix", F.coalesce("orders", F.lit(0)).alias("orders"), "avg_distance_km")
