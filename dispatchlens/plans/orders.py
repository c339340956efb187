"""One row per order: all that is known about it in one place, and how busy its sellers were when it was bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions import elapsed_hours
from dispatchlens.functions.places import STATE_CODES
from dispatchlens.operators.relational import delivered, salted_join, seller_orders
from dispatchlens.plans.insights import postcode_points


def enriched_orders(orders: DataFrame, customers: DataFrame, geolocation: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each staged order once, with its customer, the mean point of the customer's postcode and a summary of its reviews.

    Orders of unknown customers, and of those whose state is not exactly a valid code, are left out. An order without reviews has 0 of
    them and no score; a postcode without points has no coordinates.
    """
    people = customers.where(F.col("customer_state").isin(STATE_CODES)).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    # many customers share a busy postcode
    points = postcode_points(geolocation).withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix")
    placed = salted_join(people, points, "customer_zip_code_prefix", "left")
    scores = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    rows = orders.dropDuplicates(["order_id"]).join(scores, "order_id", "left").join(placed, "customer_id")
    return rows.select(
        "order_id",
        "order_status",
        "order_purchase_ts_utc",
        "order_delivered_customer_ts_utc",
        "order_estimated_delivery_ts_utc",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        F.col("lat").alias("customer_lat"),
        F.col("lng").alias("customer_lng"),
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "avg_review_score",
    )


def seller_open_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and delivered order: the seller's other orders that were bought but not yet handed over when it was bought.

    An order opens just after its purchase and closes when the carrier takes it, so ``open_orders`` is a running sum of
    openings and closings. The sum runs within each day and starts from the total of the seller's earlier days: a seller with a large
    share of all orders is spread over as many tasks as there are days. Orders without both times are left out.
    """
    bought, handed = F.unix_seconds("order_purchase_ts_utc"), F.unix_seconds("order_delivered_carrier_ts_utc")
    times = delivered(orders).dropDuplicates(["order_id"]).select(
        "order_id",
        bought.alias("bought"),
        handed.alias("handed"),
        elapsed_hours("order_purchase_ts_utc", "order_delivered_carrier_ts_utc").alias("handover_hours"),
    ).where("bought is not null and handed is not null")
    rows = seller_orders(items).join(times, "order_id")
    # closings stand at even places and openings at odd ones, so that a purchase sees what closed at its second, not what opened then;
    # an order handed over before its purchase was never open
    opening = F.struct((2 * F.col("bought") + 1).alias("at"), F.when(F.col("handed") > F.col("bought"), 1).otherwise(0).alias("step"), F.lit(True).alias("order"))
    closing = F.struct((2 * F.col("handed")).alias("at"), F.lit(-1).alias("step"), F.lit(False).alias("order"))
    events = rows.select(
        "seller_id", "order_id", "handover_hours", F.inline(F.when(F.col("handed") > F.col("bought"), F.array(opening, closing)).otherwise(F.array(opening)))
    ).withColumn("day", F.floor(F.col("at") / (2 * 86400)))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("seller_id", "day").agg(F.sum("step").alias("step"))
    before = days.select("seller_id", "day", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("open_before"))
    so_far = Window.partitionBy("seller_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = events.withColumn("open_today", F.coalesce(F.sum("step").over(so_far), F.lit(0))).where(F.col("order"))
    return within.join(before, ["seller_id", "day"]).select(
        "seller_id", "order_id", (F.col("open_before") + F.col("open_today")).alias("open_orders"), "handover_hours"
    )
