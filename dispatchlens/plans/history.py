"""What the feed of status changes tells: which way orders go, how long each step takes, and where they pile up.

The feed has one row per change, numbered within its order. Repeated rows are copies and count once. All steps keep the changes of
an order together after a single shuffle by ``order_id``; an order has few changes, so no task gathers much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.time import SECONDS_PER_HOUR, blank_to_null, parse_ts


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once, its time parsed, with the rows of an order in one partition."""
    rows = changes.select("order_id", "change_sequential", "order_status", parse_ts("changed_at").alias("changed_ts_utc"))
    return rows.repartition("order_id").dropDuplicates(["order_id", "change_sequential"])


def order_status_transitions(changes: DataFrame) -> DataFrame:
    """Per pair of statuses that follow each other in an order: transitions, orders, their share and the mean time in hours.

    Changes follow their numbers, whatever their times; statuses are compared as they are stored. ``share`` is taken of
    the orders that ever had the first status. Transitions without both times count, but not towards ``avg_hours``.
    """
    following = Window.partitionBy("order_id").orderBy("change_sequential")
    steps = distinct_changes(changes).select(
        "order_id",
        F.col("order_status").alias("source_status"),
        F.lead("order_status").over(following).alias("target_status"),
        F.lead("change_sequential").over(following).isNotNull().alias("followed"),
        (F.unix_seconds(F.lead("changed_ts_utc").over(following)) - F.unix_seconds("changed_ts_utc")).alias("seconds"),
    )
    # one row per order and pair first, so that distinct orders are a plain count
    per_order = steps.groupBy("order_id", "source_status", "target_status", "followed").agg(
        F.count(F.lit(1)).alias("times"), F.sum("seconds").alias("seconds"), F.count("seconds").alias("timed")
    )
    pairs = (
        per_order.where("followed")
        .groupBy("source_status", "target_status")
        .agg(
            F.sum("times").alias("transitions"),
            F.count(F.lit(1)).alias("orders"),
            (F.sum("seconds") / F.sum("timed") / SECONDS_PER_HOUR).alias("avg_hours"),
        )
    )
    had = per_order.groupBy("order_id", "source_status").agg(F.lit(1)).groupBy("source_status").agg(F.count(F.lit(1)).alias("had"))
    return pairs.join(had, "source_status").select(
        "source_status", "target_status", "transitions", "orders", (F.col("orders") / F.col("had")).alias("share"), "avg_hours"
    )


def daily_status_backlog(changes: DataFrame) -> DataFrame:
    """How many orders stood at each status at the end of every day, from the first change to the last.

    An order stands at the status of its highest-numbered change so far. A change therefore counts from its day until the
    first day with a higher-numbered one. Each change adds an order to its status on one day and takes it away on another; the
    running sum of these steps is the backlog, and only its few rows are spread over the calendar.
    """
    days = distinct_changes(changes).where(F.col("changed_ts_utc").isNotNull()).withColumn("day", F.to_date("changed_ts_utc"))
    later = Window.partitionBy("order_id").orderBy("change_sequential").rowsBetween(1, Window.unboundedFollowing)
    held = days.select("order_status", "day", F.min("day").over(later).alias("until")).where("until is null or day < until")
    steps = held.select("order_status", F.inline(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))))
    sums = steps.where("day is not null").groupBy("order_status", "day").agg(F.sum("n").alias("n"))
    # one row per status and day with a change
    by_day = Window.partitionBy("order_status").orderBy("day")
    last = days.agg(F.max("day")).scalar()
    levels = sums.select(
        "order_status", "day", F.sum("n").over(by_day).alias("orders"), F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("to")
    )
    return levels.where("orders > 0").select(F.explode(F.sequence("day", "to")).alias("day"), "order_status", "orders")


def status_feed_reconciliation(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Where the raw order table and the feed disagree: one row per order and issue, with what each of them says.

    ``no_order`` and ``no_history`` are orders that only one of them knows. ``status`` compares an order's status with that of its
    highest-numbered change, as stored. ``delivery_time`` compares the delivery times of delivered orders; where the order table
    has none, staging takes the estimate although the feed may know better. Both sides have one row per order when they meet.
    """
    known = orders.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.max(blank_to_null("order_delivered_customer_date")).alias("order_time")
    )
    number, arrival = F.col("change_sequential"), F.col("order_status") == "delivered"
    fed = changes.groupBy("order_id").agg(
        F.max_by("order_status", number).alias("last_status"),
        F.max_by(blank_to_null("changed_at"), F.when(arrival, number)).alias("feed_time"),
        F.max(arrival).alias("arrived"),
    )

    def issue(name: str, found: Column, order_value: Column, feed_value: Column) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("issue"), order_value.alias("order_value"), feed_value.alias("feed_value")))

    ours, theirs, nothing = F.col("order_status"), F.col("last_status"), F.lit(None).cast("string")
    late = (ours == "delivered") & F.col("arrived") & ~F.col("order_time").eqNullSafe(F.col("feed_time"))
    issues = F.array(
        issue("no_order", ours.isNull(), nothing, theirs),
        issue("no_history", theirs.isNull(), ours, nothing),
        issue("status", ours != theirs, ours, theirs),
        issue("delivery_time", late, F.col("order_time"), F.col("feed_time")),
    )
    return known.join(fed, "order_id", "full").select("order_id", F.inline(F.array_compact(issues)))
