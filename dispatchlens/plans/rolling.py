"""Buyers and delivery days over any span of months, from one small stored summary per state and month.

Distinct persons can't be added up over months, and neither can quantiles, but their summaries can: a HyperLogLog sketch
of the persons, and the delivery days with how often each occurs. Both stay small however many orders a month has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions import elapsed_days, month_text
from dispatchlens.plans.marts import delivered_with_customer

#: Log2 of a sketch's registers: an estimate is off by less than 2.5 % in 99 of 100 cases.
SKETCH_BITS = 14


def monthly_summaries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per exact customer state and month of purchase: delivered orders, a sketch of their persons, and their delivery days.

    Delivered orders as the state-delay mart selects them, with a purchase time; repeated rows count.
    """
    rows = delivered_with_customer(orders, customers).where("order_purchase_ts_utc is not null")
    rows = rows.select(
        "customer_state",
        "customer_unique_id",
        F.to_date(F.date_trunc("month", "order_purchase_ts_utc")).alias("month"),
        elapsed_days("order_purchase_ts_utc", "order_delivered_customer_ts_utc").alias("days"),
    )
    # few distinct numbers of days for each month, each with a sketch of its own that the next step merges
    by_days = rows.groupBy("month", "customer_state", "days").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("persons")
    )
    return by_days.groupBy("month", "customer_state").agg(
        F.sum("n").alias("delivered_orders"), F.hll_union_agg("persons").alias("persons"), F.collect_list(F.struct("days", "n")).alias("days")
    )


def _quantile(days: Column, total: Column, q: float) -> Column:
    """The first of the sorted ``days`` that at least a share ``q`` of all orders doesn't exceed."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("at"))

    def step(found: Column, day: Column) -> Column:
        n = found["n"] + day["n"]
        return F.struct(n.alias("n"), F.coalesce(found["at"], F.when(n >= total * q, day["days"])).alias("at"))

    return F.aggregate(days, start, step)["at"]


def rolling_spans(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per month and state, the orders of that month and those before it, ``months`` in all, from the summaries alone.

    Months without orders have a row while their span has any.
    """
    last = summaries.agg(F.max("month")).scalar()
    until = F.least(last, F.add_months("month", months - 1))
    spans = summaries.withColumn("month", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
    merged = spans.groupBy("month", "customer_state").agg(
        F.sum("delivered_orders").alias("delivered_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("persons")).cast("double").alias("approx_persons"),
        F.array_sort(F.flatten(F.collect_list("days"))).alias("days"),
    )
    quantiles = [_quantile(F.col("days"), F.col("delivered_orders"), q).alias(name) for q, name in ((0.5, "p50_days"), (0.9, "p90_days"))]
    return merged.select(month_text("month").alias("month"), "customer_state", "delivered_orders", "approx_persons", *quantiles)
