"""Delivery, review, retention and payment analyses built on the marts.

Aggregations run partial aggregation before their shuffle, so skewed
groups (one state holds most orders, one person many purchases) are
combined map-side.  Joins to a dimension whose key may be hot (a seller
holding a tenth of all items) aggregate to one row per key first, or are
salted when the output stays at row level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions import (
    elapsed_days,
    elapsed_hours,
    haversine_km,
    month_text,
    parse_ts,
    region_of,
)
from dispatchlens.functions.text import bare_letters, letter_runs
from dispatchlens.operators.relational import delivered, order_totals, salted_join
from dispatchlens.plans.marts import (
    delivered_seller_orders,
    delivered_with_customer,
    qualifying_purchases,
)
from dispatchlens.session import checkpointed


def _share(part, whole):
    return F.when(whole > 0, part / whole)


def _count():
    return F.count(F.lit(1))


# -- approximate counts ------------------------------------------------------


def approx_distinct_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exact state: customer rows and an estimate of distinct persons.

    HyperLogLog++ with relative standard deviation ``rsd``: sketches are
    merged map-side, so the shuffle carries one small sketch per state and
    task however many rows a state holds.
    """
    return customers.groupBy("customer_state").agg(
        _count().alias("customer_rows"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_persons"),
    )


def approx_delivery_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact state: delivered orders and approximate median and 90th percentile of days.

    Orders as the state-delay mart selects them, with a purchase time.
    ``percentile_approx`` keeps a bounded sketch per group (rank error
    about 1 / ``accuracy``), so a state holding most orders needs no sort.
    """
    d = delivered_with_customer(orders, customers.select("customer_id", "customer_state")).where(
        F.col("order_purchase_ts_utc").isNotNull()
    )
    days = elapsed_days("order_purchase_ts_utc", "order_delivered_customer_ts_utc")
    return d.groupBy("customer_state").agg(
        _count().alias("delivered_orders"),
        F.percentile_approx(days, 0.5, accuracy).cast("double").alias("p50_days"),
        F.percentile_approx(days, 0.9, accuracy).cast("double").alias("p90_days"),
    )


# -- review score against lateness -------------------------------------------


def _varies(c):
    """Whether a column holds two different values; false for no rows."""
    return F.coalesce(F.min(c) < F.max(c), F.lit(False))


def review_score_model(points: DataFrame) -> DataFrame:
    """Least-squares line review_score = intercept + slope * latency_days.

    Closed form from one aggregate: slope = cov / var(latency), intercept
    from the means, r squared = corr squared.  NULL when fewer than two
    rows or latency is constant; r squared also when the score is.
    """
    x, y = F.col("latency_days"), F.col("review_score")
    s = points.agg(
        _count().alias("rows"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_varx"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_samp(y).alias("_vary"),
        _varies(x).alias("_x_varies"),
        _varies(y).alias("_y_varies"),
    )
    ok = F.col("_x_varies")
    slope = F.when(ok, F.col("_cov") / F.col("_varx"))
    return s.select(
        "rows",
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(ok & F.col("_y_varies"), F.col("_cov") * F.col("_cov") / F.col("_varx") / F.col("_vary")).alias("r_squared"),
    )


def review_latency_correlation(points: DataFrame) -> DataFrame:
    """Pearson correlation of lateness and review score over the scatter points."""
    x, y = F.col("latency_days"), F.col("review_score")
    s = points.agg(
        _count().alias("pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
        (_varies(x) & _varies(y)).alias("_varies"),
        F.avg(x).alias("mean_latency_days"),
        F.avg(y).alias("mean_review_score"),
    )
    return s.select(
        "pairs",
        F.when(F.col("_varies"), F.col("_cov") / F.col("_sx") / F.col("_sy")).alias("correlation"),
        "mean_latency_days",
        "mean_review_score",
    )


def review_score_by_latency(points: DataFrame) -> DataFrame:
    """Per whole day early or late: orders, mean score and share of scores <= 2."""
    return points.groupBy("latency_days").agg(
        _count().alias("orders"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("share_low"),
    )


# -- order flow --------------------------------------------------------------


def cancellation_share(orders: DataFrame) -> DataFrame:
    """Counts and shares of canceled, unavailable and delivered orders (exact statuses)."""
    s = F.col("order_status")
    c = orders.agg(
        _count().alias("orders"),
        F.count_if(s == "canceled").alias("canceled"),
        F.count_if(s == "unavailable").alias("unavailable"),
        F.count_if(s == "delivered").alias("delivered"),
    )
    n = F.col("orders")
    return c.select(
        "orders",
        "canceled",
        "unavailable",
        "delivered",
        _share(F.col("canceled"), n).alias("share_canceled"),
        _share(F.col("unavailable"), n).alias("share_unavailable"),
        _share(F.col("delivered"), n).alias("share_delivered"),
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per exact status, dirty spellings included, with distinct ids and share."""
    per_status = orders.groupBy("order_status").agg(
        _count().alias("orders"), F.count_distinct("order_id").alias("distinct_orders")
    )
    total = orders.agg(_count().alias("_all")).scalar()
    return per_status.select("order_status", "orders", "distinct_orders", (F.col("orders") / total).alias("share"))


# -- customers ---------------------------------------------------------------


def customer_lifetime_value(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: qualifying orders, item value and freight spent, first and last purchase."""
    q = qualifying_purchases(orders, customers)
    totals = order_totals(items).drop("item_rows")
    j = q.join(totals, "order_id", "left")
    ts = F.col("order_purchase_ts_utc")
    return j.groupBy("customer_unique_id").agg(
        _count().alias("orders"),
        F.sum(F.coalesce(F.col("items_price_total"), F.lit(0.0))).alias("total_price"),
        F.sum(F.coalesce(F.col("freight_total"), F.lit(0.0))).alias("total_freight"),
        F.min(ts).alias("first_purchase_ts_utc"),
        F.max(ts).alias("last_purchase_ts_utc"),
    )


def repeat_purchase_rate(retention: DataFrame) -> DataFrame:
    """Share of buying persons with a second purchase, and the mean wait for it."""
    days = F.col("days_to_second_purchase")
    c = retention.agg(
        _count().alias("persons"),
        F.count_if(F.col("has_second_purchase")).alias("repeaters"),
        F.avg(days).alias("avg_days_to_second"),
        F.count_if((days == 0) & (F.col("first_purchase_ts_utc") == F.col("second_purchase_ts_utc"))).alias(
            "same_instant_repeats"
        ),
    )
    return c.select(
        "persons",
        "repeaters",
        _share(F.col("repeaters"), F.col("persons")).alias("repeat_rate"),
        "avg_days_to_second",
        "same_instant_repeats",
    )


def cohort_retention(retention: DataFrame) -> DataFrame:
    """Repeat purchase per monthly cohort of first purchase."""
    days = F.col("days_to_second_purchase")
    c = retention.groupBy(month_text("first_purchase_ts_utc").alias("cohort_month")).agg(
        _count().alias("persons"),
        F.count_if(F.col("has_second_purchase")).alias("repeaters"),
        F.count_if(days <= 90).alias("within_90_days"),
        F.avg(days).alias("avg_days_to_second"),
    )
    return c.select(
        "cohort_month",
        "persons",
        "repeaters",
        (F.col("repeaters") / F.col("persons")).alias("repeat_rate"),
        "within_90_days",
        "avg_days_to_second",
    )


# -- geography ---------------------------------------------------------------


def postcode_points(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per postcode prefix, every point counted."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def geo_delay_by_zip(orders: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per customer postcode prefix: delivered orders, mean delay and the prefix's mean point.

    Both sides are aggregated to one row per prefix before they meet.
    """
    d = delivered_with_customer(orders, customers.select("customer_id", "customer_zip_code_prefix"))
    per_zip = d.groupBy("customer_zip_code_prefix").agg(
        _count().alias("delivered_orders"), F.avg("delay_days").alias("avg_delay_days")
    )
    points = postcode_points(geolocation)
    j = per_zip.join(points, per_zip["customer_zip_code_prefix"].eqNullSafe(points["zip_code_prefix"]), "left")
    return j.select(
        "customer_zip_code_prefix",
        "delivered_orders",
        "avg_delay_days",
        F.col("lat").alias("avg_lat"),
        F.col("lng").alias("avg_lng"),
    )


def region_delay_comparison(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean delay and mean delivery days per macro-region."""
    d = delivered_with_customer(orders, customers.select("customer_id", "customer_state"))
    return d.groupBy(region_of("customer_state").alias("region")).agg(
        _count().alias("delivered_orders"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg(elapsed_days("order_purchase_ts_utc", "order_delivered_customer_ts_utc")).alias(
            "avg_delivery_days"
        ),
    )


def late_share_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per exact state: delivered orders, orders at least one whole day late, and the share."""
    d = delivered_with_customer(orders, customers.select("customer_id", "customer_state"))
    c = d.groupBy("customer_state").agg(
        _count().alias("delivered_orders"), F.count_if(F.col("delay_days") > 0).alias("late_orders")
    )
    return c.withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def stage_durations_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per exact state: mean hours in approval, handover to carrier and carrier transit."""
    d = delivered(orders).join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return d.groupBy("customer_state").agg(
        _count().alias("delivered_orders"),
        F.avg(elapsed_hours("order_purchase_ts_utc", "order_approved_ts_utc")).alias("approval_hours"),
        F.avg(elapsed_hours("order_approved_ts_utc", "order_delivered_carrier_ts_utc")).alias(
            "handover_hours"
        ),
        F.avg(elapsed_hours("order_delivered_carrier_ts_utc", "order_delivered_customer_ts_utc")).alias(
            "transit_hours"
        ),
    )


def freight_ratio_by_state(logistics: DataFrame, customers: DataFrame) -> DataFrame:
    """Per exact state: logistics rows, priced rows, mean freight ratio and total freight."""
    j = logistics.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return j.groupBy("customer_state").agg(
        _count().alias("orders"),
        F.count("freight_ratio").alias("priced_orders"),
        F.avg("freight_ratio").alias("avg_freight_ratio"),
        F.sum("freight_total").alias("total_freight"),
    )


# -- trends, categories, payments --------------------------------------------


def monthly_delivery_trend(logistics: DataFrame) -> DataFrame:
    """Per purchase month: delivered rows, mean days, late share and mean freight ratio."""
    lat = F.col("latency_days")
    c = logistics.groupBy(month_text("order_purchase_ts_utc").alias("purchase_month")).agg(
        _count().alias("delivered_orders"),
        F.avg("delivery_days_actual").alias("avg_delivery_days"),
        F.count_if(lat > 0).alias("_late"),
        F.count(lat).alias("_known"),
        F.avg("freight_ratio").alias("avg_freight_ratio"),
    )
    return c.select(
        "purchase_month",
        "delivered_orders",
        "avg_delivery_days",
        _share(F.col("_late"), F.col("_known")).alias("late_share"),
        "avg_freight_ratio",
    )


def category_delivery_performance(items: DataFrame, products: DataFrame, logistics: DataFrame) -> DataFrame:
    """Per English category: joined item rows, distinct orders, mean days and mean freight.

    Each item joins every staged product row of its product (a product
    repeated by a duplicate translation counts twice) and every logistics
    row of its order.  Items are summed per order and product first, which
    meets the products by salted join, because one product may hold a large
    share of the items.
    """
    le = logistics.select("order_id", "delivery_days_actual")
    per_pair = (
        items.select("order_id", "product_id", "freight_value")
        .join(le, "order_id", "inner")
        .groupBy("order_id", "product_id")
        .agg(
            _count().alias("_rows"),
            F.sum("delivery_days_actual").alias("_days"),
            F.count("delivery_days_actual").alias("_days_n"),
            F.sum("freight_value").alias("_freight"),
        )
    )
    sums = ("_rows", "_days", "_days_n", "_freight")
    per_order = (
        salted_join(per_pair, products.select("product_id", "product_category_name_en"), "product_id")
        .groupBy("product_category_name_en", "order_id")
        .agg(*(F.sum(c).alias(c) for c in sums))
    )
    per_category = per_order.groupBy("product_category_name_en").agg(
        F.count("order_id").alias("orders"), *(F.sum(c).alias(c) for c in sums)
    )
    return per_category.select(
        "product_category_name_en",
        F.col("_rows").alias("item_rows"),
        "orders",
        (F.col("_days") / F.col("_days_n")).alias("avg_delivery_days"),
        (F.col("_freight") / F.col("_rows")).alias("avg_freight"),
    )


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Per exact payment type: payments, orders, total and mean value, mean installments."""
    return payments.groupBy("payment_type").agg(
        _count().alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_value").alias("avg_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
    )


# -- sellers -----------------------------------------------------------------


def seller_state_delivery(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per exact seller state: sellers with delivered orders, seller-order rows and mean days.

    Rows are summed per seller first, so the join to ``sellers`` is
    one-to-one however many items one seller holds.
    """
    pairs = delivered_seller_orders(orders, items)
    per_seller = pairs.groupBy("seller_id").agg(
        _count().alias("_pairs"), F.sum("delivery_days").alias("_days")
    )
    j = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    c = j.groupBy("seller_state").agg(
        _count().alias("sellers"), F.sum("_pairs").alias("pairs"), F.sum("_days").alias("_days")
    )
    return c.select("seller_state", "sellers", "pairs", (F.col("_days") / F.col("pairs")).alias("avg_delivery_days"))


def cross_state_delivery(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Delivery days and delay when seller and customer share a state, and when not.

    Rows are summed per (seller, customer state) before the seller join.
    """
    pairs = delivered_seller_orders(orders, items).join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    per_key = pairs.groupBy("seller_id", "customer_state").agg(
        _count().alias("_pairs"),
        F.sum("delivery_days").alias("_days"),
        F.sum("delay_days").alias("_delay"),
        F.count("delay_days").alias("_delay_n"),
    )
    j = per_key.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    same = F.when(
        F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull(),
        F.col("seller_state") == F.col("customer_state"),
    )
    c = j.groupBy(same.alias("same_state")).agg(
        F.sum("_pairs").alias("pairs"),
        F.sum("_days").alias("_days"),
        F.sum("_delay").alias("_delay"),
        F.sum("_delay_n").alias("_delay_n"),
    )
    return c.select(
        "same_state",
        "pairs",
        (F.col("_days") / F.col("pairs")).alias("avg_delivery_days"),
        _share(F.col("_delay"), F.col("_delay_n")).alias("avg_delay_days"),
    )


def delivery_distance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per delivered seller-order row: great-circle km from seller to customer postcode.

    Each prefix's point is the mean of its geolocation rows.  Points are
    attached to the sellers and customers dimensions first; the seller side
    then meets the rows by salted join, because one seller holds a large
    share of them, and so do the customers of a busy postcode.
    """
    points = postcode_points(geolocation)
    seller_pts = sellers.select("seller_id", "seller_zip_code_prefix").join(
        points, F.col("seller_zip_code_prefix").eqNullSafe(points["zip_code_prefix"]), "left"
    ).select("seller_id", F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    placed = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    cust_pts = salted_join(placed, points, "zip_code_prefix", "left").select("customer_id", F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    rows = delivered_seller_orders(orders, items).select(
        "order_id", "seller_id", "customer_id", "delivery_days"
    )
    rows = rows.join(cust_pts, "customer_id", "inner")
    rows = salted_join(rows, seller_pts, "seller_id", "inner")
    return rows.select(
        "order_id",
        "seller_id",
        haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng")).alias("distance_km"),
        "delivery_days",
    )


# -- reviews -----------------------------------------------------------------

# Answers later than this many hours after the review count as late.
LATE_ANSWER_HOURS = 720


def review_answer_lag(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, reviews with a comment, mean answer hours, late answers."""
    hours = elapsed_hours(parse_ts("review_creation_date"), parse_ts("review_answer_timestamp"))
    return reviews.groupBy(F.col("review_score").cast("long").alias("review_score")).agg(
        _count().alias("reviews"),
        F.count_if(F.coalesce(F.col("review_comment_message").rlike(r"\S"), F.lit(False))).alias(
            "with_message"
        ),
        F.avg(hours).alias("avg_answer_hours"),
        F.count_if(hours > LATE_ANSWER_HOURS).alias("late_answers"),
    )


def seller_lateness_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and purchase month: delivered seller-order rows, late rows and late share.

    Rows are the distinct seller-order pairs joined to every delivered row
    of the order with purchase and delivery times, as in the seller mart.  A
    row is late when it arrived at least one whole day after its estimate;
    the share counts rows with an estimate only.  Aggregation is map-side,
    so a seller holding a large share of items costs no single task.
    """
    pairs = delivered_seller_orders(orders, items)
    c = pairs.groupBy("seller_id", month_text("order_purchase_ts_utc").alias("purchase_month")).agg(
        _count().alias("pairs"),
        F.count_if(F.col("delay_days") > 0).alias("late_pairs"),
        F.count("delay_days").alias("_known"),
    )
    return c.select(
        "seller_id", "purchase_month", "pairs", "late_pairs", _share(F.col("late_pairs"), F.col("_known")).alias("late_share")
    )


def installment_share_by_state(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per exact customer state: paid orders, orders paid in installments, share and mean paid total.

    Payments are summed per order first; each distinct order id of the
    orders export counts once, through its customer row.
    """
    per_order = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"), F.max("payment_installments").alias("_inst")
    )
    ids = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    j = ids.join(per_order, "order_id", "inner").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    c = j.groupBy("customer_state").agg(
        _count().alias("paid_orders"),
        F.count_if(F.col("_inst") > 1).alias("installment_orders"),
        F.avg("_paid").alias("avg_paid_total"),
    )
    return c.select(
        "customer_state",
        "paid_orders",
        "installment_orders",
        (F.col("installment_orders") / F.col("paid_orders")).alias("installment_share"),
        "avg_paid_total",
    )


def freight_per_kg_by_state(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per exact customer state: freight paid per kilogram of product weight.

    Staged items are joined to their product's weight (products are unique
    per id in the export) and to the customer of their order (each order id
    counted once).  ``freight_per_kg`` divides the freight of items with a
    known positive weight by that weight; ``item_rows`` counts all joined
    items.  Items are summed per (order, product) first, and that frame
    meets the products by salted join, because one product holds a large
    share of all items.
    """
    per_line = items.groupBy("order_id", "product_id").agg(
        _count().alias("_n"), F.sum("freight_value").alias("_freight")
    )
    weights = products.select(
        "product_id", (F.col("product_weight_g").cast("double") / 1000.0).alias("_kg")
    ).dropDuplicates(["product_id"])
    lines = salted_join(per_line, weights, "product_id", "inner")
    known = F.col("_kg") > 0
    per_order = lines.groupBy("order_id").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(known, F.col("_n"))).alias("_weighed"),
        F.sum("_freight").alias("_freight"),
        F.sum(F.when(known, F.col("_freight"))).alias("_weighed_freight"),
        F.sum(F.when(known, F.col("_kg") * F.col("_n"))).alias("_kg_total"),
    )
    ids = orders.select("order_id", "customer_id").dropDuplicates(["order_id"])
    j = per_order.join(ids, "order_id", "inner").join(
        customers.select("customer_id", "customer_state"), "customer_id", "inner"
    )
    c = j.groupBy("customer_state").agg(
        F.sum("_rows").alias("item_rows"),
        F.coalesce(F.sum("_weighed"), F.lit(0)).cast("long").alias("weighed_item_rows"),
        F.sum("_freight").alias("total_freight"),
        F.sum("_kg_total").alias("total_weight_kg"),
        F.sum("_weighed_freight").alias("_wf"),
    )
    return c.select(
        "customer_state",
        F.col("item_rows").cast("long"),
        "weighed_item_rows",
        "total_freight",
        "total_weight_kg",
        _share(F.col("_wf"), F.col("total_weight_kg")).alias("freight_per_kg"),
    )


def seller_review_trend(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: mean review score beside the late share.

    Rows are the delivered seller-order pairs of the seller mart.  Reviews
    are averaged per order first, so an order with two reviews counts once,
    and the late share counts pairs with an estimate.  Both aggregations
    combine map-side, so a hot seller costs no single task.
    """
    from dispatchlens.plans.marts import review_means

    pairs = delivered_seller_orders(orders, items).join(review_means(reviews), "order_id", "left")
    c = pairs.groupBy("seller_id", month_text("order_purchase_ts_utc").alias("purchase_month")).agg(
        _count().alias("pairs"),
        F.avg("review_score").alias("avg_review_score"),
        F.count_if(F.col("delay_days") > 0).alias("_late"),
        F.count("delay_days").alias("_known"),
    )
    return c.select(
        "seller_id", "purchase_month", "pairs", "avg_review_score", _share(F.col("_late"), F.col("_known")).alias("late_share")
    )


def category_review_gap(points: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per English category: orders late and on time, their mean reviews, and how much lower late ones score.

    ``points`` are the reviewed orders with their lateness.  An order counts once in each category that one of
    its items belongs to; a NULL category is one of its own.  A mean without orders is NULL, and so is its gap.
    """
    lines = items.select("order_id", "product_id").distinct()
    categories = products.select("product_id", "product_category_name_en")
    placed = salted_join(lines, categories, "product_id").select("order_id", "product_category_name_en").distinct()
    late = F.coalesce(F.col("latency_days") > 0, F.lit(False))
    gap = F.col("avg_score_on_time") - F.col("avg_score_late")
    return (
        points.join(placed, "order_id")
        .groupBy("product_category_name_en")
        .agg(
            F.count_if(late).alias("late_orders"),
            F.count_if(~late).alias("on_time_orders"),
            F.avg(F.when(late, F.col("review_score"))).alias("avg_score_late"),
            F.avg(F.when(~late, F.col("review_score"))).alias("avg_score_on_time"),
        )
        .withColumn("review_gap", gap)
    )


# -- reviews and retention ----------------------------------------------------


def complaint_words(reviews: DataFrame, low_score: int = 2) -> DataFrame:
    """Per word of review titles and messages: reviews with it, low ones among them, their share and its lift.

    Case, accents, punctuation and line breaks don't matter, and a review counts once for each of its words. ``lift`` compares the
    share of low reviews with that among all reviews that have a word; it is NULL when none of those is low.
    """
    scored = reviews.where(F.col("review_score").isNotNull())
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    found = scored.select((F.col("review_score") <= low_score).alias("low"), F.array_distinct(letter_runs(bare_letters(text))).alias("words"))
    # the empty word stands for all reviews that have any
    each = found.where(F.size("words") > 0).select("low", F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    counts = checkpointed(each.groupBy("word").agg(_count().alias("reviews"), F.count_if("low").alias("low_reviews")))
    usual = counts.where("word = ''").agg(F.first(F.col("low_reviews") / F.col("reviews"))).scalar()
    share = F.col("low_reviews") / F.col("reviews")
    return counts.where("word != ''").select("word", "reviews", "low_reviews", share.alias("low_share"), F.when(usual > 0, share / usual).alias("lift"))


def retention_after_late_first_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons whose first order came late against those whose came on time: how many bought again after it arrived.

    The first order is the earliest purchase that counts for retention, by id among equal times; persons count if it was delivered and
    has both times. Purchases before it arrived are no return, as its lateness wasn't known yet.
    """
    purchases = qualifying_purchases(orders.dropDuplicates(["order_id"]), customers)
    order = F.struct("order_purchase_ts_utc", "order_id", "order_status", "order_estimated_delivery_ts_utc", "order_delivered_customer_ts_utc")
    persons = purchases.groupBy("customer_unique_id").agg(
        F.min(order).alias("first"), F.max("order_purchase_ts_utc").alias("last"), _count().alias("purchases")
    )
    arrived, estimate = F.col("first.order_delivered_customer_ts_utc"), F.col("first.order_estimated_delivery_ts_utc")
    known = persons.where((F.col("first.order_status") == "delivered") & arrived.isNotNull() & estimate.isNotNull())
    returned = F.count_if((F.col("purchases") > 1) & (F.col("last") > arrived))
    return known.groupBy((elapsed_days(estimate, arrived) > 0).alias("late")).agg(
        _count().alias("persons"), returned.alias("returned"), (returned / _count()).alias("return_rate")
    )


def late_delivery_cause(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per late order: how long after its deadline the carrier got it, and who made it late.

    ``orders`` are staged and ``items`` raw. The deadline is the latest shipping limit of all items. The seller is the cause if the
    handover came after it, else the carrier; without either time the cause is NULL.
    """
    late_days = elapsed_days("order_estimated_delivery_ts_utc", "order_delivered_customer_ts_utc")
    late = delivered(orders).where(late_days > 0).dropDuplicates(["order_id"])
    # text in this layout sorts by time
    limits = items.where("shipping_limit_date > ''").groupBy("order_id").agg(parse_ts(F.max("shipping_limit_date")).alias("deadline"))
    delay = F.col("handover_delay_hours")
    return (
        late.join(limits, "order_id", "left")
        .select("order_id", late_days.alias("latency_days"), elapsed_hours("deadline", "order_delivered_carrier_ts_utc").alias("handover_delay_hours"))
        .withColumn("cause", F.when(delay > 0, "seller").when(delay <= 0, "carrier"))
    )
