"""Runnable jobs: each reads the raw tables from a Parquet folder and returns a frame.

Every function here takes ``(spark, folder)``, applies the session settings
the models rely on and composes the models lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.plans import history, hubs, insights, lineage, marts, orders, quality, reports, rolling, staging
from dispatchlens.session import checkpointed, use_utc
from dispatchlens.sources.catalog import read_table as stored_table
from dispatchlens.sources.catalog import write_table
from dispatchlens.tables import PARQUET_NAMES, Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


def staged_orders(t: Tables) -> DataFrame:
    return staging.stg_orders(t.orders)


def staged_items(t: Tables) -> DataFrame:
    return staging.stg_order_items(t.order_items)


def staged_products(t: Tables) -> DataFrame:
    return staging.stg_products(t.products, t.product_category_name_translation)


def logistics(t: Tables) -> DataFrame:
    return marts.logistics_efficiency(staged_orders(t), staged_items(t))


def review_points(t: Tables) -> DataFrame:
    return marts.review_vs_latency(logistics(t), t.order_reviews)


# -- staging -----------------------------------------------------------------


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the five timestamps and fill a delivered order's missing delivery time."""
    return staged_orders(_tables(spark, folder))


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed items with price > 0, freight > 0 and freight <= price."""
    return staged_items(_tables(spark, folder))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with an English category name, else the original name."""
    return staged_products(_tables(spark, folder))


def rejected_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw item rows that :func:`stg_order_items` drops, with the first rule broken, as ``quarantine.order_items``."""
    write_table(staging.rejected_order_items(_tables(spark, folder).order_items), "quarantine", "order_items")
    return stored_table(spark, "quarantine", "order_items")


# -- marts -------------------------------------------------------------------


def logistics_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered order: durations, lateness, lateness score and freight ratio."""
    return logistics(_tables(spark, folder))


def review_vs_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per order kept by the logistics mart: mean review score beside lateness."""
    return review_points(_tables(spark, folder))


def geo_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact customer state: mean signed delay in days and delivered orders."""
    t = _tables(spark, folder)
    return marts.geo_delivery_delay(staged_orders(t), t.customers)


def order_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    """The two-edge funnel from current status: purchased to shipped to delivered."""
    return marts.order_status_flow(staged_orders(_tables(spark, folder)))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: mean review, mean delivery days, delivered rows and two dense ranks."""
    t = _tables(spark, folder)
    return marts.seller_performance(staged_orders(t), staged_items(t), t.order_reviews)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: first and second purchase, the gap in whole days, and a repeat flag."""
    t = _tables(spark, folder)
    return marts.customer_retention(staged_orders(t), t.customers)


# -- dashboard datasets ------------------------------------------------------


def sankey_data(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel edges as ``source``, ``target``, ``value``, sorted for a flow chart."""
    return reports.sankey_data(order_status_flow(spark, folder))


def geo_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Customer states from most to least delayed, for a bar chart."""
    return reports.geo_delay(geo_delivery_delay(spark, folder))


def review_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed orders as scatter points of lateness against mean review score."""
    return reports.review_latency(review_vs_latency(spark, folder))


def review_latency_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each scatter point kept independently with probability ``fraction``."""
    return reports.review_latency_sample(review_latency(spark, folder), 0.01, seed=42)


# -- data-quality checks -----------------------------------------------------


def models(t: Tables, names=None) -> dict[str, DataFrame]:
    """Checked models computed from the raw tables, by catalog name; only ``names`` if given.

    The logistics mart is computed once for all that read it, and sellers come without their ranks, which no check reads.
    """
    orders, items = staged_orders(t), staged_items(t)
    wanted = set(quality.MODEL_NAMES if names is None else names)
    le = marts.logistics_efficiency(orders, items)
    if "mart.review_vs_latency" in wanted:
        le = checkpointed(le)
    found = {
        "staging.orders": orders,
        "staging.order_items": items,
        "staging.products": staged_products(t),
        "mart.logistics_efficiency": le,
        "mart.review_vs_latency": marts.review_vs_latency(le, t.order_reviews),
        "mart.geo_delivery_delay": marts.geo_delivery_delay(orders, t.customers),
        "mart.order_status_flow": marts.order_status_flow(orders),
        "mart.seller_performance": marts.seller_averages(orders, items, t.order_reviews),
        "mart.customer_retention": marts.customer_retention(orders, t.customers),
    }
    return {name: df for name, df in found.items() if name in wanted}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 declared not-null checks, one report row each."""
    return quality.not_null_checks(models(_tables(spark, folder), quality.NOT_NULL))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """The six declared uniqueness checks, one report row each."""
    return quality.unique_checks(models(_tables(spark, folder), quality.UNIQUE))


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    """The eight declared positivity checks, one report row each."""
    return quality.positive_checks(models(_tables(spark, folder), quality.POSITIVE))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged statuses outside the known list (exact match; NULL not counted)."""
    return quality.accepted_values(staged_orders(_tables(spark, folder)))


def check_delivered_has_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders that still lack a delivery time after the estimate fill."""
    return quality.delivered_has_ts(staged_orders(_tables(spark, folder)))


def check_freight_le_price(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose freight exceeds the price (rows with a NULL amount not counted)."""
    return quality.freight_le_price(staged_items(_tables(spark, folder)))


def check_items_have_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged item rows whose order_id matches no staged order."""
    t = _tables(spark, folder)
    return quality.items_have_orders(staged_items(t), staged_orders(t))


def check_no_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Logistics rows above mean + 3 sample deviations of the untrimmed baseline."""
    t = _tables(spark, folder)
    return quality.no_outliers(logistics(t), staged_orders(t))


def check_review_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Raw review scores that are NULL or not a whole number from 1 to 5."""
    return quality.review_score_range(_tables(spark, folder).order_reviews)


# -- analyses ----------------------------------------------------------------


def approx_distinct_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact state: customer rows and an estimate of distinct persons."""
    return insights.approx_distinct_buyers_by_state(_tables(spark, folder).customers)


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact state: delivered orders and approximate median and 90th percentile of days."""
    t = _tables(spark, folder)
    return insights.approx_delivery_quantiles(staged_orders(t), t.customers)


def review_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line review_score = intercept + slope * latency_days."""
    return insights.review_score_model(review_latency(spark, folder))


def review_latency_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of lateness and review score over the scatter points."""
    return insights.review_latency_correlation(review_latency(spark, folder))


def review_score_by_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole day early or late: orders, mean score and share of scores <= 2."""
    return insights.review_score_by_latency(review_latency(spark, folder))


def cancellation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of canceled, unavailable and delivered orders (exact statuses)."""
    return insights.cancellation_share(staged_orders(_tables(spark, folder)))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per exact status, dirty spellings included, with distinct ids and share."""
    return insights.status_distribution(staged_orders(_tables(spark, folder)))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: qualifying orders, item value and freight spent, first and last purchase."""
    t = _tables(spark, folder)
    return insights.customer_lifetime_value(staged_orders(t), t.customers, staged_items(t))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buying persons with a second purchase, and the mean wait for it."""
    return insights.repeat_purchase_rate(customer_retention(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat purchase per monthly cohort of first purchase."""
    return insights.cohort_retention(customer_retention(spark, folder))


def geo_delay_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer postcode prefix: delivered orders, mean delay and the prefix's mean point."""
    t = _tables(spark, folder)
    return insights.geo_delay_by_zip(staged_orders(t), t.customers, t.geolocation)


def region_delay_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, mean delay and mean delivery days per macro-region."""
    t = _tables(spark, folder)
    return insights.region_delay_comparison(staged_orders(t), t.customers)


def late_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact state: delivered orders, orders at least one whole day late, and the share."""
    t = _tables(spark, folder)
    return insights.late_share_by_state(staged_orders(t), t.customers)


def stage_durations_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact state: mean hours in approval, handover to carrier and carrier transit."""
    t = _tables(spark, folder)
    return insights.stage_durations_by_state(staged_orders(t), t.customers)


def freight_ratio_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact state: logistics rows, priced rows, mean freight ratio and total freight."""
    t = _tables(spark, folder)
    return insights.freight_ratio_by_state(logistics(t), t.customers)


def monthly_delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: delivered rows, mean days, late share and mean freight ratio."""
    return insights.monthly_delivery_trend(logistics(_tables(spark, folder)))


def category_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per English category: joined item rows, distinct orders, mean days and mean freight."""
    t = _tables(spark, folder)
    return insights.category_delivery_performance(staged_items(t), staged_products(t), logistics(t))


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact payment type: payments, orders, total and mean value, mean installments."""
    return insights.payment_type_summary(_tables(spark, folder).order_payments)


def seller_state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact seller state: sellers with delivered orders, seller-order rows and mean days."""
    t = _tables(spark, folder)
    return insights.seller_state_delivery(staged_orders(t), staged_items(t), t.sellers)


def cross_state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery days and delay when seller and customer share a state, and when not."""
    t = _tables(spark, folder)
    return insights.cross_state_delivery(staged_orders(t), staged_items(t), t.sellers, t.customers)


def delivery_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered seller-order row: great-circle km from seller to customer postcode."""
    t = _tables(spark, folder)
    return insights.delivery_distance(staged_orders(t), staged_items(t), t.sellers, t.customers, t.geolocation)


def review_answer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per review score: reviews, reviews with a comment, mean answer hours, late answers."""
    return insights.review_answer_lag(_tables(spark, folder).order_reviews)


# -- row-level views ---------------------------------------------------------


def local_purchase_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged purchase time beside its São Paulo wall-clock time."""
    return lineage.local_purchase_time(staged_orders(_tables(spark, folder)))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: item price total, freight total and item row count."""
    return lineage.order_totals(staged_items(_tables(spark, folder)))


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staged items whose order id is absent from the staged orders, for quarantine."""
    t = _tables(spark, folder)
    return lineage.orphan_items(staged_items(t), staged_orders(t))


def purchase_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Every qualifying purchase of each person numbered 1, 2, ... in time order."""
    t = _tables(spark, folder)
    return lineage.purchase_sequence(staged_orders(t), t.customers)


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids present more than once in the raw orders, and whether all copies agree."""
    return lineage.duplicate_orders(_tables(spark, folder).orders)


def customer_state_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose state is not exactly a valid code, with a repaired code if any."""
    return lineage.customer_state_validation(_tables(spark, folder).customers)


def payments_vs_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw order id: paid total against price plus freight of its raw items."""
    t = _tables(spark, folder)
    return lineage.payments_vs_items(t.orders, t.order_items, t.order_payments)


def city_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw city text across three tables, with its normalized name."""
    t = _tables(spark, folder)
    return lineage.city_name_normalization(t.customers, t.sellers, t.geolocation)


def iterative_outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the upper sigma trim of delivery days until a pass removes nothing."""
    return lineage.iterative_outlier_trim(spark, staged_orders(_tables(spark, folder)))


# -- streams over the table folder -------------------------------------------


def _stream_of(spark: SparkSession, folder: str, name: str, schema):
    from dispatchlens.streaming.streams import parquet_stream
    from dispatchlens.tables import PARQUET_NAMES

    return parquet_stream(spark, folder, PARQUET_NAMES[name], schema)


def status_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the two-edge funnel of a stream of raw order rows current."""
    from dispatchlens.session import new_work_dir
    from dispatchlens.streaming import streams

    _tables(spark, folder)
    work = new_work_dir(spark, "status-flow-stream")
    orders = _stream_of(spark, folder, "orders", streams.ORDERS_SCHEMA)
    return streams.status_flow_stream(spark, orders, f"{work}/result", f"{work}/checkpoint")


def geo_delay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the per-state delivery delay current as order rows stream in."""
    from dispatchlens.session import new_work_dir
    from dispatchlens.streaming import streams

    t = _tables(spark, folder)
    work = new_work_dir(spark, "geo-delay-stream")
    orders = _stream_of(spark, folder, "orders", streams.ORDERS_SCHEMA)
    return streams.geo_delay_stream(spark, orders, t.customers, f"{work}/result", f"{work}/checkpoint")


def daily_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows, distinct orders and delivered rows per UTC purchase day of a stream."""
    from dispatchlens.session import new_work_dir
    from dispatchlens.streaming import streams

    _tables(spark, folder)
    work = new_work_dir(spark, "daily-orders-stream")
    orders = _stream_of(spark, folder, "orders", streams.ORDERS_SCHEMA)
    return streams.daily_orders_stream(spark, orders, work)


def items_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop re-sent item rows of a stream, keeping the first copy of each order line."""
    from dispatchlens.session import new_work_dir
    from dispatchlens.streaming import streams

    _tables(spark, folder)
    work = new_work_dir(spark, "items-stream-dedup")
    items = _stream_of(spark, folder, "order_items", streams.ITEMS_SCHEMA)
    return streams.items_stream_dedup(spark, items, f"{work}/result", f"{work}/checkpoint")


def staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged orders as the view ``staging_orders`` and read it back."""
    from dispatchlens.sources.catalog import publish_view

    use_utc(spark)
    return publish_view(spark, "staging_orders", staging.orders_query(f"parquet.`{folder.rstrip('/')}/{PARQUET_NAMES['orders']}.parquet`"))


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery probabilities of orders purchased from 2023 on, learnt from earlier ones."""
    from dispatchlens.plans import models as ml

    t = _tables(spark, folder)
    return ml.late_delivery_model(logistics(t), t.customers, staged_items(t)).select(
        "order_id", "late_probability"
    )


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delivery days of orders purchased from 2023 on, learnt from earlier ones."""
    from dispatchlens.plans import models as ml

    t = _tables(spark, folder)
    return ml.delivery_time_model(logistics(t), t.customers, staged_items(t), t.sellers)


def seller_lateness_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and purchase month: delivered seller-order rows, late rows and late share."""
    t = _tables(spark, folder)
    return insights.seller_lateness_trend(staged_orders(t), staged_items(t))


def installment_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact customer state: paid orders, orders paid in installments, share and mean paid total."""
    t = _tables(spark, folder)
    return insights.installment_share_by_state(t.orders, t.order_payments, t.customers)


def freight_per_kg_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact customer state: freight paid per kilogram of product weight."""
    t = _tables(spark, folder)
    return insights.freight_per_kg_by_state(staged_orders(t), staged_items(t), t.products, t.customers)


def seller_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and purchase month: mean review score beside the late share."""
    t = _tables(spark, folder)
    return insights.seller_review_trend(staged_orders(t), staged_items(t), t.order_reviews)


def category_review_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per English category: how much lower buyers rate late orders than those on time."""
    t = _tables(spark, folder)
    return insights.category_review_gap(review_points(t), staged_items(t), staged_products(t))


def late_delivery_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the seller or the carrier made each late order late."""
    t = _tables(spark, folder)
    return insights.late_delivery_cause(staged_orders(t), t.order_items)


def rolling_year_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers and delivery days per state over each month and the eleven before it.

    The summaries are stored as ``summary.state_months``, which answers any other span too.
    """
    t = _tables(spark, folder)
    write_table(rolling.monthly_summaries(staged_orders(t), t.customers), "summary", "state_months")
    return rolling.rolling_spans(stored_table(spark, "summary", "state_months"))


def delivered_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders with both estimate and delivery time, joined to their customer."""
    t = _tables(spark, folder)
    return marts.delivered_with_customer(staged_orders(t), t.customers)


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per word of review texts: how many reviews have it, and how much more often they are low than others."""
    return insights.complaint_words(_tables(spark, folder).order_reviews)


def retention_after_late_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Whether persons whose first order came late buy again less often."""
    t = _tables(spark, folder)
    return insights.retention_after_late_first_order(staged_orders(t), t.customers)


# -- status history ----------------------------------------------------------


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders moved from each status to the next one, and how long that took."""
    return history.order_status_transitions(_tables(spark, folder).order_status_changes)


def daily_status_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders stood at each status at the end of every day."""
    return history.daily_status_backlog(_tables(spark, folder).order_status_changes)


def status_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on which the order table and the feed of status changes disagree."""
    t = _tables(spark, folder)
    return history.status_feed_reconciliation(t.orders, t.order_status_changes)


# -- single orders and hubs --------------------------------------------------


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order of a customer with a valid state, with that customer, their location and its reviews."""
    t = _tables(spark, folder)
    return orders.enriched_orders(staged_orders(t), t.customers, t.geolocation, t.order_reviews)


def seller_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """How many other orders a seller still had to ship when each order was bought, and how long its handover took."""
    t = _tables(spark, folder)
    return orders.seller_open_orders(staged_orders(t), staged_items(t))


def delivery_hub_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Five postcodes for delivery hubs that lie as near to all buyers as possible."""
    t = _tables(spark, folder)
    return hubs.delivery_hub_sites(t.orders, t.customers, t.geolocation)
