"""Predicting delivery days and late delivery at purchase time with Spark ML.

Training and scoring are distributed: features are built with DataFrame
operations, and the gradient-boosted trees learn from partitioned data.
Only facts known when the order is placed are used - the promised
delivery days, price, freight, the customer's state and postcode region,
the purchase time, and the order's items and sellers - never carrier or
delivery times, lateness or reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.session import checkpointed

# Purchases before this instant train the model; later ones are scored.
DEFAULT_SPLIT = "2023-01-01 00:00:00"

MISSING = -1.0

NUMERIC_FEATURES = (
    "delivery_days_estimated",
    "items_price_total",
    "freight_total",
    "purchase_hour",
    "purchase_dow",
    "purchase_month",
    "estimate_hour_gap",
    "zip_region",
    "item_rows",
    "sellers",
    "max_item_price",
)


def _examples(logistics: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_ts_utc")
    ex = logistics.where(F.col("latency_days").isNotNull() & ts.isNotNull()).select(
        "order_id",
        "customer_id",
        "order_purchase_ts_utc",
        "delivery_days_estimated",
        "items_price_total",
        "freight_total",
        (F.col("latency_days") > 0).cast("double").alias("label"),
        F.hour(ts).cast("double").alias("purchase_hour"),
        F.dayofweek(ts).cast("double").alias("purchase_dow"),
        F.month(ts).cast("double").alias("purchase_month"),
        (
            (F.unix_seconds(F.col("order_estimated_delivery_ts_utc")) - F.unix_seconds(ts)) / 3600.0
            - F.col("delivery_days_estimated") * 24
        ).alias("estimate_hour_gap"),
    )
    cust = customers.select(
        "customer_id",
        "customer_state",
        F.substring("customer_zip_code_prefix", 1, 2).try_cast("double").alias("zip_region"),
    )
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("item_rows"),
        F.count_distinct("seller_id").cast("double").alias("sellers"),
        F.max("price").alias("max_item_price"),
    )
    return ex.join(cust, "customer_id", "left").join(basket, "order_id", "left")


def late_delivery_model(
    logistics: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    split: str = DEFAULT_SPLIT,
    seed: int = 7,
) -> DataFrame:
    """Probability that each order purchased on or after ``split`` arrives after its estimate.

    Learns from delivered orders purchased before ``split`` (label: at least
    one whole day late).  Returns one row per scored example, repeats kept.
    """
    ex = _examples(logistics, customers, items)
    cutoff = F.to_timestamp(F.lit(split))
    train = ex.where(F.col("order_purchase_ts_utc") < cutoff)
    test = ex.where(F.col("order_purchase_ts_utc") >= cutoff)
    # trees split on a sentinel for unknown values; NaN is not allowed in their input
    train = train.fillna(MISSING, subset=list(NUMERIC_FEATURES))
    test = test.fillna(MISSING, subset=list(NUMERIC_FEATURES))

    state = StringIndexer(inputCol="customer_state", outputCol="state_index", handleInvalid="keep")
    features = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "state_index"], outputCol="features", handleInvalid="keep"
    )
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=60, maxDepth=5, maxBins=128, seed=seed
    )
    model = Pipeline(stages=[state, features, gbt]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "order_id", vector_to_array(F.col("probability"))[1].alias("late_probability"), "label"
    )


HISTORIES = {"seller": ("seller_id",), "route": ("seller_state", "customer_state"), "state": ("customer_state",)}
#: An unknown seller counts as an average one, and a new one mostly so: its own deliveries weigh as much as this many average ones.
PRIOR = 10.0


def _month(ts: Column | str) -> Column:
    """Months since year 0."""
    return F.year(ts) * 12 + F.month(ts)


def _known_by_month(examples: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """How long deliveries of each key took, as known at the start of each month: all that had arrived before it.

    One row per key and month, from sums per key and month of arrival.
    """
    arrived = examples.groupBy(*keys, _month("order_delivered_customer_ts_utc").alias("of")).agg(F.sum("took").alias("s"), F.count("took").alias("n"))
    so_far = Window.partitionBy(*keys).orderBy("of")
    last = examples.agg(F.max(_month("order_purchase_ts_utc"))).scalar()
    until = F.coalesce(F.lead("of").over(so_far), F.greatest(last, F.col("of") + 1))
    sums = arrived.select(*keys, "of", until.alias("until"), F.sum("s").over(so_far).alias(f"{name}_sum"), F.sum("n").over(so_far).alias(f"{name}_n"))
    return sums.select(*keys, F.explode(F.sequence(F.col("of") + 1, "until")).alias("month"), f"{name}_sum", f"{name}_n")


def delivery_time_model(
    logistics: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, split: str = DEFAULT_SPLIT, seed: int = 7
) -> DataFrame:
    """Days that each order purchased on or after ``split`` will take, predicted from what is known at its purchase.

    Trees learn the logarithm of the days, whose mean lies near the median of the days, so that few very slow
    orders don't draw the predictions up. They see the promised time, price, freight, region, and how long earlier deliveries of the same seller,
    route and state took; an order's own delivery is never part of its history. One row per order id; predictions are never NULL or negative.
    """
    ts = F.col("order_purchase_ts_utc")
    known = logistics.where(F.col("delivery_days_actual").isNotNull() & ts.isNotNull()).dropDuplicates(["order_id"])
    first = items.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"), F.count(F.lit(1)).alias("item_rows"))
    zone = F.substring("customer_zip_code_prefix", 1, 2).try_cast("double").alias("zip_region")
    examples = (
        known.join(first, "order_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(customers.select("customer_id", "customer_state", zone), "customer_id", "left")
        .select(
            "order_id", "seller_id", "seller_state", "customer_state", "zip_region", "item_rows", "items_price_total", "freight_total",
            "order_purchase_ts_utc", "order_delivered_customer_ts_utc",
            F.log1p(F.greatest("delivery_days_actual", F.lit(0.0))).alias("took"),
            ((F.unix_seconds("order_estimated_delivery_ts_utc") - F.unix_seconds(ts)) / 86400).alias("promised"),
            F.dayofweek(ts).alias("weekday"), F.month(ts).alias("season"), _month(ts).alias("month"),
        )
    )
    examples = checkpointed(examples)
    cutoff = F.to_timestamp(F.lit(split))
    usual = examples.where(ts < cutoff).agg(F.coalesce(F.avg("took"), F.lit(0.0))).scalar()
    rows = examples
    for name, keys in HISTORIES.items():
        rows = rows.join(_known_by_month(examples, keys, name), [*keys, "month"], "left")
        count, total = (F.coalesce(f"{name}_{part}", F.lit(0.0)) for part in ("n", "sum"))
        rows = rows.withColumn(name, (total + PRIOR * usual) / (count + PRIOR))
    numbers = [*HISTORIES, "zip_region", "item_rows", "items_price_total", "freight_total", "promised", "weekday", "season"]
    rows = checkpointed(rows.select("order_id", "order_purchase_ts_utc", "took", *(F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in numbers)))
    assembled = VectorAssembler(inputCols=numbers, outputCol="features").transform(rows)
    train, test = assembled.where(ts < cutoff), assembled.where(ts >= cutoff)
    if train.isEmpty():
        return test.select("order_id", F.lit(0.0).alias("predicted_days"))
    trees = GBTRegressor(labelCol="took", maxIter=20, maxDepth=2, stepSize=0.15, subsamplingRate=0.7, minInstancesPerNode=40, seed=seed)
    return trees.fit(train).transform(test).select("order_id", F.greatest(F.lit(0.0), F.expm1("prediction")).alias("predicted_days"))
