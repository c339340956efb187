"""Staging models: typed, cleaned views over the raw exports.

Staging keeps one row per raw row unless a rule drops it; nothing is
deduplicated here, so repeated export rows stay visible to the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions import TS_FORMAT, is_missing

# Raw timestamp columns of the orders export and their staged names.
ORDER_TIMESTAMPS = (
    ("order_purchase_timestamp", "order_purchase_ts_utc"),
    ("order_approved_at", "order_approved_ts_utc"),
    ("order_delivered_carrier_date", "order_delivered_carrier_ts_utc"),
    ("order_delivered_customer_date", "order_delivered_customer_ts_utc"),
    ("order_estimated_delivery_date", "order_estimated_delivery_ts_utc"),
)

# Product measures, with the export's own spelling of "length".
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)


def _order_columns(strict: bool = True) -> tuple[list[str], list[str]]:
    """The columns of staged orders in SQL, in two steps: each text is parsed once, then tested and filled."""
    ids = ["order_id", "customer_id", "order_status"]
    parsed = [f"CAST({c} AS STRING) AS {c}" for c in ids]
    checked = {}
    for raw, staged in ORDER_TIMESTAMPS:
        text = f"nullif(CAST({raw} AS STRING), '')"
        parsed += [f"{text} AS {staged}_text", f"try_to_timestamp({text}, '{TS_FORMAT}') AS {staged}"]
        bad = f"{staged} IS NULL AND {staged}_text IS NOT NULL"
        error = f"raise_error('unparseable timestamp text: ' || {staged}_text)"
        checked[staged] = f"CASE WHEN {bad} THEN {error} ELSE {staged} END" if strict else staged
    arrived, estimate = "order_delivered_customer_ts_utc", "order_estimated_delivery_ts_utc"
    # text that can't be parsed is an error, not a missing time
    guessed = f"order_status = 'delivered' AND {arrived}{'_text' if strict else ''} IS NULL"
    checked[arrived] = f"CASE WHEN {guessed} THEN {checked[estimate]} ELSE {checked[arrived]} END"
    return parsed, [*ids, *(f"{value} AS {staged}" for staged, value in checked.items())]


def stg_orders(orders: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the five timestamps and fill a delivered order's missing delivery time.

    The text is read as UTC clock time with no shift.  NULL or empty text
    gives NULL; other unparseable text fails the job when ``strict``.  Only
    the exact status ``delivered`` takes its estimate as delivery time.
    """
    parsed, checked = _order_columns(strict)
    return orders.selectExpr(*parsed).selectExpr(*checked)


# Staged types of the item columns, and the amounts that a staged item has.
ITEM_TYPES = [
    f"CAST({c} AS {'DOUBLE' if c in ('price', 'freight_value') else 'BIGINT' if c == 'order_item_id' else 'STRING'}) AS {c}" for c in ITEM_COLUMNS
]
ITEM_RULE = "price > 0 AND freight_value > 0 AND freight_value <= price AND NOT isnan(price)"


def typed_items(items: DataFrame) -> DataFrame:
    """Item rows with their staged types, before any row is dropped."""
    return items.selectExpr(*ITEM_TYPES)


def stg_order_items(items: DataFrame) -> DataFrame:
    """Typed items with price > 0, freight > 0 and freight <= price.

    NULL or NaN amounts and free shipping drop the row.  Repeated rows and
    items of unknown orders stay.  The shipping limit stays unparsed text.
    """
    return typed_items(items).where(ITEM_RULE)


# Reasons an item row is rejected, in the order they are tested.
REJECT_REASONS = (
    "price_missing",
    "freight_missing",
    "price_not_positive",
    "freight_not_positive",
    "freight_above_price",
)


def rejected_order_items(items: DataFrame) -> DataFrame:
    """The raw item rows that :func:`stg_order_items` drops, with the first rule broken.

    Kept rows plus these rows give back the whole input.
    """
    t = typed_items(items)
    p, f = F.col("price"), F.col("freight_value")
    reason = (
        F.when(is_missing(p), F.lit("price_missing"))
        .when(is_missing(f), F.lit("freight_missing"))
        .when(p <= 0, F.lit("price_not_positive"))
        .when(f <= 0, F.lit("freight_not_positive"))
        .when(f > p, F.lit("freight_above_price"))
    )
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull())


# Staged products ``p`` beside their translation ``t``.
SAME_CATEGORY = "p.product_category_name = t.product_category_name"
PRODUCT_COLUMNS = [
    "CAST(p.product_id AS STRING) AS product_id",
    "CAST(p.product_category_name AS STRING) AS product_category_name",
    "CAST(coalesce(t.product_category_name_english, p.product_category_name) AS STRING) AS product_category_name_en",
    *(f"CAST(p.{m} AS DOUBLE) AS {m}" for m in PRODUCT_MEASURES),
]


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with an English category name, else the original name.

    Matching is exact.  A translation row present twice repeats its
    products; the English name is NULL only when the category is.
    """
    return products.alias("p").join(translation.alias("t"), F.expr(SAME_CATEGORY), "left").selectExpr(*PRODUCT_COLUMNS)


def orders_query(orders: str) -> str:
    """The SQL of staged orders over the table ``orders``, for a view."""
    parsed, checked = _order_columns()
    return f"SELECT {', '.join(checked)} FROM (SELECT {', '.join(parsed)} FROM {orders})"


def order_items_query(items: str) -> str:
    """The SQL of staged items over the table ``items``, for a view."""
    return f"SELECT * FROM (SELECT {', '.join(ITEM_TYPES)} FROM {items}) WHERE {ITEM_RULE}"


def products_query(products: str, translation: str) -> str:
    """The SQL of staged products over the tables ``products`` and ``translation``, for a view."""
    return f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM {products} AS p LEFT JOIN {translation} AS t ON {SAME_CATEGORY}"
