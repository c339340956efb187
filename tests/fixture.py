"""A small hand-worked marketplace whose expected results are worked out by hand.

Every id, name and amount here is made up for the tests.  Six filler
orders (o07-o12) give the mean and deviation enough rows for one slow
delivery (o05, 200 days) to lie above mean + 3 sigma.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ORDER_COLUMNS = (
    "order_id customer_id order_status order_purchase_timestamp order_approved_at "
    "order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date"
).split()

# order_id, customer_id, status, purchase, delivered, estimate, person, state
ORDERS = [
    ("o01", "c01", "delivered", "2018-01-01 10:00:00", "2018-01-06 09:00:00", "2018-01-11 00:00:00", "u1", "SP"),
    ("o02", "c02", "delivered", "2018-01-31 09:00:00", "2018-02-12 12:00:00", "2018-02-10 00:00:00", "u1", "SP"),
    ("o03", "c03", "delivered", "2018-02-01 00:00:00", "", "2018-02-09 00:00:00", "u3", "RJ"),
    ("o04", "c04", "delivered", "2018-03-01 08:00:00", "2018-03-04 08:00:00", "2018-03-02 00:00:00", "u4", "RJ"),
    ("o05", "c05", "delivered", "2018-03-01 00:00:00", "2018-09-17 00:00:00", "2018-03-11 00:00:00", "u5", "AM"),
    ("o06", "c06", "delivered", "2018-04-01 00:00:00", "2018-04-08 00:00:00", "2018-04-03 00:00:00", "u6", "RJ"),
] + [
    (f"o{i:02d}", f"c{i:02d}", "delivered", "2018-05-01 00:00:00", "2018-05-06 00:00:00", "2018-05-11 00:00:00", "u7", "SP")
    for i in range(7, 13)
] + [
    ("o13", "c13", "shipped", "2018-02-15 00:00:00", None, "2018-02-25 00:00:00", "u3", "RJ"),
    ("o14", "c14", "canceled", "2018-03-10 00:00:00", None, "2018-03-20 00:00:00", "u4", "RJ"),
    ("o15", "c15", "created", "2018-06-01 00:00:00", None, "2018-06-11 00:00:00", "u8", "SP"),
]

ITEMS = [
    ("o01", 1, "p1", "s1", "2018-01-03 00:00:00", 100.0, 10.0),
    ("o01", 2, "p1", "s1", "2018-01-03 00:00:00", 100.0, 10.0),
    ("o01", 3, "p2", "s2", "2018-01-03 00:00:00", 50.0, 5.0),
    ("o02", 1, "p2", "s2", "2018-02-02 00:00:00", 40.0, 40.0),
    ("o03", 1, "p3", "s1", "2018-02-03 00:00:00", 30.0, 0.0),
    ("o04", 1, "p1", "s1", "2018-03-03 00:00:00", 10.0, 20.0),
    ("o05", 1, "p1", "s3", "2018-03-03 00:00:00", 80.0, 8.0),
    ("o06", 1, "p2", "s4", "2018-04-03 00:00:00", 20.0, 5.0),
    ("o07", 1, "p1", "s1", "2018-05-03 00:00:00", 60.0, 6.0),
    ("o99", 1, "p1", "s1", "2018-05-03 00:00:00", 10.0, 1.0),
]

REVIEWS = [("r1", "o01", 5), ("r2", "o02", 2), ("r3", "o02", 1), ("r4", "o06", 5), ("r5", "o07", 5)]


class Fixture:
    def __init__(self, spark: SparkSession):
        self.orders = spark.createDataFrame(
            [(o, c, s, p, None, None, d, e) for o, c, s, p, d, e, _, _ in ORDERS],
            ", ".join(f"{c} string" for c in ORDER_COLUMNS),
        )
        self.customers = spark.createDataFrame(
            [(c, u, "01000", "sao paulo", st) for _, c, _, _, _, _, u, st in ORDERS],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
            "customer_city string, customer_state string",
        )
        self.items = spark.createDataFrame(
            ITEMS,
            "order_id string, order_item_id long, product_id string, seller_id string, "
            "shipping_limit_date string, price double, freight_value double",
        )
        self.reviews = spark.createDataFrame(REVIEWS, "review_id string, order_id string, review_score long")
        self.products = spark.createDataFrame(
            [("p1", "moveis"), ("p2", "jogos"), ("p3", None)], "product_id string, product_category_name string"
        ).selectExpr(
            "*",
            *[
                f"CAST(NULL AS DOUBLE) AS {m}"
                for m in (
                    "product_name_lenght",
                    "product_description_lenght",
                    "product_photos_qty",
                    "product_weight_g",
                    "product_length_cm",
                    "product_height_cm",
                    "product_width_cm",
                )
            ],
        )
        self.translation = spark.createDataFrame(
            [("moveis", "furniture")], "product_category_name string, product_category_name_english string"
        )
