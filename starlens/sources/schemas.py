"""Declared schemas of the retail source tables and of the change feeds.

Keys are 64-bit, money is ``decimal(10,2)`` and timestamps carry no zone. Strings are
``StringType``; the lengths the shop database declares are kept in ``DECLARED_LENGTHS``
and checked after loading instead of being enforced by a cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


CUSTOMERS = _fields(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("birthdate", T.DateType()),
    ("signup_date", T.DateType()),
    ("country", T.StringType()),
)

PRODUCTS = _fields(
    ("id", T.LongType()),
    ("sku", T.StringType()),
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("price", MONEY),
    ("stock", T.IntegerType()),
    ("created_at", T.TimestampNTZType()),
)

ORDERS = _fields(
    ("id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("ordered_at", T.TimestampNTZType()),
)

ORDER_FEED = _fields(
    ("feed_seq", T.LongType()),
    ("op", T.StringType()),
    *[(f.name, f.dataType) for f in ORDERS.fields],
    ("arrived_at", T.TimestampNTZType()),
)

CUSTOMER_UPDATES = _fields(
    ("change_seq", T.LongType()),
    *[(f.name, f.dataType) for f in CUSTOMERS.fields],
    ("changed_at", T.TimestampNTZType()),
)

SOURCE_SCHEMAS = {
    "src_customers": CUSTOMERS,
    "src_products": PRODUCTS,
    "src_orders": ORDERS,
    "order_feed": ORDER_FEED,
    "customer_updates": CUSTOMER_UPDATES,
}

# Lengths the source database declares for its varchar columns.
DECLARED_LENGTHS = {
    "src_customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 30, "country": 50},
    "src_products": {"sku": 20, "name": 100, "category": 50},
}

CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "birthdate", "signup_date", "country"]
ORDER_ATTRIBUTES = ["customer_id", "product_id", "quantity", "unit_price", "ordered_at"]
