"""A small star schema of shop revenue, used to test that loads are not tied to vehicle sales."""

from starmart import Dimension, Fact, StarSchema
from tests.support import bag, table

SHOP = Dimension("shop", "shop", "shop_key", ("town",), recency=("day",))
DAY = Dimension("day", "day", "day_key")
TILL_STAR = StarSchema(
    "receipts",
    (SHOP, DAY),
    Fact("takings", ("amount",), "day_key", keys_per_partition=2),
)

THREE_LOADS = [
    ("b", "Old", 1, 10, 1),
    ("b", "Old", 2, 20, 1),
    ("b", "Wrong", 2, 999, 2),
    ("x", "Nowhere", 9, 999, 2),
    ("a", "New", 3, 30, 3),
]


def make_receipts(spark, *rows):
    return table(
        spark, "shop STRING, town STRING, day INT, amount BIGINT, load_no INT", rows
    )


def collect_takings(tables):
    return bag(tables.widen().select("shop", "town", "day", "amount"))
