"""Sales of the shop's own orders and of a second channel's export, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_sum
from ..sources.landing import current_lines, newest_per_key
from .sales import LINE_COLUMNS, sales_from_current

SHOP, FEED, ALL = "SHOP", "FEED", "ALL"


def channel_lines(order_lines: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """One row per line id with its ``channel``.

    A line that the shop has itself takes precedence over one in the feed; of
    feed rows with the same id the last one stands.
    """
    shop = current_lines(order_lines, LINE_COLUMNS).withColumn("channel", F.lit(SHOP))
    fed = newest_per_key(feed_lines.select("feed_row", *LINE_COLUMNS), "id", "feed_row").drop("feed_row")
    fed = fed.join(order_lines.select("id"), "id", "left_anti").select(*LINE_COLUMNS, F.lit(FEED).alias("channel"))
    return shop.unionByName(fed)


def channel_sales(lines: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Weekly sales of each channel and, as channel ``ALL``, of both together.

    An order or customer found in both channels counts once in ``ALL``.
    """
    sales = sales_from_current(lines, users, as_of, extra_columns=("channel",))
    sales = sales.withColumn("channel", F.explode(F.array("channel", F.lit(ALL))))
    return sales.groupBy("channel", "week_date").agg(
        F.count("*").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        money_sum("total_value").alias("revenue"),
    )
