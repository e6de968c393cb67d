"""Why order lines do or do not count as sales, and what became of those that were returned.

Both jobs start from the same rules as the sales fact, so their figures agree
with every other revenue figure for the same ``T``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, lit_ts, money_sum
from ..functions.time import as_instant
from ..sources.landing import current_lines
from .sales import LINE_COLUMNS, PAID_STATUSES, line_revenue

#: In the order in which they are looked for; a line takes the first that applies.
REASONS = (
    "NO_CUSTOMER",
    "CUSTOMER_FORMAT",
    "UNKNOWN_CUSTOMER",
    "NO_TIME",
    "LATER",
    "NO_STATUS",
    "STATUS_FORMAT",
    "NOT_PAID",
    "COUNTED",
)
RETURNED_STATUS = "RETURNED"


def _plain(customer: str) -> Column:
    return F.lower(F.trim(F.col(customer)))


def customer_matches(order_lines: DataFrame, users: DataFrame) -> DataFrame:
    """For every ``customer_id`` of the lines: is it a user's id exactly, and is it one in plain form?

    Each id is looked up once, however many lines it has.
    """
    ids = order_lines.where("customer_id is not null").select("customer_id").distinct()
    known = users.where("user_id is not null").select("user_id").distinct()
    plain = known.select(_plain("user_id").alias("_plain")).distinct().withColumn("plain", F.lit(True))
    exact = known.select(F.col("user_id").alias("customer_id"), F.lit(True).alias("exact"))
    ids = ids.join(exact, "customer_id", "left").withColumn("_plain", _plain("customer_id"))
    return ids.join(plain, "_plain", "left").select("customer_id", "exact", "plain")


def line_reasons(order_lines: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Current lines with ``total_value`` and ``reason``, one of :data:`REASONS`."""
    lines = current_lines(order_lines, LINE_COLUMNS).join(customer_matches(order_lines, users), "customer_id", "left")
    status = F.upper(F.col("status"))
    reason = (
        F.when(F.col("customer_id").isNull(), "NO_CUSTOMER")
        .when(F.col("exact").isNull() & F.col("plain").isNotNull(), "CUSTOMER_FORMAT")
        .when(F.col("exact").isNull(), "UNKNOWN_CUSTOMER")
        .when(F.col("timestamp").isNull(), "NO_TIME")
        .when(F.col("timestamp") >= lit_ts(as_instant(as_of)), "LATER")
        .when(F.col("status").isNull() | (F.trim("status") == ""), "NO_STATUS")
        .when(status.isin(*PAID_STATUSES), "COUNTED")
        .when(F.trim(status).isin(*PAID_STATUSES), "STATUS_FORMAT")
        .otherwise("NOT_PAID")
    )
    return line_revenue(lines.withColumn("reason", reason), ("reason",))


def sales_reconciliation(order_lines: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Lines, distinct orders and value for each reason; a reason without lines has zeros.

    ``COUNTED`` is the sales fact for ``T``, and all lines add up to the
    distinct line ids.
    """
    found = line_reasons(order_lines, users, as_of).groupBy("reason").agg(
        F.count("*").alias("lines"), F.countDistinct("order_id").alias("orders"), money_sum("total_value").alias("value")
    )
    reasons = order_lines.sparkSession.createDataFrame([(r,) for r in REASONS], "reason string")
    return reasons.join(found, "reason", "left").select(
        "reason",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("value", F.lit(0)).cast(MONEY).alias("value"),
    )


def product_returns(known_lines: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Per product, how many lines and how much value were kept and returned before ``T``.

    Lines that were neither sold nor returned do not count.  Products missing
    from ``products`` have no name; lines without a product are one group.
    """
    status = F.upper(F.col("status"))
    lines = known_lines.where(F.col("timestamp") < lit_ts(as_instant(as_of))).withColumn("returned", status == RETURNED_STATUS)
    lines = line_revenue(lines.where(F.col("returned") | status.isin(*PAID_STATUSES)), ("returned",))
    kept_value, returned_value = (F.when(F.col("returned") == back, F.col("total_value")) for back in (False, True))
    found = lines.groupBy("product_ex_id").agg(
        F.count_if(~F.col("returned")).alias("kept_lines"),
        F.count_if("returned").alias("returned_lines"),
        money_sum(kept_value).alias("kept_value"),
        money_sum(returned_value).alias("returned_value"),
    )
    names = products.select(F.col("product_id").alias("product_ex_id"), "name")
    share = 100.0 * F.col("returned_lines") / (F.col("returned_lines") + F.col("kept_lines"))
    return found.join(names, "product_ex_id", "left").select(
        "product_ex_id", "name", "kept_lines", "returned_lines", "kept_value", "returned_value", share.alias("return_percent")
    )
