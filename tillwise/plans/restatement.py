"""How a week's revenue has changed since the week closed.

The order export keeps every version of a line, so it tells what was known at
any instant: of each line, the newest version written before it.  A version
counts to its week's first figure if it was the newest one when that week
closed; so each version is looked at once, next to the one that followed it,
whatever the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import lit_date, money_sum, monday
from ..functions.time import as_instant
from .sales import LINE_COLUMNS, sales_from_current


def week_restatement(order_lines: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Revenue per closed week as first known, and what late lines and corrections have added since.

    ``late_revenue`` comes from lines that were not known at all when the week
    closed; ``changed_revenue`` is the rest of the difference and is negative
    when returns prevail.  The three parts add up to ``current_revenue``.
    """
    versions = order_lines.select(*LINE_COLUMNS, "updated").dropDuplicates(["id", "updated"])
    line = Window.partitionBy("id")
    closes = F.date_add(monday("timestamp"), 7).cast("timestamp")
    versions = versions.select(
        *LINE_COLUMNS,
        F.lead("updated").over(line.orderBy("updated")).alias("_next"),
        (F.min("updated").over(line) >= closes).alias("late"),
        ((F.col("updated") < closes)).alias("_in_time"),
        closes.alias("_closes"),
    )
    versions = versions.select(
        *LINE_COLUMNS,
        "late",
        F.col("_next").isNull().alias("current"),
        (F.col("_in_time") & (F.col("_next").isNull() | (F.col("_next") >= F.col("_closes")))).alias("first_known"),
    ).where("current or first_known")

    sales = sales_from_current(versions, users, as_of, extra_columns=("late", "current", "first_known"))
    closed = F.date_add("week_date", 7) <= lit_date(as_instant(as_of).date())
    value = F.col("total_value")
    weeks = sales.where(closed).groupBy("week_date").agg(
        money_sum(F.when(F.col("first_known"), value)).alias("first_revenue"),
        money_sum(F.when(F.col("current") & F.col("late"), value)).alias("late_revenue"),
        money_sum(F.when(F.col("current"), value)).alias("current_revenue"),
    )
    changed = F.col("current_revenue") - F.col("first_revenue") - F.col("late_revenue")
    return weeks.select("week_date", "first_revenue", "late_revenue", changed.cast("decimal(38,2)").alias("changed_revenue"), "current_revenue")
