"""Backfilling the KPI section for every Monday of a date range.

Running the KPI section once per Monday would rescan the sales ~100 times.
Instead the sales are reduced once to a daily and a weekly table (bounded by
the calendar, not by the data), trailing windows become differences of
running sums over a dense calendar, and each Monday picks its values with
equi-joins on dates.  Every figure for Monday ``M`` uses only sales before
``M``, so adding later lines never changes earlier rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, lit_date, money_ratio, money_sum
from ..functions.time import add_months_date, as_instant
from .report import KPI_COLUMNS

DEFAULT_FIRST = date(2023, 1, 9)
DEFAULT_LAST = date(2024, 12, 30)


def _dense(df: DataFrame, key: str, first: date, last: date, step_days: int, measures: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(lit_date(first), lit_date(last), F.expr(f"INTERVAL {step_days} DAYS"))).alias(key)
    )
    out = spine.join(df, key, "left")
    return out.select(key, *[F.coalesce(F.col(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()])


def weekly_kpi_backfill(sales: DataFrame, first: date = DEFAULT_FIRST, last: date = DEFAULT_LAST) -> DataFrame:
    """The KPI section for every Monday from ``first`` to ``last``, one row each.

    ``sales`` is the sales fact for an as-of instant no earlier than ``last``
    midnight.  Mondays are taken at 00:00 UTC.
    """
    if first.weekday() != 0 or last.weekday() != 0:
        raise ValueError("first and last must be Mondays")
    spark = sales.sparkSession
    day0 = add_months_date(first, -12) - timedelta(days=8)
    ts_day = F.to_date("timestamp")

    daily = sales.groupBy(ts_day.alias("day")).agg(
        money_sum("total_value").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    days = _dense(
        daily.where(F.col("day") >= lit_date(day0)), "day", day0, last, 1,
        {"revenue": MONEY, "orders": "long", "lines": "long"},
    )
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "day",
        "revenue",
        "orders",
        F.coalesce(F.sum("revenue").over(before), F.lit(0)).cast(MONEY).alias("rev_before"),
        F.coalesce(F.sum((F.col("lines") > 0).cast("long")).over(before), F.lit(0)).alias("days_before"),
    )

    week0 = day0 - timedelta(days=day0.weekday()) - timedelta(weeks=52)
    weekly = sales.groupBy("week_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        money_sum("total_value").alias("revenue"),
    )
    firsts = sales.groupBy("customer_id").agg(F.min("timestamp").alias("_first"))
    new = firsts.groupBy(F.date_sub(F.to_date("_first"), F.weekday(F.to_date("_first"))).alias("week_date")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    weeks = _dense(
        weekly.join(new, "week_date", "full").where(F.col("week_date") >= lit_date(week0)),
        "week_date", week0, last - timedelta(days=7), 7,
        {"orders": "long", "customers": "long", "revenue": MONEY, "new_customers": "long"},
    )
    year = Window.orderBy("week_date").rowsBetween(-51, 0)
    weeks = weeks.withColumns(
        {"_year_revenue": F.sum("revenue").over(year), "_year_orders": F.sum("orders").over(year)}
    )

    mondays = spark.range(1).select(
        F.explode(F.sequence(lit_date(first), lit_date(last), F.expr("INTERVAL 7 DAYS"))).alias("monday")
    )
    mondays = mondays.withColumns(
        {
            "_year_start": F.add_months("monday", -12),
            "_yesterday": F.date_sub("monday", 1),
            "_week": F.date_sub("monday", 7),
        }
    )

    def pick(df: DataFrame, on: str, key: str, cols: dict[str, str]) -> DataFrame:
        return df.select(F.col(key).alias(on), *[F.col(c).alias(a) for c, a in cols.items()])

    at_m = pick(days, "monday", "day", {"rev_before": "_rev_m", "days_before": "_days_m"})
    at_start = pick(days, "_year_start", "day", {"rev_before": "_rev_start"})
    at_week = pick(days, "_week", "day", {"rev_before": "_rev_w", "days_before": "_days_w"})
    at_yesterday = pick(days, "_yesterday", "day", {"revenue": "_rev_y", "orders": "_orders_y"})
    last_week = pick(
        weeks,
        "_week",
        "week_date",
        {
            "orders": "_lw_orders",
            "customers": "_lw_customers",
            "revenue": "_lw_revenue",
            "new_customers": "_lw_new",
            "_year_revenue": "_yr_revenue",
            "_year_orders": "_yr_orders",
        },
    )
    joined = (
        mondays.join(at_m, "monday", "left")
        .join(at_start, "_year_start", "left")
        .join(at_week, "_week", "left")
        .join(at_yesterday, "_yesterday", "left")
        .join(last_week, "_week", "left")
    )
    avg7 = F.round(
        F.try_divide((F.col("_rev_m") - F.col("_rev_w")).cast("decimal(38,10)"), F.col("_days_m") - F.col("_days_w")), 2
    )
    out = joined.select(
        F.col("monday").cast("timestamp").alias("as_of"),
        (F.col("_rev_m") - F.coalesce(F.col("_rev_start"), F.lit(0))).cast(MONEY).alias("total_sales"),
        F.coalesce(F.col("_rev_y"), F.lit(0)).cast(MONEY).alias("yesterday_sales"),
        money_ratio("_rev_y", "_orders_y").alias("yesterday_aov"),
        money_ratio("_lw_revenue", "_lw_orders").alias("last_7_days_aov"),
        F.coalesce(avg7, F.lit(0)).cast(MONEY).alias("last_7_days_average_sales"),
        F.coalesce(F.col("_lw_orders"), F.lit(0)).cast("long").alias("last_week_orders"),
        F.coalesce(F.col("_lw_customers"), F.lit(0)).cast("long").alias("last_week_customers"),
        money_ratio("_lw_revenue", "_lw_orders").alias("last_week_aov"),
        F.coalesce(F.col("_lw_revenue"), F.lit(0)).cast(MONEY).alias("last_week_sales"),
        F.coalesce(F.col("_lw_new"), F.lit(0)).cast("long").alias("last_week_new_customers"),
        money_ratio("_yr_revenue", "_yr_orders").alias("last_year_aov"),
    )
    return out.select("as_of", *KPI_COLUMNS)


def backfill_as_of(last: date):
    """The as-of instant whose sales fact covers every Monday up to ``last``."""
    return as_instant(last)
