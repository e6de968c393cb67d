"""Sales KPIs over the sales fact.

Each function takes the sales fact for ``T`` (``plans.sales.sales_fact``) and
returns a small DataFrame.  Trailing windows are single aggregates with
conditional sums; distinct order counts are taken at order grain first (one
row per order with its latest line time), so the data is reduced map-side
before any shuffle and no ``Expand`` of distinct aggregates is needed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, lit_date, lit_ts, money_ratio, money_sum
from ..operators.assembly import key_join
from ..functions.time import as_instant, latest_complete_week, midnight_of, minus_years

WEEK_MEASURES = ("orders", "customers", "items", "revenue", "products")


def trailing_cutoffs(t: datetime) -> dict[str, datetime]:
    """Inclusive lower bounds of the trailing windows ending at ``T``."""
    return {
        "year": minus_years(t, 1),
        "7_days": t - timedelta(days=7),
        "1_day": t - timedelta(hours=24),
    }


def trailing_sales(sales: DataFrame, as_of=None) -> DataFrame:
    """Revenue for all time and since ``T - 1 year``, ``T - 7 days``, ``T - 24 hours``."""
    cut = trailing_cutoffs(as_instant(as_of))
    ts, v = F.col("timestamp"), F.col("total_value")

    def window_sum(bound: datetime):
        return money_sum(F.when(ts >= lit_ts(bound), v))

    return sales.agg(
        money_sum(v).alias("all_time"),
        window_sum(cut["year"]).alias("last_year"),
        window_sum(cut["7_days"]).alias("last_7_days"),
        window_sum(cut["1_day"]).alias("last_1_day"),
    )


def trailing_order_value(sales: DataFrame, as_of=None) -> DataFrame:
    """Distinct orders and average order value in the trailing year, 7 days and day."""
    cut = trailing_cutoffs(as_instant(as_of))
    ts, v = F.col("timestamp"), F.col("total_value")
    per_order = sales.where(ts >= lit_ts(cut["year"])).groupBy("order_id").agg(
        F.max(ts).alias("_last"),
        *[
            money_sum(F.when(ts >= lit_ts(bound), v)).alias(f"_rev_{name}")
            for name, bound in cut.items()
        ],
    )
    aggs = []
    for name, bound in cut.items():
        aggs.append(F.count_if(F.col("_last") >= lit_ts(bound)).cast("long").alias(f"_orders_{name}"))
        aggs.append(money_sum(f"_rev_{name}").alias(f"_revenue_{name}"))
    totals = per_order.agg(*aggs)
    return totals.select(
        F.col("_orders_year").alias("orders_year"),
        F.col("_orders_7_days").alias("orders_7_days"),
        F.col("_orders_1_day").alias("orders_1_day"),
        money_ratio("_revenue_year", "_orders_year").alias("aov_year"),
        money_ratio("_revenue_7_days", "_orders_7_days").alias("aov_7_days"),
        money_ratio("_revenue_1_day", "_orders_1_day").alias("aov_1_day"),
    )


def average_daily_sales(sales: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Mean daily revenue over ``[T - days, T)``, over the dates that had sales."""
    t = as_instant(as_of)
    daily = (
        sales.where(F.col("timestamp") >= lit_ts(t - timedelta(days=days)))
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.sum("total_value").alias("revenue"))
    )
    return daily.agg(
        F.coalesce(F.round(F.avg(F.col("revenue").cast(MONEY)), 2), F.lit(0)).cast(MONEY).alias("avg_daily_sales")
    )


def weekly_sales(sales: DataFrame, by: tuple[str, ...] | list[str] = (), figures: tuple[str, ...] = WEEK_MEASURES) -> DataFrame:
    """Orders, customers, items, revenue and distinct products per week with sales, or only some of these ``figures``."""
    how = {
        "orders": F.countDistinct("order_id"),
        "customers": F.countDistinct("customer_id"),
        "items": F.coalesce(F.sum("qty"), F.lit(0)).cast("long"),
        "revenue": money_sum("total_value"),
        "products": F.countDistinct("product_ex_id"),
    }
    return sales.groupBy(*by, "week_date").agg(*[how[f].alias(f) for f in figures])


def dense_weeks(
    sales: DataFrame,
    as_of=None,
    keep: int = 52,
    by: tuple[str, ...] | list[str] = (),
    weekly: DataFrame | None = None,
    figures: tuple[str, ...] = WEEK_MEASURES,
) -> DataFrame:
    """The latest ``keep`` complete weeks before ``T``, gap-free and zero-filled.

    ``L`` is the Monday of ``T - 7 days``.  Weeks run from the later of the
    first sale week and ``L - (keep-1)`` weeks up to ``L``; with no sales, or a
    first sale after ``L``, the ``keep`` Mondays ending at ``L``.  With ``by``
    every series gets its own first week.  A series' weeks, at most ``keep``,
    are looked up from its ``sequence`` of Mondays, so the sales are read once.
    Sales of other weeks only count for the first week, so their orders and
    customers are not told apart.
    """
    t = as_instant(as_of)
    last = latest_complete_week(t)
    first_allowed = last - timedelta(weeks=keep - 1)
    keys = list(by)
    lo, hi = lit_date(first_allowed), lit_date(last)
    in_range = F.col("week_date").between(lo, hi)
    if weekly is None:
        counted = {"order_id", "customer_id", "product_ex_id"} & set(sales.columns) - set(keys)
        weekly = weekly_sales(sales.withColumns({c: F.when(in_range, F.col(c)) for c in sorted(counted)}), by, figures)
    shown = F.when(in_range, F.struct("week_date", F.struct(*figures)))
    series = weekly.groupBy(*keys).agg(
        F.min("week_date").alias("_first"), F.map_from_entries(F.collect_list(shown)).alias("_weeks")
    )
    start = F.when(F.col("_first").isNull() | (F.col("_first") > hi), lo).otherwise(F.greatest(F.col("_first"), lo))
    filled = series.select(
        *keys, "_weeks", F.explode(F.sequence(start, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_date")
    ).withColumn("_week", F.try_element_at("_weeks", F.col("week_date")))
    return filled.select(
        *keys,
        "week_date",
        *[
            F.coalesce(F.col("_week")[m], F.lit(0)).cast(MONEY if m == "revenue" else "long").alias(m)
            for m in figures
        ],
    )


def last_week_summary(weeks: DataFrame, as_of=None) -> DataFrame:
    """Orders, customers, revenue and AOV of the latest complete week ``L``."""
    last = latest_complete_week(as_instant(as_of))
    return weeks.where(F.col("week_date") == lit_date(last)).select(
        "week_date", "orders", "customers", "revenue", money_ratio("revenue", "orders").alias("aov")
    )


def new_vs_returning(sales: DataFrame, as_of=None) -> DataFrame:
    """Last complete week's customers split into first-time and returning buyers."""
    last = latest_complete_week(as_instant(as_of))
    lo, hi = lit_ts(midnight_of(last)), lit_ts(midnight_of(last + timedelta(days=7)))
    ts = F.col("timestamp")
    per_customer = sales.groupBy("customer_id").agg(
        F.min(ts).alias("_first"), F.max(((ts >= lo) & (ts < hi)).cast("int")).alias("_in_week")
    )
    counts = per_customer.agg(
        F.count_if(F.col("_in_week") == 1).cast("long").alias("customers"),
        F.count_if((F.col("_first") >= lo) & (F.col("_first") < hi)).cast("long").alias("new_customers"),
    )
    new_pct = F.coalesce(F.try_divide(F.col("new_customers") * 100.0, F.col("customers")), F.lit(0.0))
    return counts.select(
        "customers",
        "new_customers",
        (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
        new_pct.cast("double").alias("new_percent"),
        (F.lit(100.0) - new_pct).cast("double").alias("returning_percent"),
    )


def yearly_order_value(weeks: DataFrame) -> DataFrame:
    """Sum of revenue over sum of orders across the dense weeks, rounded."""
    return weeks.agg(money_ratio(F.sum("revenue"), F.sum("orders")).alias("aov"))


def recent_week_ranking(weeks: DataFrame, n: int = 20, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Revenue rank among the latest ``n`` dense weeks; ties share the best rank."""
    keys = list(by)
    latest_first = Window.partitionBy(*keys).orderBy(F.col("week_date").desc())
    recent = weeks.withColumn("_age", F.row_number().over(latest_first)).where(F.col("_age") <= n)
    by_revenue = Window.partitionBy(*keys).orderBy(F.col("revenue").desc())
    return recent.select(
        *keys,
        "week_date",
        "revenue",
        F.rank().over(by_revenue).cast("int").alias("position"),
        (F.col("_age") == 1).alias("is_latest"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and line count per UTC date."""
    return sales.groupBy(F.to_date("timestamp").alias("day")).agg(
        money_sum("total_value").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
