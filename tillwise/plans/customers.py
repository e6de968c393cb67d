"""Per-customer statistics: tenure, first order, spend windows, loyalty, status.

Per-customer figures are computed in two aggregation levels, first per
``(customer_id, order_id)`` and then per customer.  The first level spreads a
hot customer (a guest-checkout account can hold a tenth of all lines) over
many tasks by its orders, and both levels combine partially on the map side,
so no task receives all lines of one customer.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import lit_ts, money_sum
from ..functions.time import as_instant, minus_years
from ..operators.assembly import stage

SPEND_WINDOWS_DAYS = {"spend_90d": 90, "spend_60d": 60, "spend_30d": 30}


def customer_tenure(sales: DataFrame, as_of=None, cap_years: int = 5) -> DataFrame:
    """First purchase, tenure start capped at ``cap_years`` and three quarter cut points."""
    t = as_instant(as_of)
    cap = minus_years(t, cap_years)
    first = sales.groupBy("customer_id").agg(F.min("timestamp").alias("first_purchase"))
    start = F.greatest(F.col("first_purchase"), lit_ts(cap))
    t_date = F.lit(t.date()).cast("date")
    span = F.datediff(t_date, F.to_date(start))
    out = first.withColumn("tenure_start", start).withColumn("span_days", span.cast("int"))

    def cut(k: int):
        days = F.floor(F.col("span_days") * F.lit(4 - k) / F.lit(4)).cast("int")
        return F.date_sub(t_date, days).cast("timestamp")

    return out.select(
        "customer_id",
        "first_purchase",
        "tenure_start",
        "span_days",
        cut(1).alias("cut_1"),
        cut(2).alias("cut_2"),
        cut(3).alias("cut_3"),
    )


def first_order(sales: DataFrame) -> DataFrame:
    """Order id of each customer's earliest sale; ties on time go to the smaller line id."""
    first = F.min_by(F.struct("order_id", "timestamp"), F.struct("timestamp", "id"))
    return sales.groupBy("customer_id").agg(first.alias("_f")).select(
        "customer_id", F.col("_f.order_id").alias("first_order_id"), F.col("_f.timestamp").alias("first_purchase")
    )


def customer_spend(sales: DataFrame, as_of=None) -> DataFrame:
    """Orders, lifetime spend and spend in the trailing year, 90, 60 and 30 days."""
    t = as_instant(as_of)
    bounds = {"spend_1y": minus_years(t, 1)}
    bounds.update({name: t - timedelta(days=days) for name, days in SPEND_WINDOWS_DAYS.items()})
    ts, v = F.col("timestamp"), F.col("total_value")
    per_order = sales.groupBy("customer_id", "order_id").agg(
        money_sum(v).alias("lifetime"),
        *[money_sum(F.when(ts >= lit_ts(bound), v)).alias(name) for name, bound in bounds.items()],
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("lifetime").alias("lifetime"),
        *[money_sum(name).alias(name) for name in bounds],
    )


def customer_loyalty(sales: DataFrame, tenure: DataFrame, as_of=None) -> DataFrame:
    """Distinct orders in each quarter slice of the tenure, and the loyalty flag."""
    t = as_instant(as_of)
    bounds = [F.col("tenure_start"), F.col("cut_1"), F.col("cut_2"), F.col("cut_3"), lit_ts(t)]
    joined = sales.select("customer_id", "order_id", "timestamp").join(
        tenure.select("customer_id", "tenure_start", "cut_1", "cut_2", "cut_3"), "customer_id", "inner"
    )
    ts = F.col("timestamp")
    flags = [
        F.max(((ts >= bounds[k]) & (ts < bounds[k + 1])).cast("int")).alias(f"_in{k + 1}") for k in range(4)
    ]
    per_order = joined.groupBy("customer_id", "order_id").agg(*flags)
    counts = per_order.groupBy("customer_id").agg(
        *[F.sum(f"_in{k}").cast("long").alias(f"n{k}") for k in range(1, 5)]
    )
    return counts.withColumn(
        "loyal", ((F.col("n1") + F.col("n3")) > 0) & ((F.col("n2") + F.col("n4")) > 0)
    )


def loyal_customers(sales: DataFrame, tenure: DataFrame, as_of=None) -> DataFrame:
    """The loyalty flag alone, for which it does not matter how many orders lie in each quarter slice."""
    ts = F.col("timestamp")
    odd = ((ts >= F.col("tenure_start")) & (ts < F.col("cut_1"))) | ((ts >= F.col("cut_2")) & (ts < F.col("cut_3")))
    even = ((ts >= F.col("cut_1")) & (ts < F.col("cut_2"))) | ((ts >= F.col("cut_3")) & (ts < lit_ts(as_instant(as_of))))
    cuts = tenure.select("customer_id", "tenure_start", "cut_1", "cut_2", "cut_3")
    joined = sales.select("customer_id", "timestamp").join(cuts, "customer_id")
    return joined.groupBy("customer_id").agg((F.max(odd) & F.max(even)).alias("loyal"))


def _status() -> dict[str, Column]:
    active = F.col("spend_90d") > 0
    at_risk = (
        (F.col("lifetime") > F.col("spend_1y"))
        & (F.col("spend_1y") > F.col("spend_60d"))
        & (F.col("spend_60d") == 0)
    )
    return {"active": active, "at_risk": at_risk}


def customer_status(spend: DataFrame) -> DataFrame:
    """``active``: spent in 90 days.  ``at_risk``: spent in the year, not in 60 days, and before the year."""
    return spend.select("customer_id", *[flag.alias(name) for name, flag in _status().items()])


def customer_health(facts: DataFrame) -> DataFrame:
    """Active and at-risk counts and year spend, and the loyal share of those at risk.

    ``facts`` holds one row per customer with ``spend_1y``, ``active``,
    ``at_risk`` and ``loyal`` (see ``customer_facts``).
    """
    totals = facts.agg(
        F.count_if("active").cast("long").alias("active_customers"),
        F.count_if("at_risk").cast("long").alias("at_risk_customers"),
        money_sum(F.when(F.col("active"), F.col("spend_1y"))).alias("active_spend_1y"),
        money_sum(F.when(F.col("at_risk"), F.col("spend_1y"))).alias("at_risk_spend_1y"),
        money_sum("spend_1y").alias("all_spend_1y"),
        F.count_if(F.col("at_risk") & F.coalesce(F.col("loyal"), F.lit(False))).alias("_loyal_at_risk"),
    )
    pct = F.when(
        F.col("at_risk_customers") > 0,
        F.round(
            (F.col("_loyal_at_risk") * 100).cast("decimal(38,10)") / F.col("at_risk_customers"), 0
        ).cast("int"),
    )
    return totals.select(
        "active_customers",
        "at_risk_customers",
        "active_spend_1y",
        "at_risk_spend_1y",
        "all_spend_1y",
        pct.alias("loyal_at_risk_percent"),
    )


def customer_facts(sales: DataFrame, as_of=None, cap_years: int = 5) -> DataFrame:
    """Everything the report knows about a customer, one row each.

    Spend windows, order count, first order and first purchase come from one
    two-level aggregation; tenure cut points follow from the first purchase;
    the loyalty flag needs a second pass over the sales joined to those cut
    points.  Columns: those of ``customer_spend``, ``customer_status`` and
    ``customer_tenure``, plus ``loyal`` and ``first_order_id``.
    """
    t = as_instant(as_of)
    bounds = {"spend_1y": minus_years(t, 1)}
    bounds.update({name: t - timedelta(days=days) for name, days in SPEND_WINDOWS_DAYS.items()})
    ts, v = F.col("timestamp"), F.col("total_value")
    per_order = sales.groupBy("customer_id", "order_id").agg(
        money_sum(v).alias("lifetime"),
        *[money_sum(F.when(ts >= lit_ts(bound), v)).alias(name) for name, bound in bounds.items()],
        F.min(F.struct("timestamp", "id")).alias("_first_line"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("lifetime").alias("lifetime"),
        *[money_sum(name).alias(name) for name in bounds],
        F.min(F.struct(F.col("_first_line.timestamp"), F.col("_first_line.id"), F.col("order_id"))).alias("_first"),
    )
    cap = minus_years(t, cap_years)
    t_date = F.lit(t.date()).cast("date")
    start = F.greatest(F.col("_first.timestamp"), lit_ts(cap))

    def cut(k: int):
        days = F.floor(F.col("span_days") * F.lit(4 - k) / F.lit(4)).cast("int")
        return F.date_sub(t_date, days).cast("timestamp")

    facts = per_customer.select(
        "customer_id",
        "orders",
        "lifetime",
        *bounds,
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.timestamp").alias("first_purchase"),
        start.alias("tenure_start"),
        F.datediff(t_date, F.to_date(start)).cast("int").alias("span_days"),
    ).select("*", cut(1).alias("cut_1"), cut(2).alias("cut_2"), cut(3).alias("cut_3"))
    # Both sides of the join below read it.
    facts = stage(facts.withColumns(_status()), "customer_purchases")
    return facts.join(loyal_customers(sales, facts, as_of), "customer_id")


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, followed month by month.

    One row per cohort month and months since it (0 = the first month) with
    at least one sale: the cohort's size, how many of its customers bought in
    that month, and their revenue.  The per-customer first month is joined
    back to the sales on ``customer_id``; the result is grouped per
    (cohort, month) after a per-(customer, month) reduction.
    """
    month = F.trunc(F.to_date("timestamp"), "month")
    per_month = sales.groupBy("customer_id", month.alias("month")).agg(money_sum("total_value").alias("revenue"))
    firsts = per_month.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    joined = per_month.join(firsts, "customer_id")
    offset = (F.months_between("month", "cohort")).cast("int")
    grid = joined.groupBy("cohort", offset.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), money_sum("revenue").alias("revenue")
    )
    return grid.join(sizes, "cohort").select(
        F.col("cohort").alias("cohort_month"), "months_since", "cohort_customers", "active_customers", "revenue"
    )
