"""How far the weekly forecast can be trusted: past forecasts next to what came.

Each past Monday's forecast is a series of its own, made of the weeks that were
complete then, and all of them are fitted in one pass.  The sales are read once,
as one revenue figure a week; from there on the work depends on the calendar
alone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, lit_date, money_sum
from ..functions.time import as_instant, latest_complete_week
from ..operators.assembly import stage, with_scalars
from .forecast import Z_80, Fit, prediction_intervals

DEFAULT_FIRST = date(2024, 1, 1)


def weeks_known_at(weekly: DataFrame, mondays: list[date], keep: int = 52) -> DataFrame:
    """For every Monday, as ``origin``, the latest ``keep`` weeks complete by then, gap-free and zero-filled.

    ``weekly`` has ``week_date`` and ``revenue``.  Each series is what
    :func:`~tillwise.plans.kpis.dense_weeks` gives at that Monday.
    """
    spark = weekly.sparkSession
    last, earliest = F.date_sub("origin", 7), F.date_sub("origin", 7 * keep)
    origins = spark.createDataFrame([(m,) for m in mondays], "origin date")
    origins = with_scalars(origins, weekly.agg(F.min("week_date").alias("first")))
    start = F.when(F.col("first").isNull() | (F.col("first") > last), earliest).otherwise(F.greatest("first", earliest))
    spine = origins.select("origin", F.explode(F.sequence(start, last, F.expr("INTERVAL 7 DAYS"))).alias("week_date"))
    return spine.join(weekly, "week_date", "left").select("origin", "week_date", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))


def forecast_backtest(sales: DataFrame, as_of=None, first: date = DEFAULT_FIRST, horizon: int = 52, z: float = Z_80) -> DataFrame:
    """Per number of weeks ahead, the forecasts made on past Mondays compared with actual revenue.

    Forecasts are made for every Monday from ``first`` to the latest complete
    week, each from the sales before it.  ``error_percent`` is the summed
    absolute error as a share of actual revenue; ``in_band_percent`` is how
    often the actual figure lay in the forecast's band.
    """
    if first.weekday() != 0:
        raise ValueError("first must be a Monday")
    latest = latest_complete_week(as_instant(as_of))
    mondays = [first + timedelta(weeks=i) for i in range((latest - first).days // 7 + 1)]
    weekly = stage(sales.groupBy("week_date").agg(money_sum("total_value").alias("revenue")), "weekly_revenue")
    known = stage(weeks_known_at(weekly, mondays), "weeks_known")
    made = prediction_intervals(known, horizon=horizon, z=z, by=["origin"], fit=Fit(known, ["origin"]), start=F.col("origin"))

    made = made.where(F.col("week_date") <= lit_date(latest)).join(weekly, "week_date", "left")
    # Forecasts and bounds have two places, so whole cents keep sums exact in any order.
    forecast, lower, upper = (F.col(c).cast(MONEY) for c in ("forecast", "lower", "upper"))
    actual = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    sums = made.groupBy("h").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.sum(forecast).cast("double").alias("forecast_total"),
        F.sum(actual).cast(MONEY).alias("actual_total"),
        F.sum(F.abs(forecast - actual)).cast("double").alias("off"),
        F.count_if(actual.between(lower, upper)).alias("in_band"),
    )
    return sums.select(
        "h",
        "forecasts",
        "forecast_total",
        "actual_total",
        F.when(F.col("actual_total") != 0, 100 * F.col("off") / F.col("actual_total").cast("double")).alias("error_percent"),
        (100.0 * F.col("in_band") / F.col("forecasts")).alias("in_band_percent"),
    )
