"""Trend-and-season weekly revenue forecast with prediction bands.

The input is a dense weekly series (``plans.kpis.dense_weeks``).  Every step
takes ``by``, the series keys, and works per series through
``Window.partitionBy(*by)`` and grouped aggregates, so a single job forecasts
one series, every category or every product.  A series is at most ``keep``
weeks long, so each window partition is bounded however many series there
are.

Steps: a four-week rolling mean centred by a two-point mean; a least-squares
line through it; residuals and their sample standard deviation; a mean
residual per ISO week number (the season); the forecast
``max(m*(n+h) + b + season, 0)``; and a band ``z * sigma * sqrt(h*(1+h/n))``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import lit_date, lit_ts, money_sum, round2
from ..functions.time import add_months_date, as_instant, fiscal_year_start, midnight_of, monday_of
from ..operators.assembly import key_join, stage, with_scalars

# z-score of the two-sided 80% normal band.
Z_80 = 1.28


def _keys(by) -> list[str]:
    return list(by or ())


def indexed_series(weeks: DataFrame, by=()) -> DataFrame:
    """``x = 1..n`` by week and ``y`` = revenue as a double."""
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy("week_date")
    return weeks.select(
        *keys,
        "week_date",
        F.row_number().over(w).cast("int").alias("x"),
        F.col("revenue").cast("double").alias("y"),
    )


def centred_moving_average(weeks: DataFrame, by=()) -> DataFrame:
    """``rolling`` = mean y over x-2..x+1; ``centred`` = mean rolling over x..x+1."""
    keys = _keys(by)
    w = Window.partitionBy(*keys).orderBy("x")
    s = indexed_series(weeks, keys).withColumn("rolling", F.avg("y").over(w.rowsBetween(-2, 1)))
    return s.withColumn("centred", F.avg("rolling").over(w.rowsBetween(0, 1)))


def linear_trend(weeks: DataFrame, by=(), smoothed: DataFrame | None = None) -> DataFrame:
    """Least squares of ``centred`` on ``x``: ``n``, slope ``m``, intercept ``b``.

    Both are 0 when the slope is undefined (fewer than two rows or a zero
    denominator).
    """
    keys = _keys(by)
    s = smoothed if smoothed is not None else centred_moving_average(weeks, keys)
    sums = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("x").cast("double")).alias("sx"),
        F.sum(F.col("centred")).alias("sc"),
        F.sum(F.col("x") * F.col("centred")).alias("sxc"),
        F.sum(F.col("x").cast("double") * F.col("x")).alias("sxx"),
    )
    n = F.col("n").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (n * F.col("sxc") - F.col("sx") * F.col("sc")) / den
    defined = (F.col("n") >= 2) & (den != 0)
    m = F.when(defined, slope).otherwise(F.lit(0.0))
    b = F.when(defined, (F.col("sc") - slope * F.col("sx")) / n).otherwise(F.lit(0.0))
    return sums.select(*keys, F.col("n").cast("long").alias("n"), m.alias("m"), b.alias("b"))


def detrend(weeks: DataFrame, by=(), trend: DataFrame | None = None) -> DataFrame:
    """``trend``, ``residual``, ``ratio`` per week and ``sigma`` per series."""
    keys = _keys(by)
    trend = trend if trend is not None else linear_trend(weeks, keys)
    s = indexed_series(weeks, keys)
    s = key_join(s, trend, keys)
    t = F.col("m") * F.col("x") + F.col("b")
    s = s.withColumn("trend", t).withColumn("residual", F.col("y") - F.col("trend"))
    whole = Window.partitionBy(*keys)
    return s.select(
        *keys,
        "week_date",
        "x",
        "y",
        "trend",
        "residual",
        F.when(F.col("trend") != 0, F.col("y") / F.col("trend")).alias("ratio"),
        F.coalesce(F.stddev_samp("residual").over(whole), F.lit(0.0)).alias("sigma"),
    )


def seasonal_fit(weeks: DataFrame, by=(), detrended: DataFrame | None = None, keep_detrend: bool = False) -> DataFrame:
    """``season`` = mean residual per ISO week number; ``fitted = trend + season``.

    With ``keep_detrend`` the columns of ``detrend`` are kept alongside.
    """
    keys = _keys(by)
    d = detrended if detrended is not None else detrend(weeks, keys)
    d = d.withColumn("iso_week", F.weekofyear("week_date").cast("int"))
    season = F.avg("residual").over(Window.partitionBy(*keys, "iso_week"))
    extra = ["x", "y", "trend", "residual", "ratio", "sigma"] if keep_detrend else []
    return d.select(
        *keys, "week_date", *extra, "iso_week", season.alias("season"), (F.col("trend") + season).alias("fitted")
    )


class Fit:
    """The fitted pieces of a forecast, computed once and shared.

    The trend (one row per series) and the per-week fit (trend, residual,
    sigma, season, fitted) are each staged on first use, because the forecast,
    its bands, the year chart and the year-over-year figures all read them;
    staging keeps those readers from re-deriving the windows each time.
    """

    def __init__(self, weeks: DataFrame, by=()):
        self.keys = _keys(by)
        self.weeks = weeks
        self.smoothed = centred_moving_average(weeks, self.keys)

    @cached_property
    def trend(self) -> DataFrame:
        return stage(linear_trend(self.weeks, self.keys, self.smoothed), "trend")

    @cached_property
    def _fitted(self) -> DataFrame:
        d = detrend(self.weeks, self.keys, self.trend)
        return stage(seasonal_fit(self.weeks, self.keys, d, keep_detrend=True), "seasonal_fit")

    @property
    def detrended(self) -> DataFrame:
        return self._fitted.select(*self.keys, "week_date", "x", "y", "trend", "residual", "ratio", "sigma")

    @property
    def seasonal(self) -> DataFrame:
        return self._fitted.select(*self.keys, "week_date", "iso_week", "season", "fitted")

    def seasons(self) -> DataFrame:
        return self._fitted.groupBy(*self.keys, "iso_week").agg(F.first("season").alias("season"))

    def sigma(self) -> DataFrame:
        return self._fitted.groupBy(*self.keys).agg(F.first("sigma").alias("sigma"))


def weekly_forecast(
    weeks: DataFrame, as_of=None, horizon: int = 52, by=(), fit: Fit | None = None, start: Column | None = None
) -> DataFrame:
    """Forecast for ``h = 1..horizon``, dated from the Monday of ``T``.

    ``start`` replaces that Monday by a key of the series, for series that end at different weeks.
    """
    fit = fit or Fit(weeks, by)
    keys = fit.keys
    start = start if start is not None else lit_date(monday_of(as_instant(as_of)))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    steps = fit.trend.select(*keys, "n", "m", "b", h)
    steps = steps.withColumn("week_date", F.date_add(start, (F.col("h") - 1) * 7))
    steps = steps.withColumn("iso_week", F.weekofyear("week_date").cast("int"))
    steps = key_join(steps, fit.seasons(), keys, "left", extra=["iso_week"])
    raw = F.col("m") * (F.col("n") + F.col("h")) + F.col("b") + F.coalesce(F.col("season"), F.lit(0.0))
    return steps.select(
        *keys,
        F.col("h").cast("int").alias("h"),
        "week_date",
        round2(F.greatest(raw, F.lit(0.0))).alias("forecast"),
        "n",
    )


def prediction_intervals(
    weeks: DataFrame, as_of=None, horizon: int = 52, z: float = Z_80, by=(), fit: Fit | None = None, start: Column | None = None
) -> DataFrame:
    """Forecast with ``lower`` and ``upper`` bounds of the ``z`` band."""
    fit = fit or Fit(weeks, by)
    keys = fit.keys
    f = weekly_forecast(weeks, as_of, horizon, keys, fit, start)
    f = key_join(f, fit.sigma(), keys)
    h = F.col("h").cast("double")
    d = F.lit(z) * F.col("sigma") * F.sqrt(h * (F.lit(1.0) + h / F.col("n")))
    return f.select(
        *keys,
        "h",
        "week_date",
        "forecast",
        round2(F.greatest(F.col("forecast") - d, F.lit(0.0))).alias("lower"),
        round2(F.col("forecast") + d).alias("upper"),
    )


def year_chart(weeks: DataFrame, bands: DataFrame, points: int = 52, actual_points: int = 26, by=()) -> DataFrame:
    """Latest ``actual_points`` actual weeks, then forecasts, ``points`` rows in all."""
    keys = _keys(by)
    latest_first = Window.partitionBy(*keys).orderBy(F.col("week_date").desc())
    actual = (
        weeks.withColumn("_age", F.row_number().over(latest_first))
        .where(F.col("_age") <= actual_points)
        .select(
            *keys,
            "week_date",
            F.col("revenue").cast("double").alias("actual"),
            F.lit(None).cast("double").alias("forecast"),
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
        )
    )
    k = actual.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    fc = key_join(bands, k, keys, "left")
    fc = fc.where(F.col("h") <= F.lit(points) - F.coalesce(F.col("_k"), F.lit(0))).select(
        *keys, "week_date", F.lit(None).cast("double").alias("actual"), "forecast", "lower", "upper"
    )
    chart = actual.unionByName(fc)
    w = Window.partitionBy(*keys).orderBy("week_date")
    return chart.select(*keys, F.row_number().over(w).cast("int").alias("point"), "week_date", "actual", "forecast", "lower", "upper")


def quarter_outlook(weeks: DataFrame, forecast: DataFrame, as_of=None, year_start=(1, 1)) -> DataFrame:
    """Four quarters of the fiscal year holding ``T``: actual plus forecast revenue."""
    t = as_instant(as_of)
    start = fiscal_year_start(t.date(), *year_start)
    spark = weeks.sparkSession
    quarters = [
        (q, add_months_date(start, 3 * (q - 1)), add_months_date(start, 3 * q)) for q in range(1, 5)
    ]
    spine = spark.createDataFrame(
        [(q, s, e, midnight_of(e) < t) for q, s, e in quarters],
        "quarter int, quarter_start date, quarter_end date, done boolean",
    )
    points = weeks.select("week_date", F.col("revenue").cast("double").alias("value")).unionByName(
        forecast.select("week_date", F.col("forecast").alias("value"))
    )
    sums = points.join(
        F.broadcast(spine),
        (points["week_date"] >= spine["quarter_start"]) & (points["week_date"] < spine["quarter_end"]),
        "inner",
    ).groupBy("quarter").agg(F.sum("value").alias("value"))
    out = spine.join(sums, "quarter", "left").withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    name = F.format_string(
        "%d/%d - Q%d (%s)",
        F.lit(start.year),
        F.lit(start.year + 1),
        F.col("quarter"),
        F.date_format("quarter_start", "MMM"),
    )
    return out.select(
        "quarter",
        name.alias("name"),
        "quarter_start",
        "value",
        F.when(F.col("done"), F.lit("ACTUAL")).otherwise(F.lit("FORECAST")).alias("status"),
        F.sum("value").over(Window.partitionBy()).alias("year_total"),
    )


def weekday_forecast(sales: DataFrame, forecast: DataFrame, as_of=None, weeks_back: int = 6) -> DataFrame:
    """Split the running week's forecast over its days by recent weekday shares."""
    t = as_instant(as_of)
    spark = sales.sparkSession
    start = monday_of(t)
    days = spark.createDataFrame(
        [(d, start + timedelta(days=d - 1)) for d in range(1, 8)], "weekday int, day_date date"
    )
    shares = (
        sales.where(F.col("timestamp") >= lit_ts(t - timedelta(weeks=weeks_back)))
        .groupBy((F.weekday(F.to_date("timestamp")) + 1).cast("int").alias("weekday"))
        .agg(money_sum("total_value").alias("share_revenue"))
    )
    f1 = forecast.where(F.col("h") == 1).select(F.col("forecast").alias("_f1"))
    out = days.join(shares, "weekday", "left").withColumn(
        "share_revenue", F.coalesce(F.col("share_revenue"), F.lit(0)).cast("decimal(38,2)")
    )
    out = with_scalars(out, f1)
    total = F.sum(F.col("share_revenue")).over(Window.partitionBy()).cast("double")
    day = F.when(total == 0, F.lit(0.0)).otherwise(
        round2(F.col("share_revenue").cast("double") * F.col("_f1") / total)
    )
    out = out.withColumn("day_forecast", day)
    return out.select(
        "weekday",
        "day_date",
        "share_revenue",
        "day_forecast",
        F.sum("day_forecast").over(Window.partitionBy()).alias("week_forecast"),
    )


def week_progress(weekday: DataFrame, sales: DataFrame, as_of=None) -> DataFrame:
    """Daily forecasts of the running week against the sales booked so far."""
    t = as_instant(as_of)
    week_start = midnight_of(monday_of(t))
    booked = (
        sales.where(F.col("timestamp") >= lit_ts(week_start))
        .groupBy(F.to_date("timestamp").alias("day_date"))
        .agg(F.sum("total_value").cast("double").alias("_booked"))
    )
    out = weekday.join(booked, "day_date", "left")
    begun = F.col("day_date").cast("timestamp") < lit_ts(t)
    out = out.withColumn("actual", F.when(begun, F.coalesce(F.col("_booked"), F.lit(0.0))))
    whole = Window.partitionBy()
    return out.select(
        "weekday",
        "day_date",
        "day_forecast",
        "actual",
        (F.col("actual") - F.col("day_forecast")).alias("delta"),
        F.coalesce(F.sum("actual").over(whole), F.lit(0.0)).alias("week_actual"),
        F.sum(F.coalesce(F.col("actual"), F.col("day_forecast"))).over(whole).alias("week_blended"),
    )


def year_over_year(weeks: DataFrame, seasonal: DataFrame, weekday: DataFrame, as_of=None) -> DataFrame:
    """This week's forecast against the same week a year earlier."""
    t = as_instant(as_of)
    w = monday_of(t) - timedelta(weeks=52)
    spark = weeks.sparkSession
    base = spark.createDataFrame([(w,)], "last_year_week date")
    s = weeks.where(F.col("week_date") == lit_date(w)).select(F.col("revenue").cast("double").alias("last_year_sales"))
    f = seasonal.where(F.col("week_date") == lit_date(w)).select(F.col("fitted").alias("last_year_fitted"))
    wf = weekday.agg(F.first("week_forecast").alias("week_forecast"))
    out = with_scalars(base.join(s, how="left").join(f, how="left"), wf)
    sales_growth = F.when(
        F.col("last_year_sales") != 0,
        round2((F.col("week_forecast") - F.col("last_year_sales")) / F.col("last_year_sales")) * 100,
    )
    forecast_growth = F.when(
        F.col("last_year_fitted") != 0, round2(F.lit(100.0) * F.col("week_forecast") / F.col("last_year_fitted"))
    )
    return out.select(
        "last_year_week",
        "last_year_sales",
        "last_year_fitted",
        "week_forecast",
        sales_growth.alias("sales_growth_percent"),
        forecast_growth.alias("forecast_growth_percent"),
    )


def forecast_rank(recent: DataFrame, weekday: DataFrame, n: int = 20) -> DataFrame:
    """``min(1 + #recent revenues above the week forecast, n)``."""
    wf = weekday.agg(F.first("week_forecast").alias("week_forecast"))
    above = with_scalars(recent, wf).agg(
        F.count_if(F.col("revenue").cast("double") > F.col("week_forecast")).alias("_above")
    )
    return with_scalars(wf, above).select(
        "week_forecast", F.least(F.lit(1) + F.col("_above"), F.lit(n)).cast("int").alias("position")
    )

