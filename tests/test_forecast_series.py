"""Forecast steps on short hand-made weekly series."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tillwise.plans import forecast as fc


def weeks_frame(spark, revenues, first=date(2024, 1, 1)):
    rows = [(first + timedelta(weeks=i), Decimal(str(v))) for i, v in enumerate(revenues)]
    return spark.createDataFrame(rows, "week_date date, revenue decimal(38,2)")


def test_ten_to_forty(spark):
    weeks = weeks_frame(spark, [10, 20, 30, 40])
    fit = fc.Fit(weeks)
    smoothed = fit.smoothed.orderBy("x").collect()
    assert [r.rolling for r in smoothed] == [15, 20, 25, 30]
    assert [r.centred for r in smoothed] == [17.5, 22.5, 27.5, 30]
    trend = fit.trend.first()
    assert trend.m == pytest.approx(4.25) and trend.b == pytest.approx(13.75)
    assert fit.detrended.first().sigma == pytest.approx(7.4232, abs=1e-4)
    # Monday 2024-01-29 is ISO week 5, which the series has not seen
    t = datetime(2024, 1, 29, tzinfo=timezone.utc)
    bands = fc.prediction_intervals(weeks, t, fit=fit).where("h = 1").first()
    assert (bands.forecast, bands.lower, bands.upper) == (35.0, 24.38, 45.62)


def test_flat_series_has_no_slope_and_no_band(spark):
    weeks = weeks_frame(spark, [100] * 52)
    fit = fc.Fit(weeks)
    trend = fit.trend.first()
    assert trend.m == pytest.approx(0) and trend.b == pytest.approx(100)
    t = datetime(2024, 12, 30, tzinfo=timezone.utc)
    rows = fc.prediction_intervals(weeks, t, fit=fit).collect()
    assert all(r.lower == r.forecast == r.upper == 100.0 for r in rows)


def test_single_week(spark):
    weeks = weeks_frame(spark, [50])
    fit = fc.Fit(weeks)
    trend = fit.trend.first()
    assert (trend.m, trend.b) == (0.0, 0.0)
    assert fit.detrended.first().sigma == 0.0


def test_bands_contain_forecast_and_by_equals_separate_runs(spark):
    a = weeks_frame(spark, [5, 50, 20, 80, 10, 60, 30]).selectExpr("'a' AS series", "*")
    b = weeks_frame(spark, [100, 90, 95, 70]).selectExpr("'b' AS series", "*")
    t = datetime(2024, 3, 4, tzinfo=timezone.utc)
    both = fc.prediction_intervals(a.unionByName(b), t, by=["series"]).collect()
    assert all(r.lower <= r.forecast <= r.upper for r in both)
    alone = fc.prediction_intervals(b.drop("series"), t).collect()
    mine = sorted((r.h, r.forecast, r.lower, r.upper) for r in both if r.series == "b")
    assert mine == sorted((r.h, r.forecast, r.lower, r.upper) for r in alone)


def test_year_chart_has_52_distinct_points(spark):
    weeks = weeks_frame(spark, list(range(1, 11)), first=date(2024, 10, 21))
    t = datetime(2024, 12, 30, tzinfo=timezone.utc)
    fit = fc.Fit(weeks)
    chart = fc.year_chart(weeks, fc.prediction_intervals(weeks, t, fit=fit)).orderBy("point").collect()
    assert [r.point for r in chart] == list(range(1, 53))
    assert len({r.week_date for r in chart}) == 52
    assert sum(r.actual is not None for r in chart) == 10


def test_null_series_key_is_its_own_series(spark):
    a = weeks_frame(spark, [5, 50, 20, 80]).selectExpr("CAST(NULL AS STRING) AS series", "*")
    b = weeks_frame(spark, [100, 90, 95, 70]).selectExpr("'b' AS series", "*")
    t = datetime(2024, 2, 5, tzinfo=timezone.utc)
    both = fc.prediction_intervals(a.unionByName(b), t, by=["series"]).collect()
    alone = fc.prediction_intervals(a.drop("series"), t).collect()
    mine = sorted((r.h, r.forecast, r.lower, r.upper) for r in both if r.series is None)
    assert mine == sorted((r.h, r.forecast, r.lower, r.upper) for r in alone)
    assert len(mine) == 52


def test_category_forecast_equals_per_category_runs(spark, odd_dir):
    from pyspark.sql import functions as F

    from tillwise import jobs
    from tillwise.plans import kpis

    t = datetime(2024, 12, 30, tzinfo=timezone.utc)
    s = jobs.categorised_sales(spark, odd_dir, t)
    both = jobs.category_weekly_forecast(spark, odd_dir, t).collect()
    cats = [None, sorted({r.category for r in both if r.category is not None})[0]]
    for cat in cats:
        part = s.where(F.col("category").isNull() if cat is None else F.col("category") == cat)
        weeks = kpis.dense_weeks(part, t)
        alone = sorted((r.h, r.forecast, r.lower, r.upper) for r in fc.prediction_intervals(weeks, t).collect())
        mine = sorted((r.h, r.forecast, r.lower, r.upper) for r in both if r.category == cat)
        assert mine == alone, cat
