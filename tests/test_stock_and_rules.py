"""Stock forecasts, rules given as data, and the lines that sales leave out, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tillwise import jobs
from tillwise.plans.stock import stockout_forecast
from tillwise.sources.rules import Number, Text, conform_rows

T = dt.date(2024, 12, 30)
SALES = "id string, order_id string, customer_id string, product_ex_id string, qty long, total_value decimal(38,2), week_date date"


def test_stock_runs_out_in_the_week_that_sells_the_last_unit(spark):
    # Made up: ten units of each product in every week; "new" has sold in the running week only.
    weeks = [T - dt.timedelta(weeks=w) for w in range(1, 61)]
    steady = ["some", "none", "below", "much", "unknown"]
    rows = [(f"{p}{w}", "o", "c", p, 10, Decimal(1), w) for p in steady for w in weeks] + [("n", "o", "c", "new", 3, Decimal(1), T)]
    stocks = [("some", 25), ("none", 0), ("below", -4), ("much", 100000), ("unknown", None), ("new", 5), ("unsold", 5)]
    products = spark.createDataFrame([(p, p.upper(), n) for p, n in stocks], "product_id string, name string, stock long")
    found = {r.product_id: r for r in stockout_forecast(spark.createDataFrame(rows, SALES), products, T).collect()}
    assert set(found) == {"some", "none", "below", "much", "new"}
    assert found["some"].runs_out_week == T + dt.timedelta(weeks=2)
    assert found["none"].runs_out_week == found["below"].runs_out_week == T
    assert found["much"].runs_out_week is None and found["much"].expected_units == pytest.approx(520)
    assert found["new"].runs_out_week is None and found["new"].expected_units == 0
    assert found["some"].name == "SOME"


def test_rules_join_cut_and_check_texts(spark):
    rows = [
        (1, " ab ", "\t", "7"), (1, " ab ", "\t", "7"), (2, "abc", "de", "-2"), (3, " ", None, None), (4, "x", "y", "2.0"),
        (5, "x", "y", "99999999999999999999"), (6, "x", "y", "8"),
    ]
    table = spark.createDataFrame(rows, "k long, a string, b string, n string")
    rules = [Text("ab", ["a", "b"], "-", "upper", 5, required=True), Number("n", "n", -2, 7), Number("must", "n", -2, 7, required=True)]
    found = {r.k: tuple(r)[1:] for r in conform_rows(table, rules, "k").collect()}
    assert found == {
        1: ("AB", 7, 7, []),
        2: ("ABC-D", -2, -2, []),
        3: (None, None, None, ["ab", "must"]),
        4: ("X-Y", None, None, ["n", "must"]),
        5: ("X-Y", None, None, ["n", "must"]),
        6: ("X-Y", None, None, ["n", "must"]),
    }


def test_rejected_and_accepted_rows_are_written_apart(spark, odd_dir, scratch):
    target = os.path.join(scratch, "feed")
    rows = jobs.conform_by_rules(spark, odd_dir, target=target).count()
    accepted, rejected = (spark.read.parquet(f"{target}/{part}") for part in ("accepted", "rejected"))
    assert accepted.where("size(failures) > 0").count() == rejected.where("size(failures) = 0").count() == 0
    assert accepted.count() + rejected.count() == rows
    with pytest.raises(AnalysisException):
        jobs.conform_by_rules(spark, odd_dir, target=target)


def test_landed_tables_stay_where_asked(spark, odd_dir, scratch):
    lines = jobs.land_order_lines(spark, odd_dir, os.path.join(scratch, "lines"))
    assert spark.read.parquet(f"{scratch}/lines").count() == lines.count() == lines.select("id").distinct().count()
    jobs.conform_order_feed(spark, odd_dir, os.path.join(scratch, "feed"))
    assert spark.read.parquet(f"{scratch}/feed/profile").count() == jobs.order_feed_profile(spark, odd_dir).count()


def test_all_lines_are_accounted_for(spark, odd_dir):
    found = {r.reason: r for r in jobs.sales_reconciliation(spark, odd_dir).collect()}
    assert sum(r.lines for r in found.values()) == jobs.land_order_lines(spark, odd_dir).count()
    assert found["COUNTED"].value == jobs.trailing_sales(spark, odd_dir).first().all_time


def test_forecasts_count_nothing_distinct(spark, small_dir, monkeypatch):
    plans = []
    stage = jobs.stage

    def watched(df, name, *path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df, name, *path)

    monkeypatch.setattr(jobs, "stage", watched)
    jobs.weekly_forecast(spark, small_dir)
    assert plans and not any("distinct" in p.lower() or "count(" in p for p in plans)
