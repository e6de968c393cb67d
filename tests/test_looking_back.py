"""Backtests, departures, baskets and repeat intervals: results that the reference SQL does not state."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest

from comparison import rows_equal
from pyspark.sql import functions as F
from tillwise import jobs
from tillwise.functions.time import UTC
from tillwise.operators.ranking import exact_median
from tillwise.plans import backtest, baskets, churn, repeats

SALES = "id string, order_id string, customer_id string, product_ex_id string, qty long, timestamp timestamp, total_value decimal(38,2), week_date date"


def test_backtest_equals_separate_forecasts(spark, small_dir):
    """The same comparison, made from one forecast job per Monday."""
    first, as_of = dt.date(2024, 11, 4), dt.datetime(2024, 12, 18, 15, tzinfo=UTC)
    mondays = [first + dt.timedelta(weeks=i) for i in range(6)]
    actual = {r.week_date: r.revenue for r in jobs.weekly_sales(spark, small_dir, as_of).collect()}
    compared = defaultdict(list)
    for monday in mondays:
        for r in jobs.prediction_intervals(spark, small_dir, monday).collect():
            if r.week_date <= mondays[-1]:
                compared[r.h].append((r.forecast, float(actual.get(r.week_date, 0)), r.lower, r.upper))
    want = []
    for h, rows in compared.items():
        total = sum(a for _, a, _, _ in rows)
        off = sum(abs(f - a) for f, a, _, _ in rows)
        inside = sum(lower <= a <= upper for _, a, lower, upper in rows)
        want.append((h, len(rows), sum(r[0] for r in rows), total, 100 * off / total if total else None, 100 * inside / len(rows)))
    ok, message = rows_equal(jobs.forecast_backtest(spark, small_dir, as_of, first).collect(), want)
    assert ok, message


def test_backtest_before_any_complete_week_and_on_other_days(spark, small_dir):
    assert jobs.forecast_backtest(spark, small_dir, "2024-01-03", dt.date(2024, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        backtest.forecast_backtest(jobs.sales(spark, small_dir), first=dt.date(2024, 1, 2))


def test_leaving_customers_rank_above_those_who_stay(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = {r.customer_id: r.leave_probability for r in jobs.leaving_customers(spark, folder).collect()}
    until = jobs.sales(spark, folder).where("timestamp >= '2024-10-01'").select("customer_id").distinct().collect()
    stayed = {r[0] for r in until}
    assert all(0 <= s <= 1 for s in scores.values())
    gone, here = ([s for c, s in scores.items() if (c in stayed) == kept] for kept in (False, True))
    assert min(len(gone), len(here)) >= 200
    wins = sum((g > h) + (g == h) / 2 for g in gone for h in here)
    assert wins >= 0.6 * len(gone) * len(here)


def test_later_lines_change_no_score(spark, small_dir):
    t = churn.DEFAULT_AS_OF
    lines = jobs.table(spark, small_dir, "order_lines")
    users = jobs.table(spark, small_dir, "users")
    some = lines.where(F.col("timestamp") < F.lit(t)).limit(200)
    moved = some.withColumn("timestamp", F.lit(t)).withColumn("id", F.concat(F.lit("later-"), "id"))

    def scores(order_lines):
        return sorted(map(tuple, churn.leaving_customers(jobs.sales_fact(order_lines, users, t), t).collect()))

    ok, message = rows_equal(scores(lines), scores(lines.unionByName(moved)))
    assert ok, message


def test_scores_without_history(spark):
    """One customer bought yesterday, one two months ago; nobody's later behaviour is known."""
    rows = [("1", "o1", "new", "p", 1, dt.datetime(2024, 9, 30, tzinfo=UTC), None, None), ("2", "o2", "old", "p", 1, dt.datetime(2024, 8, 1, tzinfo=UTC), None, None)]
    got = {r[0]: r[1] for r in churn.leaving_customers(spark.createDataFrame(rows, SALES), churn.DEFAULT_AS_OF).collect()}
    assert 0 <= got["new"] < got["old"] <= 1
    assert churn.leaving_customers(spark.createDataFrame([], SALES), churn.DEFAULT_AS_OF).count() == 0


def test_large_baskets_are_paired_in_slices(spark):
    chance = random.Random(5)
    held = {f"o{i}": {f"p{chance.randrange(60)}" for _ in range(size)} for i, size in enumerate([1, 2, 5, 30, 80, 200])}
    rows = [(o, p) for o, ps in held.items() for p in ps]
    table = spark.createDataFrame(rows, "order_id string, product string")
    want = Counter(pair for ps in held.values() for pair in itertools.combinations(sorted(ps), 2))
    for size in (3, 128):
        got = {(r.product_a, r.product_b): r.orders_both for r in baskets.pair_counts(table, size).collect()}
        assert got == want


def test_exact_median_equals_the_plain_one(spark):
    chance = random.Random(6)
    rows = [(chance.choice("abc"), chance.choice([0, 1, 7, chance.randrange(1000)])) for _ in range(999)] + [("d", 4), ("e", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    got = exact_median(spark.createDataFrame(rows, "k string, v long"), "v", ["k"], count_col="n").collect()
    assert {r.k: (r.median, r.n) for r in got} == {k: (statistics.median(v), len(v)) for k, v in groups.items()}


def test_repeat_interval_counts_a_guest_account_once(spark):
    """Customer a waits 2 and 4 days, b 10; the made-up guest account orders daily, twice on the last day."""
    day = dt.datetime(2024, 5, 1, tzinfo=UTC)
    visits = [("a", 0), ("a", 2), ("a", 6), ("b", 0), ("b", 10), ("c", 3), *(("guest", i) for i in range(20)), ("guest", 19)]
    rows = [(str(i), f"o{i}", c, "p", 1, day + dt.timedelta(days=d), None, None) for i, (c, d) in enumerate(visits)]
    rows.append(("again", "o1", "a", "p", 1, day + dt.timedelta(days=3), None, None))
    rows.append(("other", "o99", "a", "q", 1, day, None, None))
    products = spark.createDataFrame([("p", "Pan")], "product_id string, name string")
    got = {r.product_ex_id: tuple(r)[1:] for r in repeats.repeat_interval(spark.createDataFrame(rows, SALES), products).collect()}
    assert got == {"p": ("Pan", 3, 23, 1.0, 3.0), "q": (None, 0, 0, None, None)}


def test_order_intervals_across_months(spark):
    """Made-up orders over two years, some at one instant; no join of the orders with themselves is needed."""
    rng = random.Random(7)
    start, times = dt.datetime(2023, 1, 1, tzinfo=UTC), {}
    for i in range(400):
        times.setdefault(rng.choice("aaab") + rng.choice("pq"), []).append(rng.choice([rng.randrange(700), 90, 91, 400]))
    rows = [(f"{k}{i}", f"{k}{i}", k[0], k[1], 1, start + dt.timedelta(days=d), None, None) for k, days in times.items() for i, d in enumerate(days)]
    want = [(k[1], k[0], b - a) for k, days in times.items() for a, b in zip(sorted(days), sorted(days)[1:])]
    found = repeats.order_intervals(spark.createDataFrame(rows, SALES))
    got = [(r.product_ex_id, r.customer_id, r.micros // repeats.MICROS_A_DAY) for r in found.where("micros is not null").collect()]
    assert sorted(got) == sorted(want)
    assert found.count() == len(rows)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
