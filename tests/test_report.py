"""The JSON snapshot holds the section results, and the backfill equals per-Monday runs."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

from tillwise import jobs
from tillwise.plans import backfill, report
from tillwise.plans.report import KPI_COLUMNS

MEMBERS = {
    "kpis", "new_vs_returning", "recent_weeks", "year_chart", "quarters", "week", "year_over_year",
    "forecast_position", "health", "segments", "movers", "climber", "faller", "subscriptions", "words",
}


@pytest.fixture(scope="module")
def snapshot(spark, small_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("snapshots"))
    row = jobs.shop_report_snapshot(spark, small_dir, target=target).collect()
    assert len(row) == 1
    return row[0], target


def test_snapshot_members_and_sections(spark, small_dir, snapshot):
    row, target = snapshot
    doc = json.loads(row.aggregated_data)
    assert set(doc) == MEMBERS
    assert row.as_of == datetime(2024, 12, 30)
    kpis = jobs.sales_kpi_section(spark, small_dir).first()
    assert {k: float(doc["kpis"][k]) for k in KPI_COLUMNS} == {k: float(kpis[k]) for k in KPI_COLUMNS}
    assert [p["point"] for p in doc["year_chart"]] == list(range(1, 53))
    assert [m["kind"] for m in doc["movers"]][-2:] == ["OTHER", "TOTAL"]
    top = sum(m["revenue"] for m in doc["movers"] if m["kind"] == "TOP")
    assert top + doc["movers"][-2]["revenue"] == pytest.approx(doc["movers"][-1]["revenue"])
    assert [s["segment"] for s in doc["segments"]] == sorted(["HIGH_VALUE", "AVERAGE_VALUE", "LOW_VALUE"])
    words = {r.lemma: float(r.value) for r in jobs.word_cloud(spark, small_dir).collect()}
    assert {w["lemma"]: w["value"] for w in doc["words"]} == pytest.approx(words)
    quarters = doc["quarters"]
    assert sum(q["value"] for q in quarters) == pytest.approx(quarters[0]["year_total"])
    # the stored table holds the appended row
    assert spark.read.parquet(target).count() == 1


def test_backfill_equals_kpi_section_each_monday(spark, small_dir):
    mondays = [date(2023, 6, 5), date(2024, 3, 4), date(2024, 12, 30)]
    rows = {r.as_of.date(): r for r in jobs.weekly_kpi_backfill(spark, small_dir).collect()}
    assert len(rows) == len(range((backfill.DEFAULT_LAST - backfill.DEFAULT_FIRST).days // 7 + 1))
    for m in mondays:
        t = datetime(m.year, m.month, m.day, tzinfo=timezone.utc)
        want = report.sales_kpi_section(jobs.sales(spark, small_dir, t), t).first()
        assert {k: rows[m][k] for k in KPI_COLUMNS} == {k: want[k] for k in KPI_COLUMNS}, m


def test_mid_week_instant(spark, small_dir):
    from datetime import date, timedelta

    from pyspark.sql import functions as F

    t = datetime(2024, 12, 26, 12, 30, tzinfo=timezone.utc)  # a Thursday afternoon
    weeks = jobs.dense_weeks(spark, small_dir, t).collect()
    assert max(r.week_date for r in weeks) == date(2024, 12, 16)
    forecast = jobs.weekly_forecast(spark, small_dir, t).where("h = 1").first()
    assert forecast.week_date == date(2024, 12, 23)
    progress = {r.weekday: r for r in jobs.week_progress(spark, small_dir, t).collect()}
    assert [progress[d].actual is None for d in range(1, 8)] == [False] * 4 + [True] * 3
    booked = (
        jobs.sales(spark, small_dir, t)
        .where(F.col("timestamp") >= F.lit(datetime(2024, 12, 23, tzinfo=timezone.utc)))
        .agg(F.sum("total_value"))
        .first()[0]
    )
    assert progress[1].week_actual == pytest.approx(float(booked or 0))
    assert progress[1].day_date + timedelta(days=6) == progress[7].day_date


def test_jobs_handle_an_instant_before_any_sale(spark, small_dir):
    t = datetime(2020, 1, 6, tzinfo=timezone.utc)
    assert jobs.weekly_sales(spark, small_dir, t).count() == 0
    weeks = jobs.dense_weeks(spark, small_dir, t).collect()
    assert len(weeks) == 52 and all(r.revenue == 0 for r in weeks)
    assert jobs.prediction_intervals(spark, small_dir, t).count() == 52
    assert {r.members for r in jobs.segment_profile(spark, small_dir, t).collect()} == {0}
    movers = jobs.movers_table(spark, small_dir, t).collect()
    assert [m.kind for m in movers] == ["OTHER", "TOTAL"] and all(m.revenue == 0 for m in movers)
    assert jobs.climber_and_faller(spark, small_dir, t).count() == 0


def test_snapshot_appends_to_json_and_outputs_are_written(spark, small_dir, tmp_path):
    from tillwise.sources import feed
    from tillwise.sources.landing import land_order_lines, write_keyed

    snap = report.shop_report(
        jobs.sales(spark, small_dir), jobs.table(spark, small_dir, "products"),
        jobs.table(spark, small_dir, "lexicon"), jobs.table(spark, small_dir, "stop_words"),
    )
    target = str(tmp_path / "snapshots_json")
    first = report.append_snapshot(snap, target, fmt="json").collect()
    second = report.append_snapshot(snap, target, fmt="json").collect()
    assert len(first) == len(second) == 1
    assert spark.read.json(target).count() == 2
    assert json.loads(first[0].aggregated_data)["kpis"] == json.loads(second[0].aggregated_data)["kpis"]

    raw = jobs.table(spark, small_dir, "order_feed")
    paths = [str(tmp_path / n) for n in ("accepted", "rejects", "profile")]
    feed.write_feed_outputs(raw, *paths)
    counts = [spark.read.parquet(p).count() for p in paths]
    assert counts[0] + counts[1] == raw.select("feed_row").distinct().count() and counts[2] == 12

    keyed = str(tmp_path / "lines")
    write_keyed(land_order_lines(jobs.table(spark, small_dir, "order_lines")), keyed)
    assert spark.read.parquet(keyed).count() == jobs.table(spark, small_dir, "order_lines").select("id").distinct().count()
