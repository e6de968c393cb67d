"""Hand-checkable figures on a ten-line shop.

The shop below is made up for the test.  ``T`` is Monday 2024-03-04 00:00
UTC.  Users are u1 to u4; p1 is 'Blue Widgets', p2 'Red widget 2X' and p3
'Large Anvil'.  Each line exercises one rule: lower-case status, price
fallback, null quantity, unknown product and user, a returned line, and a
line exactly at ``T``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from tillwise.plans import kpis
from tillwise.plans.sales import sales_fact
from tillwise.sources.tables import conform

UTC = timezone.utc
T = datetime(2024, 3, 4, tzinfo=UTC)


def ts(*args):
    return datetime(*args, tzinfo=UTC)


LINES = [
    ("1", "o1", "u1", "p1", 1, ts(2022, 12, 1, 10), "PAID", "10", "12"),
    ("2", "o2", "u1", "p1", 2, ts(2023, 10, 2, 10), "paid", "10", "12"),
    ("3", "o3", "u2", "p2", 1, ts(2024, 2, 6, 9), "PAID", "20", None),
    ("4", "o4", "u2", "p2", 3, ts(2024, 2, 26), "PARTIALLY_PAID", "20", None),
    ("5", "o5", "u3", "p1", 1, ts(2024, 3, 3, 12), "PAID", "10", "12"),
    ("6", "o5", "u3", "p3", None, ts(2024, 3, 3, 12), "PARTIALLY_REFUNDED", "100", "120"),
    ("7", "o6", "u4", "p9", 5, ts(2024, 2, 20, 8), "PAID", None, None),
    ("8", "o7", "u4", "p1", 1, ts(2024, 3, 1, 8), "RETURNED", "10", "12"),
    ("9", "o8", "u9", "p1", 1, ts(2024, 3, 1, 8), "PAID", "10", "12"),
    ("10", "o9", "u2", "p1", 1, ts(2024, 3, 4), "PAID", "10", "12"),
]


@pytest.fixture(scope="module")
def shop(spark):
    rows = [
        (i, o, c, p, q, t, s, Decimal(e) if e else None, Decimal(n) if n else None, t, t)
        for i, o, c, p, q, t, s, e, n in LINES
    ]
    lines = spark.createDataFrame(
        rows,
        "id string, order_id string, customer_id string, product_ex_id string, qty bigint, timestamp timestamp, "
        "status string, line_value_excluding_tax decimal(18,2), line_value_including_tax decimal(18,2), "
        "created timestamp, updated timestamp",
    )
    lines = conform(lines, "order_lines")
    users = conform(spark.createDataFrame([(u,) for u in ("u1", "u2", "u3", "u4")], "user_id string"), "users")
    prods = conform(
        spark.createDataFrame(
            [("p1", "Blue Widgets"), ("p2", "Red widget 2X"), ("p3", "Large Anvil")], "product_id string, name string"
        ),
        "products",
    )
    lexicon = spark.createDataFrame([("widgets", "widget")], "form string, lemma string")
    stops = spark.createDataFrame([("the",), (" AND ",), ("",), (None,)], "word string")
    sales = sales_fact(lines, users, T)
    return {"sales": sales, "products": prods, "lexicon": lexicon, "stop_words": stops}


def test_line_revenue(shop):
    got = {r.id: r.total_value for r in shop["sales"].collect()}
    assert got == {str(i): Decimal(v) for i, v in zip(range(1, 8), (12, 24, 20, 60, 12, 120, 0))}


def test_trailing_sales_and_order_value(shop):
    r = kpis.trailing_sales(shop["sales"], T).first()
    assert (r.all_time, r.last_year, r.last_7_days, r.last_1_day) == (248, 236, 192, 132)
    o = kpis.trailing_order_value(shop["sales"], T).first()
    assert (o.orders_year, o.orders_7_days, o.orders_1_day) == (5, 2, 1)
    assert (o.aov_year, o.aov_7_days, o.aov_1_day) == (Decimal("47.20"), Decimal("96.00"), Decimal("132.00"))


def test_average_daily_sales_uses_dates_with_sales(shop):
    assert kpis.average_daily_sales(shop["sales"], T).first().avg_daily_sales == Decimal("96.00")


def test_weekly_sales_of_last_week(shop):
    week = {r.week_date.isoformat(): r for r in kpis.weekly_sales(shop["sales"]).collect()}["2024-02-26"]
    assert (week.orders, week.customers, week.items, week.revenue, week.products) == (2, 2, 4, 192, 3)


def test_dense_weeks_have_no_gaps(shop):
    weeks = sorted(r.week_date for r in kpis.dense_weeks(shop["sales"], T).collect())
    assert len(weeks) == 52
    assert all(b - a == timedelta(days=7) for a, b in zip(weeks, weeks[1:]))
    assert weeks[-1].isoformat() == "2024-02-26"


def test_new_and_returning(shop):
    r = kpis.new_vs_returning(shop["sales"], T).first()
    assert (r.customers, r.new_customers, r.returning_customers) == (2, 1, 1)
    assert r.new_percent == 50.0 and r.returning_percent == 50.0
