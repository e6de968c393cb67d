"""Conforming the string-typed order export."""

from __future__ import annotations

from tillwise.sources import feed as fd
from tillwise.sources.tables import conform

COLUMNS = (
    "feed_row bigint, id string, order_id string, customer_id string, product_ex_id string, qty string, "
    "timestamp string, status string, line_value_excluding_tax string, line_value_including_tax string, "
    "currency string, customer_email_address string, billing_address_country string"
)

# Export rows made up for the test, one rule each.
ROWS = [
    (1, " a1 ", "o", "C1", "p", " 2 ", "2024-01-02 03:04:05", " paid ", "12.50", " 12.5", " gbp\t", " X@Y.ORG ", "gb"),
    (2, "a2", "o", "c", "p", "2.0", "2024-01-02 03:04:05", "PAID", "1", "1", "", "", ""),
    (3, "a3", "o", "c", "p", "two", "1705455562000", "PAID", "12,50", None, None, None, None),
    (4, "a4", "o", "c", "p", "-2", "2024/01/02", "PAID", "-1.00", "N/A", None, None, None),
    (5, "\t", "o", "c", "p", None, None, "PAID", None, None, None, None, None),
    (6, "a6", "o", "c", "p", "", "1705455562000", "PAID", "", "3.999", None, None, None),
    (6, "a6", "o", "c", "p", "", "1705455562000", "PAID", "", "3.999", None, None, None),
    (7, "a7", "o", "c", "p", "0", "2024-02-30 00:00:00", "PAID", "5", "6", None, None, None),
]


def _feed(spark):
    return conform(spark.createDataFrame(ROWS, COLUMNS), "order_feed")


def test_accepted_rows_are_conformed(spark):
    rows = {r.feed_row: r for r in fd.conform_order_feed(_feed(spark)).collect()}
    assert sorted(rows) == [1]
    r = rows[1]
    assert (r.id, r.customer_id, r.qty, r.status, r.currency) == ("a1", "C1", 2, "PAID", "GBP")
    assert r.customer_email_address == "x@y.org" and r.billing_address_country == "GB"
    assert str(r.line_value_excluding_tax) == "12.50" and str(r.line_value_including_tax) == "12.50"


def test_rejects_list_reasons_in_order(spark):
    rejects = {r.feed_row: r for r in fd.order_feed_rejects(_feed(spark)).collect()}
    assert rejects[2].reasons == ["qty"]
    assert rejects[3].reasons == ["qty", "line_value_excluding_tax"]
    assert rejects[4].reasons == ["timestamp", "qty", "line_value_excluding_tax", "line_value_including_tax"]
    assert rejects[5].reasons == ["id", "timestamp"]
    assert rejects[6].reasons == ["line_value_including_tax"]
    assert rejects[7].reasons == ["timestamp", "qty"]
    assert rejects[2].raw_qty == "2.0"


def test_every_row_is_accepted_or_rejected_once(spark):
    f = _feed(spark)
    accepted = {r.feed_row for r in fd.conform_order_feed(f).collect()}
    rejected = [r.feed_row for r in fd.order_feed_rejects(f).collect()]
    assert len(rejected) == len(set(rejected))
    assert accepted.isdisjoint(rejected) and accepted | set(rejected) == set(range(1, 8))


def test_profile_counts(spark):
    prof = {r.field: r for r in fd.order_feed_profile(_feed(spark)).collect()}
    assert all(r.rows == 7 for r in prof.values())
    assert (prof["qty"].present, prof["qty"].parsed) == (5, 1)
    assert (prof["id"].present, prof["id"].failed) == (6, 0)
    assert (prof["timestamp"].present, prof["timestamp"].parsed) == (6, 4)


def test_sample_feed_partitions(spark, small_dir):
    from tillwise import jobs

    raw = jobs.table(spark, small_dir, "order_feed")
    n = raw.select("feed_row").distinct().count()
    a = jobs.conform_order_feed(spark, small_dir).count()
    r = jobs.order_feed_rejects(spark, small_dir).count()
    assert a + r == n


def test_sql_views_are_dropped_after_the_query(spark, small_dir):
    from tillwise import jobs

    before = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    result = jobs.shop_sql_views(spark, small_dir)
    after = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert before == after
    assert result.count() > 0
    assert set(result.columns) == {"category", "week_date", "orders", "customers", "revenue"}


def _brute_force(row):
    """The export rules written out in plain Python, row by row."""
    import re
    from datetime import datetime, timezone
    from decimal import Decimal

    def clean(v):
        if v is None:
            return None
        v = v.strip(" \t")
        return v or None

    reasons = []
    rid = clean(row["id"])
    if rid is None:
        reasons.append("id")
    ts_text = clean(row["timestamp"])
    ts = None
    if ts_text is not None:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", ts_text):
            try:
                ts = datetime.strptime(ts_text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
            except ValueError:
                ts = None
        elif re.fullmatch(r"[0-9]+", ts_text) and int(ts_text) <= 9_223_372_036_854_775:
            ts = datetime.fromtimestamp(int(ts_text) / 1000, tz=timezone.utc)
    if ts is None:
        reasons.append("timestamp")
    qty_text = clean(row["qty"])
    qty = None
    if qty_text is not None:
        if re.fullmatch(r"-?[0-9]+", qty_text) and int(qty_text) >= 1 and int(qty_text) < 2**63:
            qty = int(qty_text)
        else:
            reasons.append("qty")
    prices = {}
    for f in ("line_value_excluding_tax", "line_value_including_tax"):
        text = clean(row[f])
        prices[f] = None
        if text is not None:
            if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", text) and Decimal(text) >= 0 and len(text.split(".")[0]) <= 16:
                prices[f] = Decimal(text).quantize(Decimal("0.01"))
            else:
                reasons.append(f)
    return rid, ts, qty, prices, reasons


def test_feed_rules_match_a_row_by_row_version(spark):
    import random
    from datetime import timezone

    rng = random.Random(11)
    # made-up export texts for the test, mixing valid values, padding and junk
    texts = {
        "id": ["a1", " a2 ", "\t", "", None, "A3"],
        "qty": ["1", " 2 ", "2.0", "-2", "0", "two", "", None, "007", "99999999999999999999"],
        "timestamp": [
            "2024-01-02 03:04:05", " 2023-12-31 23:59:59 ", "2024-02-30 00:00:00", "2024-13-01 00:00:00",
            "1705455562000", "17/12/2024 08:03", "2024-04-14T15:36:33", "null", "", None, "0",
        ],
        "price": ["12.50", " 12.5", "12,50", "-1.00", "N/A", "", None, "0", "3.999", "100"],
    }
    rows = []
    for i in range(400):
        rows.append(
            (
                i, rng.choice(texts["id"]), "o", "c", "p", rng.choice(texts["qty"]), rng.choice(texts["timestamp"]),
                "paid", rng.choice(texts["price"]), rng.choice(texts["price"]), None, None, None,
            )
        )
    feed = conform(spark.createDataFrame(rows, COLUMNS), "order_feed")
    accepted = {r.feed_row: r for r in fd.conform_order_feed(feed).collect()}
    rejected = {r.feed_row: r.reasons for r in fd.order_feed_rejects(feed).collect()}
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    for raw in rows:
        row = dict(zip(names, raw))
        rid, ts, qty, prices, reasons = _brute_force(row)
        if reasons:
            assert rejected[row["feed_row"]] == reasons, row
        else:
            got = accepted[row["feed_row"]]
            assert (got.id, got.qty) == (rid, qty), row
            assert got.timestamp.replace(tzinfo=timezone.utc) == ts, row
            assert got.line_value_excluding_tax == prices["line_value_excluding_tax"], row
            assert got.line_value_including_tax == prices["line_value_including_tax"], row
