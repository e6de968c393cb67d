"""Money and percents are rounded half-up once, and parsed fields match to their very end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillwise.functions.columns import half_up_ratio, money_ratio
from tillwise.sources import feed


@pytest.mark.parametrize(
    "num, den, expected",
    [("50.00", "10001", "0.00"), ("50.01", "10001", "0.01"), ("0.01", "2", "0.01"), ("-0.01", "2", "-0.01"), ("10.00", "3", "3.33"), ("7.00", "0", "0.00")],
)
def test_ratio_is_rounded_once(spark, num, den, expected):
    got = spark.range(1).select(money_ratio(F.lit(num).cast("decimal(38,2)"), F.lit(den).cast("long"))).first()[0]
    assert str(got) == expected


def test_percent_of_two_counts(spark):
    got = spark.range(1).select(half_up_ratio(F.lit(1) * 100, F.lit(20001))).first()[0]
    assert str(got) == "0.00"


@pytest.mark.parametrize("pattern, text", [
    (feed.INTEGER_TEXT, "3"), (feed.DATETIME_TEXT, "2024-01-02 03:04:05"), (feed.EPOCH_MILLIS_TEXT, "1700000000000"), (feed.PRICE_TEXT, "5.00"),
])
def test_a_final_line_break_is_no_match(spark, pattern, text):
    row = spark.range(1).select(F.lit(text).rlike(pattern), F.lit(text + "\n").rlike(pattern)).first()
    assert tuple(row) == (True, False)
