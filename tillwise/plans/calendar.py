"""Shop-local order times and dense sales calendars.

``localize_orders`` reads the shop's time zone from a label such as
``(GMT-05:00) Eastern Seaboard`` through a join to the small country-zone
table and shifts each sale by that fixed offset.  The calendars generate the
hour or day spine with ``sequence`` and left-join one grouped aggregate of
the sales inside the calendar's span, so every bucket is present.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fiscal_week, lit_ts, money_sum, ordinal_day_label
from ..functions.time import as_instant, midnight


def zone_of(label: str = "zone_label"):
    """Text inside the first round brackets, spaces removed; 'UTC' otherwise."""
    inner = F.regexp_extract(F.col(label), r"\(([^)]*)\)", 1)
    zone = F.regexp_replace(inner, r"\s", "")
    return F.when(F.col(label).isNull() | (zone == ""), F.lit("UTC")).otherwise(zone)


def offset_seconds(zone: str = "zone"):
    """Fixed offset of a zone such as ``GMT-05:00`` or ``UTC+1`` in seconds; 0 if none is given."""
    m = r"([+-])(\d{1,2})(?::?(\d{2}))?$"
    sign = F.regexp_extract(F.col(zone), m, 1)
    hours = F.regexp_extract(F.col(zone), m, 2)
    minutes = F.regexp_extract(F.col(zone), m, 3)
    magnitude = F.coalesce(hours.try_cast("int"), F.lit(0)) * 3600 + F.coalesce(minutes.try_cast("int"), F.lit(0)) * 60
    return F.when(sign == "-", -magnitude).otherwise(magnitude)


def localize_orders(sales: DataFrame, zones: DataFrame, as_of=None) -> DataFrame:
    """Each sale with its shop zone, local wall-clock time and age in whole hours at ``T``.

    ``sales`` must carry ``billing_address_country``.
    """
    t = as_instant(as_of)
    z = zones.select(F.col("country").alias("_country"), "zone_label")
    joined = sales.join(z, sales["billing_address_country"] == z["_country"], "left")
    joined = joined.withColumn("zone", zone_of("zone_label"))
    local = F.timestamp_add("SECOND", offset_seconds("zone"), F.col("timestamp").cast("timestamp_ntz"))
    age = F.floor((F.unix_micros(lit_ts(t)) - F.unix_micros("timestamp")) / F.lit(3_600_000_000))
    return joined.select(
        "id",
        "timestamp",
        "zone",
        local.alias("local_time"),
        F.greatest(age, F.lit(0)).cast("long").alias("age_hours"),
    )


def _calendar(
    sales: DataFrame, first: datetime, last: datetime, step: str, key_format: str, trunc: str, year_start=(1, 1)
) -> DataFrame:
    spark = sales.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(lit_ts(first), lit_ts(last), F.expr(f"INTERVAL 1 {step}"))).alias("bucket_start")
    )
    end = last + (timedelta(hours=1) if step == "HOUR" else timedelta(days=1))
    counts = (
        sales.where((F.col("timestamp") >= lit_ts(first)) & (F.col("timestamp") < lit_ts(end)))
        .groupBy(F.date_trunc(trunc, "timestamp").alias("bucket_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("order_id").alias("orders"),
            money_sum("total_value").alias("revenue"),
        )
    )
    day = F.to_date("bucket_start")
    out = spine.join(counts, "bucket_start", "left")
    return out.select(
        F.date_format("bucket_start", key_format).alias("bucket"),
        "bucket_start",
        F.unix_date(day).cast("int").alias("epoch_day"),
        ordinal_day_label(day).alias("day_label"),
        fiscal_week(day, *year_start).alias("fiscal_week"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def hourly_sales_calendar(sales: DataFrame, as_of=None, periods: int = 24, year_start=(1, 1)) -> DataFrame:
    """Sales in each of the ``periods + 1`` UTC hours ending with the hour of ``T``."""
    t = as_instant(as_of)
    a = t.replace(minute=0, second=0, microsecond=0)
    return _calendar(sales, a - timedelta(hours=periods), a, "HOUR", "yyyy-MM-dd-HH", "hour", year_start)


def daily_sales_calendar(sales: DataFrame, as_of=None, periods: int = 30, year_start=(1, 1)) -> DataFrame:
    """Sales in each of the ``periods + 1`` UTC dates ending with the date of ``T``."""
    d = midnight(as_instant(as_of))
    return _calendar(sales, d - timedelta(days=periods), d, "DAY", "yyyy-MM-dd", "day", year_start)
