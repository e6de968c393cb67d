"""Conforming the string-typed order export of the second sales channel.

Every field arrives as text.  One ``select`` trims, case-folds and parses all
fields with built-in functions (``btrim``, ``try_cast``, ``try_to_timestamp``,
``timestamp_millis``); a parse that fails gives null plus a flag, never an
exception.  The same conformed frame feeds the accepted rows, the quarantine
of rejected rows with their reasons, and the per-field profile, so the three
always agree: every input row is accepted or rejected, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of every text field.
TRIM_CHARS = " \t"

PROFILE_FIELDS = (
    "id",
    "order_id",
    "customer_id",
    "product_ex_id",
    "qty",
    "timestamp",
    "status",
    "line_value_excluding_tax",
    "line_value_including_tax",
    "currency",
    "customer_email_address",
    "billing_address_country",
)
# Order in which rejection reasons are listed.
REASON_FIELDS = ("id", "timestamp", "qty", "line_value_excluding_tax", "line_value_including_tax")

# \z, not $, which also matches before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_MILLIS_TEXT = r"^[0-9]+\z"
# Largest epoch-millisecond value a timestamp (microseconds in a long) can hold.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775
PRICE_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def clean_text(c: str | Column) -> Column:
    """Trim spaces and tabs; an empty result becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.btrim(c, F.lit(TRIM_CHARS))
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def _parse_qty(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    ok = value.isNotNull() & (value >= 1)
    return F.when(ok, value), ok


def _parse_timestamp(text: Column) -> tuple[Column, Column]:
    patterned = F.when(text.rlike(DATETIME_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    millis = F.when(text.rlike(EPOCH_MILLIS_TEXT), text.try_cast("bigint"))
    millis = F.when(millis <= F.lit(MAX_EPOCH_MILLIS), millis)
    value = F.coalesce(patterned, F.when(millis.isNotNull(), F.timestamp_millis(millis)))
    return value, value.isNotNull()


def _parse_price(text: Column) -> tuple[Column, Column]:
    value = F.when(text.rlike(PRICE_TEXT), text.try_cast("decimal(18,2)"))
    ok = value.isNotNull() & (value >= 0)
    return F.when(ok, value), ok


PARSERS = {
    "qty": _parse_qty,
    "timestamp": _parse_timestamp,
    "line_value_excluding_tax": _parse_price,
    "line_value_including_tax": _parse_price,
}


def conformed(feed: DataFrame) -> DataFrame:
    """All fields cleaned and parsed, with ``_present_<f>`` and ``_ok_<f>`` flags.

    Copies of a ``feed_row`` count once.  Raw texts are kept as ``raw_<f>``.
    """
    rows = feed.dropDuplicates(["feed_row"])
    cols: list[Column] = [F.col("feed_row")]
    for f in PROFILE_FIELDS:
        text = clean_text(f)
        if f in ("status", "currency", "billing_address_country"):
            text = F.upper(text)
        elif f == "customer_email_address":
            text = F.lower(text)
        cols.append(F.col(f).alias(f"raw_{f}"))
        cols.append(text.alias(f"_text_{f}"))
    staged = rows.select(*cols)
    out: list[Column] = [F.col("feed_row")]
    for f in PROFILE_FIELDS:
        text = F.col(f"_text_{f}")
        present = text.isNotNull()
        if f in PARSERS:
            value, ok = PARSERS[f](text)
            ok = present & ok
        else:
            value, ok = text, present
        out += [F.col(f"raw_{f}"), value.alias(f), present.alias(f"_present_{f}"), ok.alias(f"_ok_{f}")]
    return staged.select(*out)


def _reasons(c: DataFrame) -> Column:
    checks = {
        "id": ~F.col("_present_id"),
        "timestamp": ~F.col("_ok_timestamp"),
        "qty": F.col("_present_qty") & ~F.col("_ok_qty"),
        "line_value_excluding_tax": F.col("_present_line_value_excluding_tax") & ~F.col("_ok_line_value_excluding_tax"),
        "line_value_including_tax": F.col("_present_line_value_including_tax") & ~F.col("_ok_line_value_including_tax"),
    }
    return F.filter(F.array(*[F.when(checks[f], F.lit(f)) for f in REASON_FIELDS]), lambda r: r.isNotNull())


def with_reasons(feed: DataFrame) -> DataFrame:
    c = conformed(feed)
    return c.withColumn("reasons", _reasons(c))


def conform_order_feed(feed: DataFrame) -> DataFrame:
    """Typed order lines from the accepted export rows."""
    c = with_reasons(feed).where(F.size("reasons") == 0)
    return c.select(
        "feed_row",
        "id",
        "order_id",
        "customer_id",
        "product_ex_id",
        F.col("qty").cast("bigint").alias("qty"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        "status",
        F.col("line_value_excluding_tax").cast("decimal(18,2)").alias("line_value_excluding_tax"),
        F.col("line_value_including_tax").cast("decimal(18,2)").alias("line_value_including_tax"),
        "currency",
        "customer_email_address",
        "billing_address_country",
    )


def order_feed_rejects(feed: DataFrame) -> DataFrame:
    """Rejected export rows with their reasons and raw texts."""
    c = with_reasons(feed).where(F.size("reasons") > 0)
    return c.select(
        "feed_row",
        "reasons",
        F.col("raw_timestamp").alias("raw_timestamp"),
        F.col("raw_qty").alias("raw_qty"),
        F.col("raw_line_value_excluding_tax").alias("raw_excl"),
        F.col("raw_line_value_including_tax").alias("raw_incl"),
    )


def order_feed_profile(feed: DataFrame) -> DataFrame:
    """Per field: rows, present values, values that parse, and failures."""
    c = conformed(feed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in PROFILE_FIELDS:
        aggs.append(F.count_if(F.col(f"_present_{f}")).alias(f"p_{f}"))
        aggs.append(F.count_if(F.col(f"_ok_{f}")).alias(f"k_{f}"))
    totals = c.agg(*aggs)
    stacked = totals.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f"p_{f}").alias("present"), F.col(f"k_{f}").alias("parsed"))
                    for f in PROFILE_FIELDS
                ]
            )
        ).alias("_f"),
    )
    return stacked.select(
        F.col("_f.field").alias("field"),
        F.col("rows").cast("long").alias("rows"),
        F.col("_f.present").cast("long").alias("present"),
        F.col("_f.parsed").cast("long").alias("parsed"),
        (F.col("_f.present") - F.col("_f.parsed")).cast("long").alias("failed"),
    )


def write_feed_outputs(feed: DataFrame, accepted_path: str, rejects_path: str, profile_path: str, mode: str = "overwrite") -> None:
    """Write the typed rows, the quarantine and the per-field counts."""
    conform_order_feed(feed).write.mode(mode).parquet(accepted_path)
    order_feed_rejects(feed).write.mode(mode).parquet(rejects_path)
    order_feed_profile(feed).write.mode(mode).parquet(profile_path)
