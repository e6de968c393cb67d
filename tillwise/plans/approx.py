"""Approximate aggregates for very large histories.

``approx_count_distinct`` (HyperLogLog++) keeps a fixed-size sketch per group
instead of a set of keys, and ``percentile_approx`` keeps a bounded quantile
summary, so both merge map-side and never hold a group's keys in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_sum

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
SPEND_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def weekly_sales_approx(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Weekly sales with sketch-based distinct counts; items and revenue stay exact."""
    return sales.groupBy("week_date").agg(
        F.approx_count_distinct("order_id", rsd).cast("long").alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("items"),
        money_sum("total_value").alias("revenue"),
        F.approx_count_distinct("product_ex_id", rsd).cast("long").alias("products"),
    )


def spend_quantiles(spend: DataFrame, probabilities=SPEND_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of lifetime spend, one row per probability."""
    probs = list(probabilities)
    q = spend.agg(F.percentile_approx("lifetime", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return q.select(F.explode(pairs).alias("_r")).select(
        F.col("_r.p").cast("double").alias("p"), F.col("_r.value").cast("decimal(38,2)").alias("value")
    )
