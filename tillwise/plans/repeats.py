"""How long customers wait before they order a product again.

A shared guest account can hold a large part of a product's orders.  Orders are
therefore followed up inside short periods, then from each period to the next, and
medians are read off exact ranks, so that no task holds all orders of a customer or
all intervals of a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.assembly import stage
from ..operators.ranking import exact_median

MICROS_A_DAY = 86_400_000_000
PERIOD_DAYS = 30


def order_intervals(sales: DataFrame) -> DataFrame:
    """``product_ex_id``, ``customer_id`` and ``micros`` from each order of a product to the customer's next, null after the last."""
    keys = ["product_ex_id", "customer_id"]
    orders = sales.where(F.col("product_ex_id").isNotNull()).groupBy(*keys, "order_id").agg(F.unix_micros(F.min("timestamp")).alias("at"))
    orders = orders.select(*keys, "at", F.floor(F.col("at") / (PERIOD_DAYS * MICROS_A_DAY)).alias("period"))
    inside = Window.partitionBy(*keys, "period").orderBy("at")
    orders = orders.select("*", F.lead("at").over(inside).alias("next"), F.row_number().over(inside).alias("nth"))
    # Only the first and last orders of each period meet those of other periods.
    between = F.when((F.col("nth") > 1) & F.col("next").isNotNull(), F.col("period"))
    ends = Window.partitionBy(*keys, between).orderBy("at", F.col("next").isNull())
    following = F.coalesce("next", F.lead("at").over(ends))
    return orders.select(*keys, (following - F.col("at")).alias("micros"))


def repeat_interval(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product sold, the median days between a customer's consecutive orders of it.

    ``median_days`` is over all intervals; ``customer_median_days`` is over the
    customers' own medians, so that a guest account counts once.  Both are null
    for products that nobody ordered twice.
    """
    intervals = stage(order_intervals(sales), "order_intervals")
    overall = exact_median(intervals, "micros", ["product_ex_id"], out="median", count_col="intervals")
    own = exact_median(intervals, "micros", ["product_ex_id", "customer_id"], out="own")
    typical = exact_median(own, "own", ["product_ex_id"], out="customer_median", count_col="repeat_customers")
    sold = intervals.select("product_ex_id").distinct()
    names = products.select(F.col("product_id").alias("product_ex_id"), "name")
    rows = sold.join(names, "product_ex_id", "left").join(overall, "product_ex_id", "left").join(typical, "product_ex_id", "left")
    return rows.select(
        "product_ex_id",
        "name",
        F.coalesce("repeat_customers", F.lit(0)).cast("long").alias("repeat_customers"),
        F.coalesce("intervals", F.lit(0)).cast("long").alias("intervals"),
        (F.col("median") / MICROS_A_DAY).alias("median_days"),
        (F.col("customer_median") / MICROS_A_DAY).alias("customer_median_days"),
    )
