"""When each product's stock runs out at the forecast rate of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import forecast, kpis


def stockout_forecast(sales: DataFrame, products: DataFrame, as_of=None, horizon: int = 52) -> DataFrame:
    """Units that each product in stock is expected to sell, and the week in which its stock ends.

    Covers products with a known stock and at least one sale.  Units are
    forecast like revenue, from the product's own weeks.  ``runs_out_week`` is
    null if the stock outlasts ``horizon`` weeks; without any stock it is the
    running week.
    """
    stocks = products.where("stock is not null").select("product_id", "name", F.col("stock").cast("long").alias("stock"))
    sold = sales.withColumnRenamed("product_ex_id", "product_id").join(stocks.select("product_id"), "product_id", "left_semi")
    by = ["product_id"]
    # The forecast works on the column named revenue, which holds units here.
    weeks = kpis.dense_weeks(sold, as_of, by=by, figures=("items",)).withColumnRenamed("items", "revenue")
    units = forecast.weekly_forecast(weeks, as_of, horizon, by=by).join(stocks, "product_id")
    so_far = F.sum("forecast").over(Window.partitionBy("product_id").orderBy("h"))
    return (
        units.withColumn("_so_far", so_far)
        .groupBy("product_id", "name", "stock")
        .agg(
            F.sum("forecast").alias("expected_units"),
            F.min(F.when(F.col("_so_far") >= F.col("stock"), F.col("week_date"))).alias("runs_out_week"),
        )
    )
