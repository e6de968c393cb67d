"""Which customers are about to stop buying.

A model learns from several earlier instants at once: what was known of each
customer then, and whether they bought again in the weeks that followed.  All
instants, and the one to score, come from a single grouping by customer.  Instants
whose outcome is not yet complete at ``T`` teach nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import lit_ts
from ..functions.time import UTC, as_instant
from ..operators.assembly import stage

DEFAULT_AS_OF = datetime(2024, 10, 1, tzinfo=UTC)
#: Days without a sale that count as having left.
LEAVE_DAYS = 90
#: Earlier instants to learn from, and the days between them.
INSTANTS, APART = 6, 30

FEATURES = ("recency", "tenure", "orders", "orders_90d", "orders_365d", "spend", "spend_365d", "overdue")


def _customer_at(t: datetime, days: int) -> Column:
    """What the orders before ``t`` say of a customer, and whether none follows within ``days``."""
    at, before = F.col("at"), F.col("at") < lit_ts(t)

    def ago(n: int) -> Column:
        return before & (at >= lit_ts(t - timedelta(days=n)))

    return F.struct(
        F.count_if(before).alias("n"),
        F.unix_micros(F.min(F.when(before, at))).alias("first"),
        F.unix_micros(F.max(F.when(before, at))).alias("last"),
        F.count_if(ago(90)).alias("n_90d"),
        F.count_if(ago(365)).alias("n_365d"),
        F.coalesce(F.sum(F.when(before, F.col("value"))), F.lit(0)).cast("double").alias("value"),
        F.coalesce(F.sum(F.when(ago(365), F.col("value"))), F.lit(0)).cast("double").alias("value_365d"),
        (F.count_if((at >= lit_ts(t)) & (at < lit_ts(t + timedelta(days=days)))) == 0).cast("double").alias("left"),
        F.lit(t.timestamp() * 1e6).alias("now"),
    )


def customers_at(sales: DataFrame, instants: list[datetime], days: int = LEAVE_DAYS) -> DataFrame:
    """One row per customer and instant with an order before it: ``instant`` (its place in the list), ``left`` and features."""
    orders = sales.groupBy("customer_id", "order_id").agg(F.min("timestamp").alias("at"), F.sum("total_value").alias("value"))
    known = orders.groupBy("customer_id").agg(F.array(*(_customer_at(t, days) for t in instants)).alias("known"))
    rows = known.select("customer_id", F.posexplode("known").alias("instant", "c")).select("customer_id", "instant", "c.*").where("n > 0")
    a_day = 86_400e6
    recency, tenure = (F.col("now") - F.col("last")) / a_day, (F.col("now") - F.col("first")) / a_day
    usual_wait = (F.col("last") - F.col("first")) / a_day / F.greatest(F.col("n") - 1, F.lit(1))
    return rows.select(
        "customer_id",
        "instant",
        "left",
        F.log1p(recency).alias("recency"),
        F.log1p(tenure).alias("tenure"),
        F.log1p("n").alias("orders"),
        F.log1p("n_90d").alias("orders_90d"),
        F.log1p("n_365d").alias("orders_365d"),
        F.log1p(F.greatest("value", F.lit(0.0))).alias("spend"),
        F.log1p(F.greatest("value_365d", F.lit(0.0))).alias("spend_365d"),
        # How long the customer has been away, measured by the usual wait between orders.
        F.log1p(recency / (usual_wait + 7)).alias("overdue"),
    )


def leaving_customers(sales: DataFrame, as_of=None, days: int = LEAVE_DAYS) -> DataFrame:
    """``leave_probability`` of every customer in ``sales``: the risk of no sale in the ``days`` after ``T``.

    Only sales before ``T`` play a part.  If they do not yet show both
    customers who stayed and customers who left, the score rises with the time
    since the last order instead.
    """
    t = as_instant(as_of)
    past = [t - timedelta(days=days + APART * i) for i in range(INSTANTS)]
    rows = stage(customers_at(sales, [t, *past], days), "customers_at_instants")
    examples = rows.where("instant > 0")
    now = rows.where("instant = 0")
    shown = examples.agg(F.count_if(F.col("left") == 1), F.count_if(F.col("left") == 0)).first()
    if min(shown) == 0:
        away = F.expm1("recency")
        return now.select("customer_id", (away / (away + days)).alias("leave_probability"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    model = LogisticRegression(labelCol="left", regParam=1e-3, maxIter=50).fit(features.select("left", "features"))
    score = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("customer_id", (1 / (1 + F.exp(-score))).alias("leave_probability"))
