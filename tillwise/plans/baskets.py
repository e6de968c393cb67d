"""Products bought together in one order.

A basket is the set of an order's products.  Every pair of products that share
a basket is counted, so a basket of ``k`` products gives ``k * (k - 1) / 2``
pairs.  Most baskets hold a few products and are paired where they stand.  Large
ones are cut into slices by product, and each two slices of a basket are paired
on their own, so that the pairs of one huge order spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.assembly import stage, with_scalars

#: Products of a slice, on average; smaller baskets stay whole.
SLICE = 128


def basket_products(sales: DataFrame) -> DataFrame:
    """Each order's different products; lines without a product are left out."""
    return sales.where(F.col("product_ex_id").isNotNull()).select("order_id", F.col("product_ex_id").alias("product")).distinct()


def pair_counts(baskets: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """``product_a``, ``product_b`` and ``orders_both`` for all pairs of ``baskets`` (``order_id``, ``product``)."""
    large = baskets.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > slice_size)
    large = large.select("order_id", F.ceil(F.col("n") / slice_size).cast("int").alias("slices"))
    sliced = baskets.join(large, "order_id", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    sliced = sliced.withColumn("slice", F.pmod(F.xxhash64("product"), F.col("slices")).cast("int"))
    slices = sliced.groupBy("order_id", "slices", "slice").agg(F.collect_list("product").alias("products"))

    inside = slices.where(F.size("products") > 1).select(F.explode("products").alias("a"), "products")
    inside = inside.select("a", F.explode(F.filter("products", lambda p: p > F.col("a"))).alias("b"))

    # Each slice is sent once to every other slice of its basket.
    cut = slices.where(F.col("slices") > 1)
    others = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    first = cut.select("order_id", F.col("slice").alias("i"), others, F.col("products").alias("left")).withColumnRenamed("other", "j").where("i < j")
    second = cut.select("order_id", F.col("slice").alias("j"), others, F.col("products").alias("right")).withColumnRenamed("other", "i").where("i < j")
    across = first.join(second, ["order_id", "i", "j"]).select(F.explode("left").alias("x"), "right")
    across = across.select("x", F.explode("right").alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    pairs = inside.unionByName(across)
    return pairs.groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(F.count("*").alias("orders_both"))


def bought_together(sales: DataFrame, products: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Every pair of products that share an order, with how often and how much more often than by chance.

    ``lift`` is 1 when the two meet as often as if bought independently.
    Products unknown to ``products`` stay, without a name.
    """
    baskets = stage(basket_products(sales), "baskets")
    total = baskets.select("order_id").distinct().agg(F.count("*").alias("n"))
    names = products.select(F.col("product_id").alias("product"), "name")
    sold = baskets.groupBy("product").agg(F.count("*").alias("orders")).join(names, "product", "left")

    def side(s: str) -> DataFrame:
        return sold.select(F.col("product").alias(f"product_{s}"), F.col("name").alias(f"name_{s}"), F.col("orders").alias(f"orders_{s}"))

    pairs = pair_counts(baskets, slice_size).join(side("a"), "product_a").join(side("b"), "product_b")
    both, a, b = (F.col(f"orders_{s}").cast("double") for s in ("both", "a", "b"))
    return with_scalars(pairs, total).select(
        "product_a", "product_b", "name_a", "name_b", "orders_both", "orders_a", "orders_b",
        (100 * both / a).alias("a_with_b_percent"),
        (100 * both / b).alias("b_with_a_percent"),
        (both * F.col("n") / (a * b)).alias("lift"),
    )
