"""The range-partitioned ranks equal Spark's single-window ranks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import asc, desc, exact_rank, percent_rank_exact


@pytest.fixture(scope="module")
def ties(spark):
    rng = random.Random(7)
    rows = [
        (f"k{i:04d}", rng.choice([None, *range(8)]), rng.randint(0, 3) * 1.5, rng.choice("ab"))
        for i in range(500)
    ]
    return spark.createDataFrame(rows, "key string, q int, r double, g string")


@pytest.mark.parametrize("ranges", [2, 5, 64])
def test_row_number_matches_window(ties, ranges):
    order = [desc("q"), desc("r"), asc("key")]
    got = {r.key: r.position for r in exact_rank(ties, order, ranges=ranges).collect()}
    w = Window.orderBy(F.col("q").desc_nulls_last(), F.col("r").desc(), F.col("key").asc())
    want = {r.key: r.p for r in ties.select("key", F.row_number().over(w).alias("p")).collect()}
    assert got == want


@pytest.mark.parametrize("ranges", [None, 3])
def test_rank_with_groups_matches_window(ties, ranges):
    ranked = exact_rank(ties, [asc("q", nulls_last=False)], method="rank", partition_by=["g"], ranges=ranges)
    got = {r.key: r.position for r in ranked.collect()}
    w = Window.partitionBy("g").orderBy(F.col("q").asc_nulls_first())
    want = {r.key: r.p for r in ties.select("key", F.rank().over(w).alias("p")).collect()}
    assert got == want


@pytest.mark.parametrize("ranges", [None, 4])
def test_percent_rank_matches_window(ties, ranges):
    data = ties.where("q IS NOT NULL")
    got = {r.key: r.pr for r in percent_rank_exact(data, "q", "pr", ranges=ranges).collect()}
    want = {r.key: r.p for r in data.select("key", F.percent_rank().over(Window.orderBy("q")).alias("p")).collect()}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("ranges", [None, 4])
def test_percent_rank_of_one_row_is_zero(spark, ranges):
    one = spark.createDataFrame([("a", 5)], "key string, v int")
    assert percent_rank_exact(one, "v", "pr", ranges=ranges).first().pr == 0.0


def test_result_does_not_depend_on_partitioning(ties):
    order = [desc("q"), desc("r"), asc("key")]
    a = {r.key: r.position for r in exact_rank(ties.repartition(7), order, ranges=5).collect()}
    b = {r.key: r.position for r in exact_rank(ties.coalesce(1), order, ranges=3).collect()}
    assert a == b


def test_null_group_is_ranked(spark):
    rows = [(f"k{i}", None if i % 3 == 0 else "a", i % 5) for i in range(60)]
    df = spark.createDataFrame(rows, "key string, g string, v int")
    got = {r.key: r.position for r in exact_rank(df, [asc("v"), asc("key")], partition_by=["g"], ranges=4).collect()}
    w = Window.partitionBy("g").orderBy("v", "key")
    want = {r.key: r.p for r in df.select("key", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_heavy_tie_on_leading_key_is_split_and_exact(spark):
    # a third of the rows share one leading value
    rows = [(f"k{i:04d}", 7 if i % 3 == 0 else i % 50, float(i % 13), "x") for i in range(900)]
    df = spark.createDataFrame(rows, "key string, q int, r double, g string")
    order = [desc("q"), desc("r"), asc("key")]
    ranked = exact_rank(df, order, ranges=6)
    got = {r.key: r.position for r in ranked.collect()}
    w = Window.orderBy(F.col("q").desc_nulls_last(), F.col("r").desc(), F.col("key").asc())
    want = {r.key: r.p for r in df.select("key", F.row_number().over(w).alias("p")).collect()}
    assert got == want
