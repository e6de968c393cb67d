"""Plan shape: built-in expressions only, pruned scans, no single-task global windows."""

from __future__ import annotations

import re

import pytest

from tillwise import jobs
from tillwise.plans import customers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["weekly_sales", "customer_spend", "product_ranking", "word_cloud", "conform_order_feed"])
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.weekly_sales(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_lines" in line]
    assert scans
    assert all("billing_address_line1" not in line and "discount_code" not in line for line in scans)


def test_value_segments_ranks_inside_ranges(spark, small_dir):
    plan = _plan(jobs.value_segments(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("_range" in line.split("]")[-2] for line in windows if line.count("]") >= 2)


def test_dense_weeks_reads_the_order_log_once(spark, small_dir):
    plan = _plan(jobs.dense_weeks(spark, small_dir))
    assert sum("FileScan parquet" in line and "order_lines" in line for line in plan.splitlines()) == 1


def test_customer_facts_group_orders_once(spark, small_dir):
    """The loyalty flag equals that of the counts by quarter, without grouping all orders again."""
    sales = jobs.sales(spark, small_dir)
    facts = customers.customer_facts(sales)
    counts = customers.customer_loyalty(sales, customers.customer_tenure(sales))
    assert sorted(facts.select("customer_id", "loyal").collect()) == sorted(counts.select("customer_id", "loyal").collect())
    assert not re.search(r"Aggregate \[customer_id#\d+, order_id#", facts._jdf.queryExecution().optimizedPlan().toString())


@pytest.mark.parametrize("name", ["value_segments", "product_ranking", "repeat_purchases", "segment_history"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    def run(partitions: str, merge: str):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", merge)
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k" if merge == "false" else "64m")
        try:
            return sorted(map(tuple, getattr(jobs, name)(spark, odd_dir).collect()), key=str)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
            spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")

    assert run("3", "false") == run("11", "false") == run("8", "true")
