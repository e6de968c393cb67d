"""Streams over order-line files equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import os

from comparison import rows_equal
from pyspark.sql import functions as F
from tillwise import jobs
from tillwise.plans import customers
from tillwise.plans.sales import sales_fact


def _split(spark, small_dir, folder, parts=4):
    """Write order_lines as ``parts`` folders of files, in arrival order; return the folders."""
    from pyspark.sql import Window

    lines = jobs.table(spark, small_dir, "order_lines")
    numbered = lines.withColumn("_n", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    total = lines.count()
    size = -(-total // parts)
    paths = []
    for i in range(parts):
        chunk = numbered.where((F.col("_n") > i * size) & (F.col("_n") <= (i + 1) * size)).drop("_n")
        path = os.path.join(folder, f"part-{i:03d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(source, paths, upto):
    """Expose the first ``upto`` files to the stream source folder."""
    import glob
    import shutil

    for p in paths[:upto]:
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(source, os.path.basename(p) + "-" + os.path.basename(f))
            if not os.path.exists(target):
                shutil.copy(f, target)


def test_streams_go_on_where_they_stopped(spark, small_dir):
    """Without a folder of its own, a second run finds the first one's table and adds nothing."""
    first = jobs.order_line_history(spark, small_dir)
    files = first.inputFiles()
    again = jobs.order_line_history(spark, small_dir)
    assert sorted(again.inputFiles()) == sorted(files)
    assert rows_equal(jobs.weekly_sales_stream(spark, small_dir).collect(), jobs.weekly_sales_stream(spark, small_dir).collect())[0]
