"""Samples of bounded size for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The groups' sizes pass through the driver, so their number is bounded.
MOST_GROUPS = 1000


def bounded_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each ``group`` at most, with ``group_rows``, the group's full size.

    Rows are chosen by a hash of ``key``, so the same table gives the same
    sample.  Rows without a group are left out; more than ``MOST_GROUPS``
    groups are an error.
    """
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.count("*")).limit(MOST_GROUPS + 1).collect()
    if len(sizes) > MOST_GROUPS:
        raise ValueError(f"{group} has more than {MOST_GROUPS} values")
    size = F.coalesce(*(F.when(F.col(group) == name, F.lit(n)) for name, n in sizes), F.lit(0)).cast("long")
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    rows = rows.withColumn("group_rows", size)
    return rows.where((F.col("group_rows") > 0) & (place * F.col("group_rows") < most))
