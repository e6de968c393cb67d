"""Exact global ranks without a single-task sort.

``row_number()`` or ``rank()`` over a window with no ``PARTITION BY`` moves
every row into one task.  Here the rows are first dealt into partitions by
ranges of all sort keys and written with their partition's number.  They are
then ranked inside their partition, and the row count of all earlier
partitions is added.  Equal keys always land in the same partition, so the
sampled edges of the ranges affect only the balance of the work, never the
result.

The session's ``spark.sql.shuffle.partitions`` sets the number of ranges, and
adaptive execution merges small neighbours, so a small input needs no other
path.  Writing the dealt rows once keeps ranks and counts in step even if a
lost task is run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .assembly import key_join, stage


@dataclass(frozen=True)
class Key:
    """One sort key: column, direction and null placement."""

    column: str
    ascending: bool = True
    nulls_last: bool = True

    def sort(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()
        return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()


def asc(column: str, nulls_last: bool = True) -> Key:
    return Key(column, True, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Key:
    return Key(column, False, nulls_last)


def exact_rank(
    df: DataFrame,
    order: list[Key],
    out: str = "position",
    method: str = "row_number",
    partition_by: tuple[str, ...] | list[str] = (),
    count_col: str | None = None,
    weight: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``.

    ``method`` is ``row_number`` (distinct positions; give a total order) or
    ``rank`` (ties share the best position).  With ``weight``, rows stand for
    ``weight`` rows each and must be distinct on the order keys; ``out`` is
    then ``1 +`` the total weight of the rows sorting strictly before.
    ``partition_by`` ranks independently per group; ``count_col`` receives the
    group's (weighted) row count.  ``ranges`` fixes the number of ranges.
    """
    if method not in ("row_number", "rank"):
        raise ValueError(f"unknown rank method {method}")
    keys, sort = list(partition_by), [k.sort() for k in order]
    by = [*(F.col(k).asc_nulls_first() for k in keys), *sort]
    dealt = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    dealt = stage(dealt.withColumn("_range", F.spark_partition_id()), "rank_input")
    w = F.col(weight) if weight else F.lit(1)

    counts = dealt.groupBy(*keys, "_range").agg(F.sum(w).alias("_count"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        "_range",
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_count").over(group).alias("_total"),
    )

    inner = Window.partitionBy(*keys, "_range").orderBy(*sort)
    if weight:
        local = F.coalesce(F.sum(w).over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
    elif method == "row_number":
        local = F.row_number().over(inner)
    else:
        local = F.rank().over(inner)
    ranked = key_join(dealt.withColumn(out, local), offsets, keys, extra=["_range"])
    ranked = ranked.withColumn(out, (F.col(out) + F.col("_offset")).cast("long" if weight else "int"))
    if count_col:
        ranked = ranked.withColumn(count_col, F.col("_total").cast("long"))
    return ranked.drop("_range", "_offset", "_total")


def percent_rank_exact(
    df: DataFrame,
    column: str,
    out: str = "spend_rank",
    partition_by: tuple[str, ...] | list[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out = (rank - 1) / (N - 1)`` of ``column`` ascending; 0 when ``N = 1``.

    ``rank`` is 1 + the number of rows with a strictly smaller value, so ties
    share a value.  Rows are first reduced to distinct values with their
    counts, so a value held by a third of all rows costs one row; the distinct
    values are ranked with :func:`exact_rank` and joined back on the value.
    """
    keys = list(partition_by)
    values = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = exact_rank(
        values, [asc(column)], out="_rank", partition_by=keys, count_col="_n", weight="_ties", ranges=ranges
    )
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n") - 1))
    ranked = ranked.select(*keys, column, pr.cast("double").alias(out))
    return key_join(df, ranked, keys, "left", extra=[column])


def exact_median(df: DataFrame, column: str, keys: list[str], out: str = "median", count_col: str | None = None) -> DataFrame:
    """The median of ``column`` per group of ``keys``: the middle value, or the mean of the two middle ones.

    Rows are first reduced to distinct values with their counts, and those are
    ranked with :func:`exact_rank`, so a group may be larger than any task.
    Null values do not count; groups without others are left out.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = exact_rank(values, [asc(column)], out="_rank", partition_by=keys, count_col="_n", weight="_ties")

    def holds(place: Column) -> Column:
        return (F.col("_rank") <= place) & (place < F.col("_rank") + F.col("_ties"))

    lower, upper = F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1")
    middle = ranked.where(holds(lower) | holds(upper))
    mean = (F.max(F.when(holds(lower), F.col(column))) + F.max(F.when(holds(upper), F.col(column)))) / 2
    counts = [F.max("_n").alias(count_col)] if count_col else []
    return middle.groupBy(*keys).agg(mean.cast("double").alias(out), *counts)
