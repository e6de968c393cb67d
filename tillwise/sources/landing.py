"""Landing raw exports as keyed tables.

The order export carries several versions of a line (re-sent copies and later
versions with a new status).  The current line is the version with the
greatest ``updated``; arrival order never matters.  Keeping only the newest
row per key is written as ``row_number() = 1`` over ``id``, which Spark plans
as a partial per-partition top-1 (``WindowGroupLimit``) before the shuffle on
``id``, so repeated versions are thinned map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import ORDER_LINES, USERS

ORDER_LINE_COLUMNS = tuple(f.name for f in ORDER_LINES.fields)
USER_COLUMNS = tuple(f.name for f in USERS.fields)


def newest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in ``(key, version)`` must be copies; among them any one is kept.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_lines(order_lines: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Current version of every order line, projected to ``columns``.

    Projection happens before the de-duplication so the shuffle carries only
    the columns a plan needs.
    """
    columns = list(columns or ORDER_LINE_COLUMNS)
    keep = list(dict.fromkeys(["id", "updated", *columns]))
    out = newest_per_key(order_lines.select(*keep), "id", "updated")
    return out.select(*columns)


def land_order_lines(order_lines: DataFrame) -> DataFrame:
    """One row per distinct line id, the version with the greatest ``updated``.

    Every column keeps its input type and value.
    """
    return current_lines(order_lines, ORDER_LINE_COLUMNS)


def land_users(users: DataFrame) -> DataFrame:
    """One row per distinct ``user_id``; repeated copies collapse to one."""
    return users.dropDuplicates(["user_id"]).select(*USER_COLUMNS)


def write_keyed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a landed table as Parquet."""
    df.write.mode(mode).parquet(path)
