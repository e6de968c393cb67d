"""Assembling section results and staging reused inputs.

Report sections are small: one-row aggregates or short ranked lists.  They are
attached to each other with :func:`with_scalars`, a broadcast of a frame that
is a single-row aggregate by construction (the DataFrame form of a scalar
subquery), never of data-sized input.

:func:`stage` cuts the lineage of an input that many sections reuse.  It
writes the frame to the session's checkpoint directory -- a shared folder on
a cluster -- and reads it back, so a lost executor costs a re-read of that
table rather than a recomputation of everything before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of single-row aggregates to every row of ``df``."""
    return reduce(lambda acc, r: acc.crossJoin(F.broadcast(r)), one_row, df)


def key_join(left: DataFrame, right: DataFrame, keys, how: str = "inner", extra=()) -> DataFrame:
    """Join on series keys that may be null (a null key matches a null key) and on ``extra`` keys.

    The output has ``left``'s key columns once.  Without any key the right
    side must be a single-row aggregate and is attached to every row.
    """
    keys, extra = list(keys), list(extra)
    on = keys + extra
    if not on:
        return with_scalars(left, right)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in on else F.col(c) for c in right.columns])
    cond = reduce(
        lambda acc, c: acc & c,
        [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys] + [F.col(e) == F.col(f"_rk_{e}") for e in extra],
    )
    return left.join(renamed, cond, how).drop(*[f"_rk_{c}" for c in on])


def combine_rows(*one_row: DataFrame) -> DataFrame:
    """One row holding the columns of several single-row aggregates."""
    first, *rest = one_row
    return with_scalars(first, *rest)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for the session, if any."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    return root or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be configured (a shared folder).  A single-machine
    session (``local`` master) without one gets a fresh folder of its own,
    since all its tasks share the machine's disk.
    """
    root = checkpoint_root(spark)
    if root is not None:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to stage intermediate tables")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint directory for this run."""
    return os.path.join(ensure_checkpoint_root(spark), "tillwise", f"{name}-{uuid.uuid4().hex}")


def lasting_path(spark: SparkSession, name: str) -> str:
    """The same folder in every run with the same ``spark.checkpoint.dir``, for tables that grow run by run."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_root(spark)
    return os.path.join(root, "tillwise", name)


#: Lets Spark drop a query's shuffle files when it ends, not at some later garbage collection.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str, path: str | None = None, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` once and return a frame that reads the stored copy.

    The copy lies at ``path``, where nothing may exist yet, or in a fresh
    folder of the checkpoint directory.  ``compression`` is a Parquet codec
    other than the session's.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def laid_out(df: DataFrame, column: str, parts: int, folder: str) -> Iterator[DataFrame]:
    """``df`` in a table bucketed by ``column``, which lasts as long as the ``with`` block.

    Grouping it by ``column`` and others needs no shuffle.  That pays for wide
    rows, which take far less room in columnar files than in a shuffle.  The
    files lie in a new folder inside ``folder``.
    """
    spark, table = df.sparkSession, f"laid_out_{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # A table's relative path would start at the warehouse.
    path = files.makeQualified(path)
    try:
        df.write.format("parquet").option("compression", "zstd").option("path", path.toString()).bucketBy(parts, column).saveAsTable(table)
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        files.delete(path, True)
