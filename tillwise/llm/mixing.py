"""One stream from many sources, each at its target weight all along.

A source of weight ``w`` (a share of all slots) should have had ``t * w``
blocks by slot ``t``.  Its ``j``-th block is released at slot ``(j - 1) / w``
and due at ``j / w``.  Each slot takes the released block that is due first,
which keeps every source within one block of its target.  With whole-number
weights the schedule repeats, so one period of it places any number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.assembly import stage

#: Rows of a source that are numbered together, about.
BUCKET_ROWS = 2000
#: The schedule and the sources' weights are sent to every task, so their number is bounded.
MOST_SOURCES = 5000


def source_parts(documents: DataFrame, weights: dict[str, int] | None, flatten: float, period: int, source: str) -> DataFrame:
    """``source``, its ``n_rows`` and ``parts``, the blocks it gets in each period."""
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n_rows"))
    if weights is None:
        share = F.pow("n_rows", F.lit(flatten)) / F.sum(F.pow("n_rows", F.lit(flatten))).over(Window.partitionBy(F.lit(1)))
        parts = F.greatest(F.lit(1), F.round(share * period))
    else:
        given = [F.when(F.col("source") == name, F.lit(n)) for name, n in weights.items() if n > 0]
        parts = F.coalesce(*given, F.lit(1))
    return sizes.withColumn("parts", parts.cast("long"))


def schedule(parts: DataFrame) -> DataFrame:
    """One period: ``source``, ``turn`` (0 for its first block), ``slot``, ``parts`` and ``period``.

    The table has as many rows as a period has slots.
    """
    all_sources = parts.agg(
        F.array_sort(F.collect_list(F.struct("source", "parts"))).alias("s"), F.sum("parts").alias("period")
    )
    due = """array_min(filter(transform(s, (x, i) -> struct(
        ceil((state.taken[i] + 1) * period / x.parts) as due, i as i, floor(state.taken[i] * period / x.parts) as released)),
        x -> x.released <= slot)).i"""
    step = f"""transform(array({due}), i -> struct(
        transform(state.taken, (n, k) -> if(k = i, n + 1, n)) as taken,
        concat(state.turns, array(struct(i as i, state.taken[i] as turn))) as turns))[0]"""
    start = "struct(transform(s, x -> 0L) as taken, cast(array() as array<struct<i:int,turn:bigint>>) as turns)"
    turns = F.expr(f"aggregate(sequence(0L, period - 1), {start}, (state, slot) -> {step}, state -> state.turns)")
    one = all_sources.where("period > 0").select("s", "period", F.posexplode(turns).alias("slot", "t"))
    return one.select(F.expr("s[t.i].source").alias("source"), "t.turn", "slot", F.expr("s[t.i].parts").alias("parts"), "period")


def mix_sources(
    documents: DataFrame,
    weights: dict[str, int] | None = None,
    flatten: float = 0.7,
    period: int = 1000,
    block: int = 16,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """``documents`` with ``mix_slot`` and ``mix_position``; sort by the latter to read the mixed stream.

    ``weights`` gives the blocks of each source in a period; sources not named
    get one.  Without it, a source's weight is its number of rows to the power
    ``flatten``, which raises small sources, in about ``period`` parts.  Rows
    come in blocks of ``block`` and in random but repeatable order within a
    source.  Every row is placed once: a source that has run out leaves its
    slots empty, and the others go on in the same proportions.  A null source
    is a source of its own.  Repeated rows are placed one by one.  More than
    ``MOST_SOURCES`` sources are an error.
    """
    parts = stage(source_parts(documents, weights, flatten, period, source_column), "sources")
    if parts.count() > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group the smallest ones first")
    # The hash of a null source is a key like any other.
    key = F.xxhash64("source").alias("_key")
    plan = schedule(parts).select(key, *(F.col(c).alias(f"_{c}") for c in ("turn", "slot", "parts", "period")))
    parts = parts.select(key, F.ceil(F.col("n_rows") / BUCKET_ROWS).alias("_buckets"), F.col("parts").alias("_each"))

    rows = documents.withColumns({"_key": F.xxhash64(source_column), "_order": F.xxhash64(F.lit("order"), id_column)})
    # Buckets, so that numbering the rows of a large source never gathers them in one task.
    rows = rows.join(F.broadcast(parts), "_key").withColumn("_bucket", F.pmod(F.hash("_order"), F.col("_buckets")))
    counts = rows.groupBy("_key", "_bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_key", "_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_key", "_bucket").orderBy("_order")) - 1
    rows = rows.join(before, ["_key", "_bucket"]).withColumn("_row", place + F.col("_before"))
    rows = rows.withColumn("_turn", F.expr(f"(_row div {block}) % _each")).join(F.broadcast(plan), ["_key", "_turn"])
    slot = F.expr(f"(_row div {block}) div _parts * _period + _slot")
    return rows.withColumns({"mix_slot": slot, "mix_position": slot * block + F.expr(f"_row % {block}")}).select(
        *documents.columns, "mix_slot", "mix_position"
    )
