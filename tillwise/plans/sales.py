"""The sales fact: current, paid lines of known customers before ``T``.

Every report figure starts from this fact.  Its steps, in plan order:

1. keep the current version of each line (``sources.landing.current_lines``);
2. keep lines whose ``customer_id`` is a known user -- a left-semi join, so a
   repeated users row never repeats a line, and AQE's skew-join handling can
   split the guest-checkout key that holds a large share of all lines;
3. keep paid statuses and ``timestamp < T`` (after step 1, because a newer
   version can change the status);
4. add ``total_value`` (unit price times quantity, exact decimal) and
   ``week_date`` (the Monday of the UTC date).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, lit_ts, monday
from ..functions.time import as_instant
from ..sources.landing import current_lines

LINE_COLUMNS = (
    "id",
    "order_id",
    "customer_id",
    "product_ex_id",
    "qty",
    "timestamp",
    "status",
    "line_value_excluding_tax",
    "line_value_including_tax",
)

SALES_COLUMNS = ("id", "order_id", "customer_id", "product_ex_id", "qty", "timestamp", "total_value", "week_date")

# Statuses that count as a sale once upper-cased; no trimming is applied.
PAID_STATUSES = ("PAID", "PARTIALLY_PAID", "PARTIALLY_REFUNDED")


def known_customer_lines(
    order_lines: DataFrame, users: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Current lines whose ``customer_id`` equals a ``users.user_id`` exactly."""
    columns = list(dict.fromkeys([*LINE_COLUMNS, *extra_columns]))
    lines = current_lines(order_lines, columns)
    known = users.select(F.col("user_id").alias("_user_id")).where(F.col("_user_id").isNotNull())
    out = lines.join(known, lines["customer_id"] == known["_user_id"], "left_semi")
    return out.select(*columns)


def paid_lines(lines: DataFrame, as_of: datetime | str | None = None, statuses=PAID_STATUSES) -> DataFrame:
    """Lines ordered strictly before ``T`` whose upper-cased status is a paid one."""
    t = as_instant(as_of)
    return lines.where((F.col("timestamp") < lit_ts(t)) & F.upper(F.col("status")).isin(*statuses))


def line_revenue(paid: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Add ``total_value`` and ``week_date`` to paid lines."""
    price = F.coalesce(F.col("line_value_including_tax"), F.col("line_value_excluding_tax"), F.lit(0))
    total = (price * F.coalesce(F.col("qty"), F.lit(1))).cast(MONEY)
    columns = list(dict.fromkeys([*SALES_COLUMNS, *extra_columns]))
    return paid.withColumns({"total_value": total, "week_date": monday("timestamp")}).select(*columns)


def sales_fact(
    order_lines: DataFrame,
    users: DataFrame,
    as_of: datetime | str | None = None,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The full sales fact for ``T``: known customers, paid, before ``T``, with revenue."""
    lines = known_customer_lines(order_lines, users, extra_columns)
    return line_revenue(paid_lines(lines, as_of), extra_columns)


def sales_from_current(
    lines: DataFrame, users: DataFrame, as_of: datetime | str | None = None, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """The sales fact from lines that already hold one current version per id."""
    known = users.select(F.col("user_id").alias("_user_id")).where(F.col("_user_id").isNotNull())
    kept = lines.join(known, lines["customer_id"] == known["_user_id"], "left_semi")
    return line_revenue(paid_lines(kept, as_of), extra_columns)
