"""Conforming a table of texts by rules that the caller gives as data.

Each rule makes one output field and compiles to a column expression, so all
fields come from one pass over the table::

    rules = [Text("order_code", ["order_id"], case="upper", length=8), Number("qty", "qty", 1, 3, required=True)]
    conform_rows(table, rules, key="feed_row")
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .feed import INTEGER_TEXT, clean_text


@dataclass(frozen=True)
class Text:
    """The sources that are not empty, joined; null if all are.  ``length`` is the most characters kept."""

    field: str
    sources: Sequence[str]
    separator: str = ""
    case: str | None = None
    length: int | None = None
    required: bool = False

    def value(self) -> Column:
        found = F.array_compact(F.array(*[clean_text(F.col(f"`{s}`")) for s in self.sources]))
        text = F.when(F.size(found) > 0, F.array_join(found, self.separator))
        if self.case is not None:
            text = {"upper": F.upper, "lower": F.lower}[self.case](text)
        return text if self.length is None else F.substring(text, 1, self.length)

    def fails(self) -> Column:
        return F.col(f"`{self.field}`").isNull() if self.required else F.lit(False)


@dataclass(frozen=True)
class Number:
    """A whole number from ``least`` to ``most``; any other text fails and gives null."""

    field: str
    source: str
    least: int
    most: int
    required: bool = False

    def value(self) -> Column:
        text = clean_text(F.col(f"`{self.source}`"))
        number = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
        return F.when(number.between(self.least, self.most), number)

    def fails(self) -> Column:
        present = F.lit(True) if self.required else F.col(f"_given_{self.field}")
        return F.col(f"`{self.field}`").isNull() & present


#: References and quantities of the second channel's order export.
ORDER_FEED_RULES = (
    Text("line_ref", ("order_id", "product_ex_id"), separator="_", required=True),
    Text("order_code", ("order_id",), case="upper", length=8),
    Number("qty", "qty", 1, 3, required=True),
)


def conform_rows(table: DataFrame, rules: Sequence[Text | Number], key: str) -> DataFrame:
    """``key``, a column per rule, and ``failures``: the fields that break their rule, in the rules' order.

    Rows with an equal ``key`` are copies and count once.
    """
    given = [clean_text(F.col(f"`{r.source}`")).isNotNull().alias(f"_given_{r.field}") for r in rules if isinstance(r, Number)]
    rows = table.dropDuplicates([key]).select(key, *[r.value().alias(r.field) for r in rules], *given)
    failures = F.array_compact(F.array(*[F.when(r.fails(), F.lit(r.field)) for r in rules]))
    return rows.select(key, *[f"`{r.field}`" for r in rules], failures.alias("failures"))
