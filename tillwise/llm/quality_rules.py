"""Rules that reject texts of poor quality, cheapest and sharpest first.

A text is rejected by the first rule that it breaks, and the rules after that
are not evaluated.  The order does not change which texts are kept, only how
much work it takes: on a sample, each rule's time and its share of rejected
texts are measured, and rules run by rejections per second.

Everything is an expression over the text's array of words.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.assembly import stage

from .samples import bounded_sample

#: Conditions on a text that is rejected, over ``words`` (an array of strings) and the base figures.
#: A short text can break a ratio by chance, so those ask for some words.
RULES = {
    "symbols": "n_symbols * 10 > n_words * 3",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and n_dup_lines * 2 > n_lines",
    "shouting": "size(filter(words, w -> w = upper(w) and w != lower(w))) * 10 > n_words * 6",
    "no_letters": r"size(filter(words, w -> not w rlike '\\p{L}')) * 10 > n_words * 4",
    "few_distinct_words": "size(array_distinct(words)) * 20 < least(n_words, 400)",
}
WINDOW = 8


def _once(column: Column) -> Column:
    """The same column, computed where it stands.

    Catalyst never copies an expression with a row number into later steps or filters.
    Copied into a lambda, these arrays would be built anew for every element.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)


def _base(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column), text.alias("text"))
    rows = rows.withColumn("words", _once(F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')")))
    lines = F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')")
    rows = rows.withColumn("lines", F.transform(lines, lambda line: F.xxhash64(line)))
    window = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    places = f"if(size(words) < {WINDOW}, array(), sequence(0, size(words) - {WINDOW}))"
    rows = rows.withColumn("hashes", _once(F.expr(f"transform({places}, i -> xxhash64({window}))")))
    # Where some window repeats, windows as (hash, place), sorted so that equal ones are neighbours.
    windows = """if(size(array_distinct(hashes)) = size(hashes), array(),
        sort_array(transform(hashes, (h, i) -> struct(h as h, i as i))))"""
    rows = rows.withColumn("windows", _once(F.expr(windows)))
    again = """filter(transform(windows, (w, k) ->
        if(w.h = get(windows, k - 1).h or w.h = get(windows, k + 1).h, w.i, null)), i -> i is not null)"""
    rows = rows.withColumn("again", F.sort_array(F.expr(again)))
    covered = f"aggregate(again, struct(0L as n, -{WINDOW} as last), (s, i) -> struct(s.n + least({WINDOW}, i - s.last) as n, i as last), s -> s.n)"
    return rows.select(
        id_column,
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
    ).withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))


def order_rules(rows: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules' names by the share of ``rows`` they reject for each second they take."""
    gain = {}
    for name, rule in rules.items():
        began = time.monotonic()
        share = rows.agg(F.avg(F.expr(f"if({rule}, 1, 0)"))).first()[0] or 0.0
        gain[name] = share / (time.monotonic() - began)
    return sorted(rules, key=lambda name: -gain[name])


def _cascade(rules: dict[str, str], order: list[str]) -> Column:
    """The first broken rule's name, or null; later rules are not evaluated."""
    first, *rest = order
    found = F.when(F.expr(rules[first]), F.lit(first))
    for name in rest:
        found = found.when(F.expr(rules[name]), F.lit(name))
    return found


def judge_quality(
    documents: DataFrame, rules: dict[str, str] = RULES, sample: int = 1000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Base figures, ``base_failed``, ``kept`` and ``broken_rule`` of every row of ``documents``.

    ``n_repeat_words`` counts the words in windows of eight that occur twice or
    more in the text.  Texts of under 20 words, or with over 30 % of such
    words, fail the base check; the others go through the ordered rules.
    About ``sample`` rows are read for the order.  A null or empty text has no
    words and fails.  Repeated rows are judged alike, an empty table gives no
    rows, and an unknown outcome of a rule counts as kept.
    """
    picked = bounded_sample(documents.withColumn("_all", F.lit(1)), "_all", id_column, sample)
    order = order_rules(stage(_base(picked, id_column, text_column), "quality_sample").where("not base_failed"), rules)
    broken = F.when(~F.col("base_failed"), _cascade(rules, order))
    judged = _base(documents, id_column, text_column).withColumn("broken_rule", broken)
    return judged.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"), "broken_rule",
    )
