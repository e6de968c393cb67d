"""Allow and block lists for page addresses.

Rules such as ``example.org/es/`` are kept in one tree: host labels from the
last to the first, then path segments.  An address walks down the tree once,
however many rules there are, and the longest rule that fits decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOST_END, _PATH_END = re.compile("[/?#]"), re.compile("[?#]")
_LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-cased host after the first ``://`` and the path before any ``?`` or ``#``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = _HOST_END.search(rest)
    host, path = (rest[: end.start()], rest[end.start() :]) if end else (rest, "")
    return host.translate(_LOWER), _PATH_END.split(path, maxsplit=1)[0]


class RuleTree:
    """Finds the longest rule that fits an address.

    A rule fits its host and every subdomain if the path starts with the
    rule's.  Of rules of one length, the one with the longer host wins; of
    equal rules, the last.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.hosts: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            # Keys that are no host label: the paths below a host, and the rules at a path.
            node = node.setdefault("/", {})
            *segments, start = (slash + path).split("/")
            for segment in segments:
                node = node.setdefault(segment + "/", {})
            node.setdefault("", {})[start] = (len(rule), len(host), rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The rule and its verdict, or None."""
        best, node = None, self.hosts
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            below = node.get("/")
            for i, segment in enumerate(segments):
                if below is None:
                    break
                starts = below.get("")
                for n in range(len(segment) + 1) if starts else ():
                    fits = starts.get(segment[:n])
                    if fits and (best is None or fits[:2] > best[:2]):
                        best = fits
                below = below.get(segment + "/") if i + 1 < len(segments) else None
        return best and best[2:]


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` are pairs of a verdict (``allow`` or ``block``) and a host with a
    path.  The tree is sent to every task, so its size is that of the list
    passed in.  Without a fitting rule, ``rule`` is null and ``default`` is the
    verdict; so it is for a url that is null, empty or without ``://``, whose
    host and path are empty.  Repeated rows are judged alike.
    """
    tree = RuleTree(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [host_and_path(u) for u in batch.column(1).to_pylist()]
            found = [tree.find(*p) or (None, default) for p in places]
            columns = [[p[0] for p in places], [p[1] for p in places], [f[0] for f in found], [f[1] for f in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                names=["id", "host", "path", "rule", "verdict"],
            )

    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"))
    judged = rows.mapInArrow(run, "id long, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column)
