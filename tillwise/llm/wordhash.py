"""64-bit hashes of the words of many texts at once.

Tasks receive texts as Arrow string arrays.  The functions here work on the
UTF-8 bytes of such an array with numpy, so no Python code runs per word.
Memory stays bounded for texts of any length: bytes are hashed in segments
that end at a word break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 5
_UNBASE = pow(_BASE, -1, 1 << 64)
_CHAR = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: A space and the control characters from tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each (one more than texts); a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most_bytes`` of text each, or one longer text."""
    _, at = string_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + most_bytes, side="right")) - 1)
        yield start, stop
        start = stop


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Splits bytes into words at ``breaks`` and hashes each word, or its first bytes."""

    def __init__(self, breaks: np.ndarray = SPACES, fold: np.ndarray = LOWER):
        self.breaks, self.chars = breaks, _CHAR[fold]
        self.up, self.down = _powers(SEGMENT_BYTES, _BASE), _powers(SEGMENT_BYTES, _UNBASE)

    def _segments(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(data):
            stop = min(len(data), start + SEGMENT_BYTES)
            while stop < len(data) and not self.breaks[data[stop]]:
                after = np.flatnonzero(self.breaks[data[stop : stop + SEGMENT_BYTES]])
                stop = stop + int(after[0]) if len(after) else min(len(data), stop + SEGMENT_BYTES)
            yield start, stop
            start = stop

    def words(self, data: np.ndarray, at: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
        """Hash and text number of every word in order, then a hash array per prefix length.

        A word shorter than a prefix length, or as long, has hash 0 there.
        """
        parts = [self._hashed(data[a:b], at, a, b, prefixes) for a, b in self._segments(data)]
        if not parts:
            return tuple(np.zeros(0, np.uint64 if k != 1 else np.int64) for k in range(2 + len(prefixes)))
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _hashed(self, data, at, a, b, prefixes):
        n = len(data)
        if n + 1 > len(self.up):
            self.up, self.down = _powers(n + 1, _BASE), _powers(n + 1, _UNBASE)
        inside = ~self.breaks[data]
        # A text's first byte starts a word even if the text before ended inside one.
        edges = at[np.searchsorted(at, a) : np.searchsorted(at, b)] - a
        before = np.empty(n, bool)
        before[0], before[1:] = False, inside[:-1]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty(n, bool)
        after[-1], after[:-1] = False, inside[1:]
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.chars[data] * self.up[:n], dtype=np.uint64, out=total[1:])
        text = np.searchsorted(at, starts + a, side="right") - 1
        back = self.down[starts]
        out = [mix((total[ends] - total[starts]) * back), text]
        for size in prefixes:
            cut = np.minimum(starts + size, ends)
            h = mix((total[cut] - total[starts]) * back + np.uint64(size))
            out.append(np.where(ends - starts > size, h, np.uint64(0)))
        return out
