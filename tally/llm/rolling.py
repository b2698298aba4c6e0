"""Rolling hashes and content-picked segments of symbol sequences (numpy).

A *window* is a fixed number of consecutive symbols. Inside each window the
short gram with the smallest hash is its *anchor*; neighbouring windows with
the same anchor form a *segment*. Anchors depend on nothing but a window's
content, so equal windows have equal anchors at equal offsets, wherever they
stand: to find repeated windows it is enough to compare segments whose anchors
are equal, about one in every half window length.
"""

from __future__ import annotations

import numpy as np

# An odd multiplier (golden ratio) and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Spans:
    """Hashes of arbitrary spans of ``symbols`` (unsigned 64-bit), in constant time each."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        power = np.full(n + 1, STEP, np.uint64)
        self.back = np.full(n + 1, BACK, np.uint64)
        power[0] = self.back[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.back, out=self.back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * power[:n], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def grams(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` symbols."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words between ASCII white space, and each text's first word.

    Returns starts, ends and, for text ``i``, words ``first[i]`` to ``first[i + 1]``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def segments(spans: Spans, offsets: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Cut every text into segments of windows that share an anchor.

    Text ``i`` holds symbols ``offsets[i]`` to ``offsets[i + 1]``; no window
    leaves its text. Per segment: text, start (of its first window, counted
    from the text's start), windows, and the hashes of its anchor and of all
    the symbols that its windows cover.
    """
    n = len(spans.sums) - 1
    none = np.zeros(0, np.int64)
    if n < window:
        return {"text": none, "start": none, "windows": none, "anchor": none, "digest": none}
    hashes = spans.grams(gram)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (sliding_min(ranked, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.zeros(n + 2, np.int32)
    np.add.at(cut, np.maximum(offsets[1:] - window + 1, offsets[:-1]), 1)
    np.add.at(cut, offsets[1:], -1)
    starts = np.flatnonzero(np.cumsum(cut)[:len(anchors)] == 0)
    anchors = anchors[starts]
    if not len(starts):
        return {"text": none, "start": none, "windows": none, "anchor": none, "digest": none}
    first = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    text = np.searchsorted(offsets, begin, side="right") - 1
    return {
        "text": text, "start": begin - offsets[text], "windows": count,
        "anchor": hashes[anchors[first]].view(np.int64),
        "digest": spans.hash(begin, begin + count + window - 1).view(np.int64),
    }
