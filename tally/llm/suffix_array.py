"""Suffix arrays by induced sorting, and permuted common prefixes (numpy).

All steps handle whole buckets at once, so the Python work grows with the
alphabet and not with the text.
"""

from __future__ import annotations

import numpy as np

from tally.llm.rolling import Spans


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``text`` by their first ``depth`` symbols at least.

    ``text`` holds small unsigned integers and ends with its only 0. Suffixes
    are classified as smaller (S) or larger (L) than their right neighbour;
    the leftmost S positions are sorted first, by recursion over the names of
    the substrings between them, and the order of all others follows from
    theirs in two linear passes.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.ones(n, bool)
    smaller[:-1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    leftmost = np.zeros(n, bool)
    leftmost[1:] = smaller[1:] & ~smaller[:-1]
    places = np.flatnonzero(leftmost)

    rough = induced(text, smaller, places[np.argsort(text[places], kind="stable")])
    rough = rough[leftmost[rough]]
    # Name the substrings between neighbouring places; equal ones get equal names.
    spans = Spans(text.astype(np.uint64) + np.uint64(1))
    end = np.append(places[1:] + 1, n)[np.searchsorted(places, rough)]
    content = spans.hash(rough, end)
    fresh = np.ones(len(rough), np.int64)
    fresh[1:] = (content[1:] != content[:-1]) | ((end - rough)[1:] != (end - rough)[:-1])
    names = np.empty(len(places), np.int64)
    names[np.searchsorted(places, rough)] = np.cumsum(fresh)
    order = np.argsort(named_order(names, 1, depth), kind="stable")
    return induced(text, smaller, places[order])


def named_order(names: np.ndarray, span: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names``, where a name tells ``span`` substrings apart.

    Every substring has two symbols or more, so ``depth`` symbols are told
    apart by half as many names.
    """
    if 2 * span >= depth + 2 or names.max() == len(names):
        return names
    after = np.zeros_like(names)
    after[:-span] = names[span:]
    _, joint = np.unique(names * (len(names) + 1) + after, return_inverse=True)
    return named_order(joint + 1, 2 * span, depth)


def induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the ``seeds``.

    ``seeds`` are the leftmost S positions, grouped by their first symbol.
    """
    n, size = len(text), int(text.max()) + 1
    total = np.bincount(text, minlength=size)
    end = np.cumsum(total)
    start = end - total
    larger_end = start + np.bincount(text[~smaller], minlength=size)
    seed_end = np.cumsum(np.bincount(text[seeds], minlength=size))
    out = np.full(n, -1, np.int64)

    def push(found: np.ndarray, want: bool, at: np.ndarray, step: int) -> None:
        left = found[found > 0] - 1
        left = left[smaller[left] == want]
        if len(left):
            symbol = text[left]
            by_symbol = np.argsort(symbol, kind="stable")
            left, symbol = left[by_symbol], symbol[by_symbol]
            count = np.bincount(symbol, minlength=size)
            place = np.arange(len(left)) - (np.cumsum(count) - count)[symbol]
            out[at[symbol] + step * place] = left
            at += step * count

    head = start.copy()
    for c in np.flatnonzero(total):
        done = start[c]
        while done < head[c]:
            done, found = head[c], out[done:head[c]]
            push(found, False, head, 1)
        push(seeds[seed_end[c - 1] if c else 0:seed_end[c]], False, head, 1)
    tail = end - 1
    out[0] = n - 1
    for c in np.flatnonzero(total)[::-1]:
        done = end[c] - 1
        while c and done > tail[c]:
            done, found = tail[c], out[tail[c] + 1:done + 1][::-1]
            push(found, True, tail, -1)
        push(out[start[c]:larger_end[c]][::-1], True, tail, -1)
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """For each position, the symbols its suffix shares with the one sorted before it.

    ``text`` is made of pieces of at most ``longest`` symbols, each closed by a
    1; counts are right up to the end of the position's own piece. Where a
    position and the one sorted before it continue the pair of their left
    neighbours, the count is one less than the neighbour's, so that only the
    other positions are compared with the text.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = ((before[1:] != before[:-1] + 1) | (before[1:] <= 0) | (text[:-1] <= 1)
                 | (text[:-1] != text[before[1:] - 1]))
    padded = np.zeros(n + longest + 8, np.uint16)
    padded[:n] = text
    four = np.ndarray((n + longest + 4,), "<u8", buffer=padded, strides=(2,))
    at = np.flatnonzero(fresh & (before >= 0))
    shared, other, length = np.zeros(n, np.int64), before[at], 0
    while len(at) and length < longest:
        unlike = four[at + length] ^ four[other + length]
        same = unlike == 0
        low = unlike[~same]
        few = ((low & np.uint64(0xFFFF)) == 0).astype(np.int64)
        few += (low & np.uint64(0xFFFFFFFF)) == 0
        few += (low & np.uint64(0xFFFFFFFFFFFF)) == 0
        shared[at[~same]] = length + few
        at, other, length = at[same], other[same], length + 4
    shared[at] = length
    lead = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    return np.maximum(shared[lead] - (np.arange(n) - lead), 0)
