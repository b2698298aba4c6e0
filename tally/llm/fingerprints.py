"""Fingerprints that tell how much of two documents is alike.

A text is read as the digits of a number, and the hashes of its prefixes are kept
modulo a prime. The difference of two prefix hashes belongs to the span between
them, so any two spans at the same place are compared in constant time, and the
longest common extension from a place on is found by binary search. A
fingerprint keeps the prefix hashes at 16 to 32 evenly spaced marks, counted from the
start of the text and once more from its end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from tally.llm.arrow import map_batches, utf8

PRIME = (1 << 31) - 1
BASE = 1_103_515_245
PIECE = 1 << 15  # bytes of a cell that are hashed at a time


def mark_distance(n_bytes: int) -> int:
    """Bytes between two marks: a power of two, so that marks of any two texts meet."""
    return 1 << max(0, (n_bytes - 1).bit_length() - 5)


def prefix_hashes(data: np.ndarray, step: int, powers: np.ndarray) -> np.ndarray:
    """Hashes of the prefixes of ``data`` (bytes) that end at multiples of ``step`` and at its end."""
    cells = -(-len(data) // step)
    # A byte counts as one more than its value, so the zeros behind the text add nothing.
    digits = np.zeros(cells * step, np.uint16)
    digits[:len(data)] = data
    digits[:len(data)] += 1
    digits = digits.reshape(cells, step)
    sums = np.zeros(cells, np.uint64)
    for at in range(0, step, PIECE):
        part = digits[:, at:at + PIECE].astype(np.uint64)
        scale = np.uint64(pow(BASE, at, PRIME))
        sums += part @ powers[:part.shape[1]] % PRIME * scale % PRIME
    total, factor, jump, found = 0, 1, pow(BASE, step, PRIME), []
    for cell in sums.tolist():
        total = (total + cell * factor) % PRIME
        factor = factor * jump % PRIME
        found.append(total)
    return np.array(found, np.uint32)


def fingerprint(data: np.ndarray, powers: np.ndarray) -> str:
    """Length, prefix hashes from the start and from the end, in hexadecimal digits."""
    step = mark_distance(len(data))
    ways = [prefix_hashes(way, step, powers) for way in (data, data[::-1])]
    return ".".join([f"{len(data):x}", *(way.astype(">u4").tobytes().hex() for way in ways)])


def base_powers() -> np.ndarray:
    powers = np.ones(PIECE, np.uint64)
    for i in range(1, PIECE):
        powers[i] = int(powers[i - 1]) * BASE % PRIME
    return powers


def fingerprints(docs: DataFrame, texts: Mapping[str, str],
                 carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row, and a fingerprint of each of its ``texts``.

    ``texts`` maps a text column to the name of its fingerprint. Whole texts are read;
    equal ones have equal fingerprints, and a null counts as an empty text.
    """
    names, columns = list(texts.values()), list(texts)

    def run(batches):
        powers = base_powers()
        for batch in batches:
            found = [batch.column(name) for name in carry]
            for name in range(len(carry), len(carry) + len(columns)):
                data, offsets = utf8(batch.column(name))
                found.append(pa.array([fingerprint(data[a:b], powers) for a, b in
                                       zip(offsets[:-1].tolist(), offsets[1:].tolist())],
                                      pa.string()))
            yield pa.RecordBatch.from_arrays(found, [*carry, *names])

    rows = docs.select(*carry, *[docs[c].cast("string") for c in columns])
    schema = rows.select(*carry).schema
    for name in names:
        schema = schema.add(name, "string")
    return map_batches(rows, run, schema)


def parsed(text: str) -> tuple[int, list[np.ndarray]]:
    length, *ways = text.split(".")
    return int(length, 16), [np.concatenate(([0], np.frombuffer(bytes.fromhex(way), ">u4")))
                             .astype(np.int64) for way in ways]


def common_extension(apart: np.ndarray, start: int) -> int:
    """The last mark up to which two texts agree from mark ``start`` on.

    ``apart`` holds the differences of their prefix hashes; these stay the same over
    spans that are equal.
    """
    low, high = start, len(apart) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if apart[middle] == apart[start]:
            low = middle
        else:
            high = middle - 1
    return low


def alike(one: str, other: str) -> float:
    """Which share of the longer text stands in the other one too, by their fingerprints.

    Counts spans at the same distance from the start, or from the end, or a common
    beginning and a common end together, whichever is most. Two empty texts are alike.
    """
    if one == other:
        return 1.0
    (n, ways), (m, others) = parsed(one), parsed(other)
    step = max(mark_distance(n), mark_distance(m))
    opening, most = 0, 0
    for a, b in zip(ways, others):
        marks = []
        for hashes, length in ((a, n), (b, m)):
            every = step // mark_distance(length)
            last = [] if (len(hashes) - 1) % every == 0 else [len(hashes) - 1]
            marks.append(hashes[list(range(0, len(hashes), every)) + last])
        least = min(map(len, marks))
        apart = (marks[0][:least] - marks[1][:least]) % PRIME
        apart = apart.tolist()
        at = common_extension(apart, 0)
        opening, shared = opening + at, at
        while at + 1 < least:
            end = common_extension(apart, at + 1)
            shared, at = shared + end - at - 1, end
        most = max(most, shared)
    return min(max(most, opening) * step, n, m) / max(n, m)


def likeness(one: Column, other: Column) -> Column:
    """:func:`alike` for two columns of fingerprints; null if either is null."""
    def run(a, b):
        return a.combine(b, lambda x, y: None if x is None or y is None else alike(x, y))

    return pandas_udf(run, "double")(one, other)
