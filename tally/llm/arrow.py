"""Small helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Long texts fill a batch sooner: spark.sql.execution.arrow.maxBytesPerBatch, 64 MiB unless set.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def return_memory() -> None:
    """Give freed memory back to the system, as idle Python workers live on after a task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches of ``BATCH_ROWS`` rows at most, in the whole session."""
    def run(batches):
        yield from function(batches)
        return_memory()

    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, BATCH_ROWS)
    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column as one array, and its offsets.

    Nulls count as empty. ``offsets`` has one entry more than the column.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes, or one longer text."""
    start, last = 0, len(offsets) - 1
    while start < last:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), last)
        yield start, end
        start = end


def by_group(df: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each ``group`` together in one task, in sorted runs."""
    return df.repartition(F.col(group)).sortWithinPartitions(group)


def whole_groups(batches: Iterable[pa.RecordBatch], group: str,
                 rows: int = 1) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never cut a group.

    Each table but the last has at least ``rows`` rows.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(group).to_numpy(zero_copy_only=False)
        first = int(np.searchsorted(keys, keys[-1]))
        before = count + first
        same = held and held[-1].column(group)[-1].as_py() == keys[-1]
        if before >= rows and not (first == 0 and same):
            if first:
                held.append(batch.slice(0, first))
            yield pa.Table.from_batches(held)
            held, count = [batch.slice(first)], batch.num_rows - first
        else:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end of the last one."""
    cut = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate(([0], cut, [len(keys)]))
