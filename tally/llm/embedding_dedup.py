"""Near-duplicate vectors by counting collisions on sorted projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow import by_group, group_bounds, map_batches, whole_groups
from tally.llm.components import components, lowest_linked, tiled
from tally.session import stored

PROJECTIONS = 24
CELL_ROWS = 256
TILE_ROWS = 1024
PAIR_ROWS = 65536
MISSED_PAIRS = 1e-4


def calibrated(similarity: float, rows: int) -> tuple[int, int, float, int]:
    """Choose cells and windows so that hardly any pair at ``similarity`` is missed.

    Returns the sign bits of a cell, the number of tables, the half width of a
    window and the collisions that a pair needs. Cells get one more sign bit
    each time ``rows`` doubles, which keeps them at about ``CELL_ROWS`` rows,
    and the tables make up for the pairs that a cell's signs tear apart.
    """
    signs = max(1, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    together = (1 - math.acos(similarity) / math.pi) ** signs
    tables = math.ceil(math.log(MISSED_PAIRS) / math.log1p(-together))
    distance = math.sqrt(2 - 2 * similarity)
    half_width = 2 * distance
    hit = math.erf(half_width / distance / math.sqrt(2))
    needed, missed = 0, (1 - hit) ** PROJECTIONS
    while missed < MISSED_PAIRS:
        needed += 1
        missed += math.comb(PROJECTIONS, needed) * hit ** needed * (1 - hit) ** (
            PROJECTIONS - needed)
    return signs, tables, half_width, needed


def collisions(lines: np.ndarray, half_width: float) -> np.ndarray:
    """How many of the projections (columns) put each pair of rows in one window.

    A row's window on a projection is centred on the row and found in the
    sorted order of all rows.
    """
    count = np.zeros((len(lines), len(lines)), np.uint8)
    for line in lines.T:
        order = np.argsort(line, kind="stable")
        rank = np.empty(len(line), np.int16)
        rank[order] = np.arange(len(line))
        low = np.searchsorted(line[order], line - half_width).astype(np.int16)
        high = np.searchsorted(line[order], line + half_width, side="right").astype(np.int16)
        count += (rank >= low[:, None]) & (rank < high[:, None])
    return count


def near_duplicates(vectors: DataFrame, similarity: float = 0.98, seed: int = 7) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding, label) of equal label and near direction.

    Two vectors are linked if their cosine, in double precision, is at least
    ``similarity``. Returns vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links lead to) and kept (whether
    that is the vector itself). Vectors with a null label, that are null, zero
    or of another length than their partners, or that hold null or non-finite
    numbers are linked with nothing. Candidates come from a calibrated search:
    of the pairs exactly at ``similarity`` about 2 in 10,000 are missed, of closer
    ones fewer.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
              & F.exists("embedding", lambda x: x != 0))
    vectors = vectors.select("vec_id", "embedding", "label")
    equal = ["label", "embedding"]
    distinct = stored(vectors.where(usable).groupBy(*equal).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, tables, half_width, needed = calibrated(similarity, largest)

    def directions(size: int) -> np.ndarray:
        return np.random.default_rng(seed).standard_normal((size, signs * tables + PROJECTIONS))

    def unit(column: pa.ListArray) -> np.ndarray:
        """Vectors of one length as rows of length 1."""
        rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        rows = rows.reshape(len(column), -1)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def places(batches):
        powers = 1 << np.arange(signs)
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            cells = np.zeros((len(sizes), tables), np.int32)
            lines = np.zeros((len(sizes), PROJECTIONS), np.float32)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                along = unit(column.take(pa.array(at))) @ directions(size)
                side = along[:, :signs * tables] > 0
                cells[at] = side.reshape(len(at), tables, signs) @ powers
                lines[at] = along[:, signs * tables:]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("node"), pa.array(sizes, pa.int32()),
                 pa.array(list(cells), pa.list_(pa.int32())),
                 pa.array(list(lines), pa.list_(pa.float32()))],
                ["label", "node", "size", "cells", "lines"])

    def candidates(table: pa.Table):
        """The rows of each group, as a slice, and its pairs that collide often enough."""
        group, tile, turn = (table.column(c).to_numpy() for c in ("group", "tile", "table"))
        cells, lines = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(table), -1)
                        for c in ("cells", "lines"))
        bounds = group_bounds(group)
        for k in np.flatnonzero(np.diff(bounds) > 1):
            at = slice(bounds[k], bounds[k + 1])
            own, before = tile[at], cells[at, :turn[at.start]]
            a, b = np.nonzero(np.triu(collisions(lines[at], half_width) >= needed, 1))
            if own.min() != own.max():
                across = own[a] != own[b]
                a, b = a[across], b[across]
            new = np.ones(len(a), bool)
            for i in range(0, len(a), PAIR_ROWS):
                # A pair that shared a cell of an earlier table is compared there.
                x, y = a[i:i + PAIR_ROWS], b[i:i + PAIR_ROWS]
                new[i:i + PAIR_ROWS] = ~(before[x] == before[y]).any(axis=1)
            if new.any():
                yield at, a[new], b[new]

    def in_pairs(batches):
        for table in whole_groups(batches, "group", CELL_ROWS):
            used = np.zeros(len(table), bool)
            for at, a, b in candidates(table):
                used[at.start + a] = used[at.start + b] = True
            if used.any():
                yield from table.filter(pa.array(used)).to_batches()

    def compare(batches):
        for table in whole_groups(batches, "group", CELL_ROWS):
            node, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
            vector = table.column("embedding").combine_chunks()
            out = []
            for at, a, b in candidates(table):
                v = unit(vector.slice(at.start, at.stop - at.start))
                near = np.zeros(len(a), bool)
                for i in range(0, len(a), PAIR_ROWS):
                    x, y = a[i:i + PAIR_ROWS], b[i:i + PAIR_ROWS]
                    near[i:i + PAIR_ROWS] = np.einsum("ij,ij->i", v[x], v[y]) >= similarity
                a, b = a[near], b[near]
                if len(a):
                    links = (np.bincount(a, copies[at][b], len(v))
                             + np.bincount(b, copies[at][a], len(v))).astype(np.int64)
                    linked = np.flatnonzero(links)
                    out.append((node[at][linked], links[linked],
                                node[at][lowest_linked(len(v), a, b)[linked]]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "links", "b"])

    label = distinct.schema["label"].dataType.simpleString()
    placed = stored(map_batches(
        distinct.select("label", "node", "embedding"), places,
        f"label {label}, node long, size int, cells array<int>, lines array<float>"), "vector-places")
    rows = placed.select("*", F.posexplode("cells").alias("table", "cell")).withColumn(
        "key", F.xxhash64("label", "size", "table", "cell"))
    dealt = tiled(rows, "key", "node", TILE_ROWS).select(
        "group", "tile", "table", "node", "cells", "lines")
    # Whole vectors are moved only for rows that are in a pair to compare.
    paired = stored(map_batches(by_group(dealt, "group"), in_pairs, dealt.schema), "vector-candidates")
    found = stored(map_batches(
        by_group(paired.join(distinct.select("node", "copies", "embedding"), "node"), "group"),
        compare, "a long, links long, b long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "node", "left").join(components(found), "node", "left")
             .select(*equal, "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                     .alias("links"), F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.join(named, equal, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
