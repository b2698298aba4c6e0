"""Near-duplicate search against all pairs of small built tables."""

import numpy as np
import xxhash

from tally.llm import embedding_dedup, simhash
from tally.llm.components import components


def groups(near: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over a matrix of links."""
    low = np.arange(len(near))
    while True:
        new = np.array([min(low[i], *low[near[i]]) if near[i].any() else low[i]
                        for i in range(len(near))])
        if (new == low).all():
            return low
        low = new


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80), (80, 80)],
                                  "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_simhash_groups(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(30)]
    texts = [*base, *(b.replace(" w7 ", " W8 ", 1) for b in base), None, "", "Two words", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bits = []
    for text in texts:
        own = (text or "").lower().split()
        runs = [" ".join(own[i:i + 4]) for i in range(max(len(own) - 3, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        bits.append(sum(1 << b for b in range(64)
                        if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    bits = np.array(bits, np.uint64)
    low = groups(np.bitwise_count(bits[:, None] ^ bits[None]) <= 4)
    got = {r.doc_id: (r.bits % 2 ** 64, r.component_id)
           for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (int(b), int(c)) for i, (b, c) in enumerate(zip(bits, low))}


def test_tiles_find_the_same_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = [(c + rng.normal(size=16) * 0.03).tolist() for c in centres for _ in range(12)]
    rows += [rows[0], [0.0] * 16, [float("nan")] * 16, None]
    table = [(i, v, i % 2 if i < 60 else 1) for i, v in enumerate(rows)] + [(500, rows[0], None)]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    unit = np.array(rows[:73], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([t[2] for t in table[:73]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    want = {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(near.sum(axis=1), groups(near)))}
    want |= {i: (0, i) for i in (73, 74, 75, 500)}
    got = embedding_dedup.near_duplicates(vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
