"""Substring removal against plain loops over small built texts."""

import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from tally.llm import substring_dedup, suffix_dedup
from tally.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    # Invented words; passages of one text return whole, cut or changed in others.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [passage, passage, None, "", "one", " ".join(["same"] * 70)]
    for _ in range(20):
        cut = passage.split()[rng.randint(0, 30):rng.randint(31, 60)]
        texts.append(" ".join([*(word() for _ in range(9)), *cut, *(word() for _ in range(9))]))
    rows = [(i, t, "site") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_words_seen_earlier_are_removed(docs):
    frame, rows = docs
    first, words = {}, {}
    for doc, text, _ in rows:
        words[doc] = (text or "").split()
        for i in range(len(words[doc]) - 9):
            first.setdefault(tuple(words[doc][i:i + 10]), (doc, i))
    want = {}
    for doc, own in words.items():
        gone = {k for i in range(len(own) - 9) if first[tuple(own[i:i + 10])] != (doc, i)
                for k in range(i, i + 10)}
        want[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = substring_dedup.without_repeats(frame, window=10).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


@pytest.mark.parametrize("shard_bytes", [0, 500, 1 << 20])
def test_bytes_that_occur_elsewhere_are_removed(docs, monkeypatch, shard_bytes):
    def by_group(strings, anchor):
        sizes = strings.groupBy(anchor).agg(F.sum(F.octet_length("string")).alias("n"))
        assert sizes.where(F.col("n") > shard_bytes).isEmpty()  # one task reads each group
        return whole(strings, anchor)

    whole = suffix_dedup.by_group
    monkeypatch.setattr(suffix_dedup, "by_group", by_group)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    frame, rows = docs
    size, texts = 80, {doc: (text or "").encode() for doc, text, _ in rows}
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    want = {}
    for doc, text in texts.items():
        gone = {k for i in range(len(text) - size + 1) if seen[text[i:i + size]] > 1
                for k in range(i, i + size)}
        want[doc] = (len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone))
    got = suffix_dedup.without_repeats(frame, window=size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.without_repeats(empty).count() == 0
    assert suffix_dedup.without_repeats(empty).count() == 0


def test_suffix_order_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(150):
        letters = rng.choice([1, 2, 20])
        text = []
        for _ in range(rng.randint(1, 4)):
            text += [rng.randint(2, 1 + letters) for _ in range(rng.randint(1, 40))] + [1]
        text = np.array([*text, 0], np.uint16)
        order = suffix_array(text, 200).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, np.array(order), 60)
        for x, y in zip(order, order[1:]):
            same = next(i for i in range(len(text)) if text[x + i] != text[y + i])
            own = np.flatnonzero(text[y:] <= 1)[0]
            assert min(shared[y], own) == min(same, own)
