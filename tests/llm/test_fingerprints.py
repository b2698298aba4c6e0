"""Fingerprints against direct comparison of the texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tally.llm import fingerprints as fp

POWERS = fp.base_powers()


def print_of(text):
    return fp.fingerprint(np.frombuffer(text.encode(), np.uint8), POWERS)


def some_text(n, seed):
    return "".join(random.Random(seed).choices("abcdefgh é", k=n))


def test_prefix_hashes_equal_the_polynomial():
    data = np.frombuffer(some_text(300, 1).encode(), np.uint8)
    for step in (1, 16, 512):
        want = [sum((int(c) + 1) * pow(fp.BASE, i, fp.PRIME) for i, c in enumerate(data[:end]))
                % fp.PRIME for end in [*range(step, len(data), step), len(data)]]
        assert fp.prefix_hashes(data, step, POWERS).tolist() == want


def test_cells_longer_than_a_piece():
    data = np.frombuffer(some_text(3 * fp.PIECE, 2).encode(), np.uint8)
    whole = fp.prefix_hashes(data, 1 << 17, POWERS)[-1]
    assert whole == fp.prefix_hashes(data, 1 << 12, POWERS)[-1]


def test_likeness_follows_the_shared_share():
    for n in (40, 1000, 5001, 200_000):
        text = some_text(n, n)
        cut = text[:n - n // 4] + some_text(n // 4, -n)
        assert 0.66 <= fp.alike(print_of(text), print_of(cut)) <= 0.76
        moved = text[:n // 2] + "some more" + text[n // 2:]
        assert fp.alike(print_of(text), print_of(moved)) >= 0.8 - 9 / n
        plain = text.replace("é", "e")  # so that exchanged characters have equal lengths
        exchanged = "#".join([plain[:n // 3], plain[n // 3 + 1:2 * n // 3], plain[2 * n // 3 + 1:]])
        assert 0.8 <= fp.alike(print_of(plain), print_of(exchanged)) < 1
        assert fp.alike(print_of(text), print_of(some_text(n, n + 1))) <= 0.2
        assert fp.alike(print_of(text), print_of(text[::-1] + text)) <= 0.55
    assert fp.alike(print_of(""), print_of("a")) == 0
    assert fp.alike(print_of(""), print_of("")) == 1


def test_fingerprints_of_rows(spark):
    texts = [None, "", "a", "a", "b", "é" * 70, some_text(2_000_000, 5)]
    schema = "doc_id long, text string, fingerprint int, other string"
    docs = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], schema)
    found = fp.fingerprints(docs, {"text": "print", "other": "second"})
    rows = {r.doc_id: r for r in found.withColumn(
        "near", fp.likeness(F.col("print"), F.col("second"))).collect()}
    assert [rows[i].print for i in range(len(texts))] == [print_of(t or "") for t in texts]
    assert [rows[i].near for i in range(5)] == [0, 0, 1, 1, 0]
    assert fp.fingerprints(docs.limit(0), {"text": "print"}).count() == 0
