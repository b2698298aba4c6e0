"""Every operator over empty tables, and over odd rows with columns of clashing names."""

import os

import pytest

from pyspark.sql import functions as F

from tally.llm import (
    bpe, conversations, decontamination, embedding_dedup, fingerprints, language_id, line_dedup,
    merkle, queries, secret_scan, sharding, simhash, substring_dedup, suffix_dedup)

from table_checks import rows_of

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VECTORS = "vec_id long, embedding array<float>, label int"
TURNS = "conv_id long, turn int, role string, text string"
CLASHING = [
    "doc", "row", "id", "key", "group", "tile", "node", "count", "hash", "line", "line_no", "site", "part",
    "start", "anchor", "windows", "kept", "spans", "words", "a", "b", "cell", "cells", "table", "share",
    "block", "shard", "slot", "size", "bits", "copies", "seed", "place", "drop", "first", "items", "_rank",
    "_bucket", "_part", "_row", "_leaked", "leaf", "root", "lines", "packed", "n", "kind", "at", "copy"]


def benchmark_for(docs):
    return docs.sparkSession.createDataFrame(
        [(1, "one two three four five six seven eight nine ten"), (2, None)], "item_id long, text string")


def tokens(docs):
    ranks = bpe.read_ranks(docs.sparkSession, os.path.join(
        os.environ["TOKENIZER_DIR"], queries.BPE_VOCABULARY))
    return bpe.decode(bpe.encode(docs.coalesce(1), ranks, queries.BPE_PATTERN), ranks)


def languages(docs):
    return language_id.identify(docs, language_id.train(docs, F.lit(True)))


OPERATORS = {
    "substrings": (DOCS, substring_dedup.without_repeats),
    "simhash": (DOCS, simhash.near_duplicates),
    "lines": (DOCS, lambda docs: line_dedup.without_boilerplate(docs, 2)),
    "languages": (DOCS, languages),
    "bytes": (DOCS, suffix_dedup.without_repeats),
    "leaks": (DOCS, lambda docs: decontamination.leaks(docs, benchmark_for(docs))),
    "without_leaks": (DOCS, lambda docs: decontamination.without_leaks(docs, benchmark_for(docs))),
    "secrets": (DOCS, lambda docs: secret_scan.find_secrets(docs, secret_scan.train(docs))),
    "vectors": (VECTORS, embedding_dedup.near_duplicates),
    "shards": (DOCS, sharding.shard_documents),
    "tokens": (DOCS, tokens),
    "manifest": (DOCS, lambda docs: merkle.manifest(docs, ["doc_id", "text"])),
    "fingerprints": (DOCS, lambda docs: fingerprints.fingerprints(docs, {"text": "mark"}, ["doc_id"])),
    "conversations": (TURNS, lambda turns: conversations.repair(turns)[0]),
    "repaired": (TURNS, lambda turns: conversations.repair(turns)[1]),
}

# Invented rows: repeated texts, nulls, texts of white space, signs and one very long word. The key
# is made up.
LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen " * 9
TEXTS = [LONG, LONG, None, "", " \n\t", "\0", "é" * 30_000, "token: 'aB3dE5gH7jK9mN1p'\nshared line",
         "shared line\nown", "?!"]
ROWS = {
    DOCS: [(i, t, (None, "en")[i % 2], (None, "s1", "s2")[i % 3], None) for i, t in enumerate(TEXTS)],
    VECTORS: [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [2.0, 4.1], 1), (3, [1.0, 2.0, 3.0], 1),
              (4, None, 1), (5, [], 1), (6, [None, 1.0], 1), (7, [0.0, 0.0], None), (8, [1.0, 2.0], None),
              (9, [float("inf"), 1.0], 1)],
    TURNS: [(1, 1, "user", "Hello."), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."),
            (2, None, None, None), (2, 1, "user", "cut off"), (3, 5, "system", ""), (None, 1, "user", "A.")],
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_names(spark, name):
    schema, operator = OPERATORS[name]
    assert operator(spark.createDataFrame([], schema)).count() == 0
    plain = spark.createDataFrame(ROWS[schema], schema)
    result = operator(plain)
    want = rows_of(result)
    extra = [F.lit(f"extra {c}").alias(c) for c in CLASHING]
    assert rows_of(operator(plain.select(*extra, "*")).select(*result.columns)) == want
    if name not in ("leaks", "without_leaks", "conversations", "repaired"):
        assert len(want) == len(ROWS[schema])  # a row for every row
