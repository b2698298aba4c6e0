"""The manifest against trees built node by node in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tally.llm import merkle

RECORD = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(record):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record))


def tree(leaves):
    """The root, and each leaf's siblings as one string."""
    nodes, under, proofs = list(leaves), [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(nodes) > 1:
        above, covered = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for j in range(len(run)):
                for leaf in under[i + j]:
                    proofs[leaf] += "".join(run[:j] + run[j + 1:])
            above.append(sha("".join(run)))
            covered.append(sum(under[i:i + 3], []))
        nodes, under = above, covered
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {name: tree([leaf_of(r) for r in groups[name]]) for name in names}
    root, outer = tree([inner[name][0] for name in names])
    return {row[0]: (leaf_of(row), inner[name][0], root, proof + outer[i])
            for i, name in enumerate(names) for row, proof in zip(groups[name], inner[name][1])}


@pytest.mark.parametrize("sizes", [[1], [4, 3], [2000, 243, 244, 1, 10]])
def test_manifest_equals_a_tree_built_node_by_node(spark, sizes):
    names = [None, "b", "a", "é", ""]
    rows = [(0, names[g], f"text {g} {i}\n" if i % 5 else None)
            for g, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(rows)
    rows = [(i * 3, *row[1:]) for i, row in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = docs.withColumn("found", merkle.record_digest("doc_id", "source", F.lit("other")))
    found = merkle.manifest(docs, RECORD, carry=["found"]).select(
        "*", merkle.siblings(F.col("steps")).alias("proof"),
        merkle.folded(F.col("steps"), F.col("leaf")).alias("again"),
        merkle.folded(F.col("steps"), F.col("found")).alias("changed")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows)
    assert len(found) == len(rows)
    assert all(r.again == r.root and r.changed != r.root for r in found)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, text string, tree int, at int, root string"
    empty = spark.createDataFrame([], schema)
    assert merkle.manifest(empty, RECORD).count() == 0
    rows = [(None, None, None, 1, 1, "x"), (1, "a", "t", 1, 1, "x"), (1, "a", "t", 1, 1, "x"),
            (1, "a", "u", 1, 1, "x")]
    found = merkle.manifest(spark.createDataFrame(rows, schema), [*RECORD, "tree"],
                            carry=["tree"])
    assert found.count() == 4 and found.select("root").distinct().count() == 1
    intact = merkle.folded(F.col("steps"), F.col("leaf")) == F.col("root")
    assert found.where(intact).count() == 4
