"""A Merkle manifest: one digest that vouches for every record of a table.

The records of each group (a source, say) are the leaves of a tree, and the
groups' roots are the leaves of one more tree. Every record gets the digests
that stand beside its way to the root. With them alone anyone can check later
that a record is the one the manifest was made from.

A tree is cut into aligned blocks. A block holds each of its levels as one string
of hexadecimal digits, in which a node is a substring of fixed width: three
neighbours are hashed into their parent, and what flanks a node are its siblings.
The blocks' top nodes are the leaves of the next round, so neither a task nor
the driver ever holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import stored

FANOUT = 3
DIGITS = 64  # of one SHA-256 digest
BLOCK_LEVELS = 5
BLOCK = FANOUT ** BLOCK_LEVELS
STEPS = "array<struct<left:string,right:string>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record's values, each with its length in bytes before it.

    A null is told from every text, and no two records share an encoding.
    """
    def encoded(column):
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                          F.lit("-"))

    return F.sha2(F.concat(*[encoded(c) for c in columns]), 256)


def manifest(docs: DataFrame, columns: Sequence[str], group: str = "source",
             key: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """Hash ``columns`` of every record into a tree per ``group`` and one root above them.

    Leaves stand in the order of ``key``, groups in their own; nulls come first
    in both, and a null group is a group. Records with equal keys are ordered by
    their digests, so the result does not depend on how rows are stored.

    Returns, per record: ``key``, the ``carry`` columns, leaf, subroot (of its
    group), root, and steps. A step holds the siblings ``left`` and ``right`` of
    the node on that level, from the leaf up. An empty table gives no rows.
    """
    leaves = stored(docs.select(
        F.struct(F.col(group).alias("name")).alias("tree"),
        F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
        .alias("row"), record_digest(*columns).alias("digest")), "manifest-leaves")
    rounds = _blocks(_placed(leaves, "row.key", "digest"))
    groups = rounds[-1].select(
        F.struct(F.lit("all").alias("name")).alias("tree"), F.col("tree").alias("row"),
        F.col("top").alias("digest"))
    above = _blocks(_placed(groups, "row"))
    root = above[-1].select("tree", F.lit(0).cast("long").alias("at"), F.lit(None).alias("subroot"),
                            F.col("top").alias("root"), F.array().cast(STEPS).alias("steps"))
    roots = _proven(above, root).select(
        F.col("row").alias("tree"), F.lit(0).cast("long").alias("at"),
        F.col("digest").alias("subroot"), "root", "steps")
    return _proven(rounds, roots).select(
        F.col("row.key").alias(key), *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)],
        F.col("digest").alias("leaf"), "subroot", "root", "steps")


def folded(steps: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to beside the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def siblings(steps: Column) -> Column:
    """All siblings of ``steps`` as one string, from the leaf up."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, each node's place in its tree from 0, and ``size``, that tree's nodes.

    All trees are sorted together, so a large one spreads over many tasks.
    """
    by = [F.asc_nulls_first("tree")] + [F.asc_nulls_first(c) for c in order]
    rows = stored(nodes.orderBy(*by).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row")), "manifest-order")
    # One row for each task's share of each tree.
    shares = rows.groupBy("tree", "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "tree", "_part", F.sum("_n").over(tree).alias("size"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(shares, ["tree", "_part"]).select(
        "tree", (F.col("_row") + F.col("_shift")).alias("at"), "size", "digest", "row")


def _blocks(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, round by round, until each tree is one block.

    A block has tree, at, size (blocks of its tree), height, members and top.
    """
    rounds = []
    while True:
        member = F.struct("at", "digest", *[c for c in ("row",) if c in nodes.columns])
        height = F.size(F.filter(F.array(*[F.lit(FANOUT ** i) for i in range(BLOCK_LEVELS)]),
                                 lambda nodes_below: nodes_below < F.col("size")))
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("at"), "size").agg(
            F.array_sort(F.collect_list(member)).alias("members")).withColumn("height", height)
        rounds.append(stored(_levels(blocks).select(
            "tree", "at", F.ceil(F.col("size") / BLOCK).alias("size"), "height", "members",
            F.col(f"level{BLOCK_LEVELS}").cast("string").alias("top")), "manifest-blocks"))
        if (rounds[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return rounds
        nodes = rounds[-1].select("tree", "at", "size", F.col("top").alias("digest"))


def _levels(blocks: DataFrame) -> DataFrame:
    """Add each level of a block as one string; above ``height`` the last one repeats.

    The digits are kept as bytes, in which a substring is found without counting.
    """
    width = FANOUT * DIGITS
    blocks = blocks.selectExpr("*", "CAST(array_join(members.digest, '') AS BINARY) AS level0")
    for i in range(BLOCK_LEVELS):
        blocks = blocks.selectExpr("*", f"""
            CASE WHEN height > {i} THEN CAST(array_join(transform(
                sequence(0, CAST(ceil(octet_length(level{i}) / {width}) AS INT) - 1),
                run -> sha2(substring(level{i}, run * {width} + 1, {width}), 256)), '') AS BINARY)
            ELSE level{i} END AS level{i + 1}""")
    return blocks


def _flanks(level: int) -> str:
    """The siblings, on one level of a block, of the node above the block's leaf ``place``."""
    node = f"CAST(floor(place / {FANOUT ** level}) AS INT)"
    own, start = f"{node} % {FANOUT}", f"({node} - {node} % {FANOUT}) * {DIGITS}"
    return f"""named_struct(
        'left', CAST(substring(level{level}, {start} + 1, {own} * {DIGITS}) AS STRING),
        'right', CAST(substring(level{level}, {start} + ({own} + 1) * {DIGITS} + 1,
                                ({FANOUT - 1} - {own}) * {DIGITS}) AS STRING))"""


def _proven(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Walk from the roots down to the leaves, adding each node's siblings.

    ``above`` has tree, at (0), subroot, root and steps of every tree's top node.
    """
    own = f"slice(array({', '.join(map(_flanks, range(BLOCK_LEVELS)))}), 1, height)"
    for blocks in reversed(rounds):
        nodes = _levels(blocks.join(above, ["tree", "at"])).selectExpr(
            "tree", "subroot", "root", "steps AS above", f"""explode(transform(members,
                (member, place) -> named_struct('member', member, 'steps', {own}))) AS node""")
        above = nodes.selectExpr("tree", "subroot", "root", "node.member.*",
                                 "concat(node.steps, above) AS steps")
    return above
