"""Passages of test sets in training documents, found by spaced seeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import stored

# A passage has at least so many words, or is the whole item if that is shorter.
PASSAGE_WORDS = 10
# Least words of an item: its masks. Each reads the words under 1 and ignores those under 0.
# However the fifth of a passage's words that may differ is spread, one mask fits between
# them. This holds for 10 to 19 words, and a longer passage has a part of such length that
# agrees as well as the whole.
MASKS = {8: ("11111", "110111", "11010011"), 3: ("111", "1101"), 2: ("11",), 1: ("1",)}
# A test set's seeds are sent to every task up to this number (about 30 bytes each).
BROADCAST_SEEDS = 1_000_000


def words_of(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame, masks: list[str]) -> DataFrame:
    """Hash the words under every mask at every position of ``texts`` (words, ...).

    Adds place, the position, and seed. Masks that stick out of the text give none.
    """
    columns = texts.columns
    hashes = []
    for mask in masks:
        read = [F.get("words", F.col("place") + i) for i, bit in enumerate(mask) if bit == "1"]
        hashes.append(F.when(F.col("place") + len(mask) <= F.size("words"),
                             F.xxhash64(F.lit(int(mask, 2)), *read)))
    return (texts.select(*columns, F.posexplode("words").alias("place", "_word"))
            .select(*columns, "place", F.explode(F.array(*hashes)).alias("seed"))
            .where("seed IS NOT NULL"))


def alignments(docs: DataFrame, items: DataFrame, broadcast_seeds: int) -> DataFrame:
    """Where ``items`` (item_id, words) may lie in ``docs``: doc_id, item_id, n_words and shift.

    The item's word i is to be compared with the document's word i + shift.
    """
    kind = F.coalesce(*(F.when(F.size("words") >= n, n) for n in sorted(MASKS, reverse=True)))
    # Documents are read under the masks that the items need, and no others.
    kinds = [r[0] for r in items.select(kind).distinct().collect()] or [max(MASKS)]
    sown = reduce(DataFrame.union, (seeds(items.where(kind == k), MASKS[k]) for k in kinds)).select(
        "seed", "item_id", F.size("words").alias("n_words"), F.col("place").alias("item_place"))
    if sown.count() <= broadcast_seeds:
        sown = F.broadcast(sown)
    texts = docs.select("doc_id", words_of("text").alias("words"))
    return (seeds(texts, [mask for k in kinds for mask in MASKS[k]]).select("doc_id", "place", "seed")
            .join(sown, "seed")
            .select("doc_id", "item_id", "n_words", (F.col("place") - F.col("item_place")).alias("shift"))
            .distinct())


def leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8,
          broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """Find passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Where a seed of both agrees, the item and the document are laid side by
    side. A passage is a stretch of at least ``PASSAGE_WORDS`` words, or the
    whole item if it is shorter, of which ``min_share`` are equal; it may be any
    part of the item. Returns one row per document and item: doc_id, item_id,
    and of the passage with most equal words equal_words and compared_words, its
    length from the first equal word to the last. Null texts and items without
    words match nothing. Below a ``min_share`` of 0.8 a passage may have no seed.
    """
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    # Stored, so that the planner knows how few they are and need not move the texts.
    found = stored(alignments(docs, items, broadcast_seeds), "alignments")
    lists = found.groupBy(F.col("doc_id").alias("doc")).agg(
        F.collect_list(F.struct("item_id", "n_words", "shift")).alias("items"))
    beside = (docs.select("doc_id", "text").join(lists, F.col("doc_id").eqNullSafe(F.col("doc")))
              .select("doc_id", words_of("text").alias("text_words"), "items")
              .select("doc_id", "text_words", F.inline("items"))
              .select("doc_id", "item_id", F.transform(
                  F.sequence("shift", F.col("shift") + F.col("n_words") - 1),
                  lambda i: F.get("text_words", i)).alias("found")))
    # The item's places with equal words.
    equal = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                     lambda i: F.get("words", i) == F.get("found", i))
    least = min_share * F.least(F.size("words"), F.lit(PASSAGE_WORDS))
    rows = (beside.join(items, "item_id")
            .select("doc_id", "item_id", least.alias("least"), equal.alias("equal"))
            .where(F.size("equal") >= F.col("least")))
    # The best passage starts and ends where a run of equal words does.
    first = F.coalesce(F.get("equal", F.col("a") - 1) != F.col("start") - 1, F.lit(True))
    last = F.coalesce(F.get("equal", F.col("b") + 1) != F.col("end") + 1, F.lit(True))
    return (rows.select("*", F.posexplode("equal").alias("a", "start")).where(first)
            .select("*", F.posexplode("equal").alias("b", "end")).where(last)
            .select("doc_id", "item_id", "least", (F.col("b") - F.col("a") + 1).alias("equal_words"),
                    (F.col("end") - F.col("start") + 1).alias("compared_words"))
            .where((F.col("equal_words") >= F.col("least"))
                   & (F.col("equal_words") >= min_share * F.col("compared_words")))
            .groupBy("doc_id", "item_id").agg(
                F.max("equal_words").alias("equal_words"),
                F.min_by("compared_words", F.struct(-F.col("equal_words"), "compared_words"))
                .alias("compared_words")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """The rows of ``docs`` in which :func:`leaks` finds no passage of ``min_words`` words.

    Shorter ones are ordinary language: an item of a word or two says nothing about a
    document that uses them too.
    """
    found = leaks(docs, benchmark).where(F.col("compared_words") >= min_words).select(
        F.col("doc_id").alias("_leaked")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return rows.join(found, rows["id"] == found["_leaked"], "left_anti").select("row.*")
