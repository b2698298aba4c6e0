"""Searching an index of documents, and the terms that set a document apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import WHITESPACE
from tally.session import broadcast_if_small, stored

# Most postings and searches that meet in one task, about.
CELL_POSTINGS = 2_000_000
CELL_SEARCHES = 1_000_000

# Documents with the rarest words of some searches that a task looks at together.
CANDIDATES = 1_000_000


def first_ranks(rows: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their ``rank``.

    Each task drops what cannot be among them before anything is shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", place.cast("int")).where(F.col("rank") <= k)


def _searcher(k: int):
    """The function that answers the searches of one cell over the postings of its documents."""
    most = CANDIDATES

    def answer(postings: pa.Table, searches: pa.Table) -> pa.Table:
        docs = postings["doc_id"].combine_chunks().dictionary_encode()
        names = docs.dictionary.take(pc.sort_indices(docs.dictionary))
        doc = pc.index_in(docs.dictionary, names).to_numpy()[docs.indices.to_numpy()].astype(np.int64)
        # A posting is found by its word and document, as one number.
        words, word = np.unique(postings["word"].to_numpy(), return_inverse=True)
        key = word * len(names) + doc
        order = np.argsort(key)
        key, tf = key[order], postings["tf"].to_numpy()[order]
        first = np.searchsorted(key, np.arange(len(words) + 1) * len(names))

        way = searches["way"].combine_chunks()
        size, sought = way.value_lengths().to_numpy(), way.flatten().to_numpy()
        begin = np.cumsum(size) - size
        at = np.searchsorted(words, sought)
        held = np.isin(sought, words)
        row = np.flatnonzero(np.logical_and.reduceat(held, begin)) if len(size) else begin
        rarest = at[begin[row]]
        count = first[rarest + 1] - first[rarest]
        ends = np.cumsum(count)
        found = []
        while len(row):
            # As many searches at a time as have ``most`` documents with their rarest words.
            n = max(1, int(np.searchsorted(ends, most, "right")))
            of = np.repeat(row[:n], count[:n])
            place = np.arange(len(of)) + np.repeat(first[rarest[:n]] - ends[:n] + count[:n], count[:n])
            doc, score = key[place] % len(names), tf[place]
            for step in range(1, int(size[row[:n]].max())):
                left = size[of] > step
                wanted = at[begin[of[left]] + step] * len(names) + doc[left]
                place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                score[left] += tf[place]
                keep = ~left
                keep[left] = key[place] == wanted
                of, doc, score = of[keep], doc[keep], score[keep]
            order = np.lexsort((doc, -score, of))
            of, doc, score = of[order], doc[order], score[order]
            best = np.arange(len(of)) - np.searchsorted(of, of) < k
            found.append((of[best], doc[best], score[best]))
            row, rarest, count, ends = row[n:], rarest[n:], count[n:], ends[n:] - ends[n - 1]
        of, doc, score = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"search": searches["search"].take(pa.array(of)), "doc_id": names.take(pa.array(doc)),
                         "score": score})

    return answer


def documents_with_all_terms(phrases: DataFrame, term_docs: DataFrame, stopwords: DataFrame,
                             k: int = 10) -> DataFrame:
    """For each phrase, the ``k`` documents with all its terms that hold them most often.

    ``phrases`` has phrase and terms, ``term_docs`` has term, doc_id and tf, one row for each
    term of a document. Terms in ``stopwords`` are ignored, and a phrase without any other
    matches nothing. Returns phrase, rank, doc_id and score, the sum of tf; ties by doc_id.

    Documents are dealt to blocks and searches to shares, and each block meets each share in one
    task. There posting lists are intersected from the rarest term on, and only the ``k`` best
    documents of a block leave it, so candidates are never shuffled.
    """
    # Phrases with the same terms are one search.
    phrases = phrases.select("phrase", F.array_sort(F.array_distinct("terms")).alias("terms"))
    spread = stored(term_docs.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term-spread")
    # Most phrases without a match show it by their first or last term, before any is sorted or joined.
    known = broadcast_if_small(spread.select("term").union(stopwords.select("term")).distinct())
    for end in (1, -1):
        phrases = phrases.join(known, F.try_element_at("terms", F.lit(end)) == known["term"], "left_semi")
    phrases = stored(phrases, "phrases")
    asked = phrases.select("terms").distinct().select("terms", F.explode("terms").alias("term")).join(
        stopwords.select("term"), "term", "left_anti")
    words = stored(spread.join(asked.select("term").distinct(), "term", "left_semi").withColumn(
        "word", F.monotonically_increasing_id()), "search-words")
    searches = stored(
        asked.join(words, "term", "left").groupBy("terms").agg(
            F.array_sort(F.collect_list(F.struct("df", "word"))).alias("way"),
            F.bool_and(F.col("df").isNotNull()).alias("known"))
        .where("known").select("terms", F.col("way.word").alias("way"),
                               F.monotonically_increasing_id().alias("search")), "searches")

    n_postings = words.agg(F.sum("df")).first()[0] or 0
    blocks = max(words.sparkSession.sparkContext.defaultParallelism, -(-n_postings // CELL_POSTINGS))
    shares = max(1, -(-searches.count() // CELL_SEARCHES))
    postings = term_docs.join(broadcast_if_small(words.select("term", "word")), "term").select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "word", "doc_id", "tf")
    sent = searches.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
        F.pmod(F.xxhash64("search"), F.lit(shares)).cast("int").alias("share"), "search", "way")
    cell = ["block", "share"]
    best = postings.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInArrow(
        _searcher(k), "search long, doc_id string, score long")
    matches = first_ranks(best, ["search"], [F.desc("score"), F.asc("doc_id")], k)
    return phrases.join(searches.select("terms", "search"), "terms").join(matches, "search").select(
        "phrase", "rank", "doc_id", "score")


def document_keywords(term_docs: DataFrame, k: int = 10) -> DataFrame:
    """Per document, the ``k`` terms with the highest ``tf * ln(D / df)``, ties by term.

    D is the number of documents with a term, df the number of those with this one. Scores
    are rounded to 6 decimals before they are compared. Returns doc_id, rank, term, tf, df, score.
    """
    n_docs = term_docs.select("doc_id").distinct().agg(F.count(F.lit(1))).scalar()
    spread = term_docs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.ln(n_docs / F.col("df")), 6)
    scored = term_docs.join(spread, "term").withColumn("score", score)
    return first_ranks(scored, ["doc_id"], [F.desc("score"), F.asc("term")], k).select(
        "doc_id", "rank", "term", "tf", "df", "score")


def phrase_mentions(corpus: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each document holds each phrase word for word: phrase, doc_id, n_mentions.

    ``corpus`` has doc_id, file_path, line_no and text, ``phrases`` has phrase and words. A
    mention lies within one line; a piece of the line that is no token, such as ``end.``,
    breaks it. Upper and lower case do not matter, and overlapping mentions all count.

    Both inputs are read once. A phrase is looked for at the places of its rarest pair of
    neighbouring words, so common words do not bring every phrase and every line together.
    """
    pieces = F.filter(F.split("text", f"[{WHITESPACE}]+"), lambda piece: piece != "")
    lines = stored(corpus.select("doc_id", "file_path", "line_no", F.transform(
        pieces, lambda p: F.when(p.rlike(r"\A[A-Za-z0-9]+\z"), F.lower(p))).alias("line")), "corpus-tokens")
    # Most phrases have a word at either end that the corpus lacks. They leave before any shuffle.
    known = broadcast_if_small(stored(
        lines.select(F.explode("line").alias("word")).where("word IS NOT NULL").distinct(), "corpus-words"))
    for end in (1, -1):
        phrases = phrases.join(known, F.try_element_at("words", F.lit(end)) == known["word"], "left_semi")
    phrases = stored(phrases.select("phrase", "words"), "phrases")
    wanted = phrases.select("words").distinct()

    def pairs(words: str):
        """Each word with the next one, null where either is missing."""
        return F.transform(words, lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1)))

    # A phrase of one word has no pair, and is found by the word.
    keys = F.when(F.size("words") == 1, F.col("words")).otherwise(
        F.slice(pairs("words"), 1, F.size("words") - 1))
    parts = stored(wanted.select("words", F.posexplode(keys).alias("within", "key")), "phrase-parts")
    sought = parts.select("key").distinct()
    single = not wanted.where(F.size("words") == 1).isEmpty()
    places = F.concat(*([F.col("line")] if single else []), pairs("line"))
    found = stored(
        lines.select("file_path", "line_no", F.size("line").alias("n"),
                     F.posexplode(places).alias("place", "key"))
        .where("key IS NOT NULL").join(broadcast_if_small(sought), "key", "left_semi")
        .select("file_path", "line_no", "key", (F.col("place") % F.col("n")).alias("place")), "places")
    counts = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = parts.join(counts, "key", "left").groupBy("words").agg(
        F.bool_and(F.col("n").isNotNull()).alias("known"),
        F.min(F.struct("n", "key", "within")).alias("rarest")).where("known")
    starts = found.join(rarest.select("words", "rarest.key", "rarest.within"), "key").select(
        "file_path", "line_no", "words", (F.col("place") - F.col("within")).alias("start")).where(
        "start >= 0")
    same = F.slice("line", F.col("start") + 1, F.size("words")) == F.col("words")
    mentions = starts.join(lines, ["file_path", "line_no"]).where(same).groupBy("words", "doc_id").agg(
        F.count(F.lit(1)).alias("n_mentions"))
    return phrases.join(mentions, "words").select("phrase", "doc_id", "n_mentions")
