"""Byte-level BPE over a corpus: every distinct word is encoded once.

Texts are handled in blocks of many documents. A block sends each of its
distinct words, with its place in the block, to the task that encodes that
word for all blocks, and gets the ids back; the block's texts themselves are
sequences of such places. Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.llm.arrow import (
    by_group, group_bounds, map_batches, pieces, return_memory, utf8, whole_groups)
from tally.llm.rolling import Spans

BLOCK_BYTES = 1 << 25
OUTPUT_BYTES = 1 << 23
# Whatever any definition of white space may hold.
BLANK = r"[\x00-\x20\x7f-\xa0\p{Z}]"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary of lines "base64-token rank" from any path that Spark or Python opens."""
    if "://" in path:
        lines = (r.value.encode() for r in spark.read.text(path).collect())
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts into words and number the distinct ones.

    A word starts at each single space between other characters and keeps that
    space; wider white space stays inside a word. Returns the word count of
    each text, the words of all texts as numbers, and the distinct words, most
    frequent first. Every text has a word, if only an empty one.
    """
    parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
    sizes = parts.value_lengths().to_numpy().astype(np.int64)
    coded = parts.flatten().dictionary_encode()
    codes, strings = coded.indices.to_numpy(), coded.dictionary
    del parts, coded
    blank_start, blank_end = (
        pc.match_substring_regex(strings, p).to_numpy(zero_copy_only=False)
        for p in (f"^({BLANK}|$)", f"({BLANK}|^)$"))
    first = np.cumsum(sizes) - sizes
    opening = np.zeros(len(codes), bool)
    opening[first] = True
    heads = opening.copy()
    heads[1:] |= ~(blank_end[codes[:-1]] | blank_start[codes[1:]])
    words = 2 * codes[heads] + ~opening[heads]
    joined = np.flatnonzero(~heads)
    begin = joined[heads[joined - 1]] - 1
    end = joined[np.append(heads, True)[joined + 1]] + 1
    wide = {}
    for i, j, k in zip(begin, end, begin - np.searchsorted(joined, begin)):
        text = " " * (not opening[i]) + " ".join(strings.take(pa.array(codes[i:j])).to_pylist())
        words[k] = wide.setdefault(text, 2 * len(strings) + len(wide))
    sizes = np.add.reduceat(heads, first, dtype=np.int64) if len(first) else sizes
    often = np.bincount(words, minlength=2 * len(strings) + len(wide))
    order = np.argsort(-often, kind="stable")[:np.count_nonzero(often)]
    rank = np.empty(len(often), np.uint32)
    rank[order] = np.arange(len(order))
    all_strings = pa.concat_arrays([strings, pa.array(list(wide), pa.string())])
    plain = order < 2 * len(strings)
    found = all_strings.take(pa.array(np.where(plain, order // 2, order - len(strings))))
    space = pa.array(["", " "]).take(pa.array(order % 2 * plain))
    return sizes, rank[words], pc.binary_join_element_wise(space, found, "")


def gathered(batches):
    """Join small batches into ones with about ``BLOCK_BYTES`` of text."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
            return_memory()
    if held:
        yield pa.concat_batches(held)


def blocks(batches):
    """Blocks of documents: a key made from their content, doc ids and split texts."""
    for batch in gathered(batches):
        data, offsets = utf8(batch.column("text"))
        for a, b in pieces(offsets, BLOCK_BYTES):
            part = batch.slice(a, b - a)
            key = xxhash.xxh64(data[offsets[a]:offsets[b]].tobytes())
            key.update(offsets[a:b + 1] - offsets[a])
            key.update(repr(part.column("doc_id").to_pylist()))
            yield (key.intdigest() - (1 << 63), part.column("doc_id"),
                   *split_texts(part.column("text")))


def shares(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal words to ``parts`` tasks by their content.

    Returns the words' numbers ordered by task, and where each task's begin.
    """
    data, offsets = utf8(words)
    share = np.empty(len(words), np.int32)
    for a, b in pieces(offsets, 1 << 18):
        at = offsets[a:b + 1] - offsets[a]
        spans = Spans(data[offsets[a]:offsets[b]].astype(np.uint64) + np.uint64(1))
        share[a:b] = spans.hash(at[:-1], at[1:]) % np.uint64(parts)
    order = np.argsort(share, kind="stable")
    return order, np.searchsorted(share[order], np.arange(parts + 1))


def packed(numbers: np.ndarray) -> bytes:
    """Compress small numbers, byte by byte of all numbers."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(planes))


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) by the merges that ``ranks`` imply.

    Each match of ``pattern`` is encoded on its own; there are no special
    tokens. The pattern must start a new match at every single space between
    other characters, and not look back. Returns doc_id and ids, little-endian unsigned 32-bit integers. A
    null text counts as empty. ``docs`` is read twice and must give the same
    rows in the same order, as a stored table does; if it does not, the job
    fails instead of returning wrong ids.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(ranks)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def send_words(batches):
        for block, _, _, _, words in blocks(batches):
            order, cuts = shares(words, parts)
            dealt = words.take(pa.array(order)).cast(pa.binary())
            for k in np.flatnonzero(np.diff(cuts)):
                own = dealt.slice(cuts[k], cuts[k + 1] - cuts[k])
                yield pa.RecordBatch.from_pydict({
                    "share": pa.array([k], pa.int64()), "block": pa.array([block], pa.int64()),
                    "words": pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)})

    def send_places(batches):
        for block, ids, sizes, codes, words in blocks(batches):
            place = np.empty(len(words), np.int64)
            place[shares(words, parts)[0]] = np.arange(len(words))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "share": pa.array([-1], pa.int64()),
                "doc_ids": pa.array([ids.to_pylist()], pa.list_(ids.type)),
                "data": pa.array([[packed(sizes), packed(codes), packed(place)]],
                                 pa.list_(pa.binary()))})

    def encode_words(batches):
        coder = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=held.value,
                                  special_tokens={})
        known, last = {}, None
        for batch in batches:
            for share, block, words in zip(*(batch.column(c) for c in ("share", "block", "words"))):
                if share != last:  # rows come sorted, and shares have no word in common
                    known, last = {}, share
                out = []
                for word in words.values:
                    word = word.as_py()
                    if word not in known:
                        known[word] = np.array(coder.encode_ordinary(word.decode()), "<u4").tobytes()
                    out.append(known[word])
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block.as_py()]), "share": pa.array([share.as_py()]),
                    "doc_ids": pa.array([None], pa.list_(pa.int64())),
                    "data": pa.array([[packed(np.array([len(x) // 4 for x in out])),
                                       packed(np.frombuffer(b"".join(out), "<u4"))]],
                                     pa.list_(pa.binary()))})

    def assemble(batches):
        for table in whole_groups(batches, "block"):
            bounds = group_bounds(table.column("block").to_numpy())
            for a, b in zip(bounds, bounds[1:]):
                yield from block_ids(table.slice(a, b - a))

    def block_ids(table):
        rows = table.select(["share", "data"]).to_pylist()
        coded = {r["share"]: r["data"] for r in rows if r["share"] >= 0}
        lengths = [unpacked(coded[k][0]) for k in sorted(coded)]
        ids = [unpacked(coded[k][1]) for k in sorted(coded)]
        lengths = np.concatenate([np.zeros(0, np.uint32), *lengths]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, "<u4"), *ids])
        first = np.cumsum(lengths) - lengths
        for row, own in zip(rows, table.column("doc_ids")):
            if row["share"] >= 0:
                continue
            sizes, codes, place = map(unpacked, row["data"])
            if len(place) != len(lengths):
                raise RuntimeError("the documents changed while they were being encoded")
            bounds = np.append(0, np.cumsum(sizes.astype(np.int64)))
            for a, b in pieces(bounds * 12, OUTPUT_BYTES):
                word = place[codes[bounds[a]:bounds[b]]]
                n = lengths[word]
                end = np.append(0, np.cumsum(n))
                at = np.repeat(first[word] - end[:-1], n) + np.arange(end[-1])
                stream, cut = ids[at].tobytes(), end[bounds[a:b + 1] - bounds[a]] * 4
                yield pa.RecordBatch.from_arrays(
                    [own.values.slice(a, b - a),
                     pa.array([stream[i:j] for i, j in zip(cut, cut[1:])], pa.binary())],
                    ["doc_id", "ids"])

    texts = docs.select("doc_id", "text")
    coded = by_group(map_batches(
        texts, send_words, "share long, block long, words array<binary>"), "share")
    row = f"block long, share long, doc_ids array<{id_type}>, data array<binary>"
    rows = map_batches(coded, encode_words, row).union(map_batches(texts, send_places, row))
    return map_batches(by_group(rows, "block"), assemble, f"doc_id {id_type}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``text``, the bytes that the tokens of ``ids`` stand for, to every row."""
    held = encoded.sparkSession.sparkContext.broadcast({v: k for k, v in ranks.items()})

    def read(batches):
        token = held.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(x.as_buffer(), "<u4").tolist()))
                     for x in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.binary()))

    return map_batches(encoded, read, T.StructType(
        [*encoded.schema, T.StructField("text", T.BinaryType())]))
