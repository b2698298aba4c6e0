"""Credentials in texts, by fixed rules and by character Markov models."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow import map_batches
from tally.session import stored

# kind: (pattern, group whose length counts, its least length). Kinds are listed in this order.
RULES = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
RANDOM = "random"
# How random keys are commonly written: the characters that each kind draws from.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
# What a text must hold for a rule to match with enough characters, for a fast first look.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}
# Strings that the models judge: unbroken runs of the characters that keys are written in.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"


def matches(text: str, kinds: list[str]) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of what the rules of ``kinds`` find in ``text``.

    Matches of one kind do not overlap and are taken from the left; one that is
    too short is dropped, and what it covers is not searched again.
    """
    found = []
    for kind in kinds:
        pattern, group, least = RULES[kind]
        found += [(m.start(), m.end(), kind, m[group]) for m in re.finditer(pattern, text)
                  if len(m[group]) >= least]
    return found


def hinted(texts: pa.Array, patterns: list[str]) -> list[np.ndarray]:
    """For each pattern, whether each text has a match; a null text has none."""
    return [pc.fill_null(pc.match_substring_regex(texts, p), False)
            .to_numpy(zero_copy_only=False) for p in patterns]


def others(text: str, pattern: str, found: list) -> list[tuple[int, int]]:
    """Matches of ``pattern`` that touch none of the ``found`` spans."""
    return [m.span() for m in re.finditer(pattern, text)
            if all(m.end() <= a or m.start() >= b for a, b, *_ in found)]


def transitions(string: str) -> np.ndarray:
    """Each character of ``string`` with the one before it, as one number."""
    at = np.array([0, *(SYMBOLS.index(c) + 1 for c in string)])
    return at[:-1] * (len(SYMBOLS) + 1) + at[1:]


def random_keys(alphabet: str, n: int, length: int, seed: int) -> list[str]:
    """``n`` strings of characters drawn from ``alphabet``."""
    drawn = np.random.default_rng(seed).integers(len(alphabet), size=(n, length))
    return ["".join(alphabet[i] for i in row) for row in drawn]


def train(docs: DataFrame, samples: int = 20_000) -> np.ndarray | None:
    """Learn how much likelier each character is in random strings, after the one before.

    The texts of ``docs`` (doc_id, text) label samples themselves: values that the rules
    find are random strings, other runs of key characters in the same texts are ordinary
    identifiers, which are also learned in capitals. At most ``samples`` distinct strings
    of each kind are read, those with the lowest hashes. As texts seldom hold keys of every
    kind, each of ``ALPHABETS`` has a model of its own, learned from keys drawn from it.

    Returns, for the texts' random strings and each alphabet, log-likelihood ratios to
    identifiers in bits by transition, or None if the texts hold no identifiers.
    """
    def label(batches):
        for batch in batches:
            hints = np.array(hinted(batch.column("text"), list(HINTS.values())))
            out = set()
            for i in np.flatnonzero(hints.any(axis=0)):
                text = batch.column("text")[int(i)].as_py()
                found = matches(text, list(RULES))
                out |= {(value, True) for *_, value in found}
                out |= {(text[a:b], False) for a, b in others(text, IDENTIFIER, found)}
            yield pa.RecordBatch.from_pylist(
                [{"string": s, "random": r} for s, r in out],
                schema=pa.schema([("string", pa.string()), ("random", pa.bool_())]))

    found = stored(map_batches(docs.select("text"), label, "string string, random boolean")
                   .distinct(), "labelled-strings")
    # Every task keeps its own first strings, so that no task has to sort all of them.
    strings = [[row.string for row in found.where(F.col("random") == kind).orderBy(
        F.xxhash64("string"), "string").limit(samples).collect()] for kind in (False, True)]
    ordinary, own = strings
    if not ordinary:
        return None
    classes = [ordinary + [s.upper() for s in ordinary], own,
               *(random_keys(alphabet, 2000, 40, i) for i, alphabet in enumerate(ALPHABETS))]
    rates = []
    for strings in classes:
        counts = np.ones((len(SYMBOLS) + 1) ** 2)
        for string in strings:
            np.add.at(counts, transitions("".join(c for c in string if c in SYMBOLS)), 1)
        counts = counts.reshape(len(SYMBOLS) + 1, -1)
        rates.append(np.log2(counts / counts.sum(axis=1, keepdims=True)).ravel())
    return np.stack([rate - rates[0] for rate in rates[1:]])


def find_secrets(docs: DataFrame, model: np.ndarray | None, evidence: float = 20.0) -> DataFrame:
    """Find credentials in ``docs`` (doc_id, text).

    Returns doc_id and spans: kind, start and end (in characters, end
    exclusive), ordered by start, then as the rules list the kinds. Beside what
    the rules find, runs of 16 key characters or more are ``random`` if one of the
    random-string models explains them better by ``evidence`` bits (20: a
    million to one). Null and empty texts have no spans; without a model only
    the rules count.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches):
        ratio, kinds = held.value, [*RULES, RANDOM]
        for batch in batches:
            hints = np.array(hinted(batch.column("text"), [*HINTS.values(), CANDIDATE]))
            out = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(hints.any(axis=0)):
                text = batch.column("text")[int(i)].as_py()
                found = matches(text, [k for k, h in zip(RULES, hints[:, i]) if h])
                if hints[-1, i] and ratio is not None:
                    found += [(a, b, RANDOM, "") for a, b in others(text, CANDIDATE, found)
                              if ratio[:, transitions(text[a:b])].sum(axis=1).max() >= evidence]
                found.sort(key=lambda x: (x[0], kinds.index(x[2])))
                out[i] = [{"kind": k, "start": a, "end": b} for a, b, k, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out, pa.list_(span))], ["doc_id", "spans"])

    return map_batches(
        docs.select("doc_id", "text"), scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              "spans array<struct<kind: string, start: int, end: int>>")
