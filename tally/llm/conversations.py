"""Repair of damaged conversations by the cheapest edits.

A conversation should open with a system message or none, and then alternate between
user and assistant, ending with the assistant. Rows are kept, given another
role or deleted, and empty messages are inserted, so that the edits cost least.

The edits are found by Hirschberg's divide and conquer. What came before a row
matters only by the last role spoken, one of four states. A vector of four costs
runs forward to the middle of a conversation and another runs backward to it;
where they meet, the cheapest crossing is chosen, and both halves are solved
alone. This needs space for one vector and not for a table of all rows. Long
conversations are first cut into blocks that tasks solve independently: a block
is summed up by its costs between any two states, and only these sums of one
conversation come together, to fix the states at the cuts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrow import map_batches
from tally.operators.ids import with_dense_ids
from tally.session import stored

SPACE = r" \t\n\u000B\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
LEGAL = ("su", "ua", "au")

# What was spoken last: nothing yet (0), system (1), user (2) or assistant (3).
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
SPOKEN = (2, 2, 3, 2)  # after one more message of a user or an assistant
CLOSING = (0, 2, 1, 0)  # messages missing at the end of a conversation
STATES = range(4)

BLOCK = 4096  # rows

# Columns that tasks exchange with Spark, as Arrow and as SQL types.
SUMS = pa.struct([("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64())),
                  ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64())])
SUMS_SQL = ("struct<costs:array<long>,ranks:array<long>,first:string,last:string,illegal:long>")
CUTS = pa.list_(pa.struct([("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                           ("closing", pa.int32())]))
CUTS_SQL = "array<struct<block:long,start:int,end:int,closing:int>>"
LEFT = pa.list_(pa.struct([("item", pa.int32()), ("role", pa.string())]))
LEFT_SQL = "array<struct<item:int,role:string>>"


class Editor:
    """Finds the cheapest edits of rows given as pairs of characters: role and fault.

    The fault is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``.``.
    Steps already seen are remembered; costs are held relative to the least one, so
    there are few different ones, however long the conversations.
    """

    def __init__(self):
        self.known = {}, {}, {}, {}

    def edits(self, row: str) -> list[tuple[int, int, int, str]]:
        """Ways past ``row``: the state before, the state after, cost and letters."""
        if row in self.known[0]:
            return self.known[0][row]
        role, fault = row
        found = []
        for before in STATES:
            state, cost, letters = before, 0, ""
            for _ in STATES[:3]:
                found.append((before, state, cost + DELETE, letters + "D"))
                if fault not in "bd":
                    kept = cost + TRUNCATED * (fault == "t")
                    if (role, state) in KEPT:
                        found.append((before, KEPT[role, state], kept + KEEP, letters + "K"))
                    found.append((before, SPOKEN[state], kept + REROLE, letters + "R"))
                state, cost, letters = SPOKEN[state], cost + INSERT, letters + "I"
        self.known[0][row] = found
        return found

    def forward(self, rows: str, start: int) -> list[tuple[int, int] | None]:
        """For each state after ``rows``: the least cost, and its place in the order of audits.

        No audit that leads past the same rows begins another one, so what follows
        cannot change their order.
        """
        total, now = 0, tuple((0, 0) if s == start else None for s in STATES)
        for i in range(0, len(rows), 2):
            key = now, rows[i:i + 2]
            if key not in self.known[1]:
                best = {}
                for before, after, cost, letters in self.edits(key[1]):
                    if now[before]:
                        way = now[before][0] + cost, now[before][1], letters
                        best[after] = min(best.get(after, way), way)
                order = sorted(best, key=lambda s: best[s][1:])
                least = min(way[0] for way in best.values())
                self.known[1][key] = least, tuple(
                    (best[s][0] - least, order.index(s)) if s in best else None for s in STATES)
            more, now = self.known[1][key]
            total += more
        return [way and (way[0] + total, way[1]) for way in now]

    def backward(self, rows: str, end: int) -> list[float]:
        """For each state before ``rows``: the least cost of reaching ``end`` after them."""
        total, now = 0, tuple(0 if s == end else float("inf") for s in STATES)
        for i in range(len(rows) - 2, -1, -2):
            key = now, rows[i:i + 2]
            if key not in self.known[2]:
                costs = [min(cost + now[after] for before, after, cost, _ in self.edits(key[1])
                             if before == s) for s in STATES]
                least = min(costs)
                self.known[2][key] = least, tuple(c - least for c in costs)
            more, now = self.known[2][key]
            total += more
        return [cost + total for cost in now]

    def audit(self, rows: str, start: int, end: int) -> str:
        """The letters of the cheapest edits from ``start`` to ``end``, the least in ASCII."""
        key = rows, start, end
        if key in self.known[3]:
            return self.known[3][key]
        if len(rows) == 2:
            found = min((cost, letters) for before, after, cost, letters in self.edits(rows)
                        if (before, after) == (start, end))[1]
        else:
            middle = len(rows) // 4 * 2
            left, right = rows[:middle], rows[middle:]
            ahead, behind = self.forward(left, start), self.backward(right, end)
            cross = min((s for s in STATES if ahead[s]),
                        key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
            found = self.audit(left, start, cross) + self.audit(right, cross, end)
        if len(rows) <= 32 and len(self.known[3]) < 100_000:
            self.known[3][key] = found
        return found


def remaining(rows: str, audit: str, start: int) -> list[dict]:
    """What the edits leave: each row's place in the block (null if inserted) and any new role."""
    left, place, state = [], 0, start
    for letter in audit:
        if letter == "K":
            state = KEPT[rows[2 * place], state]
            left.append({"item": place, "role": None})
        elif letter != "D":
            state = SPOKEN[state]
            left.append({"item": place if letter == "R" else None,
                         "role": "user" if state == 2 else "assistant"})
        place += letter != "I"
    return left


def _summed(batches):
    """Per block: costs and order of audits between all pairs of states, and illegal neighbours."""
    editor = Editor()
    for batch in batches:
        sums = []
        for rows in batch.column("rows").to_pylist():
            ways = [editor.forward(rows, start) for start in STATES]
            roles = rows[::2]
            sums.append({
                "costs": [way[0] if way else None for row in ways for way in row],
                "ranks": [way[1] if way else None for row in ways for way in row],
                "first": roles[0], "last": roles[-1],
                "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))})
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), pa.array(sums, SUMS)],
            ["conv_id", "block", "sums"])


def _cut(batches):
    """Per conversation: its cost, and the states at the cuts between its blocks."""
    for batch in batches:
        costs, illegal, cuts = [], [], []
        for blocks in batch.column("blocks").to_pylist():
            sums = [b["sums"] for b in blocks]
            behind = [[INSERT * n for n in CLOSING]]  # costs from each cut to the end
            for block in reversed(sums):
                behind.append([min(block["costs"][4 * s + t] + behind[-1][t] for t in STATES
                                   if block["costs"][4 * s + t] is not None) for s in STATES])
            behind.reverse()
            state, found = 0, []
            for i, block in enumerate(sums):
                end = min((t for t in STATES if block["costs"][4 * state + t] is not None),
                          key=lambda t: (block["costs"][4 * state + t] + behind[i + 1][t],
                                         block["ranks"][4 * state + t]))
                found.append({"block": blocks[i]["block"], "start": state, "end": end,
                              "closing": CLOSING[end] if i == len(sums) - 1 else 0})
                state = end
            costs.append(behind[0][0])
            illegal.append(sum(b["illegal"] for b in sums) + sum(
                a["last"] + b["first"] not in LEGAL for a, b in zip(sums, sums[1:])))
            cuts.append(found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()),
             pa.array(cuts, CUTS)], ["conv_id", "cost", "illegal", "cuts"])


def _audited(batches):
    """Per block: the letters of its edits and the rows that they leave."""
    editor = Editor()
    for batch in batches:
        audits, left = [], []
        for row in batch.select(["rows", "start", "end", "closing"]).to_pylist():
            audit = editor.audit(row["rows"], row["start"], row["end"]) + "I" * row["closing"]
            audits.append(audit)
            left.append(remaining(row["rows"], audit, row["start"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), pa.array(audits, pa.string()),
             pa.array(left, LEFT)], ["conv_id", "block", "audit", "left"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that give every conversation a legal order of roles.

    ``turns`` has conv_id, turn, role and text. Rows are taken by turn, nulls first,
    those of one turn by role and text; a null role or text counts as one space, and
    rows without a conv_id are left out. A row's first fault counts: it is blank, a
    duplicate (of an earlier role and text) or truncated (does not end with one of
    ``.!?``). The first letter of a role tells which it is.

    Keeping a row costs nothing, another role 2, deleting 3, inserting an empty message
    of a user or an assistant 2, and a truncated row that stays 1. Blank and duplicate
    rows are deleted. Of equally cheap edits the ones whose letters (K, R, D and I) come
    first in ASCII are chosen.

    Returns the report and the repaired conversations. The report has, per conv_id:
    gaps (turns missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbours out of order before the repair), cost and audit. The second has
    conv_id, place (rows sort by it), role and text.
    """
    text = F.coalesce("text", F.lit(" "))
    told = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.sha2(text, 256).alias("digest"))
    ending = F.expr(f"right(rtrim('{SPACE}', text), 1)")
    # Texts stay where they are; only their digests and first characters are sorted.
    rows = with_dense_ids(
        told.select("conv_id", "turn", "role", F.substring("text", 1, 40).alias("opening"),
                    "digest", ending.alias("ending")),
        ["conv_id", F.asc_nulls_first("turn"), "role", "opening", "digest"], "at").drop("opening")
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select(
        "at", F.lit(True).alias("new"))
    rows = rows.join(firsts, "at", "left").withColumn(
        "fault", F.when(F.col("ending") == "", "b").when(F.col("new").isNull(), "d")
        .when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("."))
    role = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    blocks = stored(
        rows.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct(
                "at", "turn", "role", "digest", "fault", F.concat(role, "fault").alias("row"))))
            .alias("items")).withColumn("rows", F.array_join("items.row", "")), "conversations")

    sums = map_batches(blocks.select("conv_id", "block", "rows"), _summed,
                       f"conv_id long, block long, sums {SUMS_SQL}")
    cuts = stored(map_batches(
        sums.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "sums")))
                                    .alias("blocks")), _cut,
        f"conv_id long, cost long, illegal long, cuts {CUTS_SQL}"), "conversation-cuts")
    edits = stored(map_batches(
        blocks.select("conv_id", "block", "rows").join(
            cuts.select("conv_id", F.inline("cuts")), ["conv_id", "block"]), _audited,
        f"conv_id long, block long, audit string, left {LEFT_SQL}"), "conversation-edits")

    return _report(blocks, cuts, edits), _repaired(blocks, edits, told)


def _report(blocks: DataFrame, cuts: DataFrame, edits: DataFrame) -> DataFrame:
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    per_turn = blocks.select("conv_id", F.inline("items")).groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("fault") == letter).alias(name) for name, letter in faults.items()])
    turns = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = per_turn.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).alias("gaps"), *[F.sum(n).alias(n) for n in faults])
    audits = edits.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list(
        F.struct("block", "audit")))["audit"], "").alias("audit"))
    return counts.join(cuts.drop("cuts"), "conv_id").join(audits, "conv_id").select(
        "conv_id", "gaps", *faults, "illegal", "cost", "audit")


def _repaired(blocks: DataFrame, edits: DataFrame, told: DataFrame) -> DataFrame:
    left = edits.select("conv_id", "block", F.posexplode("left").alias("seq", "left")).select(
        "conv_id", "block", "seq", F.col("left.item"), F.col("left.role").alias("new_role"))
    items = blocks.select("conv_id", "block", F.posexplode("items").alias("item", "row")).select(
        "conv_id", "block", "item", "row.role", "row.digest")
    # Of equal messages in a conversation only the first can stay, so one text for each will do.
    texts = told.groupBy("conv_id", "role", "digest").agg(F.max("text").alias("text"))
    return (left.join(items, ["conv_id", "block", "item"], "left")
            .join(texts, ["conv_id", "role", "digest"], "left")
            .select("conv_id", F.struct("block", "seq").alias("place"),
                    F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: conv_id and sha256.

    Lines are joined by line feeds. A task reads them in order and holds one at a time.
    """
    def hashed(batches):
        current, state = None, None
        for batch in batches:
            ids, found = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv_id != current:
                    if state:
                        ids.append(current)
                        found.append(state.hexdigest())
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int64()), pa.array([state.hexdigest()], pa.string())],
                ["conv_id", "sha256"])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return map_batches(lines, hashed, "conv_id long, sha256 string")
