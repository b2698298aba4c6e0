"""Repair of conversations against a search over all edits. All messages are made up for the test."""

import hashlib
import heapq
import random

from tally.llm import conversations
from tally.llm.conversations import Editor, LEGAL


def cheapest(rows):
    """The cheapest audit, the least in ASCII, by best-first search over whole audits."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit
        spoken = "a" if last == "u" else "u"
        if len(audit) < 3 * len(rows) + 3:
            heapq.heappush(queue, (cost + 2, audit + "I", i, spoken))
        if i < len(rows):
            role, fault = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last))
            if fault not in "bd":
                more = fault == "t"
                if (role == "s" and last == "") or (role in "ua" and role == spoken):
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role))
                heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, spoken))


def sequences():
    random.seed(3)
    for n in [1, 1, 2, 3, 4, 5, 8, 13] * 30:
        yield [(random.choice("suauax"), random.choice("....tbd")) for _ in range(n)]


def messages(rows, conv_id):
    """Rows with the given roles and faults; a duplicate repeats the first good message."""
    names = {"s": "system", "u": "user", "a": "assistant", "x": "xyz"}
    return [(conv_id, i, names[role],
             {"b": " \n", "t": f"Cut off {i}", ".": f"Whole {i}! "}[fault])
            for i, (role, fault) in enumerate(rows)]


def test_editor_finds_the_cheapest_edits():
    editor = Editor()
    for rows in sequences():
        text = "".join(map("".join, rows))
        ahead = editor.forward(text, 0)
        ends = [(ahead[s][0] + 2 * (0, 2, 1, 0)[s], ahead[s][1], s) for s in range(4) if ahead[s]]
        cost, _, end = min(ends)
        audit = editor.audit(text, 0, end) + "I" * (0, 2, 1, 0)[end]
        assert (cost, audit) == cheapest(rows)


def test_repair_of_whole_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)  # so that blocks meet in most conversations
    cases = {i: [(r, f.replace("d", ".")) for r, f in rows] for i, rows in enumerate(sequences())}
    schema = "conv_id long, turn long, role string, text string, place int, at string, cost int"
    rows = [(*m, 1, "x", 7) for i, case in cases.items() for m in messages(case, i)]
    random.shuffle(rows)
    report, repaired = conversations.repair(spark.createDataFrame(rows, schema))
    found = {r.conv_id: r for r in report.collect()}
    hashes = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, case in cases.items():
        assert (found[i].cost, found[i].audit) == cheapest(case)
        assert (found[i].blank, found[i].duplicate, found[i].truncated, found[i].gaps) == (
            sum(f == "b" for _, f in case), 0, sum(f == "t" for _, f in case), 0)
        roles = [r for r, _ in case]
        assert found[i].illegal == sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        left, want = iter(messages(case, i)), []
        for letter in found[i].audit:
            text = "" if letter == "I" else next(left)[3]
            if letter != "D":
                want.append(text)
        assert [t for _, t in texts.get(i, [])] == want
        order = "".join(role[0] for role, _ in texts.get(i, []))
        assert order.removeprefix("s") == "ua" * (len(order) // 2) and order != "s"
        lines = "\n".join(f"{role}:{text}" for role, text in texts.get(i, []))
        assert hashes.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(
            lines.encode()).hexdigest()


def test_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."),
            (2, 3, None, None), (3, None, "", "No role."), (None, 1, "user", "Lost."),
            (4, 1, "user", "A."), (4, 4, "assistant", "B?"), (4, 4, "assistant", "Long. " * 99999)]
    report, repaired = conversations.repair(spark.createDataFrame(rows, schema))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (0, 0, 1, 3, "KDK"), 2: (0, 1, 0, 3, "D"), 3: (0, 0, 0, 3, "D"),
                     4: (2, 0, 0, 2, "KKIK")}
    assert repaired.where("conv_id = 1").count() == 2
    report, repaired = conversations.repair(spark.createDataFrame([], schema))
    assert report.count() == repaired.count() == conversations.digests(repaired).count() == 0
