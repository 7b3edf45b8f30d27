"""The cheapest repair found by interval parsing, compared with a search over all edits.
All turns are made up for these tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from ledgerflow.llm.conversation_repair import audits, repair_report, repaired, with_faults

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def in_order(rows):
    plain = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    return sorted(plain, key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).digest()))


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(rows):
    """Uniform-cost search by cost, then audit."""
    done, heap = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, kept = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        push = lambda *step: heapq.heappush(heap, step)
        for x in AFTER[last].replace("s", ""):
            push(cost + 3, audit + "I", at, x, kept + ((NAMES[x], ""),))
        if at < len(rows):
            role, text, fault = rows[at]
            push(cost + 4, audit + "D", at + 1, last, kept)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] and role[:1] in AFTER[last]:
                    push(cost + extra, audit + "K", at + 1, role[:1], kept + ((role, text),))
                for x in AFTER[last].replace("s", ""):
                    if x != role[:1]:
                        push(cost + extra + 3, audit + "R", at + 1, x, kept + ((NAMES[x], text),))


def expected(conversations):
    out = []
    for conv_id, rows in conversations.items():
        rows = in_order(rows)
        turns = {turn for turn, _, _ in rows if turn is not None}
        rows = faults(rows)
        cost, audit, kept = cheapest(rows)
        count = [sum(f == name for _, _, f in rows) for name in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        lines = "\n".join(f"{role}:{text}" for role, text in kept)
        out.append((conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *count, illegal, cost, audit, sha256(lines.encode()).hexdigest()))
    return sorted(out)


def frame(spark, conversations):
    rows = [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "'x' AS fault")


def some_turns(pick, n):
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", " ", None, "Why? ", "é!", "so\n"]
    return [(pick.choice([None, *range(n + 2)]), pick.choices(roles, [5, 5, 2, 1, 1, 1])[0], pick.choice(texts)) for _ in range(n)]


def test_random_conversations(spark):
    pick = random.Random(3)
    conversations = {i: some_turns(pick, pick.randint(1, 12)) for i in range(300)}
    got = repair_report(frame(spark, conversations)).collect()
    assert sorted(map(tuple, got)) == expected(conversations)


def test_long_conversation_over_several_partitions(spark):
    pick = random.Random(4)
    turns = [(i, pick.choice(["user", "assistant"]), f"{i}" + pick.choice([".", "!", ""])) for i in range(3000)]
    rows = frame(spark, {1: turns, 2: turns[:1]})
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repair_report(rows).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted(map(tuple, got)) == expected({1: turns, 2: turns[:1]})


def test_repaired_turns(spark):
    rows = frame(spark, {1: [(0, "user", "Hi!"), (1, "user", "Hello."), (2, "user", "Bye.")], None: [(0, "user", "x")]})
    got = repaired(rows, audits(with_faults(rows))).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in got] == [(1, 0, "K", "user", "Hi!"), (1, 1, "I", "assistant", ""), (1, 2, "K", "user", "Hello."), (1, 3, "R", "assistant", "Bye.")]


def test_empty_table(spark):
    assert repair_report(frame(spark, {})).count() == 0
