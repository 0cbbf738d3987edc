"""Conversation repair against an exhaustive search. All turns are made up for the test."""

import hashlib
import heapq
import random

from pyspark.sql import functions as F

from forumlens.llm import turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"s": "system", "u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, audit, repaired roles with their rows) by trying every repair in order of cost and letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        for role in FOLLOWS[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", i, role, (*out, (role, None))))
            if i < len(rows) and rows[i][1] not in ("blank", "duplicate"):
                more = 5 if rows[i][1] == "truncated" else 0
                if role == rows[i][0]:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role, (*out, (role, i))))
                if role != "s":
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, role, (*out, (role, i))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))


def test_repairs_are_the_cheapest(spark):
    rng, rows, expected = random.Random(11), [], {}
    for conv in range(400):
        marked, said = [], []
        for turn in range(rng.randrange(0, 12)):
            initial, fault = rng.choice("ssuuuaaat"), rng.choice([None] * 5 + ["blank", "truncated"])
            text = {None: f"Turn {turn}.", "blank": " \t", "truncated": f"Turn {turn} and"}[fault]
            marked.append((initial, fault))
            said.append((conv, turn, FULL.get(initial, "tool"), text))
        rows += said
        cost, audit, out = cheapest(marked)
        lines = [f"{FULL[role]}:{'' if i is None else said[i][3]}" for role, i in out]
        expected[conv] = (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    made = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report = turns.repair_report(made, spark.range(400).withColumnRenamed("id", "conv_id")).collect()
    assert {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in report} == expected


def test_odd_turns(spark):
    rows = [(1, None, "user", "First."), (1, 0, "assistant", "Second."), (1, 4, None, "Third."), (1, 4, None, "Third."),
            (1, 6, "assistant", None), (None, 1, "user", "Hello!"), (None, 2, "assistant", "Yes?")]
    made = spark.createDataFrame(rows, SCHEMA).withColumn("edit", F.lit(7)).withColumn("cost", F.lit("x"))
    ids = spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in turns.repair_report(made, ids).collect()}
    assert found[1][1:8] == (4, 1, 1, 0, 3, 6, "KKDDD") and found[None].audit == "KK"
    assert found[2][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert turns.repair_turns(made.limit(0)).count() == 0


def test_long_conversation_leaves_the_parser_as_it_comes():
    parser, seen, longest = turns.Parser(), 0, 0
    for i in range(20_000):
        seen += len(parser.read("ua"[i % 2], None))
        longest = max(longest, i + 1 - seen)
    assert longest < 30 and parser.end()[1] == 0
    blanks = turns.Parser()
    assert all(blanks.read("u", "blank") == "" for _ in range(200_000))
    assert blanks.end() == ("D" * 200_000, 400_000)
