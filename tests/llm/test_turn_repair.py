"""All chat turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from dispensary.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def plain_repair(turns):
    """Faults, cost, edits and repaired turns by a search over (turns done, last role), cheapest first."""
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", i, wanted[0], (*out, wanted + ":")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                if role[:1] == wanted[0] or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))
                heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, wanted[0], (*out, f"{wanted}:{text}")))
    initials = [role[:1] for _, role, _ in turns]
    numbers = [t for t, _, _ in turns if t is not None]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def expected(rows):
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    order = lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest())
    return {(conv, *plain_repair(sorted(found, key=order))) for conv, found in turns.items()}


def made_up(seed, conversations, most_turns):
    chance = random.Random(seed)
    for conv in range(conversations):
        for turn in range(chance.randint(1, most_turns)):
            role = ["user", "assistant"][turn % 2] if chance.random() < 0.7 else \
                chance.choice(["user", "assistant", "system", "tool", "", None])
            text = chance.choice(["Yes.", "No!", "Why?\n", "cut o", "", " \t", None, f"Item {turn}.", "…"])
            yield conv, chance.choice([turn, turn, turn, turn + 1, None]), role, text


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_equal_those_of_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    rows = [*made_up(1, 300, 9), *[(None, i, "user", f"{i}?") for i in range(7)], (-5, None, None, None)]
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == 302


def test_long_conversation(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"{i}" + "." * (i % 50 > 0)) for i in range(9000)]
    [row] = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(row) == expected(rows).pop()


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    found = {tuple(r) for r in turn_repair.repair_conversations(turns, ids).collect()}
    assert found == expected([(1, 0, "user", "Hi.")]) | {(2, *nothing), (None, *nothing)}
    assert turn_repair.repair_conversations(turns.where("false")).collect() == []
