"""The cheapest repair of conversations whose turns are out of order, missing or broken.

A sound conversation may begin with a system turn and then alternates between
user and assistant; an empty one is sound too. Turns can be kept, given to the other
role, deleted or inserted, each at a price. Which of these is cheapest depends on the
turns only through their roles' initials and faults, one letter a turn, and the same letter
sequences come back in very many conversations. So each distinct sequence is
solved once: a grammar (Re-Pair) names the letter pairs that the sequences share,
and every letter and every rule gets one matrix, which holds for any two states
of the conversation the least cost from one to the other and the edits behind it.
A rule's matrix is the min-plus product of those of its two parts.

Long conversations are cut into blocks, whose matrices are chained at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ranking import running_total
from dispensary.llm.grammar import compress
from dispensary.sources.snapshot import checkpoint_cut

BLOCK_TURNS = 4096
LEAST_RULE_USES = 4
WHITE_SPACE = " \t\n\x0b\x0c\r"
INITIALS = "sua"
LETTERS = "abcdefghijklmnop"  # four for each initial (the last four for all others): sound, blank, duplicate, truncated
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn so far was
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
LEGAL_NEIGHBOURS = ("su", "ua", "au")
REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")

# A matrix: for two states the cheapest (cost, edits) from one to the other, if there is any.
Matrix = dict[tuple[int, int], tuple[int, str]]


def next_state(state: int) -> int:
    """The state after the only turn that may be inserted, or gained by a new role, in this one."""
    return ASSISTANT if state == USER else USER


def then(first: Matrix, second: Matrix) -> Matrix:
    """The min-plus product of two matrices; among equal costs the alphabetically first edits."""
    out: Matrix = {}
    for (a, b), (cost, edits) in first.items():
        for c in range(4):
            if (b, c) in second:
                more, later = second[b, c]
                found = (cost + more, edits + later)
                if (a, c) not in out or found < out[a, c]:
                    out[a, c] = found
    return out


def insertions() -> Matrix:
    once = {(s, next_state(s)): (INSERT, "I") for s in range(4)}
    none = {(s, s): (0, "") for s in range(4)}
    twice = then(once, once)
    return {k: min(m[k] for m in (none, once, twice) if k in m) for k in {**none, **once, **twice}}


def of_letter(letter: int) -> Matrix:
    """The ways through one turn, with any insertions before it."""
    role, fault = divmod(letter, 4)
    ways = {(s, s): (DELETE, "D") for s in range(4)}
    if fault in (SOUND, TRUNCATED):
        extra = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        for s in range(4):
            new = next_state(s)
            ways[s, new] = (extra, "K") if role + 1 == new else (extra + REROLE, "R")
        if role + 1 == SYSTEM:
            ways[START, SYSTEM] = (extra, "K")
    return then(INSERTIONS, ways)


INSERTIONS = insertions()
OF_LETTER = [of_letter(i) for i in range(len(LETTERS))]


def matrices(sequences: list[str]) -> list[Matrix]:
    """The matrix of each letter sequence, sharing the work on what they have in common."""
    first_rule = len(LETTERS) + len(sequences)
    parts = []
    for i, turns in enumerate(sequences):  # each ends with a number of its own, which no rule can contain
        parts += [np.frombuffer(turns.encode(), np.uint8).astype(np.uint32) - ord("a"), [len(LETTERS) + i]]
    rules, _, symbols = compress(np.concatenate(parts), first_rule, LEAST_RULE_USES)
    of_rule: list[Matrix] = []

    def of(symbol: int) -> Matrix:
        return OF_LETTER[symbol] if symbol < len(LETTERS) else of_rule[symbol - first_rule]

    for left, right in rules.tolist():
        of_rule.append(then(of(left), of(right)))
    found, current = [], None
    for symbol in symbols.tolist():
        if len(LETTERS) <= symbol < first_rule:
            found.append(current or {(s, s): (0, "") for s in range(4)})
            current = None
        else:
            current = of(symbol) if current is None else then(current, of(symbol))
    return found


def solve(batches):
    """(turns, ways) of each letter sequence: its matrix as a list of (from, to, cost, edits)."""
    for batch in batches:
        sequences = batch.column(0).to_pylist()
        ways = [[{"a": a, "b": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in m.items()]
                for m in matrices(sequences)] if sequences else []
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([pa.array(sequences, pa.string()), pa.array(ways, kind)], ["turns", "ways"])


def chain(batches):
    """Faults, cost and edits of each conversation, from its blocks in order."""
    held = None

    def done():
        ends = then(held["ways"], INSERTIONS)
        cost, edits = min(ends[START, s] for s in (START, ASSISTANT) if (START, s) in ends)
        return {**{k: held[k] for k in ("conv", "blank", "duplicate", "truncated", "illegal")}, "cost": cost, "audit": edits}

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if held is None or held["conv"] != row["conv"]:
                if held is not None:
                    rows.append(done())
                held = {"conv": row["conv"], "ways": {(START, START): (0, "")}, "last": "",
                        "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
            numbers = [LETTERS.index(x) for x in row["turns"]]
            for fault, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated")):
                held[name] += sum(n % 4 == fault for n in numbers)
            initials = held["last"] + "".join((INITIALS + "?")[n // 4] for n in numbers)
            held["illegal"] += sum(initials[i:i + 2] not in LEGAL_NEIGHBOURS for i in range(len(initials) - 1))
            held["last"] = initials[-1:]
            held["ways"] = then(held["ways"], {(w["a"], w["b"]): (w["cost"], w["edits"]) for w in row["ways"]})
        yield pa.RecordBatch.from_pylist(rows, FOUND)
    if held is not None:
        yield pa.RecordBatch.from_pylist([done()], FOUND)


FOUND = pa.schema([("conv", pa.string()), *[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                   ("audit", pa.string())])


class Rewriter:
    """Applies the edits to a conversation's turns as they stream by, and notes the gaps between them."""

    def __init__(self, found: dict):
        self.found, self.edits, self.at, self.state = found, found["audit"], 0, START
        self.sum, self.empty = hashlib.sha256(), True
        self.first = self.last = None
        self.distinct = 0

    def write(self, role: str, text: str) -> None:
        self.sum.update((("" if self.empty else "\n") + role + ":" + text).encode("utf-8", "surrogatepass"))
        self.empty = False

    def insert(self) -> None:
        while self.edits[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, next_state(self.state)
            self.write(ROLE_OF[self.state], "")

    def turn(self, number: int | None, role: str, text: str) -> None:
        if number is not None and number != self.last:
            self.first, self.last, self.distinct = number if self.first is None else self.first, number, self.distinct + 1
        self.insert()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "K":
            self.state = INITIALS.index(role[0]) + 1
            self.write(role, text)
        elif edit == "R":
            self.state = next_state(self.state)
            self.write(ROLE_OF[self.state], text)

    def row(self) -> dict:
        self.insert()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {**self.found, "gaps": gaps, "repaired_sha256": self.sum.hexdigest()}


def rewrite(batches):
    """The finished row of each conversation, from its edits followed by its turns in order."""
    schema = FOUND.append(pa.field("gaps", pa.int64())).append(pa.field("repaired_sha256", pa.string()))
    held = None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["found"] is not None:
                if held is not None:
                    rows.append(held.row())
                held = Rewriter({"conv": row["conv"], **row["found"]})
            else:
                held.turn(row["turn"], row["role"], row["text"])
        yield pa.RecordBatch.from_pylist(rows, schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([held.row()], schema)


def lettered(turns: DataFrame) -> DataFrame:
    """(conv, pos, letter) of every turn; ``pos`` counts a conversation's turns in order."""
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    told = turns.select("conv", "turn", "role", "digest", (bare == "").alias("blank"),
                        F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    placed = running_total(told, ["conv"], order, F.lit(1), "pos")
    again = placed.groupBy("conv", "role", "digest").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    fault = F.when(F.col("blank"), BLANK).when(F.col("pos") > F.col("first"), DUPLICATE) \
        .when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    role = F.when((initial == 0) | (F.col("role") == ""), len(INITIALS)).otherwise(initial - 1)
    return placed.join(again, ["conv", "role", "digest"], "left").select(
        "conv", "pos", F.substring(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1)).alias("letter"))


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of (conv_id, turn, role, text).

    Turns are taken by ``turn``, missing numbers first, equal ones by role and a
    hash of the text. Missing roles and texts count as one space. A turn is blank, a duplicate
    (role and text seen earlier) or truncated (no ``.``, ``!`` or ``?`` at its end); the first that holds
    counts. Blank turns and duplicates must go. ``audit`` has one letter for each edit (Keep, Rerole, Delete, Insert), the
    alphabetically first of the cheapest; the checksum is that of the repaired turns, ``role:text`` a line.
    Turns without a conversation id belong together. ``ids`` lists conversations
    to report even if they have no turns. Repeated rows are duplicates.

    A conversation's edits are found in blocks spread over tasks. Only the checksum needs
    its turns one after another; they stream through one task, which holds a few at a time.
    """
    # Conversations travel under a text that is never null, so that plain joins match them all.
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("-"))
    rows = turns.select(key.alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))
    blocks = lettered(rows).groupBy("conv", F.floor((F.col("pos") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "letter"))).alias("letters")) \
        .select("conv", "block", F.array_join("letters.letter", "").alias("turns"))
    blocks = checkpoint_cut(blocks)
    ways = "ways array<struct<a: int, b: int, cost: long, edits: string>>"
    solved = blocks.select("turns").distinct().mapInArrow(solve, f"turns string, {ways}")
    numbers = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    found = blocks.join(solved, "turns").select("conv", "block", "turns", "ways").repartition("conv") \
        .sortWithinPartitions("conv", "block").mapInArrow(chain, f"conv string, {numbers}")
    edits = found.select("conv", F.struct(*[c.split()[0] for c in numbers.split(", ")]).alias("found"))
    both = rows.withColumn("found", F.lit(None).cast(edits.schema["found"].dataType)) \
        .unionByName(edits, allowMissingColumns=True)
    repaired = both.repartition("conv").sortWithinPartitions(
        "conv", F.col("found").isNull(), F.col("turn").asc_nulls_first(), "role", "digest") \
        .select("conv", "turn", "role", "text", "found") \
        .mapInArrow(rewrite, f"conv string, {numbers}, gaps long, repaired_sha256 string")
    names = [part.split()[0] for part in REPAIR.split(", ")]
    out = repaired.select(F.when(F.col("conv") != "-", F.substring("conv", 2, 2**31 - 1))
                          .cast(turns.schema["conv_id"].dataType).alias("conv_id"), *names)
    if ids is None:
        return out
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    known = rows.select("conv").distinct()
    absent = ids.select("conv_id", key.alias("conv")).distinct().join(known, "conv", "left_anti")
    return out.unionByName(absent.select("conv_id", *[F.lit(nothing.get(c, 0)).cast(out.schema[c].dataType).alias(c) for c in names]))
