import hashlib
import random

from dispensary.llm import periodic_runs
from tests.llm.conftest import ODD_TEXTS


def plain_runs(words):
    """Every run by comparing words one period apart, for each period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((s, size, p) for (s, size), p in found.items())


def plain_row(text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    dropped = {i for s, size, p in runs for i in range(s + p, s + size)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
    return (len(runs), *best, best[1] * 1000 // best[2] if runs else None,
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
            hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest())


def repetitive_texts(seed, n):
    chance = random.Random(seed)
    for _ in range(n):
        parts = []
        for _ in range(chance.randint(1, 6)):
            phrase = chance.choices("ab" if chance.random() < 0.5 else "abcdefgh", k=chance.randint(1, 9))
            parts += phrase * chance.randint(1, 7) + phrase[:chance.randint(0, len(phrase))]
        yield " ".join(parts)


def test_runs_equal_the_plain_definition(table):
    texts = ODD_TEXTS + list(repetitive_texts(3, 400)) + ["a b c d " * 3, "x " * 5, "x " * 6, "a b " * 4]
    found = periodic_runs.periodic_runs(table(texts)).collect()
    assert sorted(found) == [(i, *plain_row(t)) for i, t in enumerate(texts)]


def test_repeated_rows_missing_ids_and_empty_tables(table):
    docs = table(["la " * 9] * 3, [None, 4, 4])
    rows = periodic_runs.periodic_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period) for r in rows) == [
        (0, 1, 0, 9, 1), (4, 1, 0, 9, 1), (4, 1, 0, 9, 1)]
    assert periodic_runs.periodic_runs(docs.where("false")).collect() == []
