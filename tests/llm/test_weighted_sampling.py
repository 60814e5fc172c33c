from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from dispensary.llm import weighted_sampling
from tests.llm.conftest import ODD_TEXTS


def test_collision_rate_equals_generalised_jaccard():
    chance, errors = np.random.default_rng(4), []
    for trial in range(60):
        words = [f"{trial}-{i}" for i in range(30)]
        one, other = ({w: int(n) for w, n in zip(words, chance.integers(0, 6, 30)) if n} for _ in range(2))
        texts = [" ".join(w for w, n in t.items() for _ in range(n)) for t in (one, other)]
        prints = weighted_sampling.Sampler()(texts)
        same = np.mean([prints[0][i:i + 4] == prints[1][i:i + 4] for i in range(0, 256, 4)])
        a, b = Counter(one), Counter(other)
        errors.append(same - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_table(table):
    docs = table([*ODD_TEXTS, "Two words"])
    found = weighted_sampling.fingerprints(docs, {"text": "fp"})
    assert sorted(found.columns) == sorted(docs.columns)
    prints = {r.doc_id: r.fp for r in found.collect()}
    assert prints[4] == prints[10] and prints[0] == prints[1] == prints[2] == "0" * 256
    assert len(set(prints.values())) == len(ODD_TEXTS) - 2
    same = found.select(weighted_sampling.likeness(F.col("fp"), F.col("fp")).alias("x"),
                        weighted_sampling.likeness(F.col("fp"), F.lit("g" * 256)).alias("y")).distinct().collect()
    assert [(r.x, r.y) for r in same] == [(1.0, 0.0)]
    assert weighted_sampling.fingerprints(docs.where("false"), {"text": "fp"}).collect() == []


def test_forgotten_words_are_drawn_alike_in_the_same_room(monkeypatch):
    monkeypatch.setattr(weighted_sampling, "MOST_CACHED_TERMS", 3)
    sampler = weighted_sampling.Sampler()
    first = sampler(["one two two three", "four five"])
    room = sampler.values
    assert sampler(["six seven"]) != first[1:]
    assert sampler(["one two two three", "four five"]) == first and sampler.values is room
