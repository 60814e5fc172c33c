import random

from dispensary.llm import lsh_forest
from tests.llm.conftest import ODD_TEXTS


def plain_groups(texts):
    """(set size, smallest position reachable) of each text, comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def near_copies(seed, originals, copies):
    chance = random.Random(seed)
    for n in range(originals):
        words = [f"w{chance.randrange(3000)}" for _ in range(chance.choice([3, 8, 40, 150, 600]))]
        for _ in range(chance.randrange(copies)):
            new = list(words)
            for _ in range(round(len(words) * chance.choice([0, 0.005, 0.01, 0.015, 0.02, 0.05]))):
                new[chance.randrange(len(new))] = f"x{chance.randrange(999)}"
            yield " ".join(new)
            words = new if chance.random() < 0.2 else words


def test_groups_equal_those_of_all_pairs(table):
    texts = ODD_TEXTS + list(near_copies(1, 60, 12)) + ["One two", "one  TWO", " a b c d e", "A B C D E f"]
    found = lsh_forest.forest_groups(table(texts)).collect()
    assert sorted(found) == [(i, n, g, i == g) for i, (n, g) in enumerate(plain_groups(texts))]


def test_crowded_regions_are_searched_in_pieces(table, monkeypatch):
    monkeypatch.setattr(lsh_forest, "REGION", 20)
    texts = [t for t in near_copies(5, 12, 90)]
    found = sorted(lsh_forest.forest_groups(table(texts)).collect())
    assert [(r.n_shingles, r.component_id) for r in found] == plain_groups(texts)


def test_repeated_ids_missing_ids_and_empty_tables(table):
    text = "the same eight words stand in this text"
    docs = table([text, text.upper(), None, "", text + " too", text], [None, 7, 3, None, 9, 7])
    found = [tuple(r) for r in lsh_forest.forest_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 4, 7, False), (7, 4, 7, True), (7, 4, 7, True), (3, 0, 3, True),
                                             (None, 0, None, True), (9, 5, 9, True)], key=str)
    assert lsh_forest.forest_groups(docs.where("false")).collect() == []
