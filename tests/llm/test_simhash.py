import random

import numpy as np
import xxhash

from dispensary.llm import simhash
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, most_bits):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_equal_the_plain_definition():
    chance = random.Random(1)
    texts = ODD_TEXTS + [" ".join(chance.choices(["Ab", "cd,", "éf", "x" * 30], k=n)) for n in (3, 4, 50, 700)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_all_fingerprints_within_reach(spark):
    chance = random.Random(2)
    prints = [chance.getrandbits(64) for _ in range(40)]
    for centre in prints[:6]:  # chains and dense groups of near values
        value = centre
        for _ in range(40):
            for bit in chance.sample(range(64), chance.choice([1, 2, 3, 4])):
                value ^= 1 << bit
            prints.append(value)
            value = value if chance.random() < 0.5 else centre
    prints = sorted(set(prints))
    for most_bits in (2, 3):
        df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
        pairs = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(df, most_bits).collect()]
        assert all((a ^ b).bit_count() <= 2**6 for a, b in pairs)
        at = {p: i for i, p in enumerate(prints)}
        group = list(range(len(prints)))
        for a, b in pairs:
            old, new = group[at[a]], group[at[b]]
            group = [new if g == old else g for g in group]
        expected = plain_groups(prints, most_bits)
        assert len(set(zip(group, expected))) == len(set(group)) == len(set(expected))


def test_groups_and_the_rows_that_stay(table):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [long, long.upper(), long + " end", "something else entirely", None, "", None, long]
    docs = table(texts, [5, 3, 9, 4, 8, 2, None, 3])
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 3), (4, 4), (8, 2), (2, 2), (None, 2)}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    repeated = simhash.drop_near_duplicates(table([long, long, "b"], [1, 1, 2]))
    assert sorted(r.doc_id for r in repeated.collect()) == [1, 2]


def test_empty_table(table):
    docs = table(["x"]).where("false")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
