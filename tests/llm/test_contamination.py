import random
import re
import time
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from dispensary.llm import contamination
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    """(words, hit words, items found) by comparing every window with every place."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(size, len(item))
        for window in {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else ():
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    found.add(item_id)
    return len(own), len(hit), sorted(found)


def check(found, texts, items, size):
    for row in found:
        hit = sum(s.end - s.first for s in row.hit_spans)
        assert (row.n_words, hit, row.hit_items) == plain(texts[row.in0], items, size), texts[row.in0]


def test_windows_equal_the_plain_search(spark, table, monkeypatch):
    chance = random.Random(3)
    items = [(str(i), " ".join(chance.choices("abcd", k=n))) for i, n in enumerate([1, 2, 3, 4, 9, 30, 0])]
    items += [("7", None), ("8", "Zoë's"), ("10", items[5][1])]
    texts = [*ODD_TEXTS, *[", ".join(chance.choices("ABcdef", k=chance.randrange(60))) for _ in range(60)]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_chars in (contamination.BLOCK_CHARS, 5):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
        found = contamination.scan(table(texts), benchmark, window_words=4)
        check(found.df.collect(), texts, items, 4)
    left = contamination.drop_contaminated(table(texts), benchmark, least_words=1, window_words=4)
    assert left.columns == table(texts).columns
    assert {r.doc_id for r in left.collect()} == {i for i, t in enumerate(texts) if not plain(t, items, 4)[1]}


def test_no_benchmark_texts_and_no_documents(spark, table):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in contamination.scan(table(["a b"]), none).df.collect()] == [2]
    assert contamination.scan(table(["a"]).where("false"), none).df.collect() == []


def test_longest_matches_and_their_places(spark, table):
    benchmark = spark.createDataFrame([(1, "p q r s t u")], "item_id long, text string")
    report = contamination.match_report(table(["x q r s", "y y q r s t", "p q"]), benchmark, least_words=2).collect()
    assert {(r.item_word, r.n_words, r.doc_id, r.doc_word) for r in report} == {
        (0, 2, 2, 0), (1, 4, 1, 2), (2, 3, 1, 3), (3, 2, 1, 4)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_order(text):
    import numpy as np

    found, _ = contamination.suffix_array(np.array(text, dtype=np.int64), 100)
    upto = [text[i:] + [0] for i in found]
    upto = [t[:t.index(0)] for t in upto]
    assert upto == sorted(upto) and sorted(found) == [i for i, w in enumerate(text) if w]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc ", max_size=40), max_size=6), st.lists(st.text("abcd ", max_size=60), min_size=1, max_size=4))
def test_longest_matches_equal_the_plain_search(texts, items):
    block = contamination.block_of([(str(i), contamination.words_of(t)) for i, t in enumerate(items)], 3)
    shard = contamination.Shard(texts, block)
    own = [contamination.words_of(t) for t in texts]
    flat = [w for t in own for w in (*t, None)]
    at = 0
    for item in map(contamination.words_of, items):
        for i in range(len(item)):
            longest = max((n for t in own for j in range(len(t)) for n in range(1, len(item) - i + 1) if t[j:j + n] == item[i:i + n]),
                          default=0)
            place = shard.place[at]
            assert shard.size[at] == longest and (not longest or flat[place:place + longest] == item[i:i + longest])
            at += 1


def test_long_benchmark_texts_take_no_longer_a_word():
    chance = random.Random(4)
    item = [str(chance.randrange(5000)).encode() for _ in range(100_000)]
    text = b" ".join(item).decode()
    began = time.process_time()
    shard = contamination.Shard([text, "1 2 3", text], contamination.block_of([("a", item)], 10))
    assert shard.size.tolist() == list(range(100_000, 0, -1)) and time.process_time() - began < 30


def test_short_benchmark_texts_remove_nothing(spark, table):
    benchmark = spark.createDataFrame([(1, "The"), (2, None), (3, "one two, three four five"), (4, "--")], "item_id long, text string")
    docs = table(["the cat", "One two three four five six", None])
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {0, 2}
    assert {r.item_id for r in contamination.short_items(benchmark).collect()} == {1, 2, 4}


def test_words_of_a_shard_are_not_held_at_once():
    block = contamination.block_of([("item", [b"a", b"b", b"c"])], 10)
    texts = [" ".join(f"w{i}x{j}" for j in range(5_000)) + " a b c" for i in range(60)]
    tracemalloc.start()
    try:
        shard = contamination.Shard(texts, block)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shard.sizes.tolist() == [5_003] * 60 and len(shard.hits(block)[0]) == 60
    assert most < 40 * shard.sizes.sum(), most  # bytes a word
