import os

import numpy as np

from dispensary.llm import language
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS


def test_probabilities_equal_those_of_all_label_sequences():
    chance = np.random.default_rng(1)
    scores, steps = chance.normal(size=(2, 4, 3)), chance.normal(size=(3, 3))
    used = np.array([[True] * 4, [True, True, False, False]])
    likely, counts = language.word_probabilities(scores, used, steps)
    expected_counts = np.zeros((3, 3))
    for chain, length in ((0, 4), (1, 2)):
        paths = np.indices([3] * length).reshape(length, -1).T
        weight = np.exp([sum(scores[chain, t, p[t]] for t in range(length))
                         + sum(steps[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weight /= weight.sum()
        for t in range(length):
            assert np.allclose(likely[chain, t], np.bincount(paths[:, t], weight, 3))
        for p, w in zip(paths, weight):
            for a, b in zip(p, p[1:]):
                expected_counts[a, b] += w
    assert np.allclose(counts, expected_counts)


def test_held_out_accuracy_and_code_switches(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = language.document_languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id") \
        .where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    rows = [(r.text, r.lang) for r in docs.where("length(text) between 300 and 3000").collect()]
    field = language.train([t for t, _ in rows], [lang for _, lang in rows], passes=2)
    german, french = (next(t for t, lang in rows if lang == code)[:200] for code in ("de", "fr"))
    chains, used = language.chains_of(np.arange(1, len(language.words_of(german + " " + french)) + 1))
    words = [b"", *language.words_of(german + " " + french)]
    scores = field.weights[language.features(words, field.lexicon)].sum(axis=1)[chains]
    labels = language.word_probabilities(scores, used, field.steps)[0][used].argmax(axis=1)
    truth = [field.languages.index(code) for code, t in (("de", german), ("fr", french)) for _ in language.words_of(t)]
    assert np.mean(labels == truth) > 0.85


def test_odd_texts_and_unlabelled_tables(table):
    docs = table(ODD_TEXTS, lang=["en", "fr"] * 5)
    found = {r.in0: r for r in language.identify(docs, docs).df.collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 5}
    assert {r.doc_id for r in language.keep_identified(docs, docs).collect()} == {3, 4, 6, 7, 8, 9}
    unlabelled = table(["some text"], lang=[None])
    assert [r.lang_pred for r in language.identify(unlabelled, unlabelled).df.collect()] == ["und"]
    assert language.identify(docs.where("false"), docs).df.collect() == []


def test_texts_stay_when_no_language_can_be_learnt(table):
    unlabelled = table(ODD_TEXTS, lang=[None] * 10)
    assert {r.doc_id for r in language.keep_identified(unlabelled, unlabelled).collect()} == {3, 4, 6, 7, 8, 9}


def test_every_part_of_a_text_without_blanks_counts():
    text = "".join(map(chr, range(0x4e00, 0x4e00 + 403)))
    words = language.words_of("Some words " + text)
    assert b"".join(words[2:]).decode() == text and len(words) == 2 + 101
    assert max(len(w) for w in words) + 2 <= language.EDGE_BYTES
    assert language.words_of("naïve\u00a0coöperation в\u3000достопримечательность") == [
        w.encode() for w in ("naïve", "coöperation", "в", "достопримечател", "ьность")]
    chinese, japanese = "我们今天在城里的市场买了很多新鲜的水果和蔬菜", "私たちは今日町の市場で新鮮な果物と野菜をたくさん買いました"
    field = language.train([chinese * 5, japanese * 5] * 5, ["zh", "ja"] * 5)
    middle = chinese[:8] + japanese * 20 + chinese[:8]
    assert language.Labeller(field)([middle, chinese + " of"])[0] == ["ja", "zh"]


def test_every_language_is_in_the_training_sample(table):
    texts = [f"text {i % 3}" for i in range(300)] + ["été " * 9000] + [f"wort {'x' * i}" for i in range(200)]
    labelled = table([*texts, "123"], lang=["en"] * 300 + ["fr"] + ["de"] * 200 + ["none"])
    sample = language.training_sample(labelled, "text", "lang", 5)
    assert [t for t, label in sample if label == "en"] == ["text 0", "text 1", "text 2"]
    assert [t for t, label in sample if label == "fr"] == [("été " * 9000)[:language.MOST_TEXT_CHARS]]
    assert len({t for t, label in sample if label == "de"}) == 5 and len(sample) == 9


def test_every_part_of_a_long_word_is_read():
    word = "".join(chr(97 + i * i % 26) for i in range(1200))
    assert b"".join(language.words_of(word)) == word.encode() and max(map(len, language.words_of(word))) <= 30
    assert language.words_of("Short " + "x" * 31) == [b"short", b"x" * 16, b"x" * 15]


def test_missing_languages_are_filled_in(table):
    english, german = "the cat and the dog are in the house", "der Hund und die Katze sind in dem Haus"
    docs = table([english, german] * 20, lang=["en", "de"] * 18 + [None, None, "en", "xx"])
    found = {r.doc_id: r.lang for r in language.keep_identified(docs, docs).collect()}
    assert [found[i] for i in range(34, 40)] == ["en", "de", "en", "de", "en", "xx"]
