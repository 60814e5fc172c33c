"""Languages of code-switched text: a linear-chain conditional random field labels every word.

A word's features are its first and last letters (affixes), its letter pairs and
triples, and the word itself if the training texts made it a lexicon entry. The
field also learns how likely one language follows another. Forward-backward over
chains of neighbouring words gives each word's probabilities; a document's
language is the one with the highest mean.

Training sees a bounded sample of labelled texts, an equal share of each
language. Some training chains are spliced from two languages, which teaches the
field what a switch looks like although each text has only one label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import Annotated, annotate, read_table

UNKNOWN = "und"
CHAIN_WORDS = 32
EDGE_BYTES = 16  # letter pairs and triples come from this many bytes at either end of a word
MOST_WORD_BYTES = 2 * EDGE_BYTES - 2  # longer words are cut, so that both ends together hold all of each piece
BUCKETS = 1 << 16
TEXTS_PER_LANGUAGE = 250
MOST_TEXT_CHARS = 20_000
MOST_CACHED_WORDS = 400_000

#: What gets a blank after it: four characters where scripts lie that put none between words, and of other scripts as
#: many letters as the letter pairs and triples of one word can take in.
PIECE = re.compile("[\u0e00-\U0010ffff]{4}|[\u0800-\u0dff]{10}|[^\\x00-\\x7f]{15}")

#: Turns everything in ASCII but a-z into blanks and keeps the bytes of other characters.
LETTER_BYTES = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words, long ones in pieces; none for a text without any letter."""
    lower = (text or "").lower()
    if not lower.isascii():
        lower = PIECE.sub(r"\g<0> ", " ".join(lower.split()))
    found = lower.encode("utf-8", "surrogatepass").translate(LETTER_BYTES).split()
    if found and not any(w[0] < 128 for w in found) and not any(c.isalpha() for c in text):
        return []
    if found and len(max(found, key=len)) > MOST_WORD_BYTES:
        return [piece for w in found for piece in cut(w)]
    return found


def cut(word: bytes) -> list[bytes]:
    """A word in as few pieces of at most MOST_WORD_BYTES as it takes, about equally long."""
    size = -(-len(word) // -(-len(word) // MOST_WORD_BYTES))
    return [word[i:i + size] for i in range(0, len(word), size)]


def features(words: list[bytes], lexicon: dict[bytes, int]) -> np.ndarray:
    """Feature numbers of each word, one row a word; 0 stands for none."""
    bound = [b"\x01" + w + b"\x02" for w in words]
    heads = np.array([w[:EDGE_BYTES] for w in bound], dtype=f"S{EDGE_BYTES}").view(np.uint8).reshape(-1, EDGE_BYTES)
    tails = np.array([w[EDGE_BYTES:][-EDGE_BYTES:] for w in bound],
                     dtype=f"S{EDGE_BYTES}").view(np.uint8).reshape(-1, EDGE_BYTES)
    endings = np.array([w[-1:-5:-1] for w in words], dtype="S4").view(np.uint8).reshape(-1, 4)
    columns = []

    def add(kind, *letters):
        code = np.full(len(words), kind, dtype=np.uint64)
        for letter in letters:
            code = (code * np.uint64(257) + letter) * np.uint64(0x9E3779B97F4A7C15)
        number = (code >> np.uint64(48)).astype(np.int64) % (BUCKETS - 1) + 1
        columns.append(np.where(letters[-1] > 0, number, 0))

    for edge in (heads, tails):
        wide = edge.astype(np.uint64)
        for i in range(EDGE_BYTES - 1):
            if edge[:, i + 1].any():
                add(2, wide[:, i], wide[:, i + 1])
            if i + 2 < EDGE_BYTES and edge[:, i + 2].any():
                add(3, wide[:, i], wide[:, i + 1], wide[:, i + 2])
    for kind, edge in ((4, heads[:, 1:5]), (5, endings)):
        for size in range(2, 5):
            add(kind * 8 + size, *edge[:, :size].astype(np.uint64).T)
    columns.append(np.array([lexicon.get(w, 0) for w in words], dtype=np.int64))
    return np.stack(columns, axis=1)


@dataclass
class Field:
    """A trained model: the score of each feature and of each step from one language to another."""

    languages: list[str]
    lexicon: dict[bytes, int]
    weights: np.ndarray
    steps: np.ndarray


def word_probabilities(scores: np.ndarray, used: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (chain, word, language); ``used`` marks the words that exist.

    Returns each word's probabilities, and the expected number of each step.
    """
    n, length, many = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~used] = 1.0
    move = np.exp(steps - steps.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = np.where(used[:, t, None], (ahead[:, t - 1] @ move) * local[:, t], ahead[:, t - 1])
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    counts = np.zeros((many, many))
    for t in range(length - 1, 0, -1):
        onward = local[:, t] * back[:, t]
        joint = ahead[:, t - 1, :, None] * move * onward[:, None, :]
        total = joint.sum(axis=(1, 2))
        counts += (joint / total[:, None, None])[used[:, t]].sum(axis=0)
        before = onward @ move.T
        back[:, t - 1] = np.where(used[:, t, None], before / before.sum(axis=1, keepdims=True), back[:, t])
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), counts


def chains_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers cut into chains, the last one padded with 0; and which places hold words."""
    rows = -(-len(numbers) // CHAIN_WORDS)
    padded = np.zeros(rows * CHAIN_WORDS, dtype=np.int64)
    padded[:len(numbers)] = numbers
    return padded.reshape(rows, CHAIN_WORDS), (np.arange(rows * CHAIN_WORDS) < len(numbers)).reshape(rows, CHAIN_WORDS)


def train(texts: list[str], labels: list[str], passes: int = 4, rate: float = 0.15, chains_at_once: int = 256) -> Field:
    """Fit the field to texts in one language each, by gradient steps on the chains' likelihood."""
    languages = sorted(set(labels))
    found = [words_of(t) for t in texts]
    tally: dict[bytes, int] = {}
    for words in found:
        for w in words:
            tally[w] = tally.get(w, 0) + 1
    lexicon = {w: BUCKETS + i for i, w in enumerate(sorted(w for w, n in tally.items() if n >= 5))}
    numbers = {w: i for i, w in enumerate(tally)}
    size = BUCKETS + len(lexicon)
    field = Field(languages, lexicon, np.zeros((size, len(languages)), np.float32),
                  np.zeros((len(languages), len(languages))))
    if not tally:
        return field
    table = features(list(tally), lexicon)
    parts = [chains_of(np.array([numbers[w] for w in words])) for words in found if words]
    chains, used = (np.concatenate(x) for x in zip(*parts))
    label = np.repeat([languages.index(lang) for lang, words in zip(labels, found) if words], [len(p[0]) for p in parts])
    full = np.flatnonzero(used.all(axis=1))
    label = np.repeat(label[:, None], CHAIN_WORDS, axis=1)
    chance = np.random.default_rng(7)
    spliced = chance.choice(full, len(full) // 4) if len(full) else full
    others, cut = chance.permutation(spliced), chance.integers(8, CHAIN_WORDS - 8, len(spliced))
    later = np.arange(CHAIN_WORDS) >= cut[:, None]
    chains = np.concatenate([chains, np.where(later, chains[others], chains[spliced])])
    label = np.concatenate([label, np.where(later, label[others], label[spliced])])
    used = np.concatenate([used, used[spliced]])
    seen, seen_steps = np.full(size, 1e-3), np.full_like(field.steps, 1e-3)
    many = len(languages)
    for _ in range(passes):
        order = chance.permutation(len(chains))
        for start in range(0, len(order), chains_at_once):
            some = order[start:start + chains_at_once]
            words, at = np.unique(chains[some], return_inverse=True)
            at, real, truth = at.reshape(len(some), CHAIN_WORDS), used[some], label[some]
            rows = table[words]
            scores = field.weights[rows].sum(axis=1)[at]
            likely, expected = word_probabilities(scores, real, field.steps)
            error = (np.eye(many)[truth] - likely)[real]
            pairs = real[:, 1:]
            actual = np.bincount(truth[:, :-1][pairs] * many + truth[:, 1:][pairs],
                                 minlength=many * many).reshape(many, many)
            per_word = np.stack([np.bincount(at[real], error[:, k], len(words)) for k in range(many)], axis=1)
            flat, width = rows.ravel(), rows.shape[1]
            change = np.stack([np.bincount(flat, np.repeat(per_word[:, k], width), size) for k in range(many)], axis=1)
            change[0] = 0
            seen += (change ** 2).sum(axis=1)
            field.weights += (rate * change / np.sqrt(seen)[:, None]).astype(np.float32)
            seen_steps += (actual - expected) ** 2
            field.steps += rate * (actual - expected) / np.sqrt(seen_steps)
    return field


class Labeller:
    """Labels texts with a trained field and remembers the scores of words it has met."""

    def __init__(self, field: Field):
        self.field, self.numbers = field, {}
        self.scores = np.zeros((0, len(field.languages)), np.float32)

    def learn(self, words: set[bytes]) -> None:
        if len(self.numbers) > MOST_CACHED_WORDS:
            self.__init__(self.field)
        new = [w for w in words if w not in self.numbers]
        made = [self.field.weights[features(new[i:i + 20_000], self.field.lexicon)].sum(axis=1)
                for i in range(0, len(new), 20_000)]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.scores = np.concatenate([self.scores, *made])

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, that language's mean probability over its words, and whether it has any letter."""
        found = [words_of(t) for t in texts]
        self.learn(set().union(*found))
        parts = [chains_of(np.fromiter(map(self.numbers.__getitem__, w), np.int64, len(w))) for w in found]
        chains, used = (np.concatenate(x) for x in zip(*parts))
        owner = np.repeat(np.arange(len(texts)), [len(p[0]) for p in parts])
        many = len(self.field.languages)
        sums = np.zeros((len(texts), many))
        for start in range(0, len(chains), 8192):
            part = slice(start, start + 8192)
            likely, _ = word_probabilities(self.scores[chains[part]], used[part], self.field.steps)
            likely[~used[part]] = 0
            per_chain = likely.sum(axis=1)
            for k in range(many):
                sums[:, k] += np.bincount(owner[part], per_chain[:, k], len(texts))
        size = np.array([len(w) for w in found])
        best = sums.argmax(axis=1)
        score = sums[np.arange(len(texts)), best] / np.maximum(size, 1)
        return ([self.field.languages[b] if n else UNKNOWN for b, n in zip(best, size)], np.clip(score, 0.0, 1.0),
                size > 0)


def training_sample(docs: DataFrame, text_col: str, label_col: str, per_language: int) -> list[tuple[str, str]]:
    """``per_language`` distinct texts of each language, or all if it has fewer; of long texts, how they begin.

    Those with the smallest hashes are taken, so copies of a text count once and no language goes without.
    """
    usable = docs.where(F.col(label_col).isNotNull()) \
        .select(F.substring(text_col, 1, MOST_TEXT_CHARS).alias("text"), F.col(label_col).alias("label")) \
        .where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return []
    enough = per_language + 8 * per_language ** 0.5 + 50  # so that chance and the rough count leave no language short
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, F.lit(enough / max(n, 1))).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    found: dict[str, list[str]] = {}
    for r in sorted(usable.where(place < share).distinct().select("label", "text", place.alias("place")).collect(),
                    key=lambda r: (r["label"], r["place"], r["text"])):
        found.setdefault(r["label"], []).append(r["text"])
    return sorted((text, label) for label, texts in found.items() for text in texts[:per_language])


def identify(docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
             per_language: int = TEXTS_PER_LANGUAGE) -> Annotated:
    """``docs`` with lang_pred, score and has_letters, by a field trained on ``labelled``.

    A missing text or one without any letter is 'und' with score 0, and so is
    every text if nothing is labelled. Only the text decides.
    """
    sample = training_sample(labelled, text_col, label_col, per_language)
    field = train([t for t, _ in sample], [label for _, label in sample]) if sample else None
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def kernel():
        if shared.value is None:
            return lambda texts: ([UNKNOWN] * len(texts), [0.0] * len(texts), [bool(words_of(t)) for t in texts])
        return Labeller(shared.value)

    return annotate(docs, [text_col], "lang_pred string, score double, has_letters boolean",
                    [pa.string(), pa.float64(), pa.bool_()], kernel, 4 << 20)


def fold(id_col: str = "doc_id"):
    """One of four folds, by the document's id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4, F.lit(0))


def keep_identified(docs: DataFrame, labelled: DataFrame, label_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that are in some language, with the predicted language where none was stated.

    Only missing texts and those without any letter go. Without labelled texts
    no language can be named, but the same rows stay.
    """
    found = identify(docs, labelled.where(fold() != 2), label_col=label_col)
    stated = f"in{docs.columns.index(label_col)}"
    predicted = F.nullif(F.col("lang_pred"), F.lit(UNKNOWN))
    return Annotated(found.df.withColumn(stated, F.coalesce(stated, predicted)), found.names).restore("has_letters")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, by a model that one fold of the documents had no part in."""
    docs = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), docs.where(fold() != 2)).df
    return found.select(F.col("in0").alias("doc_id"), (fold("in0") == 2).alias("held_out"), "lang_pred", "score")
