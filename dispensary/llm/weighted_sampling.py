"""Document fingerprints by consistent weighted sampling of words.

A word's weight is how often it occurs. For each of the fingerprint's places,
every word draws gamma-distributed numbers that depend only on the word and the
place, and the word with the smallest value is sampled together with the level of
its weight. Two texts have the same sample in a place with a probability equal to
their generalised Jaccard similarity: the shared weight over the total weight.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import annotate

PLACES = 64
MOST_CACHED_TERMS = 100_000


def gamma_quantiles(many: int = 1 << 16) -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.linspace(0, 40, 400_001) ** 2 / 40
    return np.interp((np.arange(many) + 0.5) / many, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


GAMMA = gamma_quantiles()
LOG_GAMMA = np.log(GAMMA)
PLACE_SEEDS = np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The random bits of words in places, and the gamma-distributed step and the shift that they stand for."""
    drawn = mixed(seeds + places)
    beta = (drawn >> np.uint64(40)).astype(np.float32)
    beta /= np.float32(1 << 24)
    return drawn, GAMMA[(drawn & np.uint64(0xFFFF)).astype(np.int64)], beta


def draw_values(seeds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Value of each word (a row) in each place (a column); the smallest one of a text is sampled."""
    drawn, r, beta = draws(seeds[:, None], PLACE_SEEDS)
    value = LOG_GAMMA[(drawn >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.int64)]
    often = np.flatnonzero(weights > 1)  # the level of weight 1 is 0
    over = -beta
    over[often] += np.floor(np.log(weights[often])[:, None] / r[often] + beta[often])
    over *= r
    value -= over
    value -= r
    return value


def sample_codes(seeds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """16-bit codes of the sampled words and levels: a row for each text, a column for each place."""
    drawn, r, beta = draws(seeds, PLACE_SEEDS)
    level = np.floor(np.log(weights) / r + beta)
    code = (drawn + level.astype(np.int64).astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (code >> np.uint64(48)).astype("<u2")


class Sampler:
    """Fingerprints texts and remembers the draws of words it has met.

    A term is a word that occurs once in a text, or a word with its number of occurrences.
    """

    def __init__(self):
        self.rows: dict[str | tuple[str, int], int] = {}
        self.seeds = np.zeros(0, np.uint64)
        self.weights = np.zeros(0, np.float32)
        self.values = np.zeros((0, PLACES), np.float32)

    def learn(self, terms: set[str | tuple[str, int]]) -> None:
        if len(self.rows) > MOST_CACHED_TERMS:
            self.rows = {}
        new, start = list(terms.difference(self.rows)), len(self.rows)
        end = start + len(new)
        if end > len(self.values):
            self.seeds, self.weights = np.resize(self.seeds, 2 * end), np.resize(self.weights, 2 * end)
            self.values = np.concatenate([self.values[:start], np.empty((2 * end - start, PLACES), np.float32)])
        self.seeds[start:end] = [xxhash.xxh64_intdigest((t if isinstance(t, str) else t[0]).encode("utf-8", "surrogatepass"))
                                 for t in new]
        self.weights[start:end] = [1 if isinstance(t, str) else t[1] for t in new]
        for at in range(start, end, 1024):
            some = slice(at, min(at + 1024, end))
            self.values[some] = draw_values(self.seeds[some], self.weights[some])
        self.rows.update(zip(new, range(start, end)))

    def __call__(self, texts: list[str | None]) -> list[str]:
        found = [[w if n == 1 else (w, n) for w, n in Counter((t or "").lower().split()).items()] for t in texts]
        out = []
        for start in range(0, len(found), 256):
            some = found[start:start + 256]
            self.learn(set().union(*some))
            least = np.zeros((len(some), PLACES), np.int64)
            for i, terms in enumerate(some):
                if terms:
                    rows = np.fromiter(map(self.rows.__getitem__, terms), np.int64, len(terms))
                    least[i] = rows[self.values[rows].argmin(axis=0)]
            codes = sample_codes(self.seeds[least], self.weights[least]) if self.rows else least
            out.extend(code.tobytes().hex() if terms else "0" * 4 * PLACES for code, terms in zip(codes, some))
        return out


def fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint column for each text column: ``columns`` maps text to fingerprint.

    A fingerprint has four hex digits for each place. Equal texts have equal
    ones; missing texts, and those without words, have only zeros. The order of
    the rows stays. A column named like a fingerprint is replaced.
    """

    def kernel():
        sampler = Sampler()

        def compute(*texts):
            found = [[] for _ in texts]
            for start in range(0, len(texts[0]), 256):  # a row's texts often share words
                for made, column in zip(found, texts):
                    made.extend(sampler(column[start:start + 256]))
            return found

        return compute

    made = [f"made{i}" for i in range(len(columns))]
    found = annotate(df, list(columns), ", ".join(f"{m} string" for m in made), [pa.string()] * len(made), kernel, 8 << 20)
    kept = [F.col(f"in{i}").alias(n) for i, n in enumerate(df.columns) if n not in columns.values()]
    return found.df.select(*kept, *[F.col(m).alias(c) for m, c in zip(made, columns.values())])


def likeness(one: Column, other: Column) -> Column:
    """The share of equal places of two fingerprints, which estimates their texts' similarity."""
    same = F.filter(F.sequence(F.lit(0), F.lit(PLACES - 1)), lambda i: F.substring(one, i * 4 + 1, F.lit(4))
                    == F.substring(other, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(PLACES))
