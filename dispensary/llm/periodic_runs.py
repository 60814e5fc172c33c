"""Runs of repeated phrases inside a text, found with a dictionary of basic factors.

Every stretch of words whose length is a power of two gets a name, equal
stretches of a document the same one; the name of a stretch comes from those of
its two halves. Where a phrase repeats, the places at which a stretch occurs
again within twice the length of its halves lie in arithmetic progression, and
their distance proposes the period. Neighbouring places with the same distance
extend to one run and give both of its ends. A run of four periods or more has
its smallest period at every such place of the stretch that is one to two
periods long, and is taken from there only, so none is found twice.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dispensary.llm.common import annotate

LEAST_WORDS = 6
LEAST_PERIODS = 4
BATCH_BYTES = 4 << 20
NO_RUNS = np.zeros((0, 3), np.int64)
RUNS = ("n_runs long, start long, length long, period long, exponent_milli long, "
        "runs_sha256 string, collapsed_sha256 string")


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    Several documents may follow one another if they share no word number;
    ``longest`` is the most words that one of them has.
    """
    names, keys = np.zeros(len(words), np.int64), words
    places, size, found = np.arange(len(words)), 1, [NO_RUNS]
    while len(places) > 1 and 2 * size < longest:
        order = np.argsort(keys, kind="stable")
        keys, sorted_places = keys[order], places[order]
        same, step = keys[1:] == keys[:-1], np.diff(sorted_places)
        near = same & (step <= size) & (2 * step > size)
        found.append(joined(sorted_places[:-1][near], step[near], size))
        again = np.concatenate((same, [False])) | np.concatenate(([False], same))
        number = np.cumsum(np.concatenate(([True], ~same)))
        names[places] = 0
        names[sorted_places[again]] = number[again]
        places = np.sort(sorted_places[again])
        places = places[places < len(words) - size]
        places = places[names[places + size] > 0]
        keys = names[places] * (int(number[-1]) + 1) + names[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def joined(places: np.ndarray, periods: np.ndarray, size: int) -> np.ndarray:
    """Runs from the places where a stretch of ``size`` words occurs again one period later."""
    if not len(places):
        return NO_RUNS
    order = np.argsort(places)
    places, periods = places[order], periods[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 1) | (np.diff(periods) != 0))))
    last = np.append(first[1:], len(places)) - 1
    period = periods[first]
    length = places[last] - places[first] + size + period
    enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([places[first], length, period], axis=1)[enough]


def describe(words: list[bytes], runs: np.ndarray) -> tuple:
    """The columns of ``RUNS`` for one document."""
    if not len(runs):
        return 0, None, None, None, None, hashlib.sha256().hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -(runs[:, 1] / runs[:, 2])))[0]].tolist()
    kept = np.ones(len(words), dtype=bool)
    for first, size, step in runs.tolist():
        kept[first + step:first + size] = False
    listing = "".join(f"{a},{b},{c}\n" for a, b, c in runs.tolist())
    left = b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])
    return (len(runs), start, length, period, 1000 * length // period,
            hashlib.sha256(listing.encode()).hexdigest(), hashlib.sha256(left).hexdigest())


def described(texts: list[str | None]) -> list[list]:
    """The columns of ``RUNS`` for many texts, whose runs are looked for together."""
    known: dict[bytes, int] = {}
    fresh = count()
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    ends = np.cumsum(sizes)
    numbers = np.fromiter((known.setdefault(w, next(fresh)) for words in split for w in words), np.int64, int(ends[-1]))
    runs = find_runs(np.repeat(np.arange(len(texts)), sizes) << 40 | numbers, int(sizes.max()))
    cuts = np.searchsorted(runs[:, 0], np.append(ends - sizes, ends[-1]))
    rows = [describe(words, runs[a:b] - np.array([[end - len(words), 0, 0]]))
            for words, end, a, b in zip(split, ends.tolist(), cuts[:-1].tolist(), cuts[1:].tolist())]
    return [list(column) for column in zip(*rows)]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text: how many, the one with the most periods, and checksums of them all.

    Words are what white space separates. A run is a stretch of at least six
    words that repeats its smallest period at least four times and cannot be
    made longer. ``runs_sha256`` covers the list of all runs, ``collapsed_sha256`` the text
    with each run cut down to its first period. Among equally repetitive runs the
    earliest is shown. Texts without runs, missing and empty ones have nulls for
    the run shown; repeated rows and rows without an id stay.
    """
    strings = [pa.int64()] * 5 + [pa.string()] * 2
    found = annotate(docs.select(id_col, text_col), [text_col], RUNS, strings, lambda: described, BATCH_BYTES).df
    return found.select(found["in0"].alias(id_col), *[part.split()[0] for part in RUNS.split(", ")])
