"""Finding benchmark passages in training documents with suffix arrays, and removing those documents.

Every task builds suffix arrays over the words of its documents, a few million
words at a time. Every suffix of every benchmark text is then looked up by
binary search, which gives its longest verbatim match and where that lies. The
search goes by stretches of 1, 2, 4, ... words, whose order numbers stand for
them, so that long benchmark texts cost no more a word than short ones. A
benchmark text counts as found where a whole window of its words occurs.

Benchmark texts are sent to the tasks in blocks of bounded size. Words that no
text of a block uses cannot be part of a match, so they all share the number 0
and no suffix starts at them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import Annotated, annotate, read_table

WINDOW_WORDS = 10
BLOCK_CHARS = 16_000_000
SHARD_BYTES = 6 << 20
LEAST_ITEM_WORDS = 5  # shorter benchmark texts occur by chance and remove no documents

#: Lower-cases A-Z, keeps digits, letters and everything beyond ASCII, and turns the rest into blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class Block:
    """Benchmark texts as numbered words, one after another."""

    item_ids: list[str]
    numbers: dict[bytes, int]
    words: np.ndarray  # of all items
    item: np.ndarray  # of each word, its item
    left: np.ndarray  # words from each on to the end of its item
    window: np.ndarray  # words of a window of its item


def block_of(items: list[tuple[str, list[bytes]]], window_words: int) -> Block:
    numbers: dict[bytes, int] = {}
    words = [numbers.setdefault(w, len(numbers) + 1) for _, found in items for w in found]
    sizes = np.array([len(found) for _, found in items], dtype=np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    return Block([item_id for item_id, _ in items], numbers, np.array(words, dtype=np.int64),
                 np.repeat(np.arange(len(items)), sizes), ends - np.arange(len(words)),
                 np.repeat(np.minimum(sizes, window_words), sizes))


def numbered(words: list[bytes], block: Block) -> np.ndarray:
    """The numbers that the words have in ``block``, 0 for those it lacks, and a 0 behind them."""
    numbers = np.zeros(len(words) + 1, dtype=np.int32)
    numbers[:-1] = np.fromiter(map(block.numbers.get, words, repeat(0)), np.int32, len(words))
    return numbers


def blocks(benchmark: DataFrame, id_col: str, text_col: str, window_words: int):
    """The benchmark in blocks of bounded size, at least one; texts without words are left out."""
    held, size, given = [], 0, False
    for item_id, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if found := words_of(text):
            held.append((item_id, found))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block_of(held, window_words)
            held, size, given = [], 0, True
    if held or not given:
        yield block_of(held, window_words)


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of ``text`` that hold no 0, in the order of the words that follow, up to a 0 or ``depth`` words.

    Ranks by one word give ranks by two, these give ranks by four, and so on.
    Also returns the ranks of every place by 1, 2, 4, ... words, with a 0 behind
    them; the last ones hold for any greater number as well.
    """
    places = np.flatnonzero(text)
    rank = np.concatenate([text, np.zeros(depth + 1, dtype=np.int64)])
    ranks = [rank[:len(text) + 1].astype(np.int32)]
    order, step = np.argsort(text[places], kind="stable"), 1
    while step < depth and len(places) > 1:
        high, low = rank[places], rank[places + step]
        bits, index_bits = int(rank.max()).bit_length(), len(places).bit_length()
        if 2 * bits + index_bits <= 63:  # one number holds both ranks and the place, which sorts fastest
            packed = np.sort((high << bits | low) << index_bits | np.arange(len(places)))
            order, keys = packed & ((1 << index_bits) - 1), packed >> index_bits
            new = keys[1:] != keys[:-1]
        else:
            order = np.lexsort((low, high))
            new = (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])
        numbers = np.concatenate([[1], 1 + np.cumsum(new)])
        rank[places[order]] = numbers
        ranks.append(rank[:len(text) + 1].astype(np.int32))
        if numbers[-1] == len(places):
            break
        step *= 2
    return places[order], ranks


def narrow(rank: np.ndarray, suffixes: np.ndarray, ahead, low: np.ndarray, high: np.ndarray,
           wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the suffixes from ``low`` to ``high``, which begin alike, those with rank ``wanted`` after ``ahead`` words."""
    ends = []
    for after in (False, True):
        first, last = ends[0] if after else low, high
        while (open_ := first < last).any():
            middle = (first + last) // 2
            there = rank[np.minimum(suffixes[np.minimum(middle, len(suffixes) - 1)] + ahead, len(rank) - 1)]
            before = open_ & ((there <= wanted) if after else (there < wanted))
            first, last = np.where(before, middle + 1, first), np.where(open_ & ~before, middle, last)
        ends.append(first)
    return ends[0], ends[1]


class Shard:
    """The words of some documents, with a 0 after each document, and their suffix array.

    ``size`` and ``place`` are the words of each benchmark suffix's longest match
    and where one such match lies. ``names`` are the ranks that the stretches of
    1, 2, 4, ... words from each benchmark word on have here, 0 if they do not occur.
    """

    def __init__(self, texts: list[str | None], block: Block):
        found = [numbered(words_of(t), block) for t in texts]  # never the words of more than one text at once
        self.sizes = np.array([len(n) - 1 for n in found], dtype=np.int64)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.text = np.concatenate([np.zeros(0, dtype=np.int32), *found])
        self.suffixes, self.ranks = suffix_array(self.text, int(block.left.max(initial=0)))
        self.size = self.place = np.zeros(len(block.words), dtype=np.int64)
        if len(self.suffixes):
            self.match(block)

    def rank(self, level: int) -> np.ndarray:
        return self.ranks[min(level, len(self.ranks) - 1)]

    def match(self, block: Block) -> None:
        first = self.text[self.suffixes]
        low, high = (np.searchsorted(first, block.words, side) for side in ("left", "right"))
        size = (low < high).astype(np.int64)
        self.names = [np.where(size > 0, block.words, 0).astype(np.int32)]
        while True:  # stretches twice as long, of those that occur
            half, names = 1 << len(self.names) - 1, self.names[-1]
            at = np.flatnonzero((names > 0) & (block.left >= 2 * half))
            at = at[names[at + half] > 0]
            a, b = narrow(self.rank(len(self.names) - 1), self.suffixes, half, low[at], high[at], names[at + half])
            at, a, b = (x[a < b] for x in (at, a, b))
            if not len(at):
                break
            low[at], high[at], size[at] = a, b, 2 * half
            longer = np.zeros_like(names)
            longer[at] = self.rank(len(self.names))[self.suffixes[a]]
            self.names.append(longer)
        for level in range(len(self.names) - 2, -1, -1):  # and what of the next stretch still matches
            at = np.flatnonzero((size >= 2 << level) & (block.left - size >= 1 << level))
            at = at[self.names[level][at + size[at]] > 0]
            a, b = narrow(self.rank(level), self.suffixes, size[at], low[at], high[at], self.names[level][at + size[at]])
            at, a, b = (x[a < b] for x in (at, a, b))
            low[at], high[at], size[at] = a, b, size[at] + (1 << level)
        self.size, self.place = size, self.suffixes[np.minimum(low, len(self.suffixes) - 1)]

    def hits(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, words, item) of every occurrence of a window."""
        window = np.flatnonzero((block.left >= block.window) & (self.size >= block.window))
        sizes, done = block.window[window], np.zeros(len(window), dtype=np.int64)
        low, high = np.zeros_like(done), np.full_like(done, len(self.suffixes))
        for level in range(int(sizes.max(initial=0)).bit_length() - 1, -1, -1):
            at = np.flatnonzero(sizes >> level & 1)
            low[at], high[at] = narrow(self.rank(level), self.suffixes, done[at], low[at], high[at],
                                       self.names[level][window[at] + done[at]])
            done[at] += 1 << level
        many = high - low
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return self.suffixes[np.repeat(low, many) + nth], np.repeat(sizes, many), np.repeat(block.item[window], many)


def find_spans(texts, spans, items, block: Block):
    """(words, hit spans, items found) of each document, added to what earlier blocks found."""
    shard = Shard(texts, block)
    place, size, item = shard.hits(block)
    change = np.zeros(len(shard.text) + 1, dtype=np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + size, -1)
    for start, old in zip(shard.starts, spans):
        for span in old or ():
            change[start + span["first"]] += 1
            change[start + span["end"]] -= 1
    hit = np.diff(np.concatenate([[0], (np.cumsum(change) > 0).astype(np.int8)]))
    first, end = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    owner = np.searchsorted(shard.starts, first, "right") - 1
    new_spans: list[list[dict]] = [[] for _ in texts]
    for doc, a, b in zip(owner.tolist(), (first - shard.starts[owner]).tolist(), (end - shard.starts[owner]).tolist()):
        new_spans[doc].append({"first": a, "end": b})
    new_items = [set(old or ()) for old in items]
    if len(place):
        doc = np.searchsorted(shard.starts, place, "right") - 1
        for code in np.unique(doc * len(block.item_ids) + item).tolist():
            new_items[code // len(block.item_ids)].add(block.item_ids[code % len(block.item_ids)])
    return shard.sizes, new_spans, [sorted(x, key=lambda i: i or "") for x in new_items]


SPAN = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


def scan(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
         item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> Annotated:
    """``docs`` with n_words, hit_spans (word numbers, the end excluded) and hit_items.

    A window is ``window_words`` words of a benchmark text, or all of a shorter
    one. Missing texts have no words; a benchmark without any finds nothing.
    Nothing is shuffled, so that copies and large sources need no care.
    """
    names, context = docs.columns, docs.sparkSession.sparkContext
    own = [f"in{i}" for i in range(len(names))]
    added = "n_words long, hit_spans array<struct<first:int,end:int>>, hit_items array<string>"
    found = docs.toDF(*own).withColumns({"hit_spans": F.array().cast("array<struct<first:int,end:int>>"),
                                         "hit_items": F.array().cast("array<string>")})
    for block in blocks(benchmark, item_col, item_text_col, window_words):
        shared = context.broadcast(block)
        found = annotate(found, [own[names.index(text_col)], "hit_spans", "hit_items"], added,
                         [pa.int64(), SPAN, pa.list_(pa.string())],
                         lambda shared=shared: lambda *columns: find_spans(*columns, shared.value), SHARD_BYTES) \
            .df.select(*own, "n_words", "hit_spans", "hit_items")
    return Annotated(found, names)


def match_report(docs: DataFrame, benchmark: DataFrame, least_words: int = WINDOW_WORDS,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """(item_id, item_word, n_words, doc_id, doc_word): the longest match of each benchmark suffix and its place.

    Suffixes whose longest match has fewer than ``least_words`` words are left
    out; of equally long matches the one with the smallest document is given.
    """
    schema = "item_id string, item_word long, n_words long, doc_id long, doc_word long"
    names = [part.split()[0] for part in schema.split(", ")]
    spark, found = docs.sparkSession, None
    for block in blocks(benchmark, item_col, item_text_col, least_words):
        shared = spark.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            block = shared.value
            first = np.searchsorted(block.item, np.arange(len(block.item_ids)))
            for batch in batches:
                ids, shard = batch.column(0).to_pylist(), Shard(batch.column(1).to_pylist(), block)
                size, place = shard.size, shard.place
                kept = np.flatnonzero(size >= least_words)
                doc = np.searchsorted(shard.starts, place[kept], "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.item_ids[i] for i in block.item[kept]], pa.string()),
                    pa.array(kept - first[block.item[kept]], pa.int64()), pa.array(size[kept], pa.int64()),
                    pa.array([ids[d] for d in doc], pa.int64()),
                    pa.array(place[kept] - shard.starts[doc], pa.int64())], names)

        part = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    best = F.min(F.struct((-F.col("n_words")).alias("short"), "doc_id", "doc_word")).alias("best")
    return found.groupBy("item_id", "item_word").agg(best).select(
        "item_id", "item_word", (-F.col("best.short")).alias("n_words"), "best.doc_id", "best.doc_word")


def item_words(text_col: str = "text") -> Column:
    """The number of words of a benchmark text."""
    return F.size(F.filter(F.split(text_col, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != ""))


def short_items(benchmark: DataFrame, least_words: int = LEAST_ITEM_WORDS, item_text_col: str = "text") -> DataFrame:
    """The benchmark texts too short to remove documents, for a look by eye; missing and empty ones included."""
    return benchmark.where(F.coalesce(item_words(item_text_col), F.lit(0)) < least_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_ITEM_WORDS,
                      item_text_col: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark text occurs.

    Benchmark texts of fewer than ``least_words`` words remove nothing: a single
    common word would empty the corpus. ``short_items`` lists them.
    """
    long_enough = benchmark.where(item_words(item_text_col) >= least_words)
    return scan(docs, long_enough, item_text_col=item_text_col, **how).restore(F.size("hit_items") == 0)


def document_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark windows, and a digest of the items found."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return scan(docs, read_table(spark, location, "benchmark")).df.select(
        F.col("in0").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
