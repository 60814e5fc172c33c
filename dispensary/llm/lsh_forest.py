"""Near-duplicate documents by MinHash, with candidates from an LSH forest.

A document is the set of its five-word shingles, and its signature is one small
MinHash value for each of 96 hash functions. The forest is the list of all
signatures in several sorted orders, each beginning at another value. Documents
that are alike share a long prefix in some of the orders and stand near each
other there. In every order, a region of documents with a common prefix of three
values is searched; where a region is crowded, each document looks only at
those nearest to it, which share the longest prefixes, so that the depth adapts
to how crowded the region is.

Signatures only propose: what looks alike is confirmed on the full sets of
shingles. A region gets the texts of only those documents that have a likely partner there.

Equal sets are one document in all of this, so exact copies cost nothing. Of the
pairs at the limit of similarity about one in 200,000 meets in no order or looks
too different; in crowded regions of thousands of near copies it is up to one in
a hundred, and those documents are nearly always connected through others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.graph import components
from dispensary.llm.common import annotate, gathered, read_table
from dispensary.sources.snapshot import checkpoint_cut

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
VALUES = 96
ORDERS = 16
LEAST_PREFIX = 3
LEAST_EQUAL = 62  # of 96 values; two sets with a similarity of 0.85 have 82 in common on average
REGION = 2000
TREES_PER_PAIR = 3
ROWS_PER_TASK = 400_000
BATCH_BYTES = 8 << 20
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, VALUES + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """Sets of word shingles as sorted 64-bit hashes; each distinct word is hashed once."""

    def __init__(self, words: int = SHINGLE_WORDS):
        self.words = words
        self.known: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """The distinct shingles of a text. One with fewer words is a single shingle, one without any has none."""
        found = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(self.known) > 1_000_000:
            self.known = {}
        for word in set(found).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, found), np.uint64, len(found))
        if len(found) < self.words:
            return np.array([xxhash.xxh64_intdigest(hashes.tobytes(), 1)] if found else [], np.uint64)
        n = len(found) - self.words + 1
        mixed = np.zeros(n, np.uint64)
        for i, factor in enumerate(MULTIPLIERS[VALUES:VALUES + self.words]):
            mixed += (hashes[i:i + n] ^ hashes[i:i + n] >> np.uint64(29)) * factor
        return np.unique((mixed ^ mixed >> np.uint64(32)) * SPREAD)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte for each hash function: that of the shingle with the smallest hash."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[None, start:start + 4096] * MULTIPLIERS[:VALUES, None]
        least = np.minimum(least, part.min(axis=1))
    return ((least ^ least >> np.uint64(31)) * SPREAD >> np.uint64(56)).astype(np.uint8)


def described(texts: list[str | None], shingles: Shingles) -> list[list]:
    sets = [shingles.of(t) for t in texts]
    return [[len(s) for s in sets],
            [xxhash.xxh64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets],
            [signature(s).tobytes() if len(s) else None for s in sets]]


def likely_pairs(signatures: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, equal values) of the pairs i < j that may reach the limit of similarity."""
    found = []
    for i in range(len(signatures) - 1):
        equal = (signatures[i + 1:] == signatures[i]).sum(axis=1, dtype=np.uint8)
        small, large = np.minimum(sizes[i + 1:], sizes[i]), np.maximum(sizes[i + 1:], sizes[i])
        near = np.flatnonzero((equal >= LEAST_EQUAL) & (100 * small >= LEAST_PERCENT * large))
        if len(near):
            found.append((np.full(len(near), i), near + i + 1, equal[near]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def regions(trees: np.ndarray, signatures: np.ndarray) -> list[tuple[int, int, bool]]:
    """(start, end, crowded) of the pieces of a sorted order within which documents are compared.

    A region too large to compare is cut into pieces that overlap by half.
    """
    apart = (trees[1:] != trees[:-1]) | (signatures[1:, :LEAST_PREFIX] != signatures[:-1, :LEAST_PREFIX]).any(axis=1)
    cuts = np.concatenate(([0], np.flatnonzero(apart) + 1, [len(trees)]))
    large = np.flatnonzero(np.diff(cuts) > 1)
    found = []
    for start, end in zip(cuts[large].tolist(), cuts[large + 1].tolist()):
        if end - start <= REGION:
            found.append((start, end, False))
        else:
            found.extend((at, min(at + REGION, end), True) for at in range(start, end - REGION // 2, REGION // 2))
    return found


def met_before(a: np.ndarray, b: np.ndarray, tree: int) -> np.ndarray:
    """In how many earlier orders the signatures (given as order ``tree`` has them) share a prefix, row by row."""
    step = VALUES // ORDERS
    starts = [(earlier - tree) * step % VALUES for earlier in range(tree)]
    return sum(((a[:, s:s + LEAST_PREFIX] == b[:, s:s + LEAST_PREFIX]).all(axis=1).astype(int) for s in starts),
               np.zeros(len(a), int))


def members(batches):
    """(region, digest) of the documents with a likely partner in their region, from rows in sorted order."""
    number, held = TaskContext.get().partitionId() << 32, None
    for table in gathered(batches, BATCH_BYTES):
        table = table if held is None else pa.concat_tables([held, table])
        trees, sizes, digests = (table.column(c).to_numpy() for c in ("tree", "n", "digest"))
        signatures = np.frombuffer(b"".join(table.column("ordered").to_pylist()), np.uint8).reshape(-1, VALUES)
        pieces = regions(trees, signatures)
        for start, end, crowded in pieces:
            i, j, _ = likely_pairs(signatures[start:end], sizes[start:end])
            if len(i) and not crowded:
                # Met in earlier orders too: those will do.
                new = met_before(signatures[start + i], signatures[start + j], int(trees[start])) < TREES_PER_PAIR
                i, j = i[new], j[new]
            if len(i):
                number += 1
                both = digests[start:end][np.union1d(i, j)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(both), number)), pa.array(both)], ["region", "digest"])
        # The last region may go on in the next rows.
        last = table.num_rows - 1
        first = int(np.searchsorted(trees, trees[-1]))
        same = (signatures[first:, :LEAST_PREFIX] == signatures[-1, :LEAST_PREFIX]).all(axis=1)
        held = table.slice(max(first + int(np.argmax(same)), last + 1 - REGION))


def confirmed(table: pa.Table, words: int) -> pa.Table:
    """Links among the documents of one region that connect all whose full sets are alike enough."""
    texts = dict(zip(table.column("digest").to_pylist(), table.column("text")))
    shingles, digests = Shingles(words), list(texts)
    sets = [shingles.of(t.as_py()) for t in texts.values()]
    i, j, equal = likely_pairs(np.stack([signature(s) for s in sets]), np.array([len(s) for s in sets]))
    group, links = list(range(len(sets))), []

    def root(x):
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for k in np.argsort(-equal.astype(int), kind="stable").tolist():
        a, b = int(i[k]), int(j[k])
        if root(a) != root(b):
            both = len(sets[a]) + len(sets[b]) - len(np.union1d(sets[a], sets[b]))
            if 100 * both >= LEAST_PERCENT * (len(sets[a]) + len(sets[b]) - both):
                group[root(a)] = root(b)
                links.append((digests[a], digests[b]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def forest_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row: its group of near-duplicates, and whether it has the smallest id.

    Two texts are linked if they share 85% of their distinct shingles. Words are
    what white space separates, A-Z in lower case. Texts without words (missing
    ones too) have no shingles, are linked with nothing and are kept. Repeated rows stay; a row
    without an id gets its group's smallest.
    """
    marked = annotate(docs.select(id_col, text_col, F.xxhash64(text_col)), [text_col],
                      "n long, digest long, signature binary", [pa.int64(), pa.int64(), pa.binary()],
                      lambda: lambda texts, shingles=Shingles(words): described(texts, shingles), BATCH_BYTES).df
    marked = checkpoint_cut(marked.select(F.col("in0").alias("id"), F.col("in2").alias("content"), "n", "digest", "signature"))
    sets = checkpoint_cut(marked.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("least"), F.min(F.struct("id", "content")).alias("example"), F.first("n").alias("n"),
        F.first("signature").alias("signature")))

    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sets.count() * ORDERS // ROWS_PER_TASK)
    step = VALUES // ORDERS
    in_order = sets.select("digest", "n", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree")) \
        .select("tree", "digest", "n", F.expr(f"concat(substring(signature, tree * {step} + 1), "
                                              f"substring(signature, 1, tree * {step}))").alias("ordered")) \
        .repartitionByRange(tasks, "tree", "ordered", "digest").sortWithinPartitions("tree", "ordered", "digest")
    near = checkpoint_cut(in_order.mapInArrow(members, "region long, digest long"))

    examples = near.select("digest").distinct().join(sets, "digest").select("digest", "example.*")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    texts = texts.join(examples, F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("content"))) \
        .select("digest", "text")
    links = near.join(texts, "digest").groupBy("region").applyInArrow(
        lambda table: confirmed(table, words), "a long, b long")
    labels = components(links, checkpoint_cut)

    groups = sets.select("digest", "least").join(labels.withColumnRenamed("node", "digest"), "digest") \
        .select("digest", "least", "label")
    smallest = groups.groupBy("label").agg(F.min("least").alias("component"))
    linked = groups.join(smallest, "label").select("digest", "component")
    alone = sets.join(linked, "digest", "left_anti").select("digest", F.col("least").alias("component"))
    found = marked.where("n > 0").join(linked.unionByName(alone), "digest").select("id", "n", "component") \
        .unionByName(marked.where("n = 0").select("id", "n", F.col("id").alias("component")))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def document_forest(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return forest_groups(read_table(spark, location, "documents"))
