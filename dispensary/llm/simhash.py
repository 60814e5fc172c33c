"""Near-duplicate documents by SimHash fingerprints, found by ball hashing that meets in the middle.

Two fingerprints at most r bits apart have a value half-way between them. So
every fingerprint emits all values within r // 2 bits of its own, and those that
meet on a value are compared. An odd r leaves one bit over: the fingerprint is
then emitted once for each of a few blocks of its bits with that block blanked
out, as at least one of the differing bits must lie in some block.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.graph import components
from dispensary.llm.common import annotate, read_table
from dispensary.sources.snapshot import checkpoint_cut

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
BLOCKS = 3
KEYS_PER_TASK = 2_000_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A bit is set where more than half the shingles' XXH64 values have it set.
    A text of fewer words is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[min(words, len(found)) - 1:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start:start + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big")


def meeting_keys(prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint (a row), the values on which it meets all others within ``most_bits``."""
    half, odd = divmod(most_bits, 2)
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int) if odd else np.array([0, 0])
    columns = []
    for block in range(len(edges) - 1):
        hidden = list(range(edges[block], edges[block + 1]))
        kept = [b for b in range(64) if b not in hidden]
        mask = np.uint64(sum(1 << b for b in kept))
        mark = np.uint64(block << hidden[0] if hidden else 0)  # the blank bits tell the blocks apart
        flips = [sum(1 << b for b in some) for k in range(half + 1) for some in combinations(kept, k)]
        columns.append(((prints & mask) | mark)[:, None] ^ np.array(flips, dtype=np.uint64)[None, :])
    return np.concatenate(columns, axis=1)


def linked(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among fingerprints, each tree's members tied to its first one.

    A search from each fingerprint in turn compares only with those not yet
    reached, so a dense group costs little more than its size.
    """
    left, found = np.sort(prints), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        border = [root]
        while border and len(left):
            near = np.bitwise_count(left ^ border.pop()) <= most_bits
            if near.any():
                border.extend(left[near])
                found.extend((int(root), int(x)) for x in left[near])
                left = left[~near]
    return found


def links_of_keys(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Links between the fingerprints that share a key, as distinct pairs that connect all there is to connect."""
    order = np.argsort(keys)
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    first = starts[sizes == 2]
    a, b = prints[first], prints[first + 1]
    near = np.bitwise_count(a ^ b) <= most_bits
    pairs = [np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]], axis=1)]
    larger = [pair for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist())
              for pair in linked(prints[s:s + n], most_bits)]
    pairs.append(np.array(larger, dtype=np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(pairs), axis=0)


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints ``fp`` that connect all those within ``most_bits``."""

    def emit(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.column(0).slice(start, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
                keys = meeting_keys(part, most_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)),
                     pa.array(np.repeat(part, keys.shape[1]).view(np.int64))], ["key", "fp"])

    def meet(batches):
        held = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if held:
            pairs = links_of_keys(*map(np.concatenate, zip(*held)), most_bits).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    per_print = meeting_keys(np.zeros(1, dtype=np.uint64), most_bits).shape[1]
    default = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(default, prints.count() * per_print // KEYS_PER_TASK)
    return prints.select("fp").mapInArrow(emit, "key long, fp long").repartition(tasks, "key") \
        .mapInArrow(meet, "a long, b long").distinct()


def grouped(docs: DataFrame, id_col: str, text_col: str, words: int, most_bits: int) -> DataFrame:
    """(id, content, fp, component_id, keeper) of every row of ``docs``.

    ``content`` is a hash of the text, and ``keeper`` says whether the row is
    the one of its group with the smallest id (and content, among equal ids).
    """
    marked = annotate(docs.select(id_col, text_col, F.xxhash64(text_col).alias("content")), [text_col],
                      "fp long", [pa.int64()],
                      lambda: lambda texts: [np.array([fingerprint(t, words) for t in texts],
                                                      dtype=np.uint64).view(np.int64)])
    prints = checkpoint_cut(marked.df.select(F.col("in0").alias("id"), F.col("in2").alias("content"), "fp"))
    firsts = checkpoint_cut(prints.groupBy("fp").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "content")).alias("first")))
    labels = components(near_links(firsts, most_bits), checkpoint_cut)
    groups = firsts.join(labels.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("label", "fp").alias("label"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("kept"))
    members = groups.join(smallest, "label").select("fp", "kept")
    return prints.join(members, "fp").select(
        "id", "content", "fp", F.col("kept.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("content") == F.col("kept.content"))).alias("keeper"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every row: 16 hex digits, and the smallest id reachable by links.

    Texts without words (missing ones too) have fingerprint zero and are linked
    like any other. Repeated rows stay. A row without an id keeps its null and
    gets its group's smallest id; an empty table gives an empty result.
    """
    return grouped(docs, id_col, text_col, words, most_bits).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` of which no near-duplicate has a smaller id; exactly one stays of each group.

    Where the row that stays is repeated, one of its copies does.
    """
    groups = grouped(docs, id_col, text_col, words, most_bits)
    kept = [f"in{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*kept)
    key, text = (F.col(kept[docs.columns.index(c)]) for c in (id_col, text_col))
    rows = rows.withColumn("hash", F.xxhash64(text))
    gone = groups.where("not keeper").select("id", "content").distinct()
    left = rows.join(gone, key.eqNullSafe(F.col("id")) & (F.col("hash") == F.col("content")), "left_anti")
    copies = groups.where("keeper").groupBy("id", "content").count().where("count > 1")
    if not copies.isEmpty():
        left = left.dropDuplicates([kept[docs.columns.index(id_col)], "hash"])
    return left.select(*kept).toDF(*docs.columns)


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, location, "documents"))
