"""Packing tokenized documents into training sequences, by bulk-synchronous best fit.

Documents longer than a sequence are cut into full pieces and a rest. Pieces
are placed from long to short, each into the smallest gap that holds it. All
pieces of one length act at once: the sorted gaps are swept for the next size
that fits, rank decides which piece gets which of the equal gaps, gaps are
updated, and the sweep repeats until every piece lies somewhere.

Pieces of one length are interchangeable, and so are gaps of one size. The sweeps
therefore work on runs of equal gaps and never see single documents: their
input is a count for each length, at most ``capacity`` numbers however many
documents there are. The pieces themselves stay distributed, get their rank
among those of their length, and look up the run that this rank falls into.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_left, insort
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.llm.common import read_table
from dispensary.llm.encoding import tokenizer_path, tokenizer_text, word_encoder
from dispensary.sources.snapshot import checkpoint_cut

CAPACITY = 4096
RANK_GROUPS = 1024


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = True,
                 id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, token_ids]) of every whole text, ended by ``end_id``.

    Missing texts count as empty, so that every row of ``docs`` gives at least one piece.
    ``carry`` names text columns of ``docs`` that each piece repeats.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def run(batches):
        encoder, end = word_encoder(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            carried = zip(*(c.to_pylist() for c in batch.columns[2:])) if carry else repeat(())
            for doc_id, text, more in zip(batch.column(0).to_pylist(), batch.column(1), carried):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *more, part)[:len(names)])
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + "".join(f", {c} string" for c in carry) \
        + ", token_ids binary" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * len(carry), pa.binary()]
    return docs.select(F.col(id_col).cast("long"), text_col, *carry).mapInArrow(run, schema)


def sweep(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: (length, first rank, pieces, first sequence, offset).

    Each entry puts that many pieces, by rank, into consecutive sequences at one offset.
    """
    placed, sequences = [], 0
    sizes: list[int] = []  # gap sizes in use, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # by gap size: (first sequence, sequences)

    def add(gap, first, many):
        if gap:
            if gap not in runs:
                insort(sizes, gap)
                runs[gap] = []
            heapq.heappush(runs[gap], (first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # nothing fits: open as many sequences as these pieces fill
                new = -(-left // (capacity // length))
                add(capacity, sequences, new)
                sequences += new
                continue
            gap = sizes[at]
            first, many = heapq.heappop(runs[gap])
            if not runs[gap]:
                del runs[gap], sizes[at]
            taken = min(left, many)
            placed.append((length, rank, taken, first, capacity - gap))
            add(gap - length, first, taken)
            if many > taken:
                add(gap, first + taken, many - taken)
            rank, left = rank + taken, left - taken
    return placed


def best_fit(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with sequence_id and offset, from their ``length`` column (1 to ``capacity``).

    ``order`` names columns that tell the pieces apart; rows equal in all of them
    still get places of their own. ``pieces`` should be stored, as it is read twice.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    places = np.array(sweep(counts, capacity), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(places[np.lexsort((places[:, 1], places[:, 0]))])

    def look_up(batches):
        table = shared.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(keys, length << 48 | rank, "right") - 1
            kept = [i for i, name in enumerate(batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(table[run, 3] + rank - table[run, 1]),
                 pa.array(table[run, 4])], [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])

    # A length that very many pieces share is ranked in groups, whose sizes give each group's first rank.
    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)))
    sizes = dealt.groupBy("length", "dealt").count()
    earlier = Window.partitionBy("length").orderBy("dealt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "dealt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    ranked = dealt.withColumn("place", F.row_number().over(Window.partitionBy("length", "dealt").orderBy(*order))) \
        .join(firsts, ["length", "dealt"]) \
        .select(*pieces.columns, (F.col("first") + F.col("place") - 1).alias("rank"))
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(look_up, f"{fields}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, n_tokens, token_ids, doc_ids): the training sequences themselves."""
    placed = best_fit(checkpoint_cut(token_pieces(docs, tokenizer, end_id, capacity)), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids", "doc_id")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"))


def pack(docs: DataFrame, end_id: int = 1, capacity: int = CAPACITY, carry: tuple[str, ...] = ()) -> DataFrame:
    """Where every piece of every document lies: its ids' checksum, sequence and offset, and the ``carry`` columns."""
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id, capacity, with_ids=False, carry=carry)
    return best_fit(checkpoint_cut(pieces), capacity)


def document_packing(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens."""
    return pack(read_table(spark, location, "documents"))
