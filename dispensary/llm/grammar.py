"""Token-id files compressed by a grammar, with random access.

Documents are tokenized and cut, in order of their ids, into shards of a few
million tokens. Each shard is compressed by Re-Pair: pairs of neighbouring
symbols that occur often are replaced by new symbols, round after round, until
no pair occurs often enough. A shard is one row of a Parquet table:

    shard         number, ascending with the documents' ids
    n_tokens      tokens in the shard
    doc_ids       the documents in it, and doc_starts, each one's first token
    first_rule    the smallest symbol that is not a token id
    rules         (left, right) symbol of each new symbol, little-endian uint32
    rule_lengths  tokens that each new symbol stands for, uint32
    symbols       the compressed sequence, uint32
    marks         tokens before every 1024th symbol, uint64: a reader finds any
                  token by searching these and expands only the symbols around it
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.llm.common import new_folder, read_table
from dispensary.llm.encoding import tokenizer_path, tokenizer_text, word_encoder

SHARD_TOKENS = 2_000_000
LEAST_USES = 16
MARK_EVERY = 1024
HALF, RIGHT = np.uint64(32), np.uint64(0xFFFFFFFF)
SHARD = ("shard long, n_tokens long, doc_ids array<long>, doc_starts array<long>, first_rule long, "
         "rules binary, rule_lengths binary, symbols binary, marks binary")


def pairs_to_replace(keys: np.ndarray, least_uses: int) -> tuple[np.ndarray, np.ndarray]:
    """The frequent pairs among ``keys`` (left << 32 | right), and those to replace now; both sorted.

    The most frequent pairs are chosen first. A symbol that begins a chosen pair
    may not end another, so that chosen pairs never overlap and their counts hold.
    """
    ordered = np.sort(keys)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    often = counts >= least_uses
    pairs, counts = ordered[starts[often]], counts[often]
    apart = pairs >> HALF != pairs & RIGHT
    pairs, counts = pairs[apart], counts[apart]
    begins, ends, chosen = set(), set(), []
    order = np.argsort(-counts, kind="stable")
    left, right = (pairs[order] >> HALF).tolist(), (pairs[order] & RIGHT).tolist()
    for i, a, b in zip(order.tolist(), left, right):
        if a not in ends and b not in begins:
            begins.add(a)
            ends.add(b)
            chosen.append(i)
    return pairs, pairs[np.sort(np.array(chosen, dtype=np.int64))]


def may_be_among(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether each key may be one of ``pairs``: never a false no, now and then a false yes."""
    def cell(x):
        return (x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)

    table = np.zeros(1 << 22, dtype=bool)
    table[cell(pairs)] = True
    return table[cell(keys)]


def compress(ids: np.ndarray, first_rule: int, least_uses: int = LEAST_USES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (rules, rule_lengths, symbols) of a sequence of token ids below ``first_rule``.

    A pair that is not frequent can never become so, as replacing others only
    takes occurrences away. So each round counts only the pairs that were
    frequent in the round before or hold one of its new symbols.
    """
    symbols, rules, lengths = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)], np.zeros(0, np.uint32)
    places = np.arange(len(symbols) - 1)
    while len(places):
        keys = symbols[places].astype(np.uint64) << HALF | symbols[places + 1]
        frequent, chosen = pairs_to_replace(keys, least_uses)
        if not len(chosen):
            break
        often = may_be_among(keys, frequent)
        places, keys = places[often], keys[often]
        new = np.stack([chosen >> HALF, chosen & RIGHT], axis=1).astype(np.uint32)
        begins, ends = np.zeros((2, int(symbols.max()) + 1), dtype=bool)
        begins[new[:, 0]], ends[new[:, 1]] = True, True
        near = np.flatnonzero(begins[symbols[places]] & ends[symbols[places + 1]])
        rule = np.minimum(np.searchsorted(chosen, keys[near]), len(chosen) - 1)
        same = chosen[rule] == keys[near]
        at, rule = places[near[same]], rule[same]
        symbols[at] = first_rule + len(lengths) + rule
        open_, kept = np.zeros(len(symbols), dtype=bool), np.ones(len(symbols), dtype=bool)
        open_[places], open_[at], open_[np.maximum(at, 1) - 1] = True, True, True
        kept[at + 1] = False
        symbols, places = symbols[kept], np.flatnonzero(open_[kept][:-1])
        lengths = np.concatenate([lengths, token_counts(new, first_rule, lengths).sum(axis=1, dtype=np.uint32)])
        rules.append(new)
    return np.concatenate(rules), lengths, symbols


def token_counts(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    """How many tokens each symbol stands for."""
    known = np.concatenate([np.ones(1, np.uint32), lengths])
    return known[np.where(symbols < first_rule, 0, symbols.astype(np.int64) - first_rule + 1)]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The token ids that a sequence of symbols stands for."""
    while (made := symbols >= first_rule).any():
        ends = np.cumsum(made + 1)
        parts = np.repeat(symbols, made + 1)
        rule = rules[symbols[made] - first_rule]
        parts[ends[made] - 2], parts[ends[made] - 1] = rule[:, 0], rule[:, 1]
        symbols = parts
    return symbols


def expand_long(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The same for a long sequence: each rule is expanded once, and its tokens are copied to wherever it stands."""
    made = expand(np.arange(first_rule, first_rule + len(rules), dtype=np.uint32), rules, first_rule)
    tokens = np.concatenate([np.arange(first_rule, dtype=np.uint32), made])
    sizes = np.concatenate([np.ones(first_rule, np.int64), lengths])
    size = sizes[symbols]
    shift = (np.cumsum(sizes) - sizes)[symbols] - (np.cumsum(size) - size)
    return tokens[np.repeat(shift, size) + np.arange(size.sum())]


def tokens_at(shard: dict, start: int, length: int) -> np.ndarray:
    """``length`` token ids of a shard from ``start`` on, expanding only the symbols around them."""
    marks = np.frombuffer(shard["marks"], "<u8")
    symbols = np.frombuffer(shard["symbols"], "<u4")
    first = int(np.searchsorted(marks, start, "right")) - 1
    last = int(np.searchsorted(marks, start + length, "left"))
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    near = expand(symbols[first * MARK_EVERY:last * MARK_EVERY], rules, shard["first_rule"])
    skip = start - int(marks[first])
    return near[skip:skip + length]


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS, least_uses: int = LEAST_USES) -> None:
    """Tokenize every whole text, end it with ``end_id``, and write the shards to ``folder``.

    Missing texts count as empty, rows without an id come first, and repeated
    rows are all written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def shard(number, doc_ids, texts, size):
        ids = np.frombuffer(b"".join(texts), "<u4")
        first_rule = max(size, end_id + 1)
        starts = np.cumsum([0] + [len(t) // 4 for t in texts[:-1]])
        rules, lengths, symbols = compress(ids, first_rule, least_uses)
        before = np.cumsum(token_counts(symbols, first_rule, lengths), dtype=np.uint64)
        marks = np.concatenate([[0], before[MARK_EVERY - 1:-1:MARK_EVERY]]).astype("<u8")
        return [number, len(ids), doc_ids, starts, first_rule, *(x.tobytes() for x in (rules, lengths, symbols, marks))]

    def run(batches):
        encoder = word_encoder(shared.value)
        size = encoder.tokenizer.get_vocab_size()
        end = np.array([end_id], "<u4").tobytes()
        number, held, doc_ids, texts = TaskContext.get().partitionId() << 32, 0, [], []

        def done():
            row = shard(number, doc_ids, texts, size)
            return pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield done()
                    number, held, doc_ids, texts = number + 1, 0, [], []
        if texts:
            yield done()

    names = [part.split()[0] for part in SHARD.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 4]
    docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col) \
        .mapInArrow(run, SHARD).write.option("compression", "zstd").parquet(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, doc_id, shard_start, token_ids) of every document in the shards of ``folder``.

    ``shard_start`` is the document's first token in its shard, ``token_ids``
    its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand_long(np.frombuffer(row["symbols"], "<u4"), rules, np.frombuffer(row["rule_lengths"], "<u4"),
                                  row["first_rule"])
                ends = [*row["doc_starts"][1:], row["n_tokens"]]
                parts = [ids[a:b].tobytes() for a, b in zip(row["doc_starts"], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(parts), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["doc_starts"], pa.int64()), pa.array(parts, pa.binary())],
                    ["shard", "doc_id", "shard_start", "token_ids"])

    return spark.read.schema(SHARD).parquet(folder).mapInArrow(
        run, "shard long, doc_id long, shard_start long, token_ids binary")


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """(shard, before): the tokens of all earlier shards. One short row for each shard of millions of tokens."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(SHARD).parquet(folder).select("shard", "n_tokens") \
        .select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))


def token_file_index(spark: SparkSession, location: str, end_id: int = 2) -> DataFrame:
    """Write all documents as compressed token shards, read them back, and list where each document lies.

    ``ids_crc32`` is the checksum of the ids as read from the files.
    """
    folder = new_folder(spark, "token_shards")
    write_token_shards(read_table(spark, location, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id)
    found = read_documents(spark, folder).select(
        "shard", "doc_id", "shard_start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
    return found.join(shard_starts(spark, folder), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
