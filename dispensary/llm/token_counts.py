"""Token counts of whole texts, merging only what is not one token already.

Which vocabulary strings are one token by themselves is established once, by
encoding each of them. A text is split the way the tokenizer splits it before
merging; every part that is such a string counts as one, and only the others go
through the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dispensary.llm.common import annotate, read_table
from dispensary.llm.encoding import MOST_CACHED_CHARS, tokenizer_path, tokenizer_text

MOST_TOKENS = 1024

#: The split pattern of byte-level BPE tokenizers.
PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: White space, in Unicode's sense. Splits at it come before all others, and hold whatever the letters are.
BLANK = "\t-\r \x85\xa0  -     　"
CHUNKS = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
SETTLED = "ɐ"  # below it no character changes its class between versions of Unicode


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings that are one part before merging and one token after it."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    texts = {tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())}
    texts = [t for t in texts - special if t and max(t) < SETTLED and PRETOKENS.fullmatch(t)
             and PRETOKENS.match(t)[0] == t]
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, found) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens as the tokenizer gives them, special strings inside texts included."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = whole_tokens(self.tokenizer) if whole is None else whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}
        self.chars = 0

    def learn(self, chunks: list[str]) -> None:
        """Counts for new stretches between white space: whole tokens directly, the rest by merging."""
        merged: list[tuple[str, str]] = []
        for chunk in chunks:
            parts = PRETOKENS.findall(chunk) if max(chunk) < SETTLED else [chunk]
            rest = [p for p in parts if p not in self.whole]
            self.known[chunk] = len(parts) - len(rest)
            merged.extend((chunk, p) for p in rest)
            self.chars += len(chunk)
        found = self.tokenizer.encode_batch_fast([p for _, p in merged], add_special_tokens=False)
        for (chunk, _), encoded in zip(merged, found):
            self.known[chunk] += len(encoded.ids)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.chars > MOST_CACHED_CHARS:
            self.known, self.chars = {}, 0
        chunks = CHUNKS.findall(text)
        if new := set(chunks).difference(self.known):
            self.learn(list(new))
        return sum(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str, whole: frozenset[str]) -> TokenCounter:
    """One counter for each Python worker, so that what it has met stays known from task to task."""
    return TokenCounter(tokenizer_json, whole)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row; a missing text has none of either."""
    content = tokenizer_text(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(Tokenizer.from_str(content))))
    counted = annotate(docs.select(id_col, text_col), [text_col], "n_tokens long", [pa.int64()],
                       lambda: lambda texts: [list(map(token_counter(*shared.value).count, texts))])
    return counted.df.select(F.col("in0").alias(id_col),
                             F.coalesce(F.octet_length("in1"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens")


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, location, "documents"), tokenizer_path("byte_bpe_50k.json")) \
        .withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
