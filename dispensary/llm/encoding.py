"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

The tokenizers used here never join characters across white space, so a text's
ids are its words' ids in order. Words repeat far more often than they are new,
which makes a lookup per word several times faster than encoding the text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

SEPARATORS = re.compile("[\x1c-\x1f]")  # str.split() cuts at these, the tokenizers do not
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
MOST_CACHED_CHARS = 8_000_000


# How the tokenizers prepare a text. Words of the characters in SIMPLE are prepared here in the same way, which is
# several times faster, and only their parts are left to the tokenizer's merges.
PREPARATION = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}]
LATIN = "À-ÖØ-öø-įı-ſ"  # without İ, which becomes two characters in lower case
SIMPLE = re.compile(f"[!-;=-~{LATIN}]+")  # < may begin a special token
PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^a-z0-9{LATIN}]+")


class Parts(dict):
    """The ids of prepared parts of words, by part."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        shown = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: shown.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x180)}

    def __missing__(self, part: str) -> bytes:
        ids = [token.id for token in self.merge(part if part.isascii() else part.translate(self.letters))]
        self[part] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


def uncached_model(stated: dict) -> BPE:
    """The merges a tokenizer file states, without the library's own cache: no word or part is asked for twice."""
    options = {name: value for name, value in stated.items() if name not in ("type", "vocab", "merges") and value is not None}
    merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in stated["merges"]]
    return BPE(stated["vocab"], merges, cache_capacity=0, **options)


class Words(dict):
    """The ids of words, by word; each is looked up once, and learned where it is missing."""

    def __init__(self, learn: Callable[[Iterable[str]], None]):
        super().__init__()
        self.learn = learn

    def __missing__(self, word: str) -> bytes:
        self.learn((word,))
        return self[word]


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space and which drops it."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        stated = json.loads(tokenizer_json)
        if stated["model"].get("type") == "BPE":
            self.tokenizer.model = uncached_model(stated["model"])
        self.known = Words(self.learn)
        self.parts = Parts(self.tokenizer)
        self.chars = 0
        self.prepares = [stated["normalizer"], stated["pre_tokenizer"]] == PREPARATION \
            and all("<" in token["content"] for token in stated["added_tokens"])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        words = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        if self.chars > MOST_CACHED_CHARS:
            self.known.clear()
            self.parts.clear()
            self.chars = 0
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, new: Iterable[str]) -> None:
        others = []
        for word in new:
            self.chars += len(word)
            if self.prepares and word.isascii() and word.isalpha():  # one part, as most words are
                self.known[word] = self.parts[word.lower()]
            elif self.prepares and SIMPLE.fullmatch(word):
                self.known[word] = b"".join([self.parts[part] for part in PARTS.findall(word.lower())])
            else:
                others.append(word)
        if not others:
            return
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each Python worker, so that its words stay known from task to task."""
    return WordEncoder(tokenizer_json)


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, read once where the job starts and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
