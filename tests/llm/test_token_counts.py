from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dispensary.llm import token_counts
from dispensary.llm.encoding import tokenizer_path, tokenizer_text
from tests.llm.conftest import ODD_TEXTS

PATH = tokenizer_path("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = token_counts.TokenCounter(tokenizer_text(PATH))


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="ab'stS \n\t\x1c\x85\xa0́ é.,3½ ", max_size=80))
def test_counts_equal_the_library(text):
    assert COUNTER.count(text) == library_count(text)


def test_most_of_the_vocabulary_is_proven_whole():
    assert len(COUNTER.whole) > 45_000
    assert all(library_count(t) == 1 for t in list(COUNTER.whole)[::50])


def test_table(table):
    found = token_counts.count_tokens(table(ODD_TEXTS), PATH).collect()
    assert {(r.doc_id, r.n_bytes, r.n_tokens) for r in found} == {
        (i, len((t or "").encode()), library_count(t)) for i, t in enumerate(ODD_TEXTS)}
    assert token_counts.count_tokens(table(["x"]).where("false"), PATH).collect() == []
