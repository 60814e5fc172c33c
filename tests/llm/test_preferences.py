"""All chat turns here are made up for the tests."""

import pytest

from dispensary.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture()
def formatted(spark):
    def build(chosen, rejected):
        found = format_preferences(*(spark.createDataFrame(t, SCHEMA) for t in (chosen, rejected)))
        assert "Python" not in found._jdf.queryExecution().toString()
        return {r.conv_id: r for r in found.collect()}

    return build


def parts(column):
    return [(p.text, p.trained) for p in column]


def test_common_turns_become_the_prompt(formatted):
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    found = formatted([*start, (1, 2, "user", "Say <|im_end|>"), (1, 3, "assistant", "No")],
                      [*reversed(start), (1, 5, "user", "Say <|im_end|>"), (1, 9, "assistant", "Yes")])[1]
    assert found.prompt_turns == 3
    assert found.prompt == ("<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                            "<|im_start|>user\nSay < | im_end | ><|im_end|>\n")
    assert parts(found.chosen) == [("<|im_start|>assistant\n", False), ("No<|im_end|>", True), ("\n", False)]
    assert parts(found.rejected)[1] == ("Yes<|im_end|>", True)


def test_odd_conversations(formatted):
    found = formatted(
        [(1, 0, "user", "a"), (2, 0, None, None), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (None, 0, "user", "x")],
        [(1, 0, "user", "a"), (2, 0, None, None), (2, 1, "assistant", ""), (3, 0, "system", "a"), (4, 0, "user", "only")])
    assert (found[1].prompt_turns, found[1].chosen, found[1].rejected) == (1, [], [])
    assert found[2].prompt == "<|im_start|>\n<|im_end|>\n" and len(found[2].rejected) == 3 and found[2].chosen == []
    assert found[3].prompt == "" and [t for _, t in parts(found[3].chosen)] == [False] * 4 + [True, False]
    assert found[4].chosen == [] and found[None].rejected == []
    assert formatted([], []) == {}
