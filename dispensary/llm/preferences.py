"""Chat formatting of preference pairs: one prompt, and a chosen and a rejected completion.

The turns that both conversations begin with become the prompt, rendered once.
What follows differs and becomes the two completions, whose parts say whether
they are trained on: the assistant's words and the end mark after them are,
everything else is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def shown(text: Column) -> Column:
    """A missing text is empty, and marks inside a text are spaced out so that they end no turn."""
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("|", " | ")))
    return F.coalesce(text, F.lit(""))


def parts(turn: Column) -> Column:
    """A turn as parts (text, trained)."""
    def part(text, trained):
        return F.struct(text.alias("text"), trained.alias("trained"))

    head = F.concat(F.lit(START), shown(turn["role"]), F.lit("\n"))
    trained = F.coalesce(turn["role"] == "assistant", F.lit(False))
    return F.array(part(head, F.lit(False)), part(F.concat(shown(turn["text"]), F.lit(END)), trained),
                   part(F.lit("\n"), F.lit(False)))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, prompt_turns, prompt, chosen, rejected) for every conversation in either table.

    Both tables have the columns turn, role and text. ``chosen`` and ``rejected``
    are arrays of (text, trained); they are empty where a conversation ends
    inside the common turns or is missing from its table. Repeated rows are
    repeated turns, and rows without an id form one conversation.
    """
    def turns(df, is_chosen):
        return df.select(F.col(id_col).alias("id"), F.lit(is_chosen).alias("is_chosen"),
                         F.struct("turn", "role", "text").alias("said"))

    both = turns(chosen, True).union(turns(rejected, False)).groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("is_chosen"), F.col("said")))).alias("chosen"),
        F.array_sort(F.collect_list(F.when(~F.col("is_chosen"), F.col("said")))).alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    counted = both.withColumn("common", F.when(differs > 0, differs - 1).otherwise(F.size(same)))

    def rendered(column, first, many):
        return F.flatten(F.transform(F.slice(column, first, many), parts))

    after = F.col("common") + 1
    return counted.select(
        F.col("id").alias(id_col), F.col("common").alias("prompt_turns"),
        F.array_join(F.transform(rendered("chosen", F.lit(1), F.col("common")), lambda p: p["text"]), "").alias("prompt"),
        rendered("chosen", after, F.size("chosen")).alias("chosen"),
        rendered("rejected", after, F.size("rejected")).alias("rejected"))
