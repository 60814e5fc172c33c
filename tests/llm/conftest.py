import pytest

ODD_TEXTS = [None, "", "  \n\t ", "one", "Two words", "!!! ??? ...", "Zoë's café — naïve coöperation",
             "a\x1cb\x1dc d　e", "<|endoftext|> 12345 don't <|startoftext|>x", "word " * 9000]


@pytest.fixture()
def table(spark):
    """A documents table from texts, with extra columns whose names the jobs also use."""

    def build(texts, ids=None, **columns):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "x", 1, *(c[n] for c in columns.values())) for n, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "fp string", "in0 int",
                                                      *(f"{c} string" for c in columns)])).repartition(3)

    return build
