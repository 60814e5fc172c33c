import random

import corpus_pipeline


def test_all_stages_on_made_up_documents(spark, scratch):
    chance = random.Random(2)

    def words(n):
        return " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(n))

    passage, copied = words(20), words(60)
    texts = {1: words(50), 2: copied, 3: copied, 4: f"{words(30)} {passage} {words(30)}", 5: None, 6: "123 !", 7: words(5000), 8: "the end"}
    docs = [(i, t, None if i == 7 else "en", "x", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", passage), ("b", "the")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == {1, 2, 7, 8} and {r.lang for r in rows} == {"en"}
    assert sum(r.piece > 0 for r in rows if r.doc_id == 7) > 0
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 4096
