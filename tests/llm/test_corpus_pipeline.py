"""The corpus pipeline end to end on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_pass_on_what_they_keep(spark, tmp_path):
    rng = random.Random(9)

    def prose(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    passage = prose(40)
    texts = [prose(60) for _ in range(40)]
    texts += [texts[0], texts[1] + " x", "short", None, f"{prose(30)}\n{passage}\n{prose(30)}"]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        order = [r.doc_id for r in out.collect()]
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == {*range(42), 44} and left[1] == {*range(40), 44} and left[2] == set(range(40)) >= left[3]
    digests = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in digests] == order != sorted(order) and set(order) == left[3]
