"""The whole pipeline on a small folder of tables made up for the test."""

import random

import corpus_pipeline
from trainscope.session import materialize


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    line = text(12)
    item = text(40)
    clean = {i: text(150) for i in range(40)}
    texts = dict(clean)
    texts[100] = clean[1] + " one more"
    texts[101] = text(100) + f"\n{line}\n"
    texts[102] = text(100) + f"\n{line}\n"
    texts[103] = text(60) + " " + item
    texts[104] = "too short"
    texts[105] = None
    rows = [(d, t, "en", "src", len(t or "")) for d, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(d, 1, 0) for d in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == [tuple(c.split(" ")) for c in columns.replace("long", "bigint").split(", ")]
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(left[0]) == set(texts) - {104, 105}
    assert line in left[1][101] and line not in left[1][102]
    assert set(left[1]) - set(left[2]) == {100}
    assert set(left[2]) - set(left[3]) == {103}
    assert set(left[3]) == set(clean) | {101, 102}

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left[3])


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(90))
    rows = [(None, long), (None, long), (1, long + " x"), (1, long + " x"), (2, None), (3, "\n \n"), (4, long * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (None, "w1 w2")], "item_id long, text string")
    for name, table in (("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        kept = [r["doc_id"] for r in stage(spark, docs, str(tmp_path)).collect()]
        assert kept.count(None) >= 2 and kept.count(1) >= 2, name  # copies without a new id stay, alike


def test_run_hands_each_result_on(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1,), (2,), (3,)], "doc_id long").write.parquet(f"{tmp_path}/documents.parquet")
    stages = [("odd", lambda s, docs, _: docs.where("doc_id % 2 = 1")), ("large", lambda s, docs, _: docs.where("doc_id > 1"))]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert [r[0] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [3]
