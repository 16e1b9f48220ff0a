"""The whole pipeline on the small tables, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from regulus.llm import ngram_join, quality
from regulus.llm.storage import stored


@pytest.fixture(scope="module")
def stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in pipeline.STAGES:
        docs.append(stored(stage(spark, docs[-1], folder), "test"))
    return folder, docs


def test_each_stage_takes_effect(spark, stages):
    folder, docs = stages
    assert all(d.columns == docs[0].columns for d in docs[:-1])
    counts = [d.count() for d in docs[:-1]]
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.where("quality = 1").join(docs[0].select("doc_id"), "doc_id")
    assert good.join(docs[1], "doc_id").count() >= 0.97 * good.count()
    bad = labels.where("quality = 0").join(docs[0].select("doc_id"), "doc_id")
    assert bad.join(docs[1], "doc_id").count() <= 0.1 * bad.count()
    assert docs[5].select("doc_id").distinct().count() == counts[4]
    assert docs[4].where(F.col("text").rlike("AKIA[A-Z0-9]{14}")).count() == 0


def test_copies_with_scattered_changes_are_dropped(spark):
    # Made up for the test: 20 of 1,000 words differ.
    words = [f"w{i}" for i in range(1000)]
    other = ["new" if i % 50 == 25 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, "something else")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in pipeline.keep_one_copy(spark, docs, "").collect()) == [1, 3]
    assert {r["component_id"] for r in ngram_join.link_texts(docs).collect()} == {1, 2, 3}


def test_stages_tell_rows_with_one_id_apart(spark, tmp_path):
    # Made up for the test.
    good, bad = "a fine sentence about rivers and hills", "buy buy cheap pills now now"
    passage = " ".join(f"p{i}" for i in range(40))
    frame = lambda texts: spark.createDataFrame([(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long")
    texts = lambda docs: sorted((str(r["doc_id"]), r["text"]) for r in docs.collect())

    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = frame([(1, good), (2, bad), (None, good), (None, bad), (None, bad)])
    assert texts(pipeline.keep_good_text(spark, docs, str(tmp_path))) == [("1", good), ("None", good)]
    docs = frame([(5, good), (5, good), (5, good), (None, good), (None, bad), (None, bad), (7, "")])
    assert texts(pipeline.keep_one_copy(spark, docs, "")) == [("5", good), ("7", ""), ("None", bad)]
    docs = frame([(5, f"a {passage}"), (5, f"b {passage}"), (None, "c"), (None, "d"), (6, "e"), (6, "e")])
    assert texts(pipeline.cut_repeated_passages(spark, docs, "")) == [("5", "a"), ("5", "b"), ("6", "e"), ("6", "e"), ("None", "c"), ("None", "d")]


def test_top_k_draws_the_heaviest(spark):
    rows = spark.createDataFrame([(i, float(i % 100) * 50) for i in range(1000)], "id long, log_weight double")
    kept = quality.gumbel_top_k(rows, 95).collect()
    assert len(kept) == 95 and min(r["log_weight"] for r in kept) >= 90 * 50
    assert quality.gumbel_top_k(rows, 0).count() == 0
    assert quality.gumbel_top_k(rows, 5000).count() == 1000


def test_odd_rows(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some words here"), (3, "some words here"), (3, "some words here")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1, 0), (3, None, 0), (None, 1, 0), (9, 0, 0)], "doc_id long, quality int, id int")
    assert sorted(str(r["doc_id"]) for r in quality.select_documents(docs, labels).collect()) == ["3", "3", "None"]
    assert quality.select_documents(docs, labels.limit(0)).count() == 3
    assert quality.select_documents(docs.limit(0), labels).count() == 0


def test_columns_with_inner_names_and_odd_rows(spark, tmp_path):
    # Made up for the test: columns named like those inside the stages, and a fake key.
    key = "AKIA" + "ABCD" * 5
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [None, "", "short", f"my {key} here", f"x {passage}", f"y {passage}", "short", "long " * 30_000]
    names = ("row", "blob", "findings", "file", "at", "grams", "ratio", "component_id", "id", "path", "text_2 x")
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, t, None if t is None else len(t), *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)], schema)
    spark.createDataFrame([(2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {"quality": range(2, 8), "near copies": [0, 1, 2, 3, 4, 7], "repeated passages": range(8), "secrets": range(8)}
    for name, stage in pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            got = stage(spark, table, str(tmp_path))
            assert got.columns == docs.columns
            rows = {r["doc_id"]: r for r in got.collect()}
            if table is docs:
                assert all(r[n] == f"{n}{i}" for i, r in rows.items() for n in names)
                assert name == "quality" and 2 in rows and 0 not in rows or sorted(rows) == list(kept[name])
            else:
                assert not rows
            if table is docs and name == "secrets":
                assert rows[3]["text"] == "my <secret> here" and rows[0]["text"] is None
            if table is docs and name == "repeated passages":
                assert rows[4]["text"] == "x" and rows[5]["text"] == "y"
    assert pipeline.pack_sequences(spark, docs, "").select("doc_id").distinct().count() == 8
