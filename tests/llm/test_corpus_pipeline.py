"""The pipeline's stages on odd rows: nulls, repeated rows, clashing names, an empty table. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, step int, _hash long"


@pytest.fixture(scope="module")
def docs(spark):
    story = " ".join(f"word{i}" for i in range(60))
    texts = {1: story, 2: story, 3: story + " more", 4: "write to ann@mail.example", 5: None, 6: "", 7: "you grobnik " * 5, None: "no id", 8: " ".join(f"other{i}" for i in range(900))}
    rows = [(i, t, None, "x", len(t or ""), "s", 1, None) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(7, 0, 1), (1, 1, 0), (4, 1, 0), (8, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df) -> list:
    return sorted((r["doc_id"] or 0 for r in df.select("doc_id").collect()))


@pytest.mark.parametrize(("name", "kept"), [("exact copies", [0, 1, 3, 4, 4, 5, 7, 8]), ("near copies", [0, 1, 4, 4, 5, 6, 7, 8]), ("personal data", [0, 1, 2, 3, 4, 4, 5, 6, 7, 8])])
def test_stages_keep_what_they_should(spark, docs, data_dir, name, kept):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert found.columns == docs.columns
    assert ids(found) == kept


def test_personal_data_is_masked_in_place(spark, docs, data_dir):
    found = corpus_pipeline.mask_personal(spark, docs, data_dir).filter("doc_id = 4").collect()
    assert [(r["text"], r["n_chars"], r["spans"]) for r in found] == [("write to [EMAIL]", 16, "s")] * 2


def test_toxic_documents_go(spark, docs, data_dir):
    found = corpus_pipeline.drop_toxic(spark, docs, data_dir)
    assert found.columns == docs.columns and {1, 4, 8} <= {*ids(found)}


def test_packing_places_every_document(spark, docs, data_dir):
    found = corpus_pipeline.pack(spark, docs, data_dir)
    assert {*ids(found)} == {*ids(docs)}
    assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, docs, data_dir, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.filter("false"), data_dir).count() == 0
