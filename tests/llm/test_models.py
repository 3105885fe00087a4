"""Held-out accuracy of the trained operators, and the whole pipeline on small tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ingot.llm import language_id, queries, quality_classifier
from tests.llm.samples import ODD, frame


def test_quality_classifier_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = queries.quality_scores(spark, folder)
    assert scored.count() == queries.table(spark, folder, "documents").count()
    rows = scored.where("held_out").join(queries.table(spark, folder, "labels"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) >= 0.95


def test_languages_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = queries.table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) >= 0.97


def test_models_handle_odd_rows_and_missing_labels(spark):
    docs = frame(spark, ODD, score="'x'", words="1", lang_pred="2")
    none = docs.where("false").selectExpr("doc_id", "1 as label")
    rows = quality_classifier.score_quality(docs, quality_classifier.train(docs, none)).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs, none)).collect()} == {"und"}
    model = language_id.train(docs, docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 'aa', 'bb') as label"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert {found[i] for i in range(4)} == {"und"} and found[4] in ("aa", "bb")


def test_pipeline_stages_take_what_the_last_kept(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    docs = queries.table(spark, folder, "documents")
    before = None
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        after = spark.read.parquet(str(tmp_path / str(i)))
        ids = {r.doc_id for r in after.select("doc_id").distinct().collect()}
        if i < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
        else:
            assert ids == before
        assert before is None or ids <= before
        docs, before = after, ids
    assert before
    good = queries.table(spark, folder, "labels").where("quality = 1 and toxic = 0").join(
        queries.table(spark, folder, "documents").where(F.length("text") > 400), "doc_id")
    assert len({r.doc_id for r in good.collect()} & before) > 0.75 * good.count()
