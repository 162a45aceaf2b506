"""The corpus pipeline on a few invented documents."""

import corpus_pipeline
from pyspark.sql import functions as F

from marketframe.llm import tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    # invented texts and contact data
    body = [" ".join(f"w{i}x{j % (7 + i)}" for j in range(60)) for i in range(12)]
    rows = [(i, f"{t} mail me.{i}@mail.example.com", "en", f"s{i % 3}", 0) for i, t in enumerate(body)]
    rows += [(50, rows[3][1], "en", "s0", 0), (51, None, "en", None, 0), (52, "12 ?", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = tables.kept(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns
        if name == "near_copies":
            assert sorted(r.doc_id for r in kept.collect()) == list(range(12))
    assert kept.where(F.col("text").contains("@")).count() == 0
    assert kept.where(F.length("text") != F.col("n_chars")).count() == 0
    last = corpus_pipeline.STAGES[4][1](spark, kept, str(tmp_path))
    assert last.count() == kept.count() and last.where("n_tokens <> size(ids)").count() == 0


def test_languages_are_filled_in(spark):
    # invented texts in two alphabets
    rows = [(i, ("ab ba cab bac " if i % 2 else "xyz zy xz zyx ") * 9 + str(i), None if i >= 40 else f"l{i % 2}", "s", 0) for i in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, None, None, None), (91, "12", "l1", None, None)], SCHEMA)
    out = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert out == {i: f"l{i % 2}" for i in range(60)}


def test_texts_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "one text", None, "s", 8), (2, "34", None, "s", 2), (None, "another", None, None, None)], SCHEMA)
    assert {r.text for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {"one text", "another"}


def test_stages_take_empty_tables_and_rows_without_an_id(spark):
    rows = [(None, "some words of a text", "en", None, 20), (None, None, None, "s", None)]
    for docs in (spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows, SCHEMA)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, "").collect()
