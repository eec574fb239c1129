"""The whole pipeline on odd, repeated and missing documents."""

import os

import pytest

import corpus_pipeline

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


def written(docs, folder, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_repeated_rows_stay_once_and_every_text_decodes(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60)
    docs = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as bigint) as doc_id", *docs.columns[1:]))
    docs = docs.selectExpr("*", "'x' as domain", "1 as `a.b`", "2 as _text")
    got = corpus_pipeline.run(spark, written(docs, tmp_path, spark.read.parquet(f"{odd_dir}/labels.parquet"))).collect()
    assert 0 < len(got) <= 60 and all(r.round_trip for r in got)
    assert len({tuple(r.ids) for r in got}) == len(got)


def test_stages_keep_the_columns_and_take_effect(spark, tmp_path):
    """Documents made up for the test: two with equal texts, one near copy, and no labels."""
    words = [f"word{k}" for k in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[:199])), (4, "something else"), (5, None)]
    docs = spark.createDataFrame([(*r, "en", "web", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    place = written(docs, tmp_path, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    kept = {"toxicity": {1, 2, 3, 4, 5}, "exact_dedup": {1, 3, 4, 5}, "near_dedup": {1, 4, 5}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, place)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert {r.doc_id for r in docs.collect()} == kept.get(name, {1, 4, 5}) or name == "source_mixing"
    empty = written(docs.limit(0), tmp_path / "empty", spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert corpus_pipeline.run(spark, empty).count() == 0
