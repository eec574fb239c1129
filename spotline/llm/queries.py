"""Jobs over the corpus tables: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (byte_bpe, exact_dedup, html_text, language_id, line_templates, ngram_join, source_divergence, source_mixing,
               substring_dedup, toxicity, url_rules, vector_search)
from .scratch import stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Rules for the crawl: the first part is a host, the rest the beginning of a path.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return substring_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture by domain, language and source, with the epochs that use them."""
    docs = _table(spark, tables_dir, "documents").withColumn("domain", source_mixing.text_domain(F.col("text")))
    return source_mixing.mix_sources(docs).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines made from a template that recurs across documents."""
    return line_templates.drop_template_lines(_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and decision for low quality and toxicity of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_on_labels(docs, _table(spark, tables_dir, "labels"))
    return stored(toxicity.classify(docs, chain).drop("text"), "toxicity")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.equal_text_groups(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its group of near duplicates."""
    return ngram_join.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return stored(token_digests(stored(byte_bpe.encode_text(docs, rank_file()), "token-ids")), "token-digests")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Decode the column ids and replace it and the bytes by their number and digests."""
    return byte_bpe.decode_ids(encoded, rank_file()).select(
        *(c for c in encoded.columns if c != "ids"), F.size("ids").cast("bigint").alias("n_tokens"),
        byte_bpe.ids_digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return source_divergence.source_divergences(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out for evaluation."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return stored(language_id.detect_languages(docs.drop("lang"), model), "languages")
