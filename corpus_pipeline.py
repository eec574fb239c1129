"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of the session, the documents that the stage before
kept and the folder of the other tables.  :func:`run` writes every stage's
result to the shared folder and hands the stored table on, so that a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotline.llm import byte_bpe, exact_dedup, ngram_join, queries, source_mixing, toxicity
from spotline.llm.scratch import quoted, stored

#: Part of all tokens that the mixture takes; what over-represented sources have beyond it is left out.
MIXTURE_SHARE = 0.9

#: Documents that go to Python at once; tasks of all stages share the executors' memory.
TEXTS_AT_ONCE = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain finds toxic; low quality alone is no reason."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    chain = toxicity.fit_on_labels(docs, labels)
    return toxicity.classify(docs, chain).where("not is_toxic").select(*map(quoted, docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the mixture by domain, language and source, each document once at most."""
    domain = "domain"
    while domain in docs.columns:
        domain += "_"
    named = docs.withColumn(domain, source_mixing.text_domain(F.col("text")))
    return source_mixing.mix_sources(named, (domain, "lang", "source"), share=MIXTURE_SHARE,
                                     epochs=1).select(*map(quoted, docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to the text's bytes."""
    digest = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    texts = docs.select("doc_id", "lang", "source", "text", digest.alias("text_sha256"))
    encoded = stored(byte_bpe.encode_text(texts, queries.rank_file()), "token-ids")
    whole = F.sha2("decoded", 256) == F.col("text_sha256")
    return stored(byte_bpe.decode_ids(encoded, queries.rank_file()).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"), whole.alias("round_trip")),
        "checked-token-ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name, TEXTS_AT_ONCE)
    return docs
