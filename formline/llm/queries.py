"""The package's jobs over a folder of Parquet tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    passages,
    quality,
    secret_scan,
    tokens,
    toxicity,
)

# Sources by domain, and the weight of each branch among its siblings; others weigh 1.
SOURCE_DOMAINS = {"crawl": [f"src{k}" for k in range(10)], "curated": [f"src{k}" for k in range(10, 20)]}
MIX_WEIGHTS = {("crawl",): 0.6, ("curated",): 0.4, ("crawl", "en"): 3.0, ("curated", "en"): 2.0}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document: counts and a digest of the known shapes, and all spans."""
    found = secret_scan.secret_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("spans")

    def count(kind: str):
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter(spans, lambda x: x["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(count(shape.kind) for shape in secret_scan.SHAPES),
        F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
        secret_scan.spans_text(spans).alias("spans"),
        count("entropy"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return near_duplicates.duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it holds."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, from a lexicon learnt on four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_levels() -> dict[str, Column]:
    """The mixing tree of ``documents``: domain, language, source."""
    domain = F.lit(None).cast("string")
    for name, sources in SOURCE_DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for a training mix as large as the corpus, with the epochs that read each."""
    mixed = mixing.mixture(_table(spark, data_dir, "documents"), mix_levels(), MIX_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", mixing.token_count(F.col("text")).alias("n_tokens"), "copies")


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a class-based language model learnt on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.text_scores(_table(spark, data_dir, "documents"), held_out)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, fitted on four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality.quality_scores(docs.select("doc_id", "text"), quality.fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of a passage that repeats across documents, with its class and whether it stays."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary is ``model_file``, or ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = tokens.read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", tokens.token_ids(F.col("text"), vocabulary).alias("ids"))
    docs = docs.withColumn("decoded", tokens.text_of_ids(F.col("ids"), vocabulary))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
