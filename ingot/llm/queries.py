"""The operators over a folder of tables, each as (spark, folder) -> DataFrame.

The folder holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm import (
    decontamination,
    html_text,
    importance,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    private_data,
    sharding,
)
from ingot.llm import quality_classifier as classifier
from ingot.llm import quality_rules as rules
from ingot.llm.url_filter import SiteRule, judge_urls

SHARDS = 24
SITE_RULES = (SiteRule("allow", "org", "/"), SiteRule("block", "example.org", "/es/"),
              SiteRule("block", "example.org", "/en/1"), SiteRule("allow", "com", "/fr/"),
              SiteRule("block", "com", "/de/"))
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trusted(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def vocabulary() -> str:
    """The token vocabulary's path, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition measures, trusted-text score and whether it is kept."""
    return rules.apply_rules(table(spark, folder, "documents"), trusted(spark, folder), keep=["doc_id"])


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that stand in benchmark passages."""
    found = decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return near_duplicates.find_classes(table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by rules learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    scored = classifier.score_quality(docs, classifier.train(docs, quality_labels(spark, folder)), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= classifier.CUTOFF).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenised document and its place in a training sequence."""
    return packing.pack(table(spark, folder, "documents"), vocabulary())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and notices."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by site rules and unwanted-host wildcards."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a model learnt from four fifths of the documents."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs, docs.where(~held_out()).select("doc_id", F.col("lang").alias("label")))
    return language_id.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "sure")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's addresses, numbers and secrets, with a digest of the plain kinds."""
    found = private_data.find_private(table(spark, folder, "documents"), keep=["doc_id"])

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in private_data.BASE_KINDS],
        F.sha2(private_data.described(of(*private_data.BASE_KINDS)), 256).alias("base_sha256"),
        private_data.described(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn for it."""
    return importance.draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
