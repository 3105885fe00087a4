"""From raw documents to packed training sequences, in stages that each take what the last kept.

Each stage is a function of (spark, docs, folder); the folder holds the ``labels`` and ``benchmark``
tables. Results are written between stages, so a stage can be run again from the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ingot.llm import decontamination, packing, queries, quality_classifier, quality_rules
from ingot.llm.near_duplicates import drop_near_duplicates
from ingot.llm.tables import shared_folder, without


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition rules and read like trusted text."""
    return quality_rules.apply_rules(docs, queries.trusted(spark, folder)).where("kept").select(docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learnt quality rules score at the cutoff or above."""
    model = quality_classifier.train(docs, queries.quality_labels(spark, folder))
    return (quality_classifier.score_quality(docs, model)
            .where(f"score >= {quality_classifier.CUTOFF}").select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontamination.find_contamination(docs, queries.table(spark, folder, "benchmark"), keep=["doc_id"])
    return without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the kept documents, placed in training sequences."""
    return packing.pack(docs, queries.vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to a new shared folder and read again."""
    docs = queries.table(spark, folder, "documents")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
