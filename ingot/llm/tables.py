"""Cutting lineage and choosing join strategies by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.plans.session import shared_folder

#: Most rows of a narrow table that are sent whole to every executor (some 100 MB there).
BROADCAST_ROWS = 2_000_000


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``found``."""
    gone = cut(found.select("doc_id").distinct())
    return docs.join(small(gone), "doc_id", "left_anti").select(docs.columns)


def small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most`` rows; else Spark shuffles the join.

    The rows are counted, so ``df`` should be cheap to compute or already cut.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents, for training.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null are left out. The choice follows
    a hash of the id, so it is the same in every run.
    """
    known = labels.select("doc_id", "label").dropna().distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
