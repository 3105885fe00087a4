"""Cutting a corpus into contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.positions import number_rows

ROW_BYTES = 8


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document, with its ``size`` in bytes and the checksum of its text.

    Documents are laid out in the order of a hash of their text, then of ``doc_id``, so equal
    texts lie together and every shard is a mix of all sources. The running sum of sizes along
    that order is cut at equal targets: a document goes to the shard in which its middle byte
    falls, which keeps each shard within one document of its target. ``slot`` counts a shard's
    documents from 0. Null texts count as empty; repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("order"))
    placed, total = number_rows(sized, ["order", "doc_id"], "size")
    middle = "(before * 2 + size)"
    placed = placed.withColumn("shard", F.expr(f"{middle} * {shards} div {max(1, 2 * total)}").cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first")).collect()
    start = F.create_map(*[F.lit(x) for r in firsts for x in (r["shard"], r["first"])]) if firsts else None
    slot = F.col("row") - start[F.col("shard")] if firsts else F.col("row")
    return placed.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, shards: int, folder: str) -> None:
    """Write ``docs`` to ``folder`` with a subfolder per shard, each in slot order."""
    placed = docs.join(assign_shards(docs, shards).select("doc_id", "shard", "slot"), "doc_id")
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
