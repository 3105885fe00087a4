"""Global row numbers and running sums without gathering the rows in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.llm.tables import cut


def number_rows(rows: DataFrame, order: list[str], weight: str | None = None) -> tuple[DataFrame, int]:
    """``rows`` in a global order, with each one's place, and the total weight.

    Adds ``row`` (gapless from 0) and ``before`` (the sum of ``weight``, by default 1, over all
    earlier rows). Rows are sorted within ranges of ``order``; the driver adds up one total per
    partition, and each partition then counts on from its own start. The sorted rows are
    checkpointed, so a task that runs again sees the same order. The unsorted rows are too, as
    Spark reads them twice, once to choose the ranges.
    """
    rows = rows.select("*", (F.lit(1) if weight is None else F.col(weight)).cast("long").alias("_weight"))
    rows = cut(cut(rows).repartitionByRange(*order).sortWithinPartitions(*order))
    totals = rows.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count("*").alias("n"), F.sum("_weight").alias("weight")).orderBy("part").collect()
    ends = np.cumsum([[0, 0], *[[t["n"], t["weight"]] for t in totals]], axis=0).tolist()
    starts = {t["part"]: start for t, start in zip(totals, ends, strict=False)}
    names = [c for c in rows.columns if c != "_weight"]
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("row", T.LongType()),
                           T.StructField("before", T.LongType())])

    def count(batches):
        row, before = starts.get(TaskContext.get().partitionId(), (0, 0))
        for batch in batches:
            weights = batch.column("_weight").to_numpy()
            sums = np.concatenate([[0], np.cumsum(weights)]) + before
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(np.arange(row, row + len(batch))), pa.array(sums[:-1])],
                names=[*names, "row", "before"])
            row, before = row + len(batch), int(sums[-1])

    return rows.mapInArrow(count, schema), ends[-1][1]
