"""Every version of a trade, for questions about what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.sources.feeds import LINE_ORDER, TRADES


def trade_history(lines: DataFrame) -> DataFrame:
    """One row per version of each trade, from its valid lines in landing order.

    A line that repeats the values of the one before it, such as a file delivered twice,
    opens no version; a return to earlier values does. A version holds from its line's
    landing until the next version's, and ``changed_columns`` names what it changed.
    """
    values = [c for c in TRADES.output_columns if c not in LINE_ORDER]
    landing = Window.partitionBy("trade_id").orderBy(*LINE_ORDER)
    rows = lines.withColumn("_before", F.lag(F.struct(*values)).over(landing))
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(values)]
    rows = rows.withColumn("changed_columns", F.when(
        F.col("_before").isNotNull(), F.array_join(F.array(*differing), ",")))
    versions = rows.filter("changed_columns IS NULL OR changed_columns <> ''")
    until = F.lead("landed_at").over(landing)
    return versions.select(
        "trade_id", F.row_number().over(landing).alias("version"), F.col("landed_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), "changed_columns",
        *[c for c in values if c != "trade_id"], "source_file", "line_no")
