"""Rule-based validation of landed feed lines.

Every rule is a Column expression generated from the feed contract, so a whole
feed is checked by a few projections inside whole-stage code generation: each
value is trimmed, parsed and judged once, and the reason texts read those results. Each line
keeps the full list of its failures in column order, followed by the duplicate
check, with the reason texts the rejection log stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.functions.dates import parse_date
from ingot.functions.numeric import is_positive_number, to_number, without_commas
from ingot.functions.text import trimmed
from ingot.sources.feeds import Column as FeedColumn
from ingot.sources.feeds import Feed

REASON_SEPARATOR = " | "


def _row() -> Column:
    """The ``Row i`` prefix of a reason, i being the line's number in its file."""
    return F.concat(F.lit("Row "), F.col("line_no").cast("string"))


def distinct_lines(feed_df: DataFrame, whole_rows: bool = False) -> DataFrame:
    """One row per (source_file, line_no); re-delivered copies of a line count once.

    With ``whole_rows`` the rows are made distinct as a whole, a hash aggregate
    with no sort: copies of a line are identical in every column, so that is the
    same result for full-width lines at a lower cost.
    """
    if whole_rows:
        return feed_df.distinct()
    return feed_df.dropDuplicates(["source_file", "line_no"])


def _text(col: FeedColumn) -> str:
    return f"_t_{col.name}"


def _value(col: FeedColumn) -> str:
    return f"_v_{col.name}"


def _ok(col: FeedColumn) -> str:
    return f"_ok_{col.name}"


def typed_value(col: FeedColumn, text: Column) -> Column:
    """The normalised, typed value of one feed column from its trimmed text."""
    if col.kind == "symbol":
        value = F.upper(text)
    elif col.kind == "date":
        value = parse_date(text)
    elif col.kind == "positive":
        value = to_number(text, col.spark_type)
    elif col.kind in ("number", "integer"):
        value = to_number(without_commas(text), col.spark_type)
    else:
        value = text
    return value.cast(col.spark_type)


def passes_rule(col: FeedColumn, text: Column, value: Column) -> Column:
    """True when the column's rule accepts it (a blank value is judged by ``required``)."""
    if col.kind in ("symbol", "enum"):
        return (value if col.kind == "symbol" else text).isin(*col.allowed)
    if col.kind == "positive":
        return is_positive_number(text) & value.isNotNull()
    if col.kind in ("date", "number", "integer"):
        return value.isNotNull()
    return F.lit(True)


def normalised(col: FeedColumn) -> tuple[Column, Column]:
    """(typed value, passes its rule) for one feed column, read from trimmed text."""
    text = trimmed(col.name)
    value = typed_value(col, text)
    return value, passes_rule(col, text, value)


def with_rule_columns(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add, per feed column, its trimmed text, typed value and rule verdict, each computed once.

    The three are separate projections: Spark does not fold a projection into the
    next when that would repeat a non-trivial expression, so the trim, the parse
    and the rule run once per value however often the reasons refer to them.
    """
    texts = lines.withColumns({_text(c): trimmed(c.name) for c in feed.columns})
    values = texts.withColumns({_value(c): typed_value(c, F.col(_text(c))) for c in feed.columns})
    return values.withColumns({_ok(c): passes_rule(c, F.col(_text(c)), F.col(_value(c))) for c in feed.columns})


def failure_reason(col: FeedColumn) -> Column:
    """The rejection text this column gives, or null when it passes (needs the rule columns)."""
    text, ok = F.col(_text(col)), F.col(_ok(col))
    failed = F.concat(
        _row(), F.lit(f": '{col.name}'='"), F.coalesce(F.col(col.name), F.lit("")),
        F.lit(f"' failed validator '{col.rule}'"),
    )
    if col.required:
        empty = F.concat(_row(), F.lit(f": required field '{col.name}' is empty"))
        return F.when(text.isNull(), empty).when(~ok, failed)
    if col.rule is None:
        return F.lit(None).cast("string")
    return F.when(text.isNotNull() & ~ok, failed)


def passes_all(feed: Feed) -> Column:
    """Whether a line gives none of the reasons of ``failure_reason`` (needs the rule columns)."""
    passes = F.lit(True)
    for col in feed.columns:
        given, ok = F.col(_text(col)).isNotNull(), F.coalesce(F.col(_ok(col)), F.lit(True))
        if col.required:
            passes = passes & given & ok
        elif col.rule is not None:
            passes = passes & (~given | ok)
    return passes


def duplicate_key(raw: Column) -> Column:
    """Key of the in-file duplicate check: the raw id, with every blank id the same."""
    return F.when(trimmed(raw).isNotNull(), raw).otherwise(F.lit(""))


def duplicate_lines(lines: DataFrame, id_column: str) -> DataFrame:
    """(source_file, line_no, _duplicate) of each line whose raw id appeared earlier in its file.

    Works on three narrow columns only: the first line per (file, raw id) is a
    map-side-combined aggregate, joined back on that key (adaptive execution
    splits a hot key), and copies of a line are made distinct at the end.
    """
    narrow = lines.select("source_file", "line_no", duplicate_key(F.col(id_column)).alias("_dup_key"))
    firsts = narrow.groupBy("source_file", "_dup_key").agg(F.min("line_no").alias("_first_line"))
    return (narrow.join(firsts, ["source_file", "_dup_key"])
            .filter(F.col("line_no") > F.col("_first_line"))
            .select("source_file", "line_no").distinct()
            .withColumn("_duplicate", F.lit(True)))


def check_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Attach ``_reasons`` (array of failure texts) and ``_valid`` to every line.

    Copies of a line get the same verdict, so ``lines`` may still hold them.

    For feeds with an in-file id, a line whose raw id already appeared earlier in
    the same file is a duplicate, even if that earlier line was itself rejected
    (see ``duplicate_lines``). The duplicates are attached by (file, line), a key
    that spreads evenly; when they are few the planner broadcasts them and the
    full-width lines are not shuffled for this check at all.
    """
    reasons = [failure_reason(c) for c in feed.columns]
    staged = with_rule_columns(lines, feed)
    if feed.duplicate_id:
        dup_col = F.col(feed.duplicate_id)
        staged = staged.join(duplicate_lines(lines, feed.duplicate_id), ["source_file", "line_no"], "left")
        reasons.append(
            F.when(
                F.col("_duplicate"),
                F.concat(_row(), F.lit(f": duplicate {feed.duplicate_id}='"),
                         F.coalesce(dup_col, F.lit("")), F.lit("'")),
            )
        )
    checked = staged.withColumn("_reasons", F.array_compact(F.array(*reasons)))
    return checked.withColumn("_valid", F.size("_reasons") == 0)


def key_sources(feed: Feed) -> dict[str, str]:
    """Each table key column and the checked-lines column that holds its typed value."""
    by_out = {c.out: _value(c) for c in feed.columns}
    return {k: by_out[k] for k in feed.key}


def kept_columns(feed: Feed) -> list[str]:
    """Columns of checked lines that the table, rejections and counts read."""
    return (["source_file", "line_no", "landed_at", *feed.data_columns]
            + [_value(c) for c in feed.columns] + ["_reasons", "_valid"])


def typed_rows(checked: DataFrame, feed: Feed) -> DataFrame:
    """Normalised, typed columns of the valid lines, plus the line-order columns."""
    cols = [F.col(_value(c)).alias(c.out) for c in feed.columns]
    return checked.filter("_valid").select(*cols, "source_file", "line_no", "landed_at")


def typed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Every line with its typed columns, the line-order columns and ``_passes``, its verdict by the column rules.

    With an in-file id, ``_as_given`` is the id as it stands in the file where white space surrounds it.
    """
    judged = with_rule_columns(lines, feed)
    cols = [F.col(_value(c)).alias(c.out) for c in feed.columns]
    if feed.duplicate_id:
        raw = F.col(feed.duplicate_id)
        cols.append(F.when(raw != trimmed(raw), raw).alias("_as_given"))
    return judged.select(*cols, "source_file", "line_no", "landed_at", passes_all(feed).alias("_passes"))


def rejection_rows(checked: DataFrame, feed: Feed) -> DataFrame:
    """One rejection-log row per rejected line: the raw line as JSON and all its reasons."""
    raw = F.struct(*[F.col(c) for c in feed.data_columns])
    return checked.filter(~F.col("_valid")).select(
        F.lit(feed.table).alias("table_name"),
        "source_file",
        "line_no",
        F.to_json(raw, {"ignoreNullFields": "false"}).alias("row_data"),
        F.array_join("_reasons", REASON_SEPARATOR).alias("rejection_reason"),
    )


def lenient_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Every given line typed without rejecting anything: unreadable values become null."""
    cols = [normalised(c)[0].cast(c.spark_type).alias(c.out) for c in feed.columns]
    return lines.select(*cols, "source_file", "line_no")
