"""The load rules restated as DuckDB SQL, for checking the Spark loads and reports.

``LOADED_TABLES_SQL`` is a list of common table expressions that turns the
landed feeds (views named trade_feed, price_feed, position_feed, pnl_feed) into
the loaded tables ``trades``, ``price_history``, ``positions`` and ``pnl``, and
the rejected lines into ``<table>_rejected``. It is written independently of
Spark's functions, from the same feed contracts.
"""

from __future__ import annotations

from ingot.sources.feeds import PNL, POSITIONS, PRICES, TRADES, Feed

# Characters stripped from both ends of every value: white space, no-break and zero-width spaces.
_EDGE = r"[\t\n\x0b\f\r \x{00a0}\x{2000}-\x{200b}\x{3000}\x{feff}]"


def _trim(c: str) -> str:
    return f"nullif(regexp_replace(\"{c}\", '^{_EDGE}+|{_EDGE}+$', '', 'g'), '')"


def _date(t: str) -> str:
    fmts = ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%Y%m%d")
    return "coalesce(" + ", ".join(f"try_strptime({t}, '{f}')" for f in fmts) + ")::date"


def _list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _typed(col, t: str) -> str:
    """(typed value, ok) SQL for one column given its trimmed text ``t``."""
    if col.kind == "symbol":
        return f"upper({t})", f"upper({t}) IN {_list(col.allowed)}"
    if col.kind == "enum":
        return t, f"{t} IN {_list(col.allowed)}"
    if col.kind == "date":
        return _date(t), f"{_date(t)} IS NOT NULL"
    if col.kind == "positive":
        v = f"try_cast({t} AS {col.spark_type.upper()})"
        ok = (f"(strpos({t}, ',') = 0 AND try_cast({t} AS DECIMAL(38,12)) > 0 "
              f"AND {v} IS NOT NULL)")
        return v, ok
    if col.kind in ("number", "integer"):
        raw = f"replace({t}, ',', '')"
        probe = f"try_cast({raw} AS DECIMAL(38,12))"
        if col.kind == "integer":
            v = f"try_cast(trunc({probe}) AS BIGINT)"
        elif col.spark_type == "double":
            v = f"CASE WHEN {probe} IS NOT NULL THEN try_cast({raw} AS DOUBLE) END"
        else:
            v = f"try_cast({raw} AS {col.spark_type.upper()})"
        return v, f"{v} IS NOT NULL"
    return t, "TRUE"


def _feed_ctes(feed: Feed, name: str) -> str:
    cols = feed.columns
    trims = ", ".join(f"{_trim(c.name)} AS \"t_{c.name}\"" for c in cols)
    reasons = []
    for c in cols:
        t = f"\"t_{c.name}\""
        _, ok = _typed(c, t)
        failed = (f"'Row ' || line_no || ': ''{c.name}''=''' || coalesce(\"{c.name}\", '') "
                  f"|| ''' failed validator ''{c.rule}'''")
        if c.required:
            reasons.append(f"CASE WHEN {t} IS NULL THEN 'Row ' || line_no || ': required field ''{c.name}'' is empty' "
                           f"WHEN NOT ({ok}) THEN {failed} END")
        elif c.rule is not None:
            reasons.append(f"CASE WHEN {t} IS NOT NULL AND NOT ({ok}) THEN {failed} END")
    dup_select = ""
    if feed.duplicate_id:
        d = feed.duplicate_id
        dup_select = (f", CASE WHEN \"t_{d}\" IS NOT NULL THEN \"{d}\" ELSE '' END AS _dk")
        reasons.append(f"CASE WHEN line_no > min(line_no) OVER (PARTITION BY source_file, _dk) "
                       f"THEN 'Row ' || line_no || ': duplicate {d}=''' || coalesce(\"{d}\", '') || '''' END")
    typed = ", ".join(f"{_typed(c, chr(34) + 't_' + c.name + chr(34))[0]} AS \"{c.out}\"" for c in cols)
    reason_list = "list_filter([" + ", ".join(reasons) + "], lambda x: x IS NOT NULL)"
    raw_json = "to_json(struct_pack(" + ", ".join(f"\"{c.name}\" := \"{c.name}\"" for c in cols) + "))"
    extra = ", ".join(feed.extra_output)
    order = "landed_at DESC, source_file DESC, line_no DESC"
    key = ", ".join(f"\"{k}\"" for k in feed.key)
    out_cols = ", ".join(f"\"{c}\"" for c in feed.output_columns)
    return f"""
{name}_lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM {feed.feed} ORDER BY source_file, line_no),
{name}_trimmed AS (SELECT *, {trims}{dup_select} FROM {name}_lines),
{name}_checked AS (SELECT *, {reason_list} AS _reasons FROM {name}_trimmed),
{name}_rejected AS (
  SELECT '{feed.table}' AS table_name, source_file, line_no, {raw_json} AS row_data,
         array_to_string(_reasons, ' | ') AS rejection_reason
  FROM {name}_checked WHERE len(_reasons) > 0),
{name}_valid AS (SELECT {typed}, source_file, line_no, landed_at FROM {name}_checked WHERE len(_reasons) = 0),
{name}_ranked AS (SELECT * FROM {name}_valid QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"""


def _tables_sql() -> str:
    trades = (_feed_ctes(TRADES, "trades") + """,
trades AS (
  SELECT * REPLACE (coalesce(notional_usd, round(quantity * trade_price, 2)::DECIMAL(18,2)) AS notional_usd)
  FROM (SELECT """ + ", ".join(f"\"{c}\"" for c in TRADES.output_columns) + " FROM trades_ranked))")
    prices = _feed_ctes(PRICES, "price_history") + """,
price_history AS (SELECT """ + ", ".join(f"\"{c}\"" for c in PRICES.output_columns) + " FROM price_history_ranked)"
    positions = _feed_ctes(POSITIONS, "positions") + """,
positions AS (SELECT """ + ", ".join(f"\"{c}\"" for c in POSITIONS.output_columns) + " FROM positions_ranked)"
    pnl = _feed_ctes(PNL, "pnl") + """,
pnl AS (SELECT """ + ", ".join(f"\"{c}\"" for c in PNL.output_columns) + " FROM pnl_ranked)"
    return ",".join([trades, prices, positions, pnl])


LOADED_TABLES_SQL = _tables_sql()


def with_loaded_tables(query: str) -> str:
    """A full DuckDB statement: the loaded-table CTEs followed by ``query``'s own CTEs and SELECT.

    ``query`` may start with ``WITH``; its CTEs are appended to the load CTEs.
    """
    body = query.strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return "WITH " + LOADED_TABLES_SQL + ",\n" + body[4:]
    return "WITH " + LOADED_TABLES_SQL + "\n" + body
