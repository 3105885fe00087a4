"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("trade_feed", "price_feed", "position_feed", "pnl_feed", "metals", "books", "credit_limits",
          "price_overrides")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((k, "" if x is None else str(round(x, 2)) if isinstance(x, float) else str(x))
                 for k, x in (_norm(v) for v in row))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    (ka, va), (kb, vb) = _norm(a), _norm(b)
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "num" and kb == "num":
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def diff_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9,
              abs_tol: float = 1e-6) -> list[str]:
    """Problems found comparing the two row multisets (empty when they agree)."""
    if len(spark_rows) != len(duck_rows):
        return [f"row count {len(spark_rows)} != {len(duck_rows)}"]
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != duckdb {rb}")
            if len(out) >= 5:
                break
    return out
