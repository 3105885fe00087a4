"""DuckDB restatements of the reports, for checking the Spark plans against a second engine.

Each ``ingot/operators/sql/<name>.sql`` file restates one report over the
loaded tables; the load rules themselves come from
``ingot.sources.loaded_sql``. The statements read views named like the
folder's tables (trade_feed, price_feed, position_feed, pnl_feed, metals,
books, credit_limits, price_overrides).
"""

from __future__ import annotations

from pathlib import Path

from ingot.sources.loaded_sql import with_loaded_tables

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def restated_sql() -> dict[str, str]:
    """Report name to a complete DuckDB statement."""
    return {p.stem: with_loaded_tables(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
