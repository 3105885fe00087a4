"""Writers for the standard report set: CSV files and JSON records for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standard_reports(tables) -> dict[str, DataFrame]:
    """The report set handed to downstream tools, plus the base tables.

    ``tables`` is an ``ingot.plans.tables.Tables`` over a folder of feeds.
    """
    from ingot.operators import activity, exposure, market, pnl
    trades = tables.written_trades
    return {
        "pnl_by_metal": pnl.pnl_by_metal(tables.pnl),
        "concentration_tiers": exposure.concentration_tiers(trades),
        "rolling_volatility": market.rolling_volatility(tables.prices),
        "volatility_summary": market.volatility_summary(tables.prices),
        "monthly_activity": activity.monthly_activity(trades),
        "top_counterparties": exposure.top_counterparties(trades, 10),
        "trades": trades,
        "price_history": tables.prices,
        "pnl_daily": tables.pnl,
    }


def report_records(reports: dict[str, DataFrame]) -> DataFrame:
    """Every report row as one JSON record tagged with its report name (nulls kept)."""
    parts = [df.select(F.lit(name).alias("report"),
                       F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
             for name, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(reports: dict[str, DataFrame], dest: str, formats: tuple[str, ...] = ("csv", "json")) -> None:
    """Write each report under ``dest/<format>/<name>``; CSV with a header, JSON one record per line."""
    root = dest.rstrip("/")
    for name, df in reports.items():
        if "csv" in formats:
            df.write.mode("overwrite").option("header", True).csv(f"{root}/csv/{name}")
        if "json" in formats:
            df.write.mode("overwrite").option("ignoreNullFields", False).json(f"{root}/json/{name}")
