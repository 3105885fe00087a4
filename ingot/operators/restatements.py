"""What later knowledge changes in earlier figures: restated positions and restated PnL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.dates import as_date, is_weekday, next_weekday
from ingot.functions.numeric import SUM_MONEY
from ingot.operators.common import active_trades, signed
from ingot.operators.positions import DEFAULT_AS_OF, HISTORY_START, POSITION_KEY, value_positions
from ingot.sources.feeds import CANCELLED, LINE_ORDER

QUANTITY = "decimal(28,4)"


def position_restatements(lines: DataFrame, start: str | dt.date = HISTORY_START,
                          end: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Positions per weekday, book and symbol that differ between what was known that night and now.

    ``lines`` holds all valid trade lines, replaced ones included. A line counts as known from the
    day it landed until the next line of its trade lands, and as traded from its trade date on; the
    last line of a trade counts now. Every line so becomes a few signed changes on single days.
    These are summed per day first, then added up over time, so trades are never joined to the
    calendar, and only stretches of days that differ become rows. Copies of a line cancel out.
    """
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    landed = F.to_date("landed_at")
    after = F.lead(landed).over(Window.partitionBy("trade_id").orderBy(*LINE_ORDER))
    versions = lines.select(
        "book_id", "symbol", "trade_date", "status", signed("quantity").cast(QUANTITY).alias("quantity"),
        signed("notional_usd").cast(SUM_MONEY).alias("cost"), F.greatest("trade_date", landed).alias("known"),
        after.alias("replaced")).filter(F.col("status") != CANCELLED)

    def change(day, sign: int, then: bool):
        values = [F.col(c) * sign for c in ("quantity", "cost")]
        none = [F.lit(0).cast(t) for t in (QUANTITY, SUM_MONEY)]
        names = ["quantity_then", "cost_then_usd", "quantity_now", "cost_now_usd"]
        return F.struct(day.alias("day"), *[v.cast(t).alias(n) for v, t, n in zip(
            values + none if then else none + values, (QUANTITY, SUM_MONEY) * 2, names, strict=True)])

    known, replaced = F.col("known"), F.col("replaced")
    changes = F.array(F.when(replaced.isNull() | (known < replaced), change(known, 1, True)),
                      F.when(known < replaced, change(replaced, -1, True)),
                      F.when(replaced.isNull(), change(F.col("trade_date"), 1, False)))
    sums = ["quantity_then", "cost_then_usd", "quantity_now", "cost_now_usd"]
    types = dict(zip(sums, (QUANTITY, SUM_MONEY) * 2, strict=True))
    daily = (versions.select("book_id", "symbol", F.explode(F.array_compact(changes)).alias("change"))
             .select("book_id", "symbol", "change.*")
             .withColumn("day", next_weekday(F.greatest("day", first))).filter(F.col("day") <= last)
             .groupBy("book_id", "symbol", "day").agg(*[F.sum(c).alias(c) for c in sums]))
    order = Window.partitionBy("book_id", "symbol").orderBy("day")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = daily.select("book_id", "symbol", "day", F.lead("day").over(order).alias("next"),
                        *[F.sum(c).over(running).cast(types[c]).alias(c) for c in sums])
    until = F.coalesce(F.date_sub("next", 1), last)
    return (held.filter("quantity_then <> quantity_now OR cost_then_usd <> cost_now_usd")
            .withColumn("as_of_date", F.explode(F.sequence("day", until)))
            .filter(is_weekday(F.col("as_of_date")))
            .select("as_of_date", "book_id", "symbol", "quantity_then", "quantity_now",
                    (F.col("quantity_now") - F.col("quantity_then")).cast(QUANTITY).alias("quantity_change"),
                    "cost_then_usd", "cost_now_usd",
                    (F.col("cost_now_usd") - F.col("cost_then_usd")).cast(SUM_MONEY).alias("cost_change_usd")))


def restated_pnl(trades: DataFrame, adjusted: DataFrame) -> DataFrame:
    """The PnL of every position whose price was overridden, at the vendor's price and at the new one.

    ``adjusted`` is the price history with overrides applied. Positions are netted from all active
    trades up to the override's date; flat ones are left out. Trades are first summed per position
    and day, and only those sums meet the overrides of their metal, a few hundred rows at most.
    """
    key = list(POSITION_KEY)
    replaced = adjusted.filter("overridden").select(
        F.col("price_date").alias("pnl_date"), "symbol", "override_id", "vendor_price",
        F.col("spot_price").alias("override_price"))
    daily = active_trades(trades).groupBy(*key, "trade_date").agg(
        F.sum(signed("quantity")).alias("quantity"), F.sum(signed("notional_usd")).alias("cost"))
    held = (daily.join(replaced, "symbol").filter("trade_date <= pnl_date")
            .groupBy(*key, "pnl_date", "override_id", "vendor_price", "override_price")
            .agg(F.sum("quantity").cast(QUANTITY).alias("net_quantity"), F.sum("cost").cast(SUM_MONEY).alias("total_cost_usd"))
            .filter("net_quantity <> 0"))
    for price, result in (("vendor_price", "vendor_pnl_usd"), ("override_price", "restated_pnl_usd")):
        valued = value_positions(held.withColumn("spot_price_usd", F.col(price)))
        held = valued.withColumn(result, F.col("unrealised_pnl")).select(*held.columns, result)
    return held.select("pnl_date", "book_id", "desk", "metal", "symbol", "unit", "override_id", "net_quantity",
                       "vendor_price", "override_price", "vendor_pnl_usd", "restated_pnl_usd",
                       (F.col("restated_pnl_usd") - F.col("vendor_pnl_usd")).cast(SUM_MONEY).alias("pnl_change_usd"))
