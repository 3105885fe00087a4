"""What moved each day's profit: prices or trading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.dates import as_date, is_weekday, next_weekday
from ingot.functions.numeric import EXACT_QUANTITY, PRICE, SUM_QUANTITY, WIDE_MONEY
from ingot.operators.common import active_trades, signed
from ingot.operators.positions import DEFAULT_AS_OF, HISTORY_START


def _weekday_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days={0: 3, 6: 2}.get(day.weekday(), 1))


def last_known_prices(prices: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Each symbol's latest price on every weekday from ``start`` to ``end``, and its age in calendar days.

    A price holds until the day before the symbol's next one. Its days are listed from that span, so
    later joins are plain equi-joins on (day, symbol). Days before a symbol's first price have no row.
    """
    start_d, end_d = F.lit(as_date(start)), F.lit(as_date(end))
    following = F.lead("price_date").over(Window.partitionBy("symbol").orderBy("price_date"))
    held = prices.select("symbol", "price_date", "spot_price", F.greatest("price_date", start_d).alias("_from"),
                         F.least(F.date_sub(following, 1), end_d).alias("_to"))
    return (held.filter(F.col("_from") <= F.col("_to"))
            .select(F.explode(F.sequence("_from", "_to")).alias("day"), "symbol",
                    F.col("spot_price").alias("spot_price_usd"), "price_date")
            .filter(is_weekday(F.col("day")))
            .select("day", "symbol", "spot_price_usd", F.date_diff("day", "price_date").alias("price_age_days")))


def daily_pnl_attribution(trades: DataFrame, prices: DataFrame, start: str | dt.date = HISTORY_START,
                          end: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each weekday's change in profit per book and symbol, split into price moves and trading.

    Non-cancelled trades are netted per book and symbol, flat positions included, and valued at the
    last known price; profit is that value less the signed cost, so realised gains stay in. The price
    effect is yesterday's quantity times the change in price, the trading effect is the rest. A pair's
    rows start on the first weekday by which it has a trade and its symbol a price; that day's whole
    profit counts as its change. A symbol that never had a price has no rows.

    Trades shrink to daily sums per book and symbol first; all later steps hold pairs × weekdays rows.
    """
    start_d, end_d = as_date(start), as_date(end)
    opening = _weekday_before(start_d)  # its profit is what the first day in range is compared with
    pair = ["book_id", "symbol"]
    daily = (active_trades(trades).filter(F.col("trade_date") <= F.lit(end_d)).groupBy(*pair, "trade_date")
             .agg(F.sum(signed("quantity")).alias("quantity"), F.sum(signed("notional_usd")).alias("cost")))
    priced = prices.groupBy("symbol").agg(F.min("price_date").alias("first_price"))
    first = F.greatest(F.min("trade_date").over(Window.partitionBy(*pair)), "first_price", F.lit(opening))
    deltas = (daily.join(priced, "symbol")
              .withColumn("day", next_weekday(F.greatest("trade_date", first)))
              .groupBy(*pair, "day").agg(F.sum("quantity").alias("quantity"), F.sum("cost").alias("cost")))
    # Every change also lists the weekdays up to the pair's next change, on which nothing is traded.
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy(*pair).orderBy("day")), 1), F.lit(end_d))
    so_far = Window.partitionBy(*pair).orderBy("day")
    held = (deltas.filter(F.col("day") <= F.lit(end_d))
            .select(*pair, "day", until.alias("_to"),
                    F.sum("quantity").over(so_far).cast(SUM_QUANTITY).alias("net_quantity"),
                    F.sum("cost").over(so_far).cast(WIDE_MONEY).alias("cost"))
            .select(*pair, F.explode(F.sequence("day", "_to")).alias("day"), "net_quantity", "cost")
            .filter(is_weekday(F.col("day"))))

    quantity, spot = F.col("net_quantity").cast(EXACT_QUANTITY), F.col("spot_price_usd")
    valued = (held.join(last_known_prices(prices, opening, end_d), ["day", "symbol"])
              .withColumn("pnl_usd", (F.round(quantity * spot, 2) - F.col("cost")).cast(WIDE_MONEY)))
    before = Window.partitionBy(*pair).orderBy("day")
    move = (spot - F.lag("spot_price_usd").over(before)).cast(PRICE)
    zero = F.lit(0).cast(WIDE_MONEY)
    effects = valued.select(
        F.col("day").alias("pnl_date"), *pair, "net_quantity", "spot_price_usd", "price_age_days", "pnl_usd",
        (F.col("pnl_usd") - F.coalesce(F.lag("pnl_usd").over(before), zero)).cast(WIDE_MONEY).alias("pnl_change_usd"),
        F.coalesce(F.round(F.lag(quantity).over(before) * move, 2), zero).cast(WIDE_MONEY).alias("price_effect_usd"))
    return (effects.filter(F.col("pnl_date") >= F.lit(start_d))
            .withColumn("trading_effect_usd", (F.col("pnl_change_usd") - F.col("price_effect_usd")).cast(WIDE_MONEY)))
