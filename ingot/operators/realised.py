"""Profit realised by matching bought with sold units, first in, first out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.dates import as_date
from ingot.functions.numeric import WIDE_MONEY
from ingot.operators.common import active_trades, is_buy
from ingot.operators.positions import DEFAULT_AS_OF

BOOK = ("book_id", "symbol")
SIDES = ("bought", "sold")
#: Sums of quantity times price, with every digit kept.
AMOUNT = "decimal(36,10)"


def _worth(trades: DataFrame, days: DataFrame, marks: DataFrame) -> DataFrame:
    """What the units up to each mark's ``start`` in its queue were traded for, with what its ``asked`` holds.

    A mark is first placed in its day, then in its trade there, each time by sorting marks among
    the starts of the stretches that days or trades cover: the last start below a mark is the one
    that holds it. So the work is a merge within one day of one queue, never a comparison of pairs.
    Places within a day count from its start, so trades are not joined with their days.
    """
    queue = [*BOOK, "side"]
    merged = ["start", F.col("here").isNotNull()]  # a mark comes before a stretch that starts at it
    is_mark = F.col("asked").isNotNull()
    so_far = (Window.unboundedPreceding, Window.currentRow)

    starts = days.select(*queue, "start", "trade_date", F.struct("trade_date", "start", "before").alias("here"))
    by_queue = Window.partitionBy(*queue).orderBy(*merged, "trade_date").rowsBetween(*so_far)
    place = (F.col("start") - F.col("held.start")).cast("decimal(28,4)")
    placed = (starts.unionByName(marks, allowMissingColumns=True)
              .withColumn("held", F.last("here", ignorenulls=True).over(by_queue)).filter(is_mark)
              .select(*queue, F.col("held.trade_date").alias("trade_date"), place.alias("start"),
                      F.struct("asked.*", F.col("held.before").alias("before")).alias("asked")))

    inside = Window.partitionBy(*queue, "trade_date")
    running = inside.orderBy("trade_id").rowsBetween(*so_far)
    amount = (F.col("quantity") * F.col("trade_price")).cast(AMOUNT)
    start = (F.sum("quantity").over(running) - F.col("quantity")).cast("decimal(28,4)")
    before = (F.sum(amount).over(running).cast(AMOUNT) - amount).cast(AMOUNT)
    lot = F.struct(start.alias("start"), "trade_price", before.alias("before"))
    lots = trades.select(*queue, "trade_date", lot.alias("here")).withColumn("start", F.col("here.start"))
    found = (lots.unionByName(placed, allowMissingColumns=True)
             .withColumn("held", F.last("here", ignorenulls=True).over(inside.orderBy(*merged).rowsBetween(*so_far)))
             .filter(is_mark))
    part = (F.col("start") - F.col("held.start")).cast("decimal(18,4)") * F.col("held.trade_price")
    return found.select(*queue, "asked.*", (F.col("asked.before") + F.col("held.before") + part).cast(AMOUNT).alias("worth"))


def realised_pnl(trades: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Matched quantity, proceeds, cost and profit per day, book and metal.

    Non-cancelled trades dated on or before ``as_of`` form two queues per book and symbol, bought and
    sold units, each by trade date and id. The n-th unit bought is matched with the n-th sold,
    whichever came first, so short sales count. A match is realised on the later of its two dates.

    By the end of a day, as many units are matched as the smaller of both queues holds. So a day's
    proceeds are what the matched units were sold for up to that day less the same up to the day
    before, and likewise for cost. The smaller queue is used up by then, so its value is the running
    total of its days; only the value in the larger one is looked up, and no trades are paired.
    Running sums go within one day of a queue, on top of daily totals, so a book with most of
    all trades is spread over its days.
    """
    rows = (active_trades(trades).filter(F.col("trade_date") <= F.lit(as_date(as_of)))
            .select(*BOOK, F.when(is_buy(), SIDES[0]).otherwise(SIDES[1]).alias("side"), "trade_date", "trade_id",
                    "quantity", "trade_price"))
    by_day = Window.partitionBy(*BOOK).orderBy("trade_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.col("quantity") * F.col("trade_price")
    totals = {f"{name}_{side}": F.coalesce(F.sum(F.when(F.col("side") == side, value)).cast(kind), F.lit(0).cast(kind))
              for side in SIDES for name, value, kind in (("units", F.col("quantity"), "decimal(28,4)"), ("amount", amount, AMOUNT))}
    days = (rows.groupBy(*BOOK, "trade_date").agg(*[total.alias(name) for name, total in totals.items()])
            .withColumns({f"all_{name}": F.sum(name).over(so_far).cast("decimal(28,4)" if name.startswith("units") else AMOUNT)
                          for name in totals}))
    stretches = F.array(*[F.struct(
        F.lit(side).alias("side"), F.col(f"units_{side}").alias("units"),
        (F.col(f"all_units_{side}") - F.col(f"units_{side}")).cast("decimal(28,4)").alias("start"),
        (F.col(f"all_amount_{side}") - F.col(f"amount_{side}")).cast(AMOUNT).alias("before")) for side in SIDES])
    queues = days.select(*BOOK, "trade_date", F.inline(stretches)).filter("units > 0")

    bought, sold = SIDES
    larger = F.when(F.col("all_units_bought") > F.col("all_units_sold"), bought).otherwise(sold)
    marks = (days.withColumn("mark", F.least("all_units_bought", "all_units_sold"))
             .withColumn("last", F.lag("mark", 1, 0).over(by_day)).filter("mark > last")
             .select(*BOOK, larger.alias("side"), F.col("mark").alias("start"), F.struct(
                 F.col("trade_date").alias("realised_date"),
                 (F.col("mark") - F.col("last")).cast("decimal(28,4)").alias("matched_quantity"),
                 F.when(larger == bought, F.col("all_amount_sold")).otherwise(F.col("all_amount_bought")).alias("used_up"))
                 .alias("asked")))
    worth = _worth(rows, queues, marks)
    by_day = Window.partitionBy(*BOOK).orderBy("realised_date")
    money = {}
    for name, side in (("proceeds_usd", sold), ("cost_usd", bought)):
        value = F.when(F.col("side") == side, F.col("worth")).otherwise(F.col("used_up"))
        money[name] = F.round(value - F.coalesce(F.lag(value).over(by_day), F.lit(0)), 2).cast(WIDE_MONEY)
    return (worth.select("realised_date", *BOOK, "matched_quantity", *[c.alias(name) for name, c in money.items()])
            .withColumn("realised_pnl_usd", (F.col("proceeds_usd") - F.col("cost_usd")).cast(WIDE_MONEY)))
