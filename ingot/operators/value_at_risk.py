"""Value at risk by replaying past price moves on a day's positions, and its test against what followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.numeric import WIDE_MONEY

FIRM = "Firm"
BOOK = ["pnl_date", "scope"]


def _scoped(valued: DataFrame) -> DataFrame:
    """Per day and scope: market value by symbol and in total, and the symbols that the firm holds that day.

    ``amounts`` follows the order of ``symbols``, with 0 for symbols that only other desks hold. The
    arrays are as long as the list of metals, whatever the number of positions.
    """
    held = (valued.select("pnl_date", F.explode(F.array("desk", F.lit(FIRM))).alias("scope"), "symbol", "mtm_value_usd")
            .groupBy(*BOOK, "symbol").agg(F.sum("mtm_value_usd").cast(WIDE_MONEY).alias("mtm")))
    by_scope = held.groupBy(*BOOK).agg(
        F.map_from_entries(F.collect_list(F.struct("symbol", F.col("mtm").cast("double")))).alias("_held"),
        F.sum("mtm").cast(WIDE_MONEY).alias("mtm_value_usd"))
    firm = F.max(F.when(F.col("scope") == FIRM, F.array_sort(F.map_keys("_held")))).over(Window.partitionBy("pnl_date"))
    return by_scope.withColumn("symbols", firm).select(
        *BOOK, "mtm_value_usd", "symbols",
        F.transform("symbols", lambda s: F.coalesce(F.try_element_at("_held", s), F.lit(0.0))).alias("amounts"))


def _priced_days(scoped: DataFrame, prices: DataFrame) -> DataFrame:
    """Per distinct list of held symbols: the dates on which all have a price, their spots and their moves.

    A move is spot / the symbol's previous price − 1, null on its first date.
    """
    spot, before = F.col("spot_price").cast("double"), Window.partitionBy("symbol").orderBy("price_date")
    moves = prices.select("symbol", "price_date", spot.alias("spot"), (spot / F.lag(spot).over(before) - 1).alias("move"))
    lists = scoped.select("symbols").distinct()
    quotes = (lists.select("symbols", F.explode("symbols").alias("symbol")).join(moves, "symbol")
              .groupBy("symbols", "price_date").agg(F.array_sort(F.collect_list(F.struct("symbol", "spot", "move"))).alias("q")))
    return (quotes.filter(F.size("q") == F.size("symbols"))
            .select("symbols", "price_date", F.col("q.spot").alias("spots"), F.col("q.move").alias("moves")))


def _loss(amounts: Column | str, moves: Column | str) -> Column:
    return -F.aggregate(F.zip_with(amounts, moves, lambda a, m: a * m), F.lit(0.0), lambda total, x: total + x)


def _risk(scoped: DataFrame, days: DataFrame, confidence: float) -> DataFrame:
    """Scenario count, value at risk and expected shortfall per day and scope, from the dates up to that day."""
    past = days.filter(~F.exists("moves", lambda m: m.isNull())).select("symbols", "price_date", "moves")
    losses = (scoped.join(past, "symbols").filter(F.col("price_date") <= F.col("pnl_date"))
              .select(*BOOK, _loss("amounts", "moves").alias("loss")))
    scope = Window.partitionBy(*BOOK)
    exceeded = F.rank().over(scope.orderBy(F.col("loss").desc())) - 1
    allowed = F.count("*").over(scope) * (1 - confidence) + 1e-9  # the share is not exact in binary
    tail = F.when(F.col("tail"), F.col("loss"))
    return (losses.select(*BOOK, "loss", (exceeded <= allowed).alias("tail")).groupBy(*BOOK)
            .agg(F.count("*").alias("scenario_count"), F.min(tail).alias("value_at_risk_usd"),
                 F.avg(tail).alias("expected_shortfall_usd")))


def historical_var(valued: DataFrame, prices: DataFrame, confidence: float = 0.99) -> DataFrame:
    """One-day value at risk and expected shortfall per desk and for the firm.

    ``valued`` holds one day's marked positions. Each date up to that day on which every held symbol
    has a price move is a scenario, the same for all desks. Value at risk is the smallest scenario
    loss that at most a share 1 − ``confidence`` of the scenarios exceed; the shortfall is the mean
    of the losses from there on. Both are null without a scenario.
    """
    scoped = _scoped(valued)
    risk = _risk(scoped, _priced_days(scoped, prices), confidence)
    return scoped.join(risk, BOOK, "left").select(
        "scope", F.coalesce("scenario_count", F.lit(0)).cast("bigint").alias("scenario_count"), "mtm_value_usd",
        "value_at_risk_usd", "expected_shortfall_usd")


def var_backtest(valued: DataFrame, prices: DataFrame, confidence: float = 0.99, min_scenarios: int = 250) -> DataFrame:
    """Each day's value at risk against the loss that the next prices brought on the same positions.

    ``valued`` holds the marked positions of every day to test. The outcome date is the first later one
    with a price for every symbol held; a loss below 0 is a gain. Days with fewer than ``min_scenarios``
    scenarios or no outcome yet have no row. The replay holds scopes × days × past days rows with one
    array each, whatever the number of trades.
    """
    scoped = _scoped(valued)
    days = _priced_days(scoped, prices)
    following = Window.partitionBy("symbols").orderBy("price_date")
    ahead = (days.select("symbols", F.col("price_date").alias("pnl_date"), "spots",
                         F.lead("price_date").over(following).alias("outcome_date"), F.lead("spots").over(following).alias("_next"))
             .filter(F.col("outcome_date").isNotNull()))
    move = F.zip_with("spots", "_next", lambda now, then: then / now - 1)
    actual = scoped.join(ahead, ["symbols", "pnl_date"]).select(
        *BOOK, "outcome_date", _loss("amounts", move).alias("actual_loss_usd"))
    risk = _risk(scoped, days, confidence).filter(F.col("scenario_count") >= min_scenarios)
    return risk.join(actual, BOOK).select(
        F.col("pnl_date").alias("as_of_date"), "scope", "scenario_count", "value_at_risk_usd", "outcome_date",
        "actual_loss_usd", (F.col("actual_loss_usd") > F.col("value_at_risk_usd")).alias("exceeded"))
