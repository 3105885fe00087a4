"""Declarative contracts for the four landed feeds.

Each feed lists its columns in file order with the rule that checks them and the
type they load as. Validation, normalisation and the rejection texts are all
generated from these contracts, so adding a column is a one-line change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight traded metals and the enumerations the feeds are checked against.
SYMBOLS = ("XAU", "XAG", "XPT", "XPD", "HG", "AL", "ZN", "NI")
DESKS = ("Precious Metals", "Base Metals")
SIDES = ("Buy", "Sell")
TRADE_TYPES = ("Spot", "Forward", "Option", "Swap")
STATUSES = ("Confirmed", "Pending", "Settled", "Cancelled")
LONG_SHORT = ("Long", "Short", "Flat")

# Trade status scopes used by the reports.
OPEN_STATUSES = ("Confirmed", "Pending")
LIVE_STATUSES = ("Confirmed", "Pending", "Settled")
CANCELLED = "Cancelled"

# Columns the landing step puts in front of every feed line.
LANDING_COLUMNS = ("source_file", "line_no", "landed_at")
LINE_ORDER = ("landed_at", "source_file", "line_no")


@dataclass(frozen=True)
class Column:
    """One feed column.

    kind is one of: text, date, symbol, enum, positive (a finite number above 0
    written without commas), number (commas dropped) and integer (commas dropped,
    integer part kept).
    """

    name: str
    kind: str = "text"
    required: bool = False
    spark_type: str = "string"
    allowed: tuple[str, ...] = ()
    rule: str | None = None
    rename: str | None = None

    @property
    def out(self) -> str:
        return self.rename or self.name


@dataclass(frozen=True)
class Feed:
    """A landed feed and the table it loads into."""

    feed: str
    table: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    date_column: str
    duplicate_id: str | None = None
    extra_output: tuple[str, ...] = field(default=())
    table_order: tuple[str, ...] = field(default=())

    @property
    def data_columns(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns)

    @property
    def output_columns(self) -> tuple[str, ...]:
        """Table columns: ``table_order`` when given, else the feed's order, then the extras."""
        return (self.table_order or tuple(c.out for c in self.columns)) + self.extra_output

    @property
    def required_columns(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.required)


def _date(name, required=True):
    return Column(name, "date", required, "date", rule="is_date")


def _enum(name, allowed, rule, required=True):
    return Column(name, "enum", required, "string", allowed, rule)


def _symbol(required=True):
    return Column("symbol", "symbol", required, "string", SYMBOLS, "valid_symbol")


TRADES = Feed(
    feed="trade_feed",
    table="trades",
    columns=(
        Column("trade_id", required=True),
        _date("trade_date"),
        _date("settlement_date"),
        Column("metal", required=True),
        _symbol(),
        _enum("desk", DESKS, "valid_desk"),
        Column("book", required=True, rename="book_id"),
        Column("trader"),
        Column("counterparty"),
        _enum("buy_sell", SIDES, "valid_buy_sell"),
        _enum("trade_type", TRADE_TYPES, "valid_trade_type", required=False),
        Column("quantity", "positive", True, "decimal(18,4)", rule="positive_number"),
        Column("unit"),
        Column("trade_price", "positive", True, "decimal(18,6)", rule="positive_number"),
        Column("spot_at_trade", "number", False, "decimal(18,6)", rule="number"),
        Column("currency"),
        Column("notional_usd", "number", False, "decimal(18,2)", rule="number"),
        _enum("status", STATUSES, "valid_status"),
    ),
    key=("trade_id",),
    date_column="trade_date",
    duplicate_id="trade_id",
    extra_output=("source_file", "line_no"),
)

PRICES = Feed(
    feed="price_feed",
    table="price_history",
    columns=(
        _date("price_date"),
        Column("metal", required=True),
        _symbol(),
        Column("spot_price", "positive", True, "decimal(18,6)", rule="positive_number"),
        Column("currency"),
        Column("unit"),
        Column("source"),
    ),
    key=("price_date", "symbol"),
    date_column="price_date",
    extra_output=("source_file",),
    table_order=("price_date", "symbol", "metal", "spot_price", "currency", "unit", "source"),
)

POSITIONS = Feed(
    feed="position_feed",
    table="positions",
    columns=(
        _date("as_of_date"),
        Column("book", required=True, rename="book_id"),
        _enum("desk", DESKS, "valid_desk"),
        Column("metal", required=True),
        _symbol(),
        Column("net_quantity", "number", True, "decimal(18,4)", rule="number"),
        Column("unit"),
        Column("avg_cost_usd", "number", False, "decimal(18,6)", rule="number"),
        Column("total_cost_usd", "number", False, "decimal(18,2)", rule="number"),
        Column("trade_count", "integer", False, "bigint", rule="number"),
        _enum("long_short", LONG_SHORT, "valid_long_short"),
    ),
    key=("as_of_date", "book_id", "symbol"),
    date_column="as_of_date",
)

PNL = Feed(
    feed="pnl_feed",
    table="pnl_daily",
    columns=(
        _date("pnl_date"),
        Column("book", required=True, rename="book_id"),
        Column("desk"),
        Column("metal", required=True),
        _symbol(),
        Column("net_quantity", "number", False, "decimal(18,4)", rule="number"),
        Column("unit"),
        Column("spot_price_usd", "number", False, "decimal(18,6)", rule="number"),
        Column("mtm_value_usd", "number", False, "decimal(18,2)", rule="number"),
        Column("cost_basis_usd", "number", False, "decimal(18,2)", rule="number"),
        Column("unrealised_pnl", "number", False, "decimal(18,2)", rule="number"),
        Column("pnl_pct", "number", False, "double", rule="number"),
        Column("long_short"),
    ),
    key=("pnl_date", "book_id", "symbol"),
    date_column="pnl_date",
)

FEEDS = {f.feed: f for f in (TRADES, PRICES, POSITIONS, PNL)}
