"""Load rules of the landed feeds: parsing, validation texts, duplicates and upsert order."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ingot.functions.dates import parse_date
from ingot.sources import loader
from ingot.sources.feeds import PRICES, TRADES
from tests.conftest import LANDED, feed_frame, trade_line


def test_date_layouts_first_real_day_wins(spark):
    values = ["2024-06-01", "2024-6-1", "03/04/2024", "12/31/2024", "20240315", "2024-02-30", "", None, "junk"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_date(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 6, 1), dt.date(2024, 6, 1), dt.date(2024, 4, 3), dt.date(2024, 12, 31),
                   dt.date(2024, 3, 15), None, None, None, None]


def _load(spark, files):
    return loader.load_feed(feed_frame(spark, "trade_feed", files), TRADES)


def test_valid_line_is_normalised(spark):
    line = trade_line(symbol=" xau\t", quantity="3", trade_price="0.125", notional_usd=" ", trader="  ",
                      spot_at_trade="1,999.5", trade_type="")
    out = _load(spark, [("TRD_B1_20240301.csv", LANDED, [line])]).table.collect()
    assert len(out) == 1
    row = out[0]
    assert row.symbol == "XAU"
    assert row.book_id == "PM-PROP-01"
    assert row.trader is None and row.trade_type is None
    assert row.spot_at_trade == Decimal("1999.500000")
    # 3 × 0.125 = 0.375, half-up to cents
    assert row.notional_usd == Decimal("0.38")
    assert row.trade_date == dt.date(2024, 3, 1)


def test_given_notional_is_kept_even_negative(spark):
    out = _load(spark, [("f.csv", LANDED, [trade_line(notional_usd="-1,250.5")])]).table.collect()
    assert out[0].notional_usd == Decimal("-1250.50")


def test_rejection_texts_follow_column_order(spark):
    bad = trade_line(trade_id="T9", trade_date="2024-02-30", symbol="XAU COMDTY", desk="precious metals",
                     quantity="1,234.5", status="", trade_type="Future", notional_usd="n/a")
    result = _load(spark, [("TRD_B1_20240301.csv", LANDED, [trade_line(), bad])])
    rej = result.rejected.collect()
    assert len(rej) == 1
    assert rej[0].line_no == 2 and rej[0].table_name == "trades"
    assert rej[0].rejection_reason == " | ".join([
        "Row 2: 'trade_date'='2024-02-30' failed validator 'is_date'",
        "Row 2: 'symbol'='XAU COMDTY' failed validator 'valid_symbol'",
        "Row 2: 'desk'='precious metals' failed validator 'valid_desk'",
        "Row 2: 'trade_type'='Future' failed validator 'valid_trade_type'",
        "Row 2: 'quantity'='1,234.5' failed validator 'positive_number'",
        "Row 2: 'notional_usd'='n/a' failed validator 'number'",
        "Row 2: required field 'status' is empty",
    ])
    data = json.loads(rej[0].row_data)
    assert list(data) == list(TRADES.data_columns)
    assert data["status"] == "" and data["symbol"] == "XAU COMDTY"


def test_nan_and_zero_are_not_positive(spark):
    lines = [trade_line(trade_id="A", quantity="nan"), trade_line(trade_id="B", quantity="0"),
             trade_line(trade_id="C", trade_price="-5"), trade_line(trade_id="D", quantity="1e3")]
    result = _load(spark, [("f.csv", LANDED, lines)])
    assert sorted(r.trade_id for r in result.table.collect()) == ["D"]
    assert result.rejected.count() == 3


def test_duplicate_ids_within_a_file(spark):
    lines = [
        trade_line(trade_id="X", status="bogus"),   # rejected, but still claims the id
        trade_line(trade_id="X"),                   # duplicate of an invalid line
        trade_line(trade_id=""),                    # blank id: required-field failure
        trade_line(trade_id="  "),                  # blank ids repeat each other
        trade_line(trade_id="Y"),
    ]
    result = _load(spark, [("f.csv", LANDED, lines)])
    reasons = {r.line_no: r.rejection_reason for r in result.rejected.collect()}
    assert reasons[2] == "Row 2: duplicate trade_id='X'"
    assert reasons[3] == "Row 3: required field 'trade_id' is empty"
    assert reasons[4] == ("Row 4: required field 'trade_id' is empty | Row 4: duplicate trade_id='  '")
    assert [r.trade_id for r in result.table.collect()] == ["Y"]


def test_last_valid_line_across_files_wins_and_copies_count_once(spark):
    first = ("TRD_B1_20240301.csv", LANDED, [trade_line(trade_id="Z", quantity="10")])
    later = ("TRD_B2_20240305.csv", LANDED + dt.timedelta(days=3),
             [trade_line(trade_id="Z", quantity="12", status="Pending")])
    invalid_latest = ("TRD_B3_20240306.csv", LANDED + dt.timedelta(days=4),
                      [trade_line(trade_id="Z", quantity="-1")])
    frame = feed_frame(spark, "trade_feed", [first, later, invalid_latest])
    frame = frame.unionByName(frame)  # the whole delivery landed twice
    result = loader.load_feed(frame, TRADES)
    rows = result.table.collect()
    assert len(rows) == 1
    assert rows[0].quantity == Decimal("12.0000") and rows[0].status == "Pending"
    assert rows[0].source_file == "TRD_B2_20240305.csv"
    assert result.checked.count() == 6
    assert loader.load_counts(result).first().rows_read == 3
    assert result.rejected.count() == 1


def test_price_corrections_replace_earlier_quotes(spark):
    def quote(price, date="2024-03-01"):
        return {"price_date": date, "metal": "Gold", "symbol": "xau", "spot_price": price,
                "currency": "USD", "unit": "troy oz", "source": "LBMA"}
    files = [("LBMA_20240301.csv", LANDED, [quote("2000"), quote("")]),
             ("LBMA_20240301_CORR.csv", LANDED + dt.timedelta(days=2), [quote("2001.25")])]
    result = loader.load_feed(feed_frame(spark, "price_feed", files), PRICES)
    rows = result.table.collect()
    assert [(r.symbol, r.spot_price, r.source_file) for r in rows] == [
        ("XAU", Decimal("2001.250000"), "LBMA_20240301_CORR.csv")]
    assert result.table.columns[:3] == ["price_date", "symbol", "metal"]
    assert [r.rejection_reason for r in result.rejected.collect()] == [
        "Row 2: required field 'spot_price' is empty"]


def test_run_status_threshold(spark):
    counts = spark.createDataFrame(
        [("a", 10, 9, 1, 9, 0, False), ("b", 0, 0, 0, 0, 0, False), ("c", 0, 0, 0, 0, 0, True)],
        "table_name string, rows_read long, rows_valid long, rows_rejected long, rows_inserted long, "
        "rows_updated long, skipped boolean")
    out = {r.table_name: r for r in loader.run_status(counts).collect()}
    assert out["a"].status == "COMPLETE" and out["a"].rejection_rate == 0.1
    assert out["b"].rejection_rate == 0.0
    assert out["c"].status == "SKIPPED"
    assert not any(r.run_failed for r in out.values())
    over = counts.limit(1).withColumn("rows_rejected", F.lit(2).cast("long"))
    row = loader.run_status(over).collect()[0]
    assert row.status == "COMPLETE_WITH_WARNINGS" and row.run_failed
