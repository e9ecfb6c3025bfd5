"""Scalar rules: file names, CSV fields, lenient numbers, dates and price rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradebook import functions as tf


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_account_from_filename(spark):
    got = _one(spark, tf.account_from_filename,
               ["broker_transactions_x0001_2024-01-01_2024-01-20.csv", "broker_transactions.csv",
                "broker_transactions_x0001_2024-01-01_2024-01-20.csv_imported-20240301"])
    assert got == ["x0001", "broker", "2024-01-01"]


def test_glob_matches_base_name_only(spark):
    names = ["broker_transactions_x1_2020-01-01_2020-01-02.csv",
             "broker_transactions_x1_2020-01-01_2020-01-02.csv_imported-20200820",
             "notes.csv", "Broker_Transactions_x.csv"]
    got = _one(spark, lambda c: tf.matches_glob(c, "*_transactions*.csv"), names)
    assert got == [True, False, False, False]


def test_csv_fields(spark):
    lines = ['a,"b,c",', '"x""y",NULL,\\N,"NULL",', "", ",", 'p,"",q']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(F.transform(tf.csv_raw_fields(F.col("line")),
                                               tf.csv_field_value)).collect()]
    assert got[0] == ["a", "b,c", ""]
    assert got[1] == ['x"y', None, None, "NULL", ""]
    assert got[2] == [""]
    assert got[3] == ["", ""]
    assert got[4] == ["p", "", "q"]


def test_parse_trade_time(spark):
    got = _one(spark, tf.parse_trade_time, ["2020-08-18T21:30:00-0500", "junk",
                                            "2020-02-30T10:00:00-0500", None])
    assert got == [dt.datetime(2020, 8, 18, 21, 30), None, None, None]


def test_parse_amount(spark):
    got = _one(spark, tf.parse_amount, ["-1,234.50", "", "--", "12abc", "-0.145", "1e3", None,
                                        "1e40", " 7", ".5", "+3."])
    assert got == [Decimal("-1234.50"), Decimal("0.00"), Decimal("0.00"), Decimal("12.00"),
                   Decimal("-0.15"), Decimal("1000.00"), None, None, Decimal("7.00"),
                   Decimal("0.50"), Decimal("3.00")]


def test_parse_quantity_rounds_twice(spark):
    got = _one(spark, tf.parse_quantity, ["0.495", "0.4", "-2.5", "1,000", None])
    assert got == [Decimal(1), Decimal(0), Decimal(-3), Decimal(1000), None]


def test_parse_strike_removes_commas(spark):
    assert _one(spark, tf.parse_strike, ["1,250.00", "", "52.5"]) == [
        Decimal("1250.00"), Decimal("0.00"), Decimal("52.50")]


def test_parse_expiration(spark):
    got = _one(spark, tf.parse_expiration, ["9/18/20", "09/18/2020", "1/15/69", "1/15/70", "",
                                            "2/30/20", "2020-09-18", None])
    assert got == [dt.date(2020, 9, 18), dt.date(2020, 9, 18), dt.date(2069, 1, 15),
                   dt.date(1970, 1, 15), None, None, None, None]


def test_days_past_expiry_sign(spark):
    df = spark.createDataFrame([(dt.date(2020, 9, 18),), (dt.date(2020, 8, 1),), (None,)],
                               "e date")
    clock = F.lit(dt.datetime(2020, 8, 20, 12)).cast("timestamp_ntz")
    got = [r[0] for r in df.select(tf.days_past_expiry(F.col("e"), clock)).collect()]
    assert got == [Decimal(-29), Decimal(19), None]


def test_round_price_half_even_in_double(spark):
    got = _one(spark, tf.round_price, [2.675, 1.015, 0.125, 1.005, 8.345, float("nan"), None],
               "double")
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("0.12"), Decimal("1.00"),
                   Decimal("8.35"), None, None]


def test_truncate_volume(spark):
    assert _one(spark, tf.truncate_volume, [1234.9, -2.5, None], "double") == [1234, -2, None]
