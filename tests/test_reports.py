"""Reports on small made-up inputs, checked against hand counts and brute force."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradebook.operators import reports as rp
from tradebook.operators.ordering import with_position
from tradebook.operators.staging import profile_export_columns, scan_export_csv, scan_export_folder
from helpers import EXPORT, FILE_A, lines_rows


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    got = with_position(df, [F.col("k")]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 1001))
    assert [r["k"] for r in got] == list(range(1000))


def test_account_export_coverage(spark):
    # Two overlapping periods and a gap, for one account; one late file.
    paths = ["d/broker_transactions_a1_2024-01-01_2024-01-10.csv",
             "d/broker_transactions_a1_2024-01-05_2024-01-12.csv",
             "d/broker_transactions_a1_2024-01-20_2024-01-21.csv"]
    lines = spark.createDataFrame([(p, 1, "h") for p in paths],
                                  "file_path string, line_no int, line string")
    files = spark.createDataFrame([(paths[0], dt.datetime(2024, 1, 11)),
                                   (paths[1], dt.datetime(2024, 3, 1)),
                                   (paths[2], dt.datetime(2024, 1, 22))],
                                  "file_path string, received_at timestamp_ntz")
    row = rp.account_export_coverage(scan_export_folder(lines), files).first()
    assert (row["files"], row["covered_days"], row["gap_days"], row["overlap_days"],
            row["late_files"]) == (3, 14, 7, 6, 1)


def test_daily_bars_quality(spark):
    d = dt.date
    bars = spark.createDataFrame([
        ("A", d(2024, 1, 1), 1.0, 1.0, 1.0, 1.0), ("A", d(2024, 1, 1), 1.0, 1.0, 1.0, 1.0),
        ("A", d(2024, 1, 4), 1.0, 1.0, float("nan"), None),
        ("B", d(2024, 1, 2), 1.0, 1.0, 1.0, 1.0), ("B", d(2024, 1, 3), 1.0, 1.0, 1.0, 1.0),
    ], "symbol string, bar_date date, high double, low double, close double, volume double")
    got = {r["symbol"]: r for r in rp.daily_bars_quality(bars).collect()}
    assert (got["A"]["rows"], got["A"]["duplicate_rows"], got["A"]["days"]) == (3, 1, 2)
    assert (got["A"]["nan_close"], got["A"]["null_volume"], got["A"]["missing_days"]) == (1, 1, 2)
    assert got["B"]["missing_days"] == 0


def test_profile_matches_brute_force(spark):
    lines = spark.createDataFrame(lines_rows(FILE_A, EXPORT),
                                  "file_path string, line_no int, line string")
    staged = scan_export_csv(lines)
    prof = {r["field"]: r for r in profile_export_columns(staged).collect()}
    rows = [r.asDict() for r in staged.collect()]
    values = [r["Commissions"] for r in rows]
    p = prof["Commissions"]
    assert p["records"] == 6 and p["nulls"] == sum(v is None for v in values)
    assert p["distinct_values"] == len({v for v in values if v is not None})
    assert p["max_length"] == max(len(v) for v in values if v is not None)
    assert prof["Value"]["numeric"] == 6 and prof["Commissions"]["numeric"] == 4


def test_approx_quantiles_within_rank_bound(spark):
    vals = [Decimal(i) / 100 for i in range(1, 2001)]
    df = spark.createDataFrame([("Trade", "Equity", v) for v in vals],
                               "Type string, InstrumentType string, Value decimal(38,2)")
    row = rp.approx_value_quantiles_by_instrument(df).first()
    n = len(vals)
    for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        rank = vals.index(row[c]) + 1
        assert abs(rank - -(-q * n // 1)) <= 0.01 * n


def test_symbols_are_counted_right_for_every_account(spark):
    trades = spark.range(0, 2 * 19 * 3000).selectExpr(
        "'Trade' Type", "id % 3000 AccountID", "concat('S', id % (19 * 3000)) Symbol")
    found = rp.approx_distinct_symbols_by_account(trades)
    assert found.count() == 3000
    assert found.filter("trades != 38 or symbols_estimate != 19").count() == 0
