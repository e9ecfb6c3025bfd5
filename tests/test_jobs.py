"""Jobs over a small folder of input tables made up for the tests, against rows worked out by hand."""

import datetime as dt
import hashlib
import tempfile
from decimal import Decimal

import pytest
from helpers import EXPORT, FILE_A, make_inputs

from tradebook import jobs
from tradebook.sources.tables import INPUT_SCHEMAS

LATER = "inbox/2024-08-01/broker_transactions_x0001_2020-08-01_2024-07-31.csv"
RESENT = FILE_A.replace("inbox/", "again/")
SALE = ("2024-06-12T10:00:00-0500,Trade,SELL_TO_CLOSE,XYZ,Equity,Sold 10 shares,123.40,10,12.34,"
        "-1.00,-0.05,,,,,")


@pytest.fixture(scope="module")
def inputs(spark):
    """A first export, then a later one with an old fill, a sale and a broken line, and a copy."""
    folder = tempfile.mkdtemp(prefix="tradebook-jobs-")
    lines, files = make_inputs(spark, [
        (FILE_A, dt.datetime(2024, 6, 1), EXPORT),
        (LATER, dt.datetime(2024, 8, 1), [EXPORT[0], SALE, "broken"]),
        (RESENT, dt.datetime(2024, 8, 2), EXPORT)])
    edits = [(1, FILE_A, 2, dt.datetime(2024, 9, 1), "status", "reviewed"),
             (2, FILE_A, 2, dt.datetime(2024, 9, 1), "strategy", "Short Put"),
             (3, FILE_A, 4, dt.datetime(2024, 9, 1), "status", " "),
             (4, FILE_A, 5, dt.datetime(2024, 9, 1), "status", "reviewed"),
             (5, FILE_A, 5, dt.datetime(2024, 9, 2), "status", None)]
    tables = {"export_lines": lines, "export_files": files,
              "journal_edits": spark.createDataFrame(edits, INPUT_SCHEMAS["journal_edits"]),
              "strategies": spark.createDataFrame(
                  [(" short put", "a\r\nb", None, None, None, None)], INPUT_SCHEMAS["strategies"])}
    for name, schema in INPUT_SCHEMAS.items():
        table = tables.get(name, spark.createDataFrame([], schema))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def run(spark, inputs):
    """The rows of a job as tuples of the given columns, in the job's order."""
    def rows(job, *columns):
        return [tuple(row[c] for c in columns) for row in job(spark, inputs).collect()]
    return rows


LINE = ("source_file", "line_no")
#: All seven transactions, oldest first.
TRADES = [(FILE_A, n) for n in range(2, 8)] + [(LATER, 3)]


def test_journal_and_review_queue(run):
    assert run(jobs.merged_journal, *LINE, "status", "strategy") == [
        (*line, {2: "reviewed", 4: " "}.get(line[1]) if line[0] == FILE_A else None,
         "Short Put" if line == (FILE_A, 2) else None) for line in TRADES]
    # A blank status is one given; a cleared one is not.
    assert run(jobs.review_queue, *LINE) == [t for t in TRADES if t not in (TRADES[0], TRADES[2])]
    assert run(jobs.sorted_journal_report, "position", *LINE) == [
        (i + 1, *line) for i, line in enumerate(TRADES[1:] + TRADES[:1])]
    assert sorted(run(jobs.status_summary, "status", "transactions", "accounts"), key=repr) == [
        (" ", 1, 1), ("reviewed", 1, 1), (None, 5, 1)]
    assert run(jobs.strategy_usage, "strategy", "transactions", "reviewed", "known") == [
        ("Short Put", 1, 1, True)]
    assert run(jobs.review_backlog_by_account, "AccountID", "transactions", "unreviewed",
               "oldest_unreviewed") == [("x0001", 7, 5, dt.datetime(2020, 8, 18, 9, 31, 5))]


def test_cost_report_is_by_symbol(run):
    rows = run(jobs.cost_report, "Symbol", "line_no", "commfee", "valuecf", "status")
    assert [row[:2] for row in rows] == [("", 5), ("/FUT", 7), ("ABC", 2), ("ABC", 3), ("BIG", 6),
                                         ("XYZ", 4), ("XYZ", 3)]
    assert rows[1][2:] == (None, None, None)
    assert rows[2][2:] == (Decimal("-1.15"), Decimal("123.85"), "reviewed")
    assert rows[6][2:] == (Decimal("-1.05"), Decimal("122.35"), None)


def test_second_batch_adds_the_sale_alone(run):
    assert run(jobs.new_raw_rows, *LINE) == [(LATER, 3)]
    assert run(jobs.new_transactions, *LINE) == [(LATER, 3)]
    assert run(jobs.unannotated_transactions, *LINE) == [(LATER, 3)]
    assert run(jobs.count_annotations, "count") == [(7,)]
    ids = {row[:2]: row[2] for row in run(jobs.assign_ids, *LINE, "id")}
    annotation = {i: hashlib.md5(f"a:{i}".encode()).hexdigest() for i in ids.values()}
    links = run(jobs.trade_annotation_links, "CID", "UID")
    sale = ids.pop((LATER, 3))
    assert links[0] == (sale, None)
    assert links[1:] == sorted(((i, annotation[i]) for i in ids.values()), key=lambda r: r[1])
    assert run(jobs.annotation_ids, "CID", "UID") == sorted(annotation.items())


def test_files_and_rejects(run):
    assert run(jobs.resent_files, "base_name", "copies", "first_path", "identical") == [
        (FILE_A.rsplit("/", 1)[1], 2, FILE_A, True)]
    assert run(jobs.replay_exports_file_by_file, "source_file", "records", "rejected",
               "duplicates", "added") == [(FILE_A, 6, 0, 0, 6), (LATER, 3, 1, 1, 1),
                                          (RESENT, 6, 0, 6, 0)]
    assert [row[0] for row in run(jobs.rejects_by_file_and_reason, "source_file")] == [LATER]
    assert (LATER, 3, 50) in run(jobs.late_arrivals, *LINE, "lag_days")
    assert dict(run(jobs.parse_amount_job, "text", "amount"))["1,250.00"] == Decimal(1250)


def test_activity_and_cash(run):
    assert run(jobs.symbol_activity, "rank", "Symbol", "trades", "option_contracts", "shares",
               "option_premium") == [
        (1, "ABC", 2, 2, 0, 250), (2, "XYZ", 2, 0, 1010, 0), (3, "/FUT", 1, 0, 0, 0),
        (4, "BIG", 1, 1, 0, -900)]
    assert sorted(run(jobs.monthly_cash_flow, "month", "money_movements", "trading", "net")) == [
        (dt.date(2020, 8, 1), 5000, Decimal("-12994.24"), Decimal("-7994.24")),
        (dt.date(2024, 6, 1), 0, Decimal("122.35"), Decimal("122.35"))]
    days = {row[0]: row[1:] for row in run(jobs.daily_account_activity, "day", "transactions",
                                           "trades", "option_trades", "value", "symbols")}
    assert days[dt.date(2020, 8, 19)] == (3, 2, 1, 4100, 2)
