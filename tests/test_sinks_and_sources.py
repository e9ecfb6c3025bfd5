"""Round trips through real files: CSV journal folders and a drop folder of exports."""

import datetime as dt
import os
from decimal import Decimal

from helpers import EXPORT, HEADER
from tradebook import schemas
from tradebook.sinks import JOURNAL_CSV, read_journal_csv, write_journal_csv
from tradebook.sources.exports import read_export_folder


def test_journal_csv_round_trip(spark, workdir):
    # Made-up journal rows with commas, quotes, line breaks, non-ASCII text, NULL and empty.
    row = {f.name: None for f in JOURNAL_CSV.fields}
    a = dict(row, source_file="f.csv", line_no=2, AccountID="x1", Date=dt.datetime(2024, 1, 2, 3),
             Description='Sold "1,000" at\nclose – Ñandú', Quantity=Decimal(3),
             StrikePrice=Decimal("12.50"), rollLink=False, notes="", status=" reviewed ")
    b = dict(row, source_file="g.csv", line_no=5, AccountID="x2", Description=None,
             ExpirationDate=dt.date(2024, 3, 1), IVR=Decimal("35.20"), rollLink=True)
    df = spark.createDataFrame([a, b], JOURNAL_CSV)
    out = os.path.join(workdir, "journal")
    write_journal_csv(df, out)
    write_journal_csv(df, out)
    folders = sorted(n for n in os.listdir(out) if n.startswith("AccountID="))
    assert folders == ["AccountID=x1", "AccountID=x2"]
    back = {r["line_no"]: r.asDict() for r in read_journal_csv(spark, out).collect()}
    assert len(back) == 2
    for original in (a, b):
        got = back[original["line_no"]]
        for k, v in original.items():
            assert got[k] == v, k


def test_read_export_folder(spark, workdir):
    deep = os.path.join(workdir, "drop", "inbox", "a", "b")
    os.makedirs(deep)
    name = "broker_transactions_x0001_2020-08-01_2020-08-20.csv"
    with open(os.path.join(deep, name), "w", newline="") as f:
        f.write("\r\n".join([HEADER] + EXPORT) + "\r\n")
    with open(os.path.join(deep, name + "_imported-20200820"), "w", newline="") as f:
        f.write(HEADER + "\r\n")
    lines = read_export_folder(spark, os.path.join(workdir, "drop"))
    got = sorted((r["line_no"], r["line"]) for r in lines.collect())
    assert got == [(i + 1, t) for i, t in enumerate([HEADER] + EXPORT)]
    assert lines.schema["received_at"].dataType == schemas.EXPORT_FILES["received_at"].dataType
