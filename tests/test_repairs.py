"""Cases where settings, odd text or skewed input used to change a result."""

import datetime as dt
import hashlib
import os

import pytest
from helpers import AS_OF, EXPORT, FILE_A, make_inputs
from pyspark.sql import functions as F

from tradebook import jobs
from tradebook.functions.parse import wall_clock
from tradebook.ledger import DATA_TABLES, Ledger
from tradebook.operators.journal import sorted_journal_report
from tradebook.plans import importer
from tradebook.sinks import JOURNAL_CSV, read_journal_csv, write_journal_csv
from tradebook.sources.exports import read_export_folder
from tradebook.sources.seeds import read_variables_csv
from tradebook.sources.tables import INPUT_SCHEMAS


@pytest.fixture()
def setting(spark):
    """Change session settings for one test."""
    before = {}

    def change(name, value):
        before.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)
    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_ids_and_clock_ignore_the_session_zone(spark, setting):
    # 02:30 does not exist in New York on that day.
    night = [EXPORT[0].replace("2020-08-18T09:31:05", f"2020-03-08T0{h}:30:00") for h in (2, 3)]
    received = dt.datetime(2020, 8, 20)
    results = []
    for zone in ("UTC", "America/New_York"):
        setting("spark.sql.session.timeZone", zone)
        lines, files = make_inputs(spark, [(FILE_A, received, night)])
        rows = importer.imported_transactions(lines, files, AS_OF).select(
            "id", F.col("ImportDate").cast("string"), F.col("Date").cast("string")).collect()
        assert spark.range(1).select(wall_clock(AS_OF).cast("string")).first()[0] == str(AS_OF)
        results.append(sorted(map(tuple, rows)))
    assert results[0] == results[1]
    assert len({row[0] for row in results[0]}) == 2
    assert {row[1] for row in results[0]} == {str(AS_OF)}


def test_an_id_is_the_md5_of_its_key(spark):
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT[:1])])
    row = importer.imported_transactions(lines, files, AS_OF).first()
    key = ["x0001", "2020-08-18 09:31:05", "Trade", "SELL_TO_OPEN"]
    from tradebook.schemas import KEY_COLUMNS
    values = [row[c] for c in KEY_COLUMNS]
    assert str(values[0]) == key[0] and str(row["Date"]) == key[1]
    text = "".join("~" if v is None else f"{len(str(v))}:{v}" for v in values)
    assert row["id"] == hashlib.md5(f"{text}#1".encode()).hexdigest()


def test_thousands_of_quotes_in_a_line_are_a_normal_reject(spark):
    junk = '2020-08-18T09:31:05-0500,"' + '""' * 20_000 + '"'
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), [junk, EXPORT[0]])])
    reasons = importer.validated_records(lines, files, AS_OF).select("line_no", "reason").collect()
    assert {r.line_no: r.reason for r in reasons} == {2: "field_count", 3: None}


def test_building_a_journal_starts_no_job_and_imports_once(spark, workdir):
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{name}.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    journal = jobs.merged_journal(spark, workdir)
    assert set(tracker.getJobIdsForGroup(None)) == before
    plan = journal._jdf.queryExecution().optimizedPlan().toString()
    # The journal shows no ids, so the duplicate rule's window is the only one left.
    assert plan.count("Window [") == 1 and plan.count("Join") == 2


def test_reset_empties_every_table_under_dynamic_overwrite(spark, workdir, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ledger = Ledger(spark, workdir + "/ledger").create()
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    importer.import_exports(ledger, lines, files, AS_OF)
    assert ledger.table("transactions").count() == len(EXPORT)
    ledger.reset()
    assert {r.n_rows for r in ledger.counts(DATA_TABLES).collect()} == {0}


def test_an_interrupted_price_update_is_finished_by_the_next_writer(spark, workdir, monkeypatch):
    root = workdir + "/ledger"
    ledger = Ledger(spark, root).create()
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    importer.import_exports(ledger, lines, files, AS_OF)
    write = Ledger._write

    def stop_halfway(self, name, df, mode, path=None, dynamic=False, count=None):
        if dynamic:
            write(self, name, self._empty(name), "overwrite")  # the old months are gone
            raise InterruptedError
        write(self, name, df, mode, path, dynamic, count)
    monkeypatch.setattr(Ledger, "_write", stop_halfway)
    with pytest.raises(InterruptedError):
        ledger.replace_partitions("annotations", ledger.table("annotations").withColumn(
            "notes", F.lit("new")))
    monkeypatch.undo()
    assert ledger.table("annotations").count() == 0
    for _ in range(2):
        notes = Ledger(spark, root).create().table("annotations").select("notes").collect()
        assert [row.notes for row in notes] == ["new"] * len(EXPORT)


def test_a_second_journal_export_replaces_the_first(spark, workdir, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    blank = {f.name: None for f in JOURNAL_CSV.fields}
    rows = [dict(blank, source_file="f", line_no=i, AccountID=f"x{i}", notes=note)
            for i, note in enumerate(["\\N", "", None])]
    write_journal_csv(spark.createDataFrame(rows, JOURNAL_CSV), workdir + "/j")
    back = read_journal_csv(spark, workdir + "/j").collect()
    assert {r.line_no: r.notes for r in back} == {0: "\\N", 1: "", 2: None}
    write_journal_csv(spark.createDataFrame(rows[:1], JOURNAL_CSV), workdir + "/j")
    assert read_journal_csv(spark, workdir + "/j").count() == 1


def test_report_breaks_ties_of_equal_strategies_by_date(spark):
    rows = [("f", 1, "Straddle", None, dt.datetime(2024, 1, 2)),
            ("f", 2, "straddle", None, dt.datetime(2024, 1, 1)),
            ("f", 3, None, None, dt.datetime(2024, 1, 3))]
    journal = spark.createDataFrame(
        rows, "source_file string, line_no int, strategy string, status string, "
              "Date timestamp_ntz")
    assert [r.line_no for r in sorted_journal_report(journal).collect()] == [3, 2, 1]


def test_vocabulary_csv_keeps_quotes_and_empty_values(spark, workdir):
    path = os.path.join(workdir, "v.csv")
    with open(path, "w") as f:
        f.write('type,data\nreason,"say ""hi"", ok"\nstatus,\nstatus,""\n')
    rows = [tuple(r) for r in read_variables_csv(spark, path).collect()]
    assert rows == [("reason", 'say "hi", ok'), ("status", ""), ("status", "")]


def test_folder_paths_are_relative_and_decoded(spark, workdir):
    folder = os.path.join(workdir, "drop")
    os.makedirs(os.path.join(folder, "in box+1"))
    name = "in box+1/broker_transactions_x0001_2020-08-01_2020-08-20.csv"
    with open(os.path.join(folder, name), "w") as f:
        f.write("header\n")
    assert read_export_folder(spark, folder).first().file_path == name
