"""The import job on a hand-written export: costs, duplicates, rejects, reruns and ids."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import AS_OF, EXPORT, FILE_A, make_inputs
from tradebook.ledger import Ledger
from tradebook.operators import annotations as ann
from tradebook.operators.staging import GATHERED_BY, gather_records
from tradebook.plans import importer

T0 = dt.datetime(2020, 8, 20, 13)


def _ledger(spark, workdir):
    return Ledger(spark, f"{workdir}/ledger").create()


def test_costs_strike_and_dte(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    led = _ledger(spark, workdir)
    counts = importer.import_exports(led, lines, files, AS_OF)
    assert counts["added"] == 6 and counts["rejected"] == 0 and counts["seeded"] == 6
    t = led.table("transactions")
    a = led.table("annotations")
    rows = {r["line_no"]: r for r in t.join(a.select("convertID", "commfee", "valuecf", "dte"),
                                            t["id"] == a["convertID"]).collect()}
    assert rows[2]["commfee"] == Decimal("-1.15") and rows[2]["valuecf"] == Decimal("123.85")
    assert rows[2]["StrikePrice"] == Decimal("50.00") and rows[2]["dte"] == Decimal(-29)
    assert rows[3]["id"] != rows[2]["id"]
    assert rows[4]["Date"] == dt.datetime(2020, 8, 18, 21, 30)
    assert rows[4]["valuecf"] == Decimal("-12340.80") and rows[4]["Quantity"] == Decimal(1000)
    assert rows[5]["Symbol"] == "" and rows[5]["commfee"] == Decimal("0.00")
    assert rows[5]["valuecf"] == Decimal("5000.00")
    assert rows[6]["StrikePrice"] == Decimal("1250.00") and rows[6]["dte"] == Decimal(-148)
    assert rows[7]["commfee"] is None and rows[7]["valuecf"] is None
    assert rows[7]["Commissions"] is None


def test_rerun_adds_nothing(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    led = _ledger(spark, workdir)
    importer.import_exports(led, lines, files, AS_OF)
    again = importer.import_exports(led, lines, files, AS_OF)
    assert again["added"] == 0 and again["archived"] == 0 and again["seeded"] == 0
    assert led.table("transactions").count() == 6
    assert led.table("import_log").count() == 1


def test_overlapping_file_adds_only_new_rows(spark, workdir):
    later = "inbox/2020-08-25/broker_transactions_x0001_2020-08-19_2020-08-25.csv"
    extra = ("2020-08-24T10:00:00-0500,Trade,BUY_TO_OPEN,QQQ,Equity,Bought 1,-10.00,1,-10.00,"
             "0.00,-0.01,,,,,")
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT),
                                       (later, T0 + dt.timedelta(days=5), EXPORT[4:] + [extra])])
    led = _ledger(spark, workdir)
    counts = importer.import_exports(led, lines, files, AS_OF)
    assert counts["added"] == 7
    got = led.table("transactions").filter(F.col("source_file") == later).collect()
    assert [r["Description"] for r in got] == ["Bought 1"]


def test_other_account_adds_all(spark, workdir):
    other = "inbox/x/broker_transactions_x0002_2020-08-01_2020-08-20.csv"
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT), (other, T0, EXPORT)])
    led = _ledger(spark, workdir)
    assert importer.import_exports(led, lines, files, AS_OF)["added"] == 12


def test_batches_equal_one_import(spark, workdir):
    later = "inbox/2020-08-25/broker_transactions_x0001_2020-08-19_2020-08-25.csv"
    header_only = "inbox/2020-08-26/broker_transactions_x0001_2020-08-25_2020-08-26.csv"
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT),
                                       (later, T0 + dt.timedelta(days=5), EXPORT),
                                       (header_only, T0 + dt.timedelta(days=6), [])])
    one = _ledger(spark, f"{workdir}/one")
    importer.import_exports(one, lines, files, AS_OF)
    two = _ledger(spark, f"{workdir}/two")
    for path in [FILE_A, later, header_only]:
        importer.import_exports(two, lines, files.filter(F.col("file_path") == path), AS_OF)
    cols = ["id", "source_file", "line_no"]
    assert sorted(one.table("transactions").select(*cols).collect()) == \
        sorted(two.table("transactions").select(*cols).collect())
    pure = importer.imported_transactions(lines, files, AS_OF).select(*cols)
    assert sorted(pure.collect()) == sorted(one.table("transactions").select(*cols).collect())


def test_ids_do_not_depend_on_partitioning(spark):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    a = importer.imported_transactions(lines.repartition(1), files, AS_OF).select("id")
    b = importer.imported_transactions(lines.repartition(5), files, AS_OF).select("id")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.distinct().count() == 6


def test_rejects_and_name_filter(spark, workdir):
    bad = [
        "2020-08-18T09:31:05-0500,Trade,SELL,X,Equity," + "d" * 65 + ",1,1,1,0,0,,,,,",
        "2020-08-18T09:31:05-0500,Trade,SELL,X,Equity,short,1,1,1,0,0,,,,",
        "2020-08-18T09:31:05-0500,Trade,SELL,X,Equity,long,1,1,1,0,0,,,,,,",
        "junk,Trade,SELL,X,Equity,bad date,1,1,1,0,0,,,,,",
        "2020-08-18T09:31:05-0500,Trade,SELL,X,Equity,big,1e40,1,1,0,0,,,,,",
        "2020-08-18T09:31:05-0500,\\N,SELL,X,Equity,no type,1,1,1,0,0,,,,,",
    ]
    done = "inbox/old/broker_transactions_x0001_2020-08-01_2020-08-20.csv_imported-20200820"
    nested = "inbox/a/b/c/broker_transactions_x0003_2020-08-01_2020-08-20.csv"
    lines, files = make_inputs(spark, [(FILE_A, T0, bad), (done, T0, EXPORT),
                                       (nested, T0, EXPORT[:1])])
    led = _ledger(spark, workdir)
    counts = importer.import_exports(led, lines, files, AS_OF)
    reasons = {r["line_no"]: r["reason"] for r in led.table("rejects").collect()}
    assert reasons == {2: "too_long", 3: "field_count", 4: "field_count", 5: "bad_date",
                       6: "overflow", 7: "required_null"}
    assert counts["files"] == 2 and counts["added"] == 1
    assert counts["staged"] == counts["rejected"] + counts["duplicates"] + counts["added"]


def test_edits_latest_wins_and_patch(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    led = _ledger(spark, workdir)
    importer.import_exports(led, lines, files, AS_OF)
    t = dt.datetime(2020, 9, 1)
    # Made-up edits: a later status, a tie broken by edit id, a cleared note, a bad number.
    edits = spark.createDataFrame([
        (1, FILE_A, 2, t, "status", "Open"),
        (2, FILE_A, 2, t + dt.timedelta(hours=1), " STATUS ", " reviewed "),
        (3, FILE_A, 3, t, "notes", "first"),
        (4, FILE_A, 3, t, "notes", None),
        (5, FILE_A, 3, t, "IVR", "35.20"),
        (6, FILE_A, 3, t, "delta", "n/a"),
        (7, FILE_A, 3, t, "rollLink", " TRUE "),
        (8, FILE_A, 99, t, "status", "Closed"),
        (9, FILE_A, 4, t, "colour", "red"),
    ], "edit_id long, file_path string, line_no int, edited_at timestamp_ntz, field string, "
       "new_value string")
    clock = dt.datetime(2020, 9, 2)
    assert importer.apply_journal_edits(led, edits, clock) == 2
    importer.apply_journal_edits(led, edits, clock)
    rows = {r["line_no"]: r for r in led.table("annotations").collect()}
    assert rows[2]["status"] == " reviewed " and rows[2]["updateDate"] == clock
    assert rows[3]["notes"] is None and rows[3]["IVR"] == Decimal("35.20")
    assert rows[3]["delta"] is None and rows[3]["rollLink"] is True
    assert rows[4]["updateDate"] == AS_OF and rows[4]["rollLink"] is False
    assert rows[2]["commfee"] == Decimal("-1.15")


def test_edit_before_its_file_applies_on_arrival(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    led = _ledger(spark, workdir)
    edits = spark.createDataFrame([(1, FILE_A, 2, dt.datetime(2020, 9, 1), "status", "Open")],
                                  "edit_id long, file_path string, line_no int, "
                                  "edited_at timestamp_ntz, field string, new_value string")
    importer.apply_journal_edits(led, edits, AS_OF)
    importer.import_exports(led, lines, files, AS_OF)
    got = led.table("annotations").filter(F.col("line_no") == 2).first()
    assert got["status"] == "Open"


def test_prices_and_second_run(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    led = _ledger(spark, workdir)
    importer.import_exports(led, lines, files, AS_OF)
    bars = spark.createDataFrame([
        ("ABC", dt.date(2020, 8, 18), 2.675, 1.015, 1.005, 1234.9),
        ("ABC", dt.date(2020, 8, 18), 2.675, 1.015, 1.005, 1234.9),
        ("XYZ", dt.date(2020, 8, 18), 1.0, 1.0, float("nan"), None),
        ("BIG", dt.date(2020, 8, 19), 8.345, 0.125, 8.345, None),
    ], "symbol string, bar_date date, high double, low double, close double, volume double")
    assert importer.enrich_prices(led, bars) == 3
    assert importer.enrich_prices(led, bars) == 0
    rows = {r["line_no"]: r for r in led.table("annotations").collect()}
    assert rows[2]["symHigh"] == Decimal("2.68") and rows[2]["symClose"] == Decimal("1.00")
    assert rows[2]["symVol"] == Decimal("1234.00") and rows[2]["updateDate"] == AS_OF
    assert rows[4]["symClose"] is None
    assert rows[6]["symClose"] == Decimal("8.35") and rows[6]["symVol"] is None


def test_reset_keeps_seeds_and_rebuilds(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    led = _ledger(spark, workdir)
    importer.import_exports(led, lines, files, AS_OF)
    led.overwrite("variables", spark.createDataFrame([("status", "Open")], "type string, "
                                                                           "data string"))
    led.reset()
    counts = {r["table_name"]: r["n_rows"] for r in led.counts().collect()}
    assert counts["transactions"] == 0 and counts["import_log"] == 0
    assert counts["variables"] == 1
    assert importer.import_exports(led, lines, files, AS_OF)["added"] == 6


def test_latest_edits_counts(spark):
    t = dt.datetime(2020, 9, 1)
    edits = spark.createDataFrame([
        (1, "f", 2, t, "status", "A"), (2, "f", 2, t, "Status", "B"),
        (3, "f", 2, t - dt.timedelta(1), "status", "C")],
        "edit_id long, file_path string, line_no int, edited_at timestamp_ntz, field string, "
        "new_value string")
    row = ann.latest_edits(edits).first()
    assert (row["field"], row["new_value"], row["edit_id"], row["edits"]) == ("status", "B", 2, 3)


def test_first_import_writes_its_prices_once(spark, workdir, monkeypatch):
    lines, files = make_inputs(spark, [(FILE_A, T0, EXPORT)])
    bars = spark.createDataFrame(
        [("ABC", dt.date(2020, 8, 18), 51.0, 49.0, 50.004, 1234.5),
         ("BIG", dt.date(2020, 8, 19), 2.0, 1.0, float("nan"), 1.0),
         ("/FUT", dt.date(2020, 8, 19), 2.0, 1.0, 1.5, 1.0)],
        "symbol string, bar_date date, high double, low double, close double, volume double")
    led = _ledger(spark, workdir)
    monkeypatch.setattr(led, "replace_partitions", lambda *args: 1 / 0)
    counts = importer.import_exports(led, lines, files, AS_OF, bars=bars)
    assert counts["priced"] == 2 and counts["seeded"] == 6
    priced = led.table("annotations").filter("symClose IS NOT NULL").orderBy("line_no").collect()
    assert [(r["line_no"], r["symClose"], r["symVol"]) for r in priced] == [
        (2, Decimal("50.00"), Decimal(1234)), (3, Decimal("50.00"), Decimal(1234))]
    ids = led.table("transactions").select("id").exceptAll(led.table("annotations").select("convertID"))
    assert ids.isEmpty()


def test_staged_marks_agree_with_the_first_file_rule(spark):
    """Copies with a quoted date, another spelling of an amount, and a rejected twin."""
    fill = EXPORT[0]
    quoted = '"' + fill.replace(",", '",', 1)
    respelled = fill.replace("125.00,1,", "125.0,1,")
    broken = fill + ",one field too many"
    paths = [FILE_A.replace("inbox", f"inbox/{i}") for i in range(4)]
    lines, files = make_inputs(spark, [
        (paths[0], T0, [broken, "", "no record"]), (paths[1], T0, [respelled, respelled]),
        (paths[2], T0, [fill, quoted]), (paths[3], T0, [quoted, *EXPORT])])
    staged = importer.staged_records(lines, files, AS_OF)
    # The lines are shuffled once; both rules work on what then lies together.
    assert staged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(_month") == 1
    place = ["source_file", "line_no"]
    valid = importer.valid_records(staged).drop("occurrence", "first_text")
    texts = importer.first_file_rows(valid, ["raw_id"]).select(*place)
    keys = importer.first_file_rows(valid, ["key_id"]).select(*place, "occurrence")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(staged.filter("first_text").select(*place)) == rows(texts)
    assert rows(staged.filter("occurrence IS NOT NULL").select(*place, "occurrence")) == rows(keys)
    assert rows(keys)[:2] == [(paths[1], 2, 1), (paths[1], 3, 2)]


def test_a_quoted_trade_time_meets_the_same_time_without_quotes(spark):
    """Made-up lines: one trade, its time quoted in one file and plain in the other."""
    rest = ",Trade,BUY,ZZZ,Equity,Bought 1 ZZZ,-1.00,1,-1.00,0.00,0.00,,,,,"
    lines = spark.createDataFrame(
        [("a_x1_2020-01-01_2020-01-31.csv", 2, '"2020-01-02T10:00:00-0500"' + rest),
         ("b_x1_2020-01-01_2020-01-31.csv", 2, "2020-01-02T10:00:00-0500" + rest),
         ("b_x1_2020-01-01_2020-01-31.csv", 3, "short" + rest)], "file_path string, line_no int, line string")
    rows = gather_records(lines).select(*GATHERED_BY).collect()
    assert len({tuple(row) for row in rows if row[0] == "2020-01"}) == 1
    assert [row[0] for row in rows].count(None) == 1
