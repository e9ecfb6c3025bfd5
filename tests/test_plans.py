"""Plan shape: no Python UDFs or Cartesian products, and pruned history scans."""

import datetime as dt
import re

import pytest

from helpers import AS_OF, EXPORT, FILE_A, make_inputs
from tradebook import jobs
from tradebook.ledger import Ledger
from tradebook.operators.dedupe import TYPED_KEY, unseen_rows
from tradebook.operators.staging import normalize_transactions, valid_records
from tradebook.plans import importer


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_import_plan_is_native(spark):
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    plan = _plan(importer.imported_transactions(lines, files, AS_OF))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"]:
        assert bad not in plan
    # The first-file rule and the occurrence number share one shuffle on the duplicate key.
    assert plan.count("Exchange hashpartitioning(AccountID") == 1


def test_history_scan_is_pruned_by_month(spark, workdir):
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    led = Ledger(spark, f"{workdir}/ledger").create()
    importer.import_exports(led, lines, files, AS_OF)
    typed = importer.imported_transactions(lines, files, AS_OF)
    months = [dt.date(2020, 8, 1)]
    stored = importer._in_months(led.table("transactions"), months)
    plan = _plan(unseen_rows(typed, stored, TYPED_KEY))
    assert "PartitionFilters: [isnotnull(trade_month" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_a_line_is_parsed_once_when_only_valid_records_are_read(spark):
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    validated = importer.validated_records(lines, files, AS_OF)
    typed = normalize_transactions(valid_records(validated))
    assert _plan(typed).count("regexp_extract_all") == 1
    assert typed.count() == len(EXPORT)


def _code_sizes(session, df):
    """The longest method of every generated class, in bytes of code."""
    code = session._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]


def test_typed_fields_stay_short_enough_to_be_compiled(spark):
    """The JVM only interprets methods of more than 8000 bytes of code."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # Else there is no code before the run.
    lines, files = make_inputs(session, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    typed = normalize_transactions(importer.validated_records(lines, files, AS_OF))
    sizes = _code_sizes(spark, typed)
    assert sizes and max(sizes) < 8000


def test_every_step_of_staging_an_import_is_compiled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # Else there is no code before the run.
    lines, files = make_inputs(session, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    sizes = _code_sizes(spark, importer.staged_records(lines, files, AS_OF))
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("job, scans", [
    (jobs.identical_fills_job, 1),
    (jobs.new_raw_rows, 2),
    (jobs.rejects_by_file_and_reason, 1),
    (jobs.new_transactions, 2),
])
def test_reports_on_valid_records_parse_a_line_once_per_scan(spark, workdir, job, scans):
    lines, files = make_inputs(spark, [(FILE_A, dt.datetime(2020, 8, 20), EXPORT)])
    lines.write.parquet(f"{workdir}/export_lines.parquet")
    files.write.parquet(f"{workdir}/export_files.parquet")
    assert _plan(job(spark, workdir)).count("regexp_extract_all") == scans
