"""Jobs against their reference SQL, run by DuckDB over the same input tables."""

import os

import duckdb
import pytest

from tradebook import jobs
from tradebook.plans.oracle import statements

JOBS = {
    "import_exports": jobs.import_exports,
    "validate_export": jobs.validate_export,
    "assign_ids": jobs.assign_ids,
    "trade_costs": jobs.trade_costs,
    "price_candidates": jobs.price_candidates,
    "lookup_daily_bars": jobs.lookup_daily_bars,
    "monthly_account_costs": jobs.monthly_account_costs,
    "days_past_expiry": jobs.days_past_expiry_job,
    "latest_journal_edits": jobs.latest_journal_edits,
    "round_daily_bars": jobs.round_daily_bars,
    "list_variables": jobs.list_variables,
    "review_queue": jobs.review_queue,
    "apply_journal_edits": jobs.apply_journal_edits,
}


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in ["export_lines", "export_files", "daily_bars", "journal_edits", "vocabulary",
              "strategies"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con


def _norm(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    want = duck.execute(statements()[name]).fetchall()
    cols = [d[0] for d in duck.description]
    got = JOBS[name](spark, data_dir).select(*cols).collect()
    assert _norm(got) == _norm(want)
