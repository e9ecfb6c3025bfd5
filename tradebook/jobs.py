"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet tables (`export_lines`,
`export_files`, `daily_bars`, `journal_edits`, `vocabulary`, `strategies`) and returns a
DataFrame. Jobs that keep state build a fresh ledger under the session's checkpoint folder and
return a DataFrame that reads the stored tables; the others are single lazy plans.

The clock of the import (`AS_OF`) and the report parameters below are the defaults of the
standard report set; every job accepts other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.functions import (
    account_from_filename,
    base_name,
    days_past_expiry,
    parse_amount,
    parse_expiration,
    parse_quantity,
    parse_strike,
    parse_trade_time,
    root_symbol,
)
from tradebook.functions.parse import wall_clock
from tradebook.ledger import Ledger
from tradebook.operators import annotations as ann
from tradebook.operators import audits, holdings, positions
from tradebook.operators import journal as jr
from tradebook.operators import reports as rp
from tradebook.operators.dedupe import RAW_KEY, TYPED_KEY, identical_fills, key_not_stored
from tradebook.operators.staging import (
    matching_files,
    normalize_transactions,
    profile_export_columns,
    scan_export_csv,
    scan_export_folder,
    stamp_import,
)
from tradebook.plans import importer
from tradebook.schemas import FIELDS, TRANSACTION_REPORT_COLUMNS
from tradebook.session import scratch_dir
from tradebook.sources.seeds import normalize_line_breaks, read_strategies_csv, read_variables_csv
from tradebook.sources.tables import InputTables

AS_OF = dt.datetime(2025, 9, 1)
SECOND_BATCH_FROM = dt.datetime(2024, 7, 1)
EXPIRY_WEEK_OF = dt.date(2024, 6, 14)
HOLDINGS_UNTIL = dt.date(2024, 12, 31)
POSITIONS_ON = dt.date(2024, 6, 14)
#: Exports of accounts with whole option positions, kept beside the others.
POSITION_TABLES = {"export_lines": "position_lines", "export_files": "position_files",
                   "journal_edits": "position_edits"}


# ---------------------------------------------------------------------------------------------
# Shared building blocks


def transactions(t: InputTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The transactions an import of every matching file creates (pure, no writes)."""
    return importer.imported_transactions(t.export_lines, t.export_files, as_of)


def annotated_transactions(t: InputTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Imported transactions with their seeded and edited annotation, from a single import."""
    by_line = ann.edits_by_line(ann.latest_edits(t.journal_edits))
    return ann.apply_edits(ann.with_seeds(transactions(t, as_of), as_of), by_line, as_of)


def journal(t: InputTables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The merged journal after import, seeding and hand edits (pure)."""
    return jr.journal_rows(annotated_transactions(t, as_of))


def staged_records(t: InputTables) -> DataFrame:
    return scan_export_csv(t.export_lines)


def _batch_one(files: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return files.filter(F.col("received_at") < wall_clock(cutoff))


def _batch_two(files: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return files.filter(F.col("received_at") >= wall_clock(cutoff))


def new_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark, scratch_dir(spark, "ledger")).create()


def imported_ledger(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    with_bars: bool = True) -> tuple[Ledger, InputTables, dict]:
    """A fresh ledger holding an import of every matching file."""
    t = InputTables(spark, data_dir)
    led = new_ledger(spark)
    counts = importer.import_exports(led, t.stored_lines, t.export_files, as_of,
                                     bars=t.daily_bars if with_bars else None)
    return led, t, counts


def _report_columns(txns: DataFrame) -> DataFrame:
    return txns.select(*TRANSACTION_REPORT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Imports and their ledger steps


def import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every export file into a new ledger; the stored transactions."""
    led, _, _ = imported_ledger(spark, data_dir)
    return _report_columns(led.table("transactions"))


def import_second_batch(spark: SparkSession, data_dir: str,
                        cutoff: dt.datetime = SECOND_BATCH_FROM,
                        first_as_of: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    """Import files received before `cutoff`, then the rest; the rows the second batch added."""
    t = InputTables(spark, data_dir)
    led = new_ledger(spark)
    importer.import_exports(led, t.stored_lines, _batch_one(t.export_files, cutoff), first_as_of)
    importer.import_exports(led, t.stored_lines, t.export_files, AS_OF)
    added = led.table("transactions").filter(
        F.col("ImportDate") == wall_clock(AS_OF))
    return _report_columns(added)


def record_imported_files(spark: SparkSession, data_dir: str) -> DataFrame:
    led, _, _ = imported_ledger(spark, data_dir, with_bars=False)
    return led.table("import_log")


def reset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger with seeds, then empty its data tables; counts per table afterwards."""
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    led.overwrite("variables", t.vocabulary)
    led.overwrite("strategies", checked_strategies(t.strategies))
    led.reset()
    return led.counts(["raw_archive", "transactions", "annotations", "rejects", "import_log",
                       "variables", "strategies"])


def seed_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    led, _, _ = imported_ledger(spark, data_dir, with_bars=False)
    return led.table("annotations").select(
        "source_file", "line_no", "convertID", "updateDate", "commfee", "valuecf", "dte",
        "symClose", "status", "rollLink")


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import without prices, then price every waiting trade; the priced rows."""
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    importer.enrich_prices(led, t.daily_bars)
    a = led.table("annotations").filter(F.col("symClose").isNotNull())
    txns = led.table("transactions").select("id", "Symbol", "Date")
    return (a.join(txns, a["convertID"] == txns["id"], "inner")
            .select("source_file", "line_no", "Symbol", F.to_date("Date").alias("trade_date"),
                    "symHigh", "symLow", "symClose", "symVol"))


def update_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    importer.enrich_prices(led, t.daily_bars)
    return led.table("annotations").select(
        "source_file", "line_no", "symHigh", "symLow", "symClose", "symVol", "commfee",
        "valuecf", "updateDate")


def apply_journal_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, then merge the edit log into the stored annotations; the edited rows."""
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    importer.apply_journal_edits(led, t.journal_edits, AS_OF)
    edited = ann.latest_edits(t.journal_edits).select(
        F.col("file_path").alias("source_file"), "line_no").distinct()
    return (led.table("annotations").join(edited, ["source_file", "line_no"], "left_semi")
            .select("source_file", "line_no", "IVR", "symOrder", "delta", "theta", "stratID",
                    "strategy", "status", "rollLink", "notes", "updateDate"))


def append_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    led, _, _ = imported_ledger(spark, data_dir, with_bars=False)
    return led.table("raw_archive").select("source_file", "line_no", "AccountID", "ImportDate",
                                           *FIELDS)


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    led, _, _ = imported_ledger(spark, data_dir, with_bars=False)
    return led.table("transactions").select(
        "id", "source_file", "line_no", "trade_month", "AccountID", "ImportDate", *FIELDS)


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import into a new ledger; the records it quarantined, with the first rule broken."""
    led, _, _ = imported_ledger(spark, data_dir, with_bars=False)
    return led.table("rejects").select("source_file", "line_no", "reason", "line")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    led.overwrite("variables", t.vocabulary)
    led.overwrite("strategies", checked_strategies(t.strategies))
    return led.counts(["raw_archive", "transactions", "annotations", "rejects", "import_log",
                       "variables", "strategies"])


def import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts of one full import with prices, as stored in the run table."""
    led, _, _ = imported_ledger(spark, data_dir, with_bars=True)
    return led.table("import_runs").select("stage", "n_rows")


def load_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    led = new_ledger(spark)
    led.overwrite("variables", t.vocabulary)
    return led.table("variables")


def checked_strategies(strategies: DataFrame) -> DataFrame:
    """Strategies with line breaks stored as LF, after checking the name key.

    Raises ValueError when a name is NULL or empty, or two names are equal ignoring case. The
    check is one aggregation returning a single row.
    """
    s = normalize_line_breaks(strategies)
    dupes = s.groupBy(F.lower("strategy").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    check = (s.agg(F.count(F.when(F.col("strategy").isNull() | (F.col("strategy") == ""), 1))
                   .alias("missing"))
             .crossJoin(dupes.agg(F.coalesce(F.max("n"), F.lit(0)).alias("most"))))
    row = check.first()
    if row["missing"] or row["most"] > 1:
        raise ValueError(f"strategy names must be present and unique ignoring case: "
                         f"{row['missing']} missing, up to {row['most']} equal")
    return s


def load_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    led = new_ledger(spark)
    led.overwrite("strategies", checked_strategies(t.strategies))
    return led.table("strategies")


def load_seed_files(ledger: Ledger, variables_csv: str, strategies_csv: str) -> None:
    """Replace both lookup tables by their CSV seed files.

    Strategy names are checked before anything is written; if one is missing or repeated, both
    tables stay as they were.
    """
    strategies = checked_strategies(read_strategies_csv(ledger.spark, strategies_csv))
    ledger.overwrite("variables", read_variables_csv(ledger.spark, variables_csv))
    ledger.overwrite("strategies", strategies)


def lookup_rows(ledger: Ledger) -> DataFrame:
    """The rows of both lookup tables with the name of their table; other columns are NULL."""
    tables = [ledger.table(name).select(F.lit(name).alias("table_name"), "*")
              for name in ("variables", "strategies")]
    return tables[0].unionByName(tables[1], allowMissingColumns=True)


def withdraw_exports(spark: SparkSession, data_dir: str, folder: str = "resend") -> DataFrame:
    """Import every file, then take back those below a folder of the given name; what is left."""
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    folders = F.split(F.col("file_path"), "/")
    inside = F.array_contains(F.slice(folders, 1, F.size(folders) - 1), folder)
    importer.withdraw_exports(led, t.export_files.filter(inside), AS_OF)
    return _report_columns(led.table("transactions"))


def incomplete_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files to download again, because other files show trades that they lack."""
    led, _, _ = imported_ledger(spark, data_dir, with_bars=False)
    return audits.incomplete_exports(led)


def unapplied_journal_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand edits that reach no transaction of a full import, each with its reason."""
    led, t, _ = imported_ledger(spark, data_dir, with_bars=False)
    return audits.unapplied_edits(led, t.journal_edits, t.export_lines)


def ledger_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a ledger with everything there is; the rows and filled values of every column."""
    led, t, _ = imported_ledger(spark, data_dir)
    importer.apply_journal_edits(led, t.journal_edits, AS_OF)
    led.overwrite("variables", t.vocabulary)
    try:
        led.overwrite("strategies", checked_strategies(t.strategies))
    except ValueError:
        pass  # Strategies with unusable names are not loaded; the report shows the table empty.
    return audits.fill_report(led)


def write_journal_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged journal as CSV, one folder per account; the rows read back."""
    from tradebook.sinks import read_journal_csv, write_journal_csv
    out = scratch_dir(spark, "journal-csv")
    t = InputTables(spark, data_dir)
    write_journal_csv(journal(t), out)
    return read_journal_csv(spark, out)


# ---------------------------------------------------------------------------------------------
# Staging views


def scan_export_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_export_folder(InputTables(spark, data_dir).export_lines)


def scan_export_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_records(InputTables(spark, data_dir))


def stamp_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staged_records(InputTables(spark, data_dir)).filter(F.col("n_fields") == 16)
    return stamp_import(staged, AS_OF).drop("n_fields")


def normalize_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    validated = importer.validated_records(t.export_lines, t.export_files, AS_OF)
    typed = normalize_transactions(validated)
    return (typed.filter(F.col("reason").isNull())
            .select("source_file", "line_no", "AccountID", *FIELDS))


def profile_export_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_export_columns(staged_records(InputTables(spark, data_dir)))


def identical_fills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    validated = importer.validated_records(t.export_lines, t.export_files, AS_OF)
    typed = normalize_transactions(validated).filter(F.col("reason").isNull())
    return identical_fills(typed)


def account_from_filename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = InputTables(spark, data_dir).export_lines
    name = base_name(F.col("file_path"))
    return (lines.select("file_path").distinct()
            .select("file_path", name.alias("base_name"),
                    account_from_filename(name).alias("account")))


def parse_trade_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_records(InputTables(spark, data_dir)).filter(F.col("Date").isNotNull())
    return s.select("source_file", "line_no", F.col("Date").alias("date_text"),
                    parse_trade_time(F.col("Date")).alias("trade_time"))


def _distinct_texts(s: DataFrame, fields: list[str]) -> DataFrame:
    return (s.select(F.explode(F.array(*fields)).alias("text"))
            .filter(F.col("text").isNotNull()).distinct())


def root_symbol_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_records(InputTables(spark, data_dir))
    return (_distinct_texts(s, ["Symbol"])
            .select(F.col("text").alias("symbol_text"), root_symbol(F.col("text")).alias("root")))


def parse_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_records(InputTables(spark, data_dir))
    fields = ["Value", "AveragePrice", "Commissions", "Fees", "Multiplier", "StrikePrice"]
    return _distinct_texts(s, fields).select("text", parse_amount(F.col("text")).alias("amount"))


def parse_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_records(InputTables(spark, data_dir))
    return _distinct_texts(s, ["Quantity"]).select(
        "text", parse_quantity(F.col("text")).alias("quantity"))


def parse_strike_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_records(InputTables(spark, data_dir))
    return _distinct_texts(s, ["StrikePrice"]).select(
        "text", parse_strike(F.col("text")).alias("strike"))


def parse_expiration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_records(InputTables(spark, data_dir))
    return _distinct_texts(s, ["ExpirationDate"]).select(
        "text", parse_expiration(F.col("text")).alias("expiration"))


def days_past_expiry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = transactions(InputTables(spark, data_dir))
    clock = wall_clock(AS_OF)
    return (txns.select(F.col("ExpirationDate").alias("expiration"))
            .filter(F.col("expiration").isNotNull()).distinct()
            .select("expiration", days_past_expiry(F.col("expiration"), clock).alias("dte")))


# ---------------------------------------------------------------------------------------------
# Duplicate rules


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions(InputTables(spark, data_dir)).select(
        "source_file", "line_no", "occurrence", "id")


def new_raw_rows(spark: SparkSession, data_dir: str,
                 cutoff: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    """Records of later files whose exact text (with account) is not in the earlier archive."""
    t = InputTables(spark, data_dir)
    archived = importer.archived_records(t.export_lines, _batch_one(t.export_files, cutoff),
                                         AS_OF)
    incoming = importer.validated_records(t.export_lines, _batch_two(t.export_files, cutoff),
                                          AS_OF)
    incoming = incoming.filter(F.col("reason").isNull())
    return key_not_stored(incoming, archived, RAW_KEY).select("source_file", "line_no",
                                                              "AccountID")


def new_transactions(spark: SparkSession, data_dir: str,
                     cutoff: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    """Typed records of later files whose key is not among the earlier transactions."""
    t = InputTables(spark, data_dir)
    stored = importer.imported_transactions(t.export_lines, _batch_one(t.export_files, cutoff),
                                            AS_OF)
    incoming = normalize_transactions(importer.validated_records(
        t.export_lines, _batch_two(t.export_files, cutoff), AS_OF)).filter(
        F.col("reason").isNull())
    return key_not_stored(incoming, stored, TYPED_KEY).select("source_file", "line_no",
                                                              "AccountID")


def _batch_one_annotations(t: InputTables, txns: DataFrame, cutoff: dt.datetime) -> DataFrame:
    first = txns.filter(F.col("received_at") < wall_clock(cutoff))
    return ann.seed_rows(first, AS_OF)


def trade_annotation_links(spark: SparkSession, data_dir: str,
                           cutoff: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    """All transactions with their annotation id, where only the first batch was seeded."""
    t = InputTables(spark, data_dir)
    txns = transactions(t)
    return jr.trade_annotation_links(txns, _batch_one_annotations(t, txns, cutoff))


def unannotated_transactions(spark: SparkSession, data_dir: str,
                             cutoff: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    t = InputTables(spark, data_dir)
    txns = transactions(t)
    return jr.unannotated_transactions(txns, _batch_one_annotations(t, txns, cutoff))


# ---------------------------------------------------------------------------------------------
# Journal views


def price_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    txns = transactions(t)
    cands = ann.unpriced(ann.with_seeds(txns, AS_OF)).select(*txns.columns)
    return (cands.select("source_file", "line_no", "Symbol", "Date")
            .orderBy(F.col("Symbol").asc_nulls_first(), "Date", "source_file", "line_no"))


def lookup_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    txns = transactions(t)
    cands = ann.unpriced(ann.with_seeds(txns, AS_OF)).select(*txns.columns)
    return ann.lookup_daily_bars(cands, t.daily_bars).select(
        "source_file", "line_no", "High", "Low", "Close", "Volume")


def merged_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.journal_order(journal(InputTables(spark, data_dir)))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.journal_order(jr.review_queue(journal(InputTables(spark, data_dir))))


def cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return jr.cost_report(annotated_transactions(t))


def annotation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = transactions(InputTables(spark, data_dir))
    return jr.annotation_ids(ann.seed_rows(txns, AS_OF))


def trade_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.trade_costs(transactions(InputTables(spark, data_dir)))


def count_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = transactions(InputTables(spark, data_dir))
    return ann.seed_rows(txns, AS_OF).agg(F.count("convertID").alias("count"))


def sorted_journal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.sorted_journal_report(journal(InputTables(spark, data_dir)))


def list_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.list_variables(InputTables(spark, data_dir).vocabulary)


def latest_journal_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.latest_edits(InputTables(spark, data_dir).journal_edits)


def round_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.round_daily_bars(InputTables(spark, data_dir).daily_bars)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.status_summary(journal(InputTables(spark, data_dir)))


def strategy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return jr.strategy_usage(journal(t), t.strategies)


def review_backlog_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.review_backlog_by_account(journal(InputTables(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Reports


def monthly_account_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_account_costs(transactions(InputTables(spark, data_dir)))


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_cash_flow(transactions(InputTables(spark, data_dir)))


def symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.symbol_activity(transactions(InputTables(spark, data_dir)))


def expiring_options(spark: SparkSession, data_dir: str, day: dt.date = EXPIRY_WEEK_OF
                     ) -> DataFrame:
    return rp.expiring_options(transactions(InputTables(spark, data_dir)), day)


def daily_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_account_activity(transactions(InputTables(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.late_arrivals(transactions(InputTables(spark, data_dir)))


def approx_distinct_symbols_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_distinct_symbols_by_account(transactions(InputTables(spark, data_dir)))


def approx_value_quantiles_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_value_quantiles_by_instrument(transactions(InputTables(spark, data_dir)))


def rejects_by_file_and_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    validated = importer.validated_records(t.export_lines, t.export_files, AS_OF)
    return rp.rejects_by_file_and_reason(
        validated.select("source_file", "line_no", "reason").filter(F.col("reason").isNotNull()))


def account_export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return rp.account_export_coverage(scan_export_folder(t.export_lines), t.export_files)


def realized_share_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gain of every share sale per purchase it closes, oldest first."""
    return holdings.realized_share_gains(transactions(InputTables(spark, data_dir)))


def option_results_at_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each opening option trade would have made if held to expiry."""
    t = InputTables(spark, data_dir)
    return holdings.option_results_at_expiry(transactions(t), t.daily_bars)


def month_end_share_holdings(spark: SparkSession, data_dir: str, until: dt.date = HOLDINGS_UNTIL
                             ) -> DataFrame:
    """The shares each account holds at every month end, with their market value."""
    t = InputTables(spark, data_dir)
    return holdings.month_end_share_holdings(transactions(t), t.daily_bars, until)


def open_option_positions(spark: SparkSession, data_dir: str, day: dt.date = POSITIONS_ON
                          ) -> DataFrame:
    """The option contracts each account still holds at the end of a day."""
    t = InputTables(spark, data_dir, POSITION_TABLES)
    return positions.open_option_positions(transactions(t), day)


def strategy_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each tagged strategy has paid off over its finished trades."""
    return positions.strategy_results(
        annotated_transactions(InputTables(spark, data_dir, POSITION_TABLES)))


def price_coverage_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    txns = transactions(t)
    cands = ann.unpriced(ann.with_seeds(txns, AS_OF)).select(*txns.columns)
    return rp.price_coverage_by_symbol(cands, t.daily_bars)


def option_trades_with_underlying_close(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    txns = transactions(t)
    cands = ann.unpriced(ann.with_seeds(txns, AS_OF)).select(*txns.columns)
    return rp.option_trades_with_underlying_close(ann.priced_rows(cands, t.daily_bars))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = InputTables(spark, data_dir)
    return rp.resent_files(t.export_lines, t.export_files)


def daily_bars_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_bars_quality(InputTables(spark, data_dir).daily_bars)


def replay_exports_file_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, in arrival order: records, rejects, duplicates and transactions it adds.

    Importing files one by one in arrival order adds, for each file, exactly the records whose
    key no earlier file holds; that is the batch rule, so one batch plan gives every file's
    counts without a driver loop over files.
    """
    t = InputTables(spark, data_dir)
    validated = importer.validated_records(t.export_lines, t.export_files, AS_OF)
    per_file = (validated.groupBy("source_file", "received_at")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected")))
    added = (transactions(t).groupBy("source_file").agg(F.count(F.lit(1)).alias("added")))
    files = (matching_files(t.export_files)
             .select(F.col("file_path").alias("source_file"), "received_at"))
    out = (files.join(per_file.drop("received_at"), "source_file", "left")
           .join(added, "source_file", "left")
           .select("source_file", "received_at",
                   F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                   F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                   F.coalesce("added", F.lit(0)).cast("long").alias("added")))
    return (out.withColumn("duplicates", F.col("records") - F.col("rejected") - F.col("added"))
            .select("source_file", "received_at", "records", "rejected", "duplicates", "added")
            .orderBy("received_at", "source_file"))


def join_unreviewed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed trades linked into opening, closing and rolled position groups."""
    from tradebook.operators.linking import link_unreviewed_trades
    t = InputTables(spark, data_dir)
    return link_unreviewed_trades(annotated_transactions(t))
