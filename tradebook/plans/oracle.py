"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests of those jobs.

Each statement reads views named after the input tables. The shared staging steps live in
`sql/staged_records.sql` as common table expressions; the rest is composed here.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent / "sql"

# The key fields of a transaction in id order, with the SQL that renders each one as text.
_KEY_RENDERING = [
    ("AccountID", "AccountID"), ("Date", "strftime(\"Date\", '%Y-%m-%d %H:%M:%S')"),
    ("Type", '"Type"'), ("Action", '"Action"'), ("Symbol", '"Symbol"'),
    ("InstrumentType", '"InstrumentType"'), ("Description", '"Description"'),
    ("Value", 'CAST("Value" AS VARCHAR)'), ("Quantity", 'CAST("Quantity" AS VARCHAR)'),
    ("AveragePrice", 'CAST("AveragePrice" AS VARCHAR)'),
    ("Commissions", 'CAST("Commissions" AS VARCHAR)'), ("Fees", 'CAST("Fees" AS VARCHAR)'),
    ("Multiplier", 'CAST("Multiplier" AS VARCHAR)'), ("UnderlyingSymbol", '"UnderlyingSymbol"'),
    ("ExpirationDate", "strftime(\"ExpirationDate\", '%Y-%m-%d')"),
    ("StrikePrice", 'CAST("StrikePrice" AS VARCHAR)'), ("CallPut", '"CallPut"'),
]


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def with_staging(body: str, extra: str = "") -> str:
    ctes = _read("staged_records").split("\n", 2)[2].rstrip()
    return "WITH " + ctes + (",\n" + extra if extra else "") + "\n" + body


def _id_expr() -> str:
    pieces = [f"CASE WHEN \"{c}\" IS NULL THEN '~' ELSE CAST(length({r}) AS VARCHAR) || ':' || {r} END"
              for c, r in _KEY_RENDERING]
    return "md5(" + " || ".join(pieces) + " || '#' || CAST(occurrence AS VARCHAR))"


def _with_ids() -> str:
    return f"with_ids AS (SELECT *, {_id_expr()} AS id FROM imported)"


def _candidates() -> str:
    return ("candidates AS (SELECT * FROM with_ids WHERE lower(\"Type\") = 'trade' "
            "AND starts_with(lower(\"InstrumentType\"), 'equity') AND \"Symbol\" IS NOT NULL)")


_BARS = ("bars AS (SELECT symbol, bar_date, any_value(high) AS high, any_value(low) AS low, "
         "any_value(close) AS close, any_value(volume) AS volume FROM daily_bars "
         "GROUP BY symbol, bar_date)")

_EDITS = """winners AS (
  SELECT * FROM (
    SELECT file_path, line_no, field, new_value, edited_at, edit_id,
           count(*) OVER (PARTITION BY file_path, line_no, field) AS edits,
           row_number() OVER (PARTITION BY file_path, line_no, field
                              ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM (SELECT * REPLACE (CASE lower(regexp_replace(field, '^\\s+|\\s+$', '', 'g'))
            WHEN 'status' THEN 'status' WHEN 'strategy' THEN 'strategy'
            WHEN 'notes' THEN 'notes' WHEN 'ivr' THEN 'IVR' WHEN 'delta' THEN 'delta'
            WHEN 'theta' THEN 'theta' WHEN 'symorder' THEN 'symOrder'
            WHEN 'stratid' THEN 'stratID' WHEN 'rolllink' THEN 'rollLink' END AS field)
          FROM journal_edits)
    WHERE field IS NOT NULL)
  WHERE rn = 1)"""


_PIVOT = """edited AS (
  SELECT file_path AS source_file, line_no,
    bool_or(field = 'status') AS set_status, any_value(new_value) FILTER (WHERE field = 'status') AS status,
    bool_or(field = 'strategy') AS set_strategy, any_value(new_value) FILTER (WHERE field = 'strategy') AS strategy,
    bool_or(field = 'notes') AS set_notes, any_value(new_value) FILTER (WHERE field = 'notes') AS notes,
    any_value(TRY_CAST(new_value AS DECIMAL(38,2))) FILTER (WHERE field = 'IVR') AS IVR,
    any_value(TRY_CAST(new_value AS DECIMAL(38,2))) FILTER (WHERE field = 'delta') AS delta,
    any_value(TRY_CAST(new_value AS DECIMAL(38,2))) FILTER (WHERE field = 'theta') AS theta,
    any_value(TRY_CAST(new_value AS DECIMAL(38,2))) FILTER (WHERE field = 'symOrder') AS symOrder,
    any_value(TRY_CAST(new_value AS DECIMAL(38,0))) FILTER (WHERE field = 'stratID') AS stratID,
    bool_or(field = 'rollLink') AS set_rollLink,
    any_value(CASE lower(regexp_replace(new_value, '^\\s+|\\s+$', '', 'g'))
                WHEN 'true' THEN true WHEN 'false' THEN false END)
      FILTER (WHERE field = 'rollLink') AS rollLink
  FROM winners GROUP BY ALL),
journal AS (
  SELECT i.source_file, i.line_no, AccountID, "Date", "Type", "InstrumentType", "Symbol",
         "Description", "Quantity", "ExpirationDate", "StrikePrice", "Action", "CallPut",
         e.symOrder, e.IVR, e.delta, e.theta, e.status, e.stratID, e.strategy,
         CASE WHEN coalesce(e.set_rollLink, false) THEN e.rollLink ELSE false END AS rollLink,
         e.notes, e.source_file IS NOT NULL AS has_edit
  FROM imported i LEFT JOIN edited e ON e.source_file = i.source_file AND e.line_no = i.line_no)"""


def _price(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL "
            f"ELSE CAST(round_even({col} * 100, 0) / 100 AS DECIMAL(38,2)) END")


def statements() -> dict[str, str]:
    """Job name to reference SQL."""
    money = "DECIMAL(38,2)"
    return {
        "import_exports": with_staging(_read("imported_transactions")),
        "validate_export": with_staging(_read("rejected_records")),
        "assign_ids": with_staging(
            "SELECT source_file, line_no, CAST(occurrence AS INTEGER) AS occurrence, id "
            "FROM with_ids", _with_ids()),
        "trade_costs": with_staging(
            f'SELECT id, CAST("Commissions" + "Fees" AS {money}) AS commfee, '
            f'CAST("Commissions" + "Fees" + "Value" AS {money}) AS valuecf FROM with_ids',
            _with_ids()),
        "price_candidates": with_staging(
            'SELECT source_file, line_no, "Symbol", "Date" FROM candidates',
            _with_ids() + ",\n" + _candidates()),
        "lookup_daily_bars": with_staging(
            "SELECT c.source_file, c.line_no, b.high AS High, b.low AS Low, b.close AS Close, "
            'b.volume AS Volume FROM candidates c JOIN bars b ON b.symbol = c."Symbol" '
            'AND b.bar_date = CAST(c."Date" AS DATE)',
            _with_ids() + ",\n" + _candidates() + ",\n" + _BARS),
        "monthly_account_costs": with_staging(
            "SELECT AccountID, CAST(date_trunc('month', \"Date\") AS DATE) AS month, "
            "count(*) AS transactions, count(*) FILTER (WHERE lower(\"Type\") = 'trade') AS trades, "
            f'CAST(coalesce(sum("Commissions"), 0) AS {money}) AS commissions, '
            f'CAST(coalesce(sum("Fees"), 0) AS {money}) AS fees, '
            f'CAST(coalesce(sum("Commissions" + "Fees"), 0) AS {money}) AS commfee '
            "FROM imported GROUP BY ALL"),
        "days_past_expiry": with_staging(
            'SELECT DISTINCT "ExpirationDate" AS expiration, '
            "CAST(date_diff('day', \"ExpirationDate\", DATE '2025-09-01') AS DECIMAL(38,0)) AS dte "
            'FROM imported WHERE "ExpirationDate" IS NOT NULL'),
        "latest_journal_edits": "WITH " + _EDITS + "\nSELECT file_path, line_no, field, "
                                "new_value, edited_at, edit_id, edits FROM winners",
        "round_daily_bars": "WITH " + _BARS + "\nSELECT symbol, bar_date, "
                            f"{_price('high')} AS high, {_price('low')} AS low, "
                            f"{_price('close')} AS close, CAST(trunc(volume) AS BIGINT) AS volume "
                            "FROM bars",
        "review_queue": with_staging(
            'SELECT * EXCLUDE (has_edit) FROM journal WHERE status IS NULL',
            _EDITS + ",\n" + _PIVOT),
        "apply_journal_edits": with_staging(
            "SELECT source_file, line_no, IVR, symOrder, delta, theta, stratID, strategy, status, "
            "rollLink, notes, TIMESTAMP '2025-09-01 00:00:00' AS updateDate "
            "FROM journal WHERE has_edit",
            _EDITS + ",\n" + _PIVOT),
        "list_variables": "SELECT row_number() OVER (ORDER BY lower(type), lower(data), "
                          "type COLLATE \"binary\", data COLLATE \"binary\") AS position, type, data "
                          "FROM vocabulary",
    }
