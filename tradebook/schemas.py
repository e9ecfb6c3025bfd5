"""Column names, widths and Spark types of the export, the ledger tables and the seeds."""

from __future__ import annotations

from pyspark.sql import types as T

# File-name pattern of transaction exports; a processed file renamed `..._imported-YYYYMMDD`
# no longer matches.
DEFAULT_GLOB = "*_transactions*.csv"

# The sixteen fields of a transaction export, in file order, as they appear in the header line.
EXPORT_HEADER = [
    "Date", "Type", "Action", "Symbol", "Instrument Type", "Description", "Value", "Quantity",
    "Average Price", "Commissions", "Fees", "Multiplier", "Underlying Symbol", "Expiration Date",
    "Strike Price", "Call or Put",
]

# The same fields under the column names used in every table of the ledger.
FIELDS = [
    "Date", "Type", "Action", "Symbol", "InstrumentType", "Description", "Value", "Quantity",
    "AveragePrice", "Commissions", "Fees", "Multiplier", "UnderlyingSymbol", "ExpirationDate",
    "StrikePrice", "CallPut",
]

# Maximum width in characters of each export field; a longer value is rejected.
FIELD_WIDTHS = {
    "Date": 24, "Type": 16, "Action": 16, "Symbol": 32, "InstrumentType": 16, "Description": 64,
    "Value": 38, "Quantity": 38, "AveragePrice": 38, "Commissions": 38, "Fees": 38,
    "Multiplier": 38, "UnderlyingSymbol": 8, "ExpirationDate": 10, "StrikePrice": 38, "CallPut": 4,
}

# Fields that must not be NULL.
REQUIRED_FIELDS = ["Date", "Type", "Description"]

# Money-like fields read leniently as decimal(38,2); Quantity is read the same way, then rounded.
AMOUNT_FIELDS = ["Value", "AveragePrice", "Commissions", "Fees", "Multiplier", "StrikePrice"]
OVERFLOW_FIELDS = ["Value", "Quantity", "AveragePrice", "Commissions", "Fees", "Multiplier",
                   "StrikePrice"]

# Journal fields a person edits by hand, in their canonical spelling.
MANUAL_FIELDS = ["status", "strategy", "notes", "IVR", "delta", "theta", "symOrder", "stratID",
                 "rollLink"]

# The statuses a reviewer may give a transaction.
STATUSES = ["Closed", "Open", "Reviewed", "Ignore"]

MONEY = T.DecimalType(38, 2)
WHOLE = T.DecimalType(38, 0)

TYPED_FIELD_TYPES = {
    "Date": T.TimestampNTZType(), "Type": T.StringType(), "Action": T.StringType(),
    "Symbol": T.StringType(), "InstrumentType": T.StringType(), "Description": T.StringType(),
    "Value": MONEY, "Quantity": WHOLE, "AveragePrice": MONEY, "Commissions": MONEY,
    "Fees": MONEY, "Multiplier": MONEY, "UnderlyingSymbol": T.StringType(),
    "ExpirationDate": T.DateType(), "StrikePrice": MONEY, "CallPut": T.StringType(),
}

# The duplicate key of a transaction: its account plus the sixteen fields.
KEY_COLUMNS = ["AccountID"] + FIELDS


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


EXPORT_LINES = _struct([("file_path", T.StringType()), ("line_no", T.IntegerType()),
                        ("line", T.StringType())])
EXPORT_FILES = _struct([("file_path", T.StringType()), ("received_at", T.TimestampNTZType())])

RAW_ARCHIVE = _struct(
    [("source_file", T.StringType()), ("line_no", T.IntegerType()), ("AccountID", T.StringType()),
     ("ImportDate", T.TimestampNTZType())]
    + [(f, T.StringType()) for f in FIELDS]
    + [("received_at", T.TimestampNTZType()), ("raw_id", T.BinaryType()),
       ("trade_month", T.DateType())])

TRANSACTIONS = _struct(
    [("id", T.StringType()), ("source_file", T.StringType()), ("line_no", T.IntegerType()),
     ("occurrence", T.IntegerType()), ("AccountID", T.StringType()),
     ("ImportDate", T.TimestampNTZType())]
    + [(f, TYPED_FIELD_TYPES[f]) for f in FIELDS]
    + [("received_at", T.TimestampNTZType()), ("key_id", T.BinaryType()),
       ("trade_month", T.DateType())])

# Every valid record of every imported file, later copies included, with the ids of its text and of
# its typed key.
KEY_HOLDERS = _struct([("source_file", T.StringType()), ("line_no", T.IntegerType()),
                       ("received_at", T.TimestampNTZType()), ("raw_id", T.BinaryType()),
                       ("key_id", T.BinaryType()), ("trade_month", T.DateType())])

ANNOTATIONS = _struct([
    ("id", T.StringType()), ("convertID", T.StringType()), ("source_file", T.StringType()),
    ("line_no", T.IntegerType()), ("updateDate", T.TimestampNTZType()),
    ("commfee", MONEY), ("valuecf", MONEY), ("dte", WHOLE),
    ("symHigh", MONEY), ("symLow", MONEY), ("symClose", MONEY), ("symVol", MONEY),
    ("IVR", MONEY), ("symOrder", MONEY), ("delta", MONEY), ("theta", MONEY), ("stratID", WHOLE),
    ("strategy", T.StringType()), ("status", T.StringType()), ("rollLink", T.BooleanType()),
    ("notes", T.StringType()), ("trade_month", T.DateType()),
])

REJECTS = _struct([("source_file", T.StringType()), ("line_no", T.IntegerType()),
                   ("reason", T.StringType()), ("line", T.StringType()),
                   ("rejected_at", T.TimestampNTZType())])

IMPORT_LOG = _struct([("file_path", T.StringType()), ("received_at", T.TimestampNTZType()),
                      ("size_bytes", T.LongType()), ("lines", T.LongType()),
                      ("imported_at", T.TimestampNTZType())])

IMPORT_RUNS = _struct([("run_at", T.TimestampNTZType()), ("stage", T.StringType()),
                       ("n_rows", T.LongType())])

EDIT_LOG = _struct([("edit_id", T.LongType()), ("file_path", T.StringType()),
                    ("line_no", T.IntegerType()), ("edited_at", T.TimestampNTZType()),
                    ("field", T.StringType()), ("new_value", T.StringType()),
                    ("bucket", T.IntegerType())])

DAILY_BARS = _struct([("symbol", T.StringType()), ("bar_date", T.DateType()),
                      ("high", T.DoubleType()), ("low", T.DoubleType()),
                      ("close", T.DoubleType()), ("volume", T.DoubleType())])

JOURNAL_EDITS = _struct([("edit_id", T.LongType()), ("file_path", T.StringType()),
                         ("line_no", T.IntegerType()), ("edited_at", T.TimestampNTZType()),
                         ("field", T.StringType()), ("new_value", T.StringType())])

VARIABLES = _struct([("type", T.StringType()), ("data", T.StringType())])
STRATEGIES = _struct([(c, T.StringType()) for c in
                      ["strategy", "notes", "approach", "close", "manage", "url"]])

# The journal's twenty columns, in the order reviewers see them.
JOURNAL_COLUMNS = [
    "AccountID", "Date", "Type", "InstrumentType", "Symbol", "Description", "Quantity",
    "ExpirationDate", "StrikePrice", "Action", "CallPut", "symOrder", "IVR", "delta", "theta",
    "status", "stratID", "strategy", "rollLink", "notes",
]

# Columns of a transaction as the import reports it.
TRANSACTION_REPORT_COLUMNS = ["source_file", "line_no", "AccountID", "ImportDate"] + FIELDS
