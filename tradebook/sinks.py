"""Outputs for people: the journal as CSV, one folder per account.

Values round-trip exactly: fields are quoted RFC-4180 style (a quote inside is doubled), line
breaks inside values are kept by quoting, NULL is written as nothing and the empty string as `""`,
and the reader uses the same settings with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradebook import schemas

JOURNAL_CSV = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, (schemas.TYPED_FIELD_TYPES.get(c) or
                         dict((f.name, f.dataType) for f in schemas.ANNOTATIONS.fields).get(c)
                         or T.StringType()))
       for c in schemas.JOURNAL_COLUMNS if c != "AccountID"]
    + [T.StructField("AccountID", T.StringType())])

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_journal_csv(journal: DataFrame, folder: str) -> None:
    """Write journal rows (with source_file and line_no) under `folder/AccountID=<id>/`.

    The whole folder is replaced. Rows of an account are brought together before writing, so its
    folder gets one file, or several where the account is too large for one task.
    """
    cols = [f.name for f in JOURNAL_CSV.fields]
    (journal.select(*cols).hint("rebalance", "AccountID").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("AccountID").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(folder))


def read_journal_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by `write_journal_csv` back with its types."""
    # A field left out reads as the null value, which must differ from the empty text `""`.
    df = (spark.read.schema(JOURNAL_CSV).options(**_CSV_OPTIONS).option("emptyValue", "")
          .option("nullValue", "\u0000")
          .option("multiLine", "true").csv(folder))
    return df.select("AccountID", "source_file", "line_no",
                     *[c for c in schemas.JOURNAL_COLUMNS if c != "AccountID"])
