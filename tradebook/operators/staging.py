"""From export lines to staged, validated and typed records.

The drop folder arrives as a table of lines (`file_path`, `line_no`, `line`); `sources.exports`
also builds that shape from a folder of CSV files. Every step here is a narrow projection or
filter, so a whole staging pass is one scan with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions import (
    account_from_filename,
    base_name,
    csv_values,
    matches_glob,
    parse_amount,
    parse_expiration,
    parse_quantity,
    parse_trade_time,
    period_from,
    period_to,
    root_symbol,
)
from tradebook.functions.parse import NUMERIC_TEXT
from tradebook.functions.parse import wall_clock
from tradebook.schemas import (
    DEFAULT_GLOB,
    EXPORT_HEADER,
    FIELD_WIDTHS,
    FIELDS,
    OVERFLOW_FIELDS,
    REQUIRED_FIELDS,
)


# Rejection reasons, in the order the rules are checked.
REASONS = ["field_count", "too_long", "required_null", "bad_date", "overflow"]

# The columns on which an import shuffles its lines, and into how many parts it deals a month.
GATHERED_BY = ["_month", "_share"]
MONTH_SHARES = 32


def matching_files(df: DataFrame, glob: str = DEFAULT_GLOB, path_col: str = "file_path"
                   ) -> DataFrame:
    """Rows whose file's base name matches the glob, in any folder."""
    return df.filter(matches_glob(base_name(F.col(path_col)), glob))


def scan_export_folder(lines: DataFrame, glob: str = DEFAULT_GLOB) -> DataFrame:
    """One row per matching file: its account, export period and number of records."""
    name = base_name(F.col("file_path"))
    return (matching_files(lines, glob)
            .groupBy("file_path")
            .agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("records"))
            .select("file_path",
                    account_from_filename(name).alias("account"),
                    period_from(name).alias("period_from"),
                    period_to(name).alias("period_to"),
                    "records"))


def parse_records(lines: DataFrame, with_header: bool = False) -> DataFrame:
    """Parse each record line (every line after the header) into sixteen text fields.

    Keeps the source columns, renames `file_path` to `source_file` and adds `n_fields` and
    `_vals`, the array of all field values. Missing fields are NULL and fields after the
    sixteenth are dropped. `with_header` keeps the header line as if it were a record.

    The values come out of an `explode` of one element: a later filter on them then reads the parsed
    array. On a plain column, the optimizer copies the parsing into every use in such a filter and
    runs it at the scan.
    """
    values = csv_values(F.col("line"))
    records = ((lines if with_header else lines.filter(F.col("line_no") > 1))
               .withColumnRenamed("file_path", "source_file")
               .withColumn("_vals", F.explode(F.array(values))))
    extra = [c for c in records.columns if c not in ("source_file", "line_no", "line", "_vals")]
    fields = [F.try_element_at(F.col("_vals"), F.lit(i + 1)).alias(f)
              for i, f in enumerate(FIELDS)]
    return records.select("source_file", "line_no", "line", *extra,
                          F.size("_vals").alias("n_fields"), "_vals", *fields)


def gather_records(lines: DataFrame) -> DataFrame:
    """Shuffle unparsed lines so that records with equal keys meet and a month lies in few tasks.

    A key holds the account and the trade time, and both can be read off a line before it is parsed.
    Each month is dealt into `MONTH_SHARES` parts by them; lines without a trade time equal no valid
    record and are spread by their place. Adds the columns `GATHERED_BY`.
    """
    # A trade time holds no comma and no quote, so only a quote that encloses it has to be skipped.
    line = F.col("line")
    start = F.when(line.startswith('"'), 2).otherwise(1)
    account = account_from_filename(base_name(F.col("file_path")))
    return (lines.withColumn("_time", F.substring(line, start, F.lit(19)))
            .withColumn("_time", F.when(parse_trade_time(F.col("_time")).isNotNull(), F.col("_time")))
            .withColumn("_month", F.substring("_time", 1, 7))
            .withColumn("_share", F.when(
                F.col("_time").isNull(), F.xxhash64("file_path", "line_no")).otherwise(
                F.pmod(F.xxhash64(account, "_time"), F.lit(MONTH_SHARES))))
            .drop("_time").repartition(*GATHERED_BY))


def scan_export_csv(lines: DataFrame, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Staging: matching files' records as sixteen text fields, with file and line."""
    staged = parse_records(matching_files(lines, glob))
    return staged.select("source_file", "line_no", "n_fields", *FIELDS)


def stamp_import(staged: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Put the account from the file name and the import time before the sixteen fields."""
    clock = as_of if isinstance(as_of, Column) else wall_clock(as_of)
    keep = [c for c in staged.columns if c not in FIELDS and c not in ("AccountID", "ImportDate")]
    return staged.select(
        *keep,
        account_from_filename(base_name(F.col("source_file"))).alias("AccountID"),
        clock.alias("ImportDate"),
        *FIELDS)


def reject_reason() -> Column:
    """The first validation rule a parsed record breaks, or NULL for a valid record.

    Rules read the record's field array (`_vals`), which is parsed once, however often the optimizer
    copies this expression.
    """
    vals = F.col("_vals")

    def any_of(tests: list[Column]) -> Column:
        return functools.reduce(operator.or_, [F.coalesce(test, F.lit(False)) for test in tests])

    too_long = any_of([F.length(F.get(vals, F.lit(i))) > FIELD_WIDTHS[f]
                       for i, f in enumerate(FIELDS)])
    required_null = any_of([F.get(vals, F.lit(FIELDS.index(f))).isNull() for f in REQUIRED_FIELDS])
    amounts = F.array(*[F.lit(FIELDS.index(f) + 1) for f in OVERFLOW_FIELDS])

    def overflows(text: Column) -> Column:
        # Short text without an exponent always fits, so it need not be read.
        large = (F.length(text) > 36) | text.contains("e") | text.contains("E")
        return F.coalesce(large & parse_amount(text).isNull(), F.lit(False))

    overflow = F.exists(amounts, lambda i: overflows(F.try_element_at(vals, i)))
    date_text = F.try_element_at(vals, F.lit(FIELDS.index("Date") + 1))
    return (F.when(F.size(vals) != 16, F.lit("field_count"))
            .when(too_long, F.lit("too_long"))
            .when(required_null, F.lit("required_null"))
            .when(parse_trade_time(date_text).isNull(), F.lit("bad_date"))
            .when(overflow, F.lit("overflow")))


def validate_export(staged: DataFrame) -> DataFrame:
    """Add `reason`, the first rule the record breaks (NULL when the record is valid)."""
    return staged.withColumn("reason", reject_reason()).drop("_vals")


def rejects(validated: DataFrame) -> DataFrame:
    """Rejected records with their reason and original line."""
    return (validated.filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason", "line"))


def valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def typed_fields() -> list[Column]:
    """The sixteen typed columns computed from the text fields of a stamped record."""
    return [
        parse_trade_time(F.col("Date")).alias("Date"),
        F.col("Type"),
        F.col("Action"),
        root_symbol(F.col("Symbol")).alias("Symbol"),
        F.col("InstrumentType"),
        F.col("Description"),
        parse_amount(F.col("Value")).alias("Value"),
        parse_quantity(F.col("Quantity")).alias("Quantity"),
        parse_amount(F.col("AveragePrice")).alias("AveragePrice"),
        parse_amount(F.col("Commissions")).alias("Commissions"),
        parse_amount(F.col("Fees")).alias("Fees"),
        parse_amount(F.col("Multiplier")).alias("Multiplier"),
        F.col("UnderlyingSymbol"),
        parse_expiration(F.col("ExpirationDate")).alias("ExpirationDate"),
        parse_amount(F.col("StrikePrice")).alias("StrikePrice"),
        F.col("CallPut"),
    ]


def normalize_transactions(stamped: DataFrame) -> DataFrame:
    """Typed transaction columns of stamped records; other columns are carried along."""
    keep = [c for c in stamped.columns if c not in FIELDS]
    return stamped.select(*keep, *typed_fields())


def trade_month(date_col: Column) -> Column:
    """The first day of the trade's calendar month; the partition key of the ledger tables."""
    return F.trunc(F.to_date(date_col), "month")


def profile_export_columns(staged: DataFrame) -> DataFrame:
    """Profile each of the sixteen fields over all records with exactly sixteen fields.

    Records are unpivoted to (field, value) pairs and counted per distinct value first, which
    combines map-side; the per-field statistics then aggregate those counts. Distinct counts are
    exact.
    """
    pairs = staged.filter(F.col("n_fields") == 16).select(F.explode(F.array(*[
        F.struct(F.lit(header).alias("field"), F.lit(i + 1).alias("position"),
                 F.col(f).alias("value"))
        for i, (header, f) in enumerate(zip(EXPORT_HEADER, FIELDS))])).alias("p")).select("p.*")
    per_value = pairs.groupBy("field", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    numeric = F.replace(v, F.lit(","), F.lit("")).rlike(NUMERIC_TEXT)
    return (per_value.groupBy("field", "position")
            .agg(F.sum(n).alias("records"),
                 F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls"),
                 F.coalesce(F.sum(F.when(v == "", n)), F.lit(0)).alias("empties"),
                 F.coalesce(F.max(F.length(v)), F.lit(0)).cast("int").alias("max_length"),
                 F.coalesce(F.sum(F.when(numeric, n)), F.lit(0)).alias("numeric"),
                 F.count(v).alias("distinct_values"))
            .select("field", F.col("position").cast("int").alias("position"), "records",
                    "nulls", "empties", "max_length", "numeric", "distinct_values"))
