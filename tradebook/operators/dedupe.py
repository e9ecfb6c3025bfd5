"""Counting each record once across overlapping, late and resent export files.

A key's rows come from the first file that holds it, ordered by arrival (`received_at`, then
`source_file`); identical records inside that file are separate fills and all count. Within a
batch this is one window over the key, which shuffles once on the key and never gathers a file
or an account into one task. Against stored rows it is one anti join on the key, restricted to
the trade months the batch touches.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebook.functions import transaction_id
from tradebook.schemas import FIELDS, KEY_COLUMNS

RAW_KEY = ["AccountID"] + FIELDS
TYPED_KEY = KEY_COLUMNS


def _arrival() -> Column:
    return F.struct(F.col("received_at"), F.col("source_file"))


def first_file_rows(records: DataFrame, key: list[str], valid: Column | None = None
                    ) -> DataFrame:
    """Rows of each key from the first file holding it, all identical copies there kept.

    Adds `occurrence`, the row's 1-based rank by `line_no` among rows of its file with the same
    key. Both windows share the key partitioning, so this costs a single shuffle.

    `valid`, when given, marks the rows that count; the others take no part in choosing a key's
    file and are dropped. Dropping them above the window keeps the (costly) validity test from
    being copied into a filter at the scan.
    """
    # Rows that do not count are keyed by their own place, so equal junk never shares a group.
    apart = [] if valid is None else ["_apart"]
    if valid is not None:
        records = records.withColumn("_apart", F.when(~valid, F.struct("source_file", "line_no")))
    by_key = Window.partitionBy(*key, *apart)
    by_key_and_file = Window.partitionBy(*key, *apart, "source_file").orderBy("line_no")
    arrival = _arrival() if valid is None else F.when(valid, _arrival())
    keep = _arrival() == F.col("_owner")
    if valid is not None:
        keep = keep & valid
    return (records
            .withColumn("_owner", F.min(arrival).over(by_key))
            .filter(keep)
            .drop("_owner")
            .withColumn("occurrence", F.row_number().over(by_key_and_file).cast("int"))
            .drop("_apart"))


def mark_first_file_rows(records: DataFrame, gathered_by: list[str], valid: Column) -> DataFrame:
    """Mark the rows that `first_file_rows` would keep, for the text and for the typed key at once.

    `records` carry `raw_id` and `key_id` and are already shuffled on `gathered_by`, columns that
    agree wherever a key agrees, so nothing is shuffled here. `first_text` tells whether the row is
    from the first file holding its text; `occurrence` is the rank among equal rows of the first
    file holding its typed key, and NULL in other files. Equal texts have equal typed keys.
    """
    by_key = ["key_id", *gathered_by]  # The id comes first, as it tells most rows apart when sorting.
    arrival = F.when(valid, _arrival())
    ranked = Window.partitionBy(*by_key, "_first", "source_file").orderBy("line_no")
    return (records
            .withColumn("_text_owner", F.min(arrival).over(Window.partitionBy(*by_key, "raw_id")))
            .withColumn("_key_owner", F.min(arrival).over(Window.partitionBy(*by_key)))
            .withColumn("first_text", F.coalesce(arrival == F.col("_text_owner"), F.lit(False)))
            .withColumn("_first", F.coalesce(arrival == F.col("_key_owner"), F.lit(False)))
            .drop("_text_owner", "_key_owner")
            .withColumn("occurrence", F.when(F.col("_first"), F.row_number().over(ranked)))
            .drop("_first"))


def _null_safe_key_match(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    return functools.reduce(lambda a, b: a & b,
                            [left[c].eqNullSafe(right[c]) for c in key])


def unseen_rows(incoming: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows to append, given the rows already stored.

    An incoming row is dropped when its key is stored from another file (a later copy), or when
    its own (source_file, line_no) is already stored (a rerun). A key stored from the same file
    still accepts the file's remaining copies, so a half-written batch can be completed.
    """
    s = stored.select(*key, F.col("source_file").alias("_s_file"),
                      F.col("line_no").alias("_s_line"))
    cond = _null_safe_key_match(incoming, s, key) & (
        (s["_s_file"] != incoming["source_file"]) | (s["_s_line"] == incoming["line_no"]))
    return incoming.join(s, cond, "left_anti")


def key_not_stored(incoming: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Incoming rows whose key matches no stored row (NULL matching NULL); repeats all kept."""
    s = stored.select(*key)
    return incoming.join(s, _null_safe_key_match(incoming, s, key), "left_anti")


def with_transaction_ids(typed: DataFrame) -> DataFrame:
    """Add `id` from the key and `occurrence` (see `first_file_rows`)."""
    return typed.withColumn("id", transaction_id(F.col("occurrence")))


def identical_fills(typed: DataFrame) -> DataFrame:
    """Groups of two or more records of one file with equal keys: separate fills, not copies."""
    return (typed.groupBy("source_file", *TYPED_KEY)
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("source_file", "first_line", "AccountID", "Date", "Symbol", "Description",
                    "copies"))
