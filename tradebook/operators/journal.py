"""The trade journal: transactions joined to their annotations, and the reviewer's views of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.functions import strip_space
from tradebook.operators.annotations import commfee, valuecf
from tradebook.operators.ordering import with_position
from tradebook.schemas import JOURNAL_COLUMNS, STATUSES

_TXN_JOURNAL = ["AccountID", "Date", "Type", "InstrumentType", "Symbol", "Description",
                "Quantity", "ExpirationDate", "StrikePrice", "Action", "CallPut"]
_ANN_JOURNAL = [c for c in JOURNAL_COLUMNS if c not in _TXN_JOURNAL]


def join_annotations(transactions: DataFrame, annotations: DataFrame,
                     columns: list[str] | None = None) -> DataFrame:
    """Left join of transactions to their annotation (at most one per transaction).

    Annotation columns come back prefixed with nothing; `columns` chooses which (default: all
    journal fields). Transactions without an annotation get NULLs.
    """
    columns = columns or _ANN_JOURNAL
    a = annotations.select(F.col("convertID").alias("_a_cid"),
                           F.col("id").alias("_a_uid"), *columns)
    return transactions.join(a, transactions["id"] == a["_a_cid"], "left")


def merged_journal(transactions: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per transaction with its journal fields: source_file, line_no and 20 columns."""
    return journal_rows(join_annotations(transactions, annotations))


def journal_rows(annotated: DataFrame) -> DataFrame:
    """The journal's columns of transactions that carry their annotation."""
    return annotated.select("source_file", "line_no", *JOURNAL_COLUMNS)


def journal_order(df: DataFrame) -> DataFrame:
    """Oldest first, ties by source file and line."""
    return df.orderBy(F.col("Date").asc_nulls_first(), "source_file", "line_no")


def review_queue(journal: DataFrame) -> DataFrame:
    """Journal rows nobody has given a status yet (a blank status counts as given)."""
    return journal.filter(F.col("status").isNull())


def cost_report(annotated: DataFrame) -> DataFrame:
    """Amounts beside combined costs and review status, ordered by symbol (NULL first)."""
    return (annotated.select("source_file", "line_no", "Symbol", "Quantity", "Value", "Commissions",
                     "Fees", commfee().alias("commfee"), valuecf().alias("valuecf"), "status")
            .orderBy(F.col("Symbol").asc_nulls_first(), "source_file", "line_no"))


def sorted_journal_report(journal: DataFrame) -> DataFrame:
    """The journal by strategy (case ignored, NULL first), then Date, file and line, numbered."""
    order = [F.lower(F.col("strategy")).asc_nulls_first(),
             F.col("Date").asc_nulls_first(), F.col("source_file"), F.col("line_no")]
    rows = journal.select("source_file", "line_no", "strategy", "status", "Date")
    return (with_position(rows, order)
            .select("position", "source_file", "line_no", "strategy", "status", "Date")
            .orderBy("position"))


def annotation_ids(annotations: DataFrame) -> DataFrame:
    return (annotations.select(F.col("id").alias("UID"), F.col("convertID").alias("CID"),
                               "updateDate")
            .orderBy("CID"))


def trade_annotation_links(transactions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Every transaction id with its annotation id, NULL where none; NULLs first."""
    j = join_annotations(transactions, annotations, [])
    return (j.select(F.col("id").alias("CID"), F.col("_a_uid").alias("UID"))
            .orderBy(F.col("UID").asc_nulls_first(), "CID"))


def unannotated_transactions(transactions: DataFrame, annotations: DataFrame) -> DataFrame:
    a = annotations.select("convertID")
    return (transactions.join(a, transactions["id"] == a["convertID"], "left_anti")
            .select("source_file", "line_no", "id"))


def canonical_status(status: Column) -> Column:
    """The canonical spelling of a status (outer space and case ignored), or NULL."""
    s = F.lower(strip_space(status))
    out = F.lit(None).cast("string")
    for name in reversed(STATUSES):
        out = F.when(s == name.lower(), F.lit(name)).otherwise(out)
    return out


def status_summary(journal: DataFrame) -> DataFrame:
    """Transactions and accounts per status exactly as stored (NULL is its own row)."""
    return (journal.groupBy("status")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("AccountID").alias("accounts"))
            .withColumn("canonical", canonical_status(F.col("status"))))


def strategy_usage(journal: DataFrame, strategies: DataFrame) -> DataFrame:
    """Tag counts per stored strategy value, and whether the tag names a known strategy."""
    known = (strategies.select(F.lower(strip_space(F.col("strategy"))).alias("_k"))
             .filter(F.col("_k").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    usage = (journal.filter(F.col("strategy").isNotNull())
             .groupBy("strategy")
             .agg(F.count(F.lit(1)).alias("transactions"),
                  F.count_distinct("AccountID").alias("accounts"),
                  F.count(F.when(F.col("status").isNotNull(), 1)).alias("reviewed")))
    joined = usage.join(known, F.lower(strip_space(usage["strategy"])) == known["_k"], "left")
    return joined.select("strategy", "transactions", "accounts", "reviewed",
                         F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def review_backlog_by_account(journal: DataFrame) -> DataFrame:
    """Per account: transactions, unreviewed and reviewed counts and the backlog's age."""
    unreviewed = F.col("status").isNull()
    return (journal.groupBy("AccountID")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(unreviewed, 1)).alias("unreviewed"),
                 F.count(F.when(~unreviewed, 1)).alias("reviewed"),
                 F.min(F.when(unreviewed, F.col("Date"))).alias("oldest_unreviewed"),
                 F.max(F.when(unreviewed, F.col("Date"))).alias("newest_unreviewed"))
            .withColumn("share_unreviewed",
                        (F.col("unreviewed") / F.col("transactions")).cast("double")))
