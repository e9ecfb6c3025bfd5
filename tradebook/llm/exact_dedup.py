"""Exact duplicate removal by a tree merge of sorted digest runs.

Every input partition forms a run: its distinct text digests, each with the smallest document id.
Rounds then merge `FAN_IN` neighbouring runs at a time, until one run, spread over the cluster by
digest, holds the winner of every group. The verdict travels back down the same tree. A text
repeated in a third of all rows therefore never meets in one task: a merge sees it at most
`FAN_IN` times, and the way down joins it run by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebook.llm.common import SPACES, stored, unused_name

FAN_IN = 16
#: Two independent fingerprints and the length; runs merge only where all three agree.
IDENTITY = ["digest", "check", "chars"]


def _merge(runs: DataFrame) -> DataFrame:
    """Merge entries that now share a run, keeping the smallest id and the number of rows."""
    key = ["run", *IDENTITY]
    return (runs.repartition(*key).sortWithinPartitions(*key)
            .groupBy(*key).agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Group equal texts and say which row of each group stays.

    Texts are equal when identical after replacing each run of ASCII white space by one space; a
    null text counts as empty. The row with the smallest doc_id stays (null ids come last). Rows
    that repeat a doc_id count as copies like any others, and exactly one of them can stay. An
    empty table gives an empty result. Columns other than doc_id and text are ignored.

    Returns per input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    return _marked(docs, F.monotonically_increasing_id()).drop("row")


def _marked(docs: DataFrame, row: Column) -> DataFrame:
    """The verdicts of `mark_copies` with the number of each row, counted from 2^33 a partition."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    rows = stored(docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("check"),
        F.length(text).alias("chars"), row.alias("row"))
        .withColumn("run", F.shiftright("row", 33)), "digest-runs")
    width = (rows.agg(F.max("run")).first()[0] or 0) + 1

    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    levels = [rows.groupBy("run", *IDENTITY).agg(F.min(first).alias("first"),
                                                 F.count(F.lit(1)).alias("copies"))]
    parent = F.floor(F.col("run") / FAN_IN)
    while width > 1:
        levels.append(_merge(levels[-1].withColumn("run", parent)))
        width = -(-width // FAN_IN)

    verdict = levels.pop()
    while levels:
        above = verdict.withColumnRenamed("run", "parent")
        below = levels.pop().select("run", *IDENTITY, parent.alias("parent"))
        verdict = below.join(above, ["parent", *IDENTITY]).drop("parent")
    return (rows.join(verdict, ["run", *IDENTITY])
            .select("row", "doc_id", F.col("first.doc_id").alias("keep_id"),
                    F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("first.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, columns unchanged.

    One row of every text stays, also where rows repeat a doc_id or have none.
    """
    name = unused_name(docs, "row")
    rows = stored(docs.withColumn(name, F.monotonically_increasing_id()), "digest-rows")
    dropped = _marked(rows, F.col(name)).filter("not kept").select(F.col("row").alias(name))
    return rows.join(dropped, name, "left_anti").select(*docs.columns)
