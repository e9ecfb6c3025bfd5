"""Shared pieces of the corpus operators: word rules, table reading and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.session import stored

#: Words are runs of anything but ASCII white space; `bytes.split()` splits at the same places.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with underscores behind it until no column of the table has it, in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_lasting_rows(docs: DataFrame, name: str) -> DataFrame:
    """Add a column that tells all rows apart and stays the same when the rows are read again.

    Rows that come straight from Parquet files are known by their file and place in it; any others
    are numbered and stored first.
    """
    try:
        return docs.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(name))
    except AnalysisException:
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def map_texts(docs: DataFrame, function: Callable[[list[str]], list], result: str,
              keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Apply `function` to every text, a batch at a time, and put its columns beside the row's own.

    The function takes a list of texts, null as empty, and returns one Arrow array per column of
    `result`, a DDL string. Rows keep their order and partition; nothing is shuffled.
    """
    rows = docs.select(*keep, *(["text"] if "text" not in keep else []))
    at = rows.columns.index("text")
    schema = T.StructType(rows.schema.fields[:len(keep)] + T._parse_datatype_string(result).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + function(texts),
                                             schema.names)

    return rows.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where about `size` bytes of text in the given column have passed."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    firsts = np.unique(np.cumsum(lengths, dtype=np.int64) // size, return_index=True)[1].tolist()
    for first, end in zip(firsts, [*firsts[1:], len(batch)]):
        yield batch.slice(first, end - first)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    rows_per_class: int) -> list[tuple[str, int]]:
    """A repeatable sample of (text, label) for training on the driver.

    At most `rows_per_class` rows per class, those whose id hashes lowest among the rows where
    `learn` holds; null labels are left out. The bound makes the ids safe to broadcast.
    """
    known = labels.filter(learn & F.col(label).isNotNull()).select(
        "doc_id", (F.col(label) > 0).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = known.filter("label = 1").orderBy(*order).limit(rows_per_class).unionAll(
        known.filter("label = 0").orderBy(*order).limit(rows_per_class))
    rows = (docs.join(F.broadcast(ids), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").collect())
    return [(row.text, row.label) for row in sorted(rows, key=lambda r: (r.doc_id, r.text))]
