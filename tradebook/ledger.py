"""The ledger: a folder of Parquet tables and the reads and writes that keep it.

| table        | grain                               | layout                     | written by          |
| ------------ | ----------------------------------- | -------------------------- | ------------------- |
| raw_archive  | one export record, text unchanged   | partitioned by trade_month | append              |
| transactions | one typed transaction with its id   | partitioned by trade_month | append              |
| annotations  | one journal row per transaction     | partitioned by trade_month | append, partition rewrite |
| key_holders  | one valid record of any file        | partitioned by trade_month | append              |
| rejects      | one quarantined record and reason   | flat                       | append              |
| import_log   | one imported file                   | flat                       | append, last        |
| import_runs  | one stage count of one import run   | flat                       | append              |
| edit_log     | one hand edit                       | partitioned by bucket      | append              |
| variables    | journal vocabulary                  | flat                       | overwrite           |
| strategies   | option strategies                   | flat                       | overwrite           |

Every write is idempotent on its own (each append anti-joins what is stored), so a run that stops
between writes is repaired by running it again. Updates never overwrite a table while reading it:
the new partitions are written in full to a folder of their own first and then swapped in with a
dynamic partition overwrite, touching only the months that changed. A swap that was interrupted is
repeated from that folder by the next writer, so no month is lost. A ledger has one writing
process at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook import schemas
from tradebook.operators.annotations import price_candidates
from tradebook.operators.journal import merged_journal
from tradebook.session import delete_path, list_folders, path_exists, touch

TABLES: dict[str, T.StructType] = {
    "raw_archive": schemas.RAW_ARCHIVE,
    "transactions": schemas.TRANSACTIONS,
    "annotations": schemas.ANNOTATIONS,
    "key_holders": schemas.KEY_HOLDERS,
    "rejects": schemas.REJECTS,
    "import_log": schemas.IMPORT_LOG,
    "import_runs": schemas.IMPORT_RUNS,
    "edit_log": schemas.EDIT_LOG,
    "variables": schemas.VARIABLES,
    "strategies": schemas.STRATEGIES,
}

PARTITION_COLUMN = {
    "raw_archive": "trade_month",
    "transactions": "trade_month",
    "annotations": "trade_month",
    "key_holders": "trade_month",
    "edit_log": "bucket",
}

# Tables a reset empties; the two lookup seeds are kept.
DATA_TABLES = ["raw_archive", "transactions", "annotations", "key_holders", "rejects",
               "import_log", "import_runs", "edit_log"]

# Number of hash buckets of the edit log; an edit's bucket comes from its export line.
EDIT_BUCKETS = 64

# Ids are long hexadecimal texts, which this codec halves.
COMPRESSION = "zstd"


class Ledger:
    """Paths, reads and writes of one ledger folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[tuple[DataFrame, str]] = []
        self._checked = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self) -> "Ledger":
        """Open the ledger for writing and finish what an interrupted writer left.

        Tables come into being with their first write; until then they read as empty tables with
        their schema.
        """
        if not self._checked:
            self._checked = True
            self._finish_replacements()
        return self

    def _finish_replacements(self) -> None:
        """Repeat every swap whose rows were written in full but that was not completed."""
        for folder in list_folders(self.spark, f"{self.root}/_replacing"):
            staging = f"{self.root}/_replacing/{folder}"
            if (path_exists(self.spark, f"{staging}/_SUCCESS")
                    and not path_exists(self.spark, f"{staging}/_SWAPPED")):
                self._swap_in(folder.rsplit("-", 1)[0], staging)

    def _swap_in(self, name: str, staging: str) -> None:
        staged = self.spark.read.schema(TABLES[name]).parquet(staging)
        self._write(name, staged, "overwrite", dynamic=True)
        touch(self.spark, f"{staging}/_SWAPPED")

    def _empty(self, name: str) -> DataFrame:
        # With the limit, the optimizer knows that the table is empty and drops joins with it.
        return self.spark.createDataFrame([], TABLES[name]).limit(0)

    def table(self, name: str) -> DataFrame:
        """Read a table with its fixed schema; partition filters prune folders.

        A table not written yet reads as empty.
        """
        if not path_exists(self.spark, self.path(name)):
            return self._empty(name)
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def register_views(self) -> None:
        """Make every table, `price_candidates` and `merged_journal` readable by name in SQL.

        The names are temporary views of the session. They show the tables as they are now; call
        this again after a table was written for the first time.
        """
        for name in TABLES:
            self.table(name).createOrReplaceTempView(name)
        txns, anns = self.table("transactions"), self.table("annotations")
        price_candidates(txns, anns).createOrReplaceTempView("price_candidates")
        merged_journal(txns, anns).createOrReplaceTempView("merged_journal")

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in TABLES[name].fields])

    def _write(self, name: str, df: DataFrame, mode: str, path: str | None = None,
               dynamic: bool = False, count: Observation | None = None,
               gathered: bool = False) -> None:
        self.create()
        df = self._conform(name, df)
        part = PARTITION_COLUMN.get(name)
        if part and not (gathered or dynamic):  # A swap reads months that were written together.
            # Rebalancing brings a month's rows together, so the number of files does not grow
            # with the number of tasks, and still splits a month too large for one task.
            df = df.hint("rebalance", part)
        if count is not None:
            df = df.observe(count, F.count(F.lit(1)).alias("n"))
        (df.write.mode(mode).partitionBy(*([part] if part else []))
         .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
         .option("compression", COMPRESSION).parquet(path or self.path(name)))

    def append(self, name: str, df: DataFrame, count: Observation | None = None,
               gathered: bool = False) -> None:
        """Add rows to a table; `count`, if given, receives their number as `n`.

        `gathered` says that the rows of a month already lie in few tasks, which saves a shuffle.
        The first write of a table joins with nothing stored, so it keeps the order of its input.
        """
        first = not path_exists(self.spark, self.path(name))
        self._write(name, df, "append", count=count, gathered=gathered and first)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole flat table. `df` must not read the same table."""
        self._write(name, df, "overwrite")

    def replace_partitions(self, name: str, df: DataFrame, values: Collection = ()) -> None:
        """Replace the partitions present in `df` with its rows; other partitions are untouched.

        `df` may read the table itself: its rows are first written in full to a staging folder,
        and only then swapped in. Partitions of `values` without a row in `df` are emptied. A flat
        table is replaced as a whole.
        """
        staging = f"{self.root}/_replacing/{name}-{uuid.uuid4().hex[:12]}"
        self._write(name, df, "overwrite", path=staging)
        self._swap_in(name, staging)
        part = PARTITION_COLUMN.get(name)
        if values and part:
            left = self.spark.read.schema(TABLES[name]).parquet(staging).select(part).distinct()
            for value in set(values) - {row[0] for row in left.collect()}:
                self._empty(name).drop(part).write.mode("overwrite").parquet(
                    f"{self.path(name)}/{part}={value}")
        delete_path(self.spark, staging)

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write an intermediate result under the ledger and read it back, cutting lineage.

        Returns the re-read DataFrame; `drop_staged` removes its folder.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        staged = self.spark.read.schema(df.schema).parquet(path)
        self._staged.append((staged, path))
        return staged

    def drop_staged(self, *tables: DataFrame) -> None:
        """Delete the folders of the given staged results; those of other callers stay."""
        for staged, path in list(self._staged):
            if any(staged is table for table in tables):
                delete_path(self.spark, path)
                self._staged.remove((staged, path))

    def checkpoint_path(self, stream: str) -> str:
        """Where a stream that writes this ledger keeps its progress."""
        return self.path_since_reset(f"_checkpoints/{stream}")

    def path_since_reset(self, name: str) -> str:
        """A folder that a reset leaves behind: the next one gets a new path."""
        resets = f"{self.root}/_resets"
        number = self.spark.read.parquet(resets).count() if path_exists(self.spark, resets) else 0
        return f"{self.root}/{name}/{number}"

    def reset(self) -> None:
        """Empty the data tables and start stream progress and the review backlog anew.

        The two lookup seeds are kept.
        """
        for name in DATA_TABLES:
            self._write(name, self._empty(name), "overwrite")
        self.spark.range(1).write.mode("append").parquet(f"{self.root}/_resets")

    def counts(self, names: list[str] | None = None) -> DataFrame:
        """Row counts of the given tables (all by default), one row per table."""
        names = names or list(TABLES)
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
