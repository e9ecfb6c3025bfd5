"""Reading the input tables by name from a folder of Parquet tables, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradebook import schemas

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "export_lines": schemas.EXPORT_LINES,
    "export_files": schemas.EXPORT_FILES,
    "daily_bars": schemas.DAILY_BARS,
    "journal_edits": schemas.JOURNAL_EDITS,
    "vocabulary": schemas.VARIABLES,
    "strategies": schemas.STRATEGIES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; the schema is fixed so scans prune columns and push filters down."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


class InputTables:
    """The raw inputs of one data folder, read lazily by name.

    `stored_as` names the tables to read in place of the usual ones, for a second set of exports.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_as: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.stored_as = stored_as or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name == "export_lines":
            # A lines table may be stored in a few large pieces. Hashing on a key that is unique
            # per row spreads the parsing evenly, even when one file holds most lines.
            return self._read(name).repartition("file_path", "line_no")
        if name == "stored_lines":
            # For an import, which spreads the lines itself.
            return self._read("export_lines")
        if name in INPUT_SCHEMAS:
            return self._read(name)
        raise AttributeError(name)

    def _read(self, name: str) -> DataFrame:
        path = table_path(self.folder, self.stored_as.get(name, name))
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
