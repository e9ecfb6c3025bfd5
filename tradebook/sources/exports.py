"""Export files as a table of lines (`file_path`, `line_no`, `line`, `received_at`).

Everything downstream works on that shape. It comes either from a lines table or from a real drop
folder of CSV files: each file is read whole (an export is bounded by the broker's export size),
split on its line breaks and numbered, with its modification time (UTC) as the arrival time.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.schemas import DEFAULT_GLOB


def lines_with_arrival(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each file's `received_at` to its lines.

    The file list is far smaller than the lines; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides otherwise.
    """
    return lines.join(files.select("file_path", "received_at"), "file_path", "inner")


def _file_reader(spark: SparkSession, glob: str, streaming: bool):
    reader = spark.readStream if streaming else spark.read
    return (reader.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))


def _relative_path(folder: str) -> Column:
    """A file's path below `folder`, decoded: the name that hand edits and reports use."""
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    root = urlparse(folder).path.rstrip("/") + "/"
    return F.element_at(F.split(F.url_decode(encoded), "\\Q" + root + "\\E", 2), -1)


def _utc_clock(moment: Column) -> Column:
    """A moment as zone-less UTC time in whole milliseconds, whatever the session's zone.

    A cast would read the session's clock, which shows the same hour twice when summer time ends.
    """
    since = F.make_dt_interval(secs=(F.unix_millis(moment) / 1000).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def _split_files(files: DataFrame, folder: str) -> DataFrame:
    """Whole-file rows to numbered lines; a trailing line break ends the last line."""
    body = F.regexp_replace(F.col("value"), r"(\r\n|\n)$", "")
    return (files.select(
        _relative_path(folder).alias("file_path"),
        _utc_clock(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.posexplode(F.split(body, r"\r\n|\n", -1)).alias("pos", "line"))
        .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
                "received_at"))


def read_export_folder(spark: SparkSession, folder: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Lines of every export file under `folder` (any depth) whose name matches `glob`."""
    return _split_files(_file_reader(spark, glob, streaming=False).load(folder), folder)


def stream_export_folder(spark: SparkSession, folder: str, glob: str = DEFAULT_GLOB,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream: each new file in the drop folder is read once, whole."""
    reader = _file_reader(spark, glob, streaming=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _split_files(reader.load(folder), folder)


def file_listing(lines: DataFrame) -> DataFrame:
    """Per file: lines, records (without the header) and size, counting a CRLF after every line.

    `lines` hold the length of each line in bytes as `line_bytes`.
    """
    return (lines.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line_no") > 1).alias("records"),
                 F.sum(F.col("line_bytes") + 2).cast("long").alias("size_bytes")))
