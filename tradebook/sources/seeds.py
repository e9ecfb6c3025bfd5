"""The two lookup seeds: journal vocabulary and option strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebook.schemas import STRATEGIES, VARIABLES

STRATEGY_COLUMNS = [f.name for f in STRATEGIES.fields]


def read_variables_csv(spark: SparkSession, path: str) -> DataFrame:
    """A vocabulary CSV (`type,data`, LF line ends, header line) with values kept as written."""
    return (spark.read.schema(VARIABLES).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"').option("nullValue", "\u0000")
            .csv(path).na.fill(""))


def read_strategies_csv(spark: SparkSession, path: str) -> DataFrame:
    """A strategy CSV whose quoted fields hold line breaks (CRLF and LF mixed).

    A field with nothing or `\\N` in it is NULL; `""` is empty text.
    """
    return (spark.read.schema(STRATEGIES).option("header", "true").option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"').option("nullValue", "\\N").option("maxCharsPerColumn", "-1").csv(path))


def normalize_line_breaks(df: DataFrame) -> DataFrame:
    """Store every CRLF line break inside a value as LF."""
    return df.select(*[F.regexp_replace(F.col(c), r"\r\n", "\n").alias(c) for c in df.columns])
