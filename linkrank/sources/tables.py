"""Reading the crawl and telemetry tables, one parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_line_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of file lines (file_name, line_no, line), one row per line of each file.

    Each (file_name, line_no) names one line, so no deduplication shuffle is spent here.
    """
    return read_table(spark, root, name).select("file_name", "line_no", "line")
