"""Readers for the input tables, one Parquet dataset per table name.

Each reader returns a lazy DataFrame; callers select the columns they need so
that only those columns are read (Parquet column pruning) and filters reach
the scan (Parquet predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records as delivered by the collector.

    Columns: seq, batch_id, timestamp, pageid, visitorid, ip, loglevel,
    httpmethod, httpversion, statuscode.
    """
    return read_table(spark, folder, "log_records")


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed lines: file_name, arrived_at, line_no, value.

    Rows equal in (file_name, line_no) are copies of one re-landed line;
    use :func:`loglens.operators.parse.distinct_lines` to count them once.
    """
    return read_table(spark, folder, "log_lines")


def read_page_list(spark: SparkSession, folder: str) -> DataFrame:
    """Page-path vocabulary: entry_no, pageid (repeats weight a draw)."""
    return read_table(spark, folder, "page_list")


def read_ip_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Running distinct-IP count of the monitor: batch_id, ip_count."""
    return read_table(spark, folder, "ip_count_history")
