"""Readers and writers: input tables, landed log files and stored tables."""

from loglens.sources.tables import (
    read_ip_count_history,
    read_log_lines,
    read_log_records,
    read_page_list,
    read_table,
)

__all__ = [
    "read_ip_count_history",
    "read_log_lines",
    "read_log_records",
    "read_page_list",
    "read_table",
]
