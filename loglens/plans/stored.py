"""Lookups and the stats report served by stored tables that are keyed for them.

Each lookup reads the stored view whose layout starts with its key: levels and
days are folders, pages and visitors are sorted, so Parquet statistics skip
the rest. Nothing is deduplicated again and the log table itself is not read.
The earliest rows and errors, which open the report, are kept in a small table
of their own, added up as batches come in. A late row that is older than all
others corrects it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import lookups
from loglens.operators.sinks import append_views, extent_of, load_ip_history, load_log_table, load_page_table
from loglens.operators.views import VIEW_DIVISIONS
from loglens.plans.report import REPORT_COLUMNS, sectioned
from loglens.schema import IP_HISTORY_COLUMNS, LOG_SCHEMA, PAGE_COLUMNS, VIEWS
from loglens.sources.store import DIVISIONS, fingerprint, new_folder, read_stored, write_batch
from loglens.sources.tables import read_log_records, table_path

FIRST_ROWS = 10
_SAMPLE, _ERRORS = ["timestamp", "visitorid", "pageid"], ["timestamp", "pageid", "visitorid"]


def table_paths(root: str) -> dict[str, str]:
    """Folders of every table that loads and streams write under ``root``."""
    root = root.rstrip("/")
    return {
        "logs": f"{root}/logs",
        "pages": f"{root}/page_details_by_pageid",
        "ips": f"{root}/ips_by_visitorid",
        "quarantine": f"{root}/quarantine",
        "views": f"{root}/views",
        "first_rows": f"{root}/first_rows",
        "monitor": f"{root}/ip_monitor",
        "sketches": f"{root}/ip_sketches",
        "reports": f"{root}/reports",
        "erased": f"{root}/erased_visitors",
        "retention": f"{root}/retention",
        "repaired": f"{root}/repaired_lines",
    }


def first_rows(logs: DataFrame, n: int = FIRST_ROWS) -> DataFrame:
    """The ``n`` earliest log rows and the ``n`` earliest errors.

    They are enough to find those of several sets of rows: take the first
    rows of all first rows together.
    """
    rows = logs.select(*lookups.TIMESTAMP_VIEW, *(["batch_id"] if "batch_id" in logs.columns else []))
    early = rows.orderBy(*_SAMPLE).limit(n)
    return early.unionByName(rows.filter("loglevel = 'ERROR'").orderBy(*_ERRORS).limit(n)).coalesce(1).distinct()


class StoredLogs:
    """Lookups over the tables under ``root``; a table that does not exist is empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.paths = spark, table_paths(root)

    def _table(self, path: str, columns: list[str]) -> DataFrame:
        types = {f.name: f.dataType.simpleString() for f in LOG_SCHEMA} | {"day": "int", "level": "string"}
        # With the columns given, no job has to look for them in the files.
        schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)
        rows = read_stored(self.spark, path, schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def view(self, name: str) -> DataFrame:
        """A stored view, with the column that divides it."""
        return self._table(f"{self.paths['views']}/{name}", [*VIEWS[name][1], *filter(None, [VIEW_DIVISIONS.get(name)])])

    def first_rows(self) -> DataFrame:
        return self._table(self.paths["first_rows"], lookups.TIMESTAMP_VIEW)

    def ips(self) -> DataFrame:
        return self._table(self.paths["ips"], IP_HISTORY_COLUMNS)

    def sample_logs(self, n: int = FIRST_ROWS) -> DataFrame:
        return lookups.sample_logs(self.first_rows() if n <= FIRST_ROWS else self.view("logs_by_timestamp"), n)

    def logs_at_timestamp(self, ts: int | None, n: int = 10) -> DataFrame:
        """Up to ``n`` rows at ``ts``, by default at the earliest timestamp."""
        if ts is None:
            ts = self.first_rows().agg(F.min("timestamp")).first()[0]
        at = F.lit(ts).cast("long")
        day = F.expr(DIVISIONS["day"].replace("timestamp", f"{int(ts)}L" if ts is not None and ts > -(1 << 63) else "0L"))
        return lookups.logs_at_timestamp(self.view("logs_by_timestamp").filter(F.col("day") == day), at, n)

    def logs_at_level(self, level: str = "ERROR", n: int = 10) -> DataFrame:
        return lookups.logs_at_level(self.view("logs_by_loglevel").filter(F.col("level") == level if level else F.col("level").isNull()), level, n)

    def ips_for_visitor(self, visitor: str | None) -> DataFrame:
        return lookups.ips_for_visitor(self.ips(), visitor)

    def pages_for_visitor(self, visitor: str | None) -> DataFrame:
        return lookups.pages_for_visitor(self.view("viewed_pages_by_visitorid"), visitor)

    def visitors_for_page(self, page: str | None) -> DataFrame:
        return lookups.visitors_for_page(self.view("visitors_by_pageid"), page)

    def details_for_page(self, page: str | None) -> DataFrame:
        return lookups.details_for_page(self._table(self.paths["pages"], PAGE_COLUMNS), page)

    def first_error_visitor(self) -> str | None:
        """The visitor behind the oldest error."""
        row = self.first_rows().filter("loglevel = 'ERROR'").orderBy(*_ERRORS).first()
        return row and row.visitorid

    def first_page(self, visitor: str | None) -> str | None:
        pages = self.view("viewed_pages_by_visitorid").filter(F.col("visitorid") == F.lit(visitor))
        first = pages.agg(F.min(F.struct("timestamp", "pageid"))).first()[0]
        return first and first.pageid

    def report(self, sections: tuple[str, ...] = ("q1", "q2", "q3", "q4", "q5", "q6", "q7"), columns: list[str] = REPORT_COLUMNS) -> DataFrame:
        """Sections of the stats report (see :mod:`loglens.plans.report`) from the stored views."""
        visitor = self.first_error_visitor() if set(sections) & {"q4", "q5", "q6", "q7"} else None
        page = self.first_page(visitor) if set(sections) & {"q6", "q7"} else None
        found = {
            "q1": lambda: self.sample_logs(),
            "q2": lambda: self.logs_at_timestamp(None),
            "q3": lambda: lookups.logs_at_level(self.first_rows()),
            "q4": lambda: self.ips_for_visitor(visitor),
            "q5": lambda: self.pages_for_visitor(visitor),
            "q6": lambda: self.details_for_page(page).withColumn("pos", F.lit(1)),
            "q7": lambda: self.visitors_for_page(page),
        }
        return sectioned([(name, found[name]()) for name in sections], columns)


def load_tables(records: DataFrame, root: str, batch_id: int = 0, order_by: list[str] | None = None) -> DataFrame:
    """Load a feed of records into the log table, its views and the other tables that lookups read; returns the new log rows."""
    paths, extent = table_paths(root), extent_of(records)
    accepted = load_log_table(records, paths["logs"], batch_id, order_by, extent)
    # These tables do not read each other, so one fills the cores that another leaves idle.
    with ThreadPoolExecutor(4) as pool:
        for written in [
            pool.submit(load_page_table, records, paths["pages"], batch_id, extent),
            pool.submit(load_ip_history, records, paths["ips"], batch_id, extent),
            pool.submit(append_views, accepted, paths["views"], batch_id, extent),
            pool.submit(write_batch, first_rows(accepted), paths["first_rows"], batch_id),
        ]:
            written.result()
    return accepted


_loaded: dict[tuple, str] = {}


def loaded_logs(spark: SparkSession, folder: str) -> StoredLogs:
    """The tables loaded from ``log_records`` in ``folder``: once in a session, and again if that table changes."""
    key = (spark.sparkContext.applicationId, folder, fingerprint(spark, table_path(folder, "log_records")))
    if key not in _loaded:
        root = new_folder(spark, "tables")
        load_tables(read_log_records(spark, folder), root)
        _loaded[key] = root
    return StoredLogs(spark, _loaded[key])
