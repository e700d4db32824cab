"""The seven-section stats report and its chained lookups.

Each chain step reads one value from the previous result (the earliest
timestamp, the visitor of the oldest error, that visitor's first page). Here
the value is a one-row aggregate, broadcast into a ``left_semi`` join, so
nothing is collected to the driver and the whole report is one lazy plan.
An empty source makes its dependent sections empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.lookups import TIMESTAMP_VIEW, first_n, logs_at_level, sample_logs
from loglens.operators.parse import page_details
from loglens.operators.scan import number_rows
from loglens.operators.views import logs_by_timestamp

REPORT_COLUMNS = [
    "section", "pos", "timestamp", "pageid", "visitorid", "ip", "loglevel",
    "httpmethod", "httpversion", "statuscode", "pagename", "service",
]
REPORT_TYPES = {
    "section": "string", "pos": "int", "timestamp": "bigint", "pageid": "string",
    "visitorid": "string", "ip": "string", "loglevel": "string", "httpmethod": "string",
    "httpversion": "string", "statuscode": "int", "pagename": "string", "service": "string",
}


def earliest_timestamp(logs: DataFrame) -> DataFrame:
    """One row: the smallest timestamp (NULL when ``logs`` is empty)."""
    return logs.agg(F.min("timestamp").alias("timestamp"))


def oldest_error_visitor(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """One row: visitor of the oldest row of ``level`` by (timestamp, pageid, visitorid)."""
    first = logs.filter(F.col("loglevel") == F.lit(level)).agg(
        F.min(F.struct("timestamp", "pageid", "visitorid")).alias("_e"))
    return first.select(F.col("_e.visitorid").alias("visitorid"))


def first_page_of(logs: DataFrame, visitor: DataFrame) -> DataFrame:
    """One row: pageid of the visitor's first log row by (timestamp, pageid)."""
    rows = logs.join(F.broadcast(visitor), "visitorid", "left_semi")
    first = rows.agg(F.min(F.struct("timestamp", "pageid")).alias("_p"))
    return first.select(F.col("_p.pageid").alias("pageid"))


def logs_at_sampled_timestamp(logs: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows at the earliest timestamp, by (visitorid, pageid)."""
    at = logs_by_timestamp(logs).join(F.broadcast(earliest_timestamp(logs)), "timestamp", "left_semi")
    return first_n(at, ["visitorid", "pageid"], n).select("pos", *TIMESTAMP_VIEW)


def _ips_of(ips: DataFrame, visitor: DataFrame) -> DataFrame:
    rows = ips.join(F.broadcast(visitor), "visitorid", "left_semi").select("visitorid", "timestamp", "ip")
    return number_rows(rows, ["timestamp", "ip"])


def _pages_of(logs: DataFrame, visitor: DataFrame) -> DataFrame:
    rows = logs.join(F.broadcast(visitor), "visitorid", "left_semi").select(
        "visitorid", "timestamp", "pageid")
    return number_rows(rows, ["timestamp", "pageid"])


def _details_of(page: DataFrame) -> DataFrame:
    d = page_details(page.filter(F.col("pageid").isNotNull()))
    return d.filter(F.col("pagename").isNotNull()).withColumn("pos", F.lit(1)).select(
        "pos", "pageid", "pagename", "service")


def _audience_of(logs: DataFrame, page: DataFrame) -> DataFrame:
    rows = logs.join(F.broadcast(page), "pageid", "left_semi").select("timestamp", "visitorid")
    return number_rows(rows, ["timestamp", "visitorid"]).select("pos", "visitorid")


def sectioned(parts: list[tuple[str, DataFrame]], columns: list[str]) -> DataFrame:
    """The parts under each other, each named in ``section``; columns that a part lacks are NULL."""
    out = None
    for name, df in parts:
        sel = [F.lit(name).alias("section")]
        for c in columns[1:]:
            sel.append(F.col(c).cast(REPORT_TYPES[c]) if c in df.columns
                       else F.lit(None).cast(REPORT_TYPES[c]).alias(c))
        part = df.select(*sel)
        out = part if out is None else out.unionByName(part)
    return out


def error_visitor_activity(logs: DataFrame, ips: DataFrame) -> DataFrame:
    """Sections q4 (IPs by time, ip) and q5 (pages by time, page) of the error visitor."""
    v = oldest_error_visitor(logs)
    return sectioned(
        [("q4", _ips_of(ips, v)), ("q5", _pages_of(logs, v))],
        ["section", "pos", "visitorid", "timestamp", "ip", "pageid"],
    )


def first_page_audience(logs: DataFrame) -> DataFrame:
    """Sections q6 (the error visitor's first page) and q7 (everyone who visited it)."""
    p = first_page_of(logs, oldest_error_visitor(logs))
    return sectioned(
        [("q6", _details_of(p)), ("q7", _audience_of(logs, p))],
        ["section", "pos", "pageid", "pagename", "service", "visitorid"],
    )


def stats_report(logs: DataFrame, ips: DataFrame, n: int = 10) -> DataFrame:
    """All seven sections as one table, keyed by (section, pos).

    q1 sample, q2 rows at q1's first timestamp, q3 oldest errors, then for
    q3's first visitor: q4 IPs, q5 pages, q6 first page, q7 its audience.
    """
    v = oldest_error_visitor(logs)
    p = first_page_of(logs, v)
    return sectioned(
        [
            ("q1", sample_logs(logs, n)),
            ("q2", logs_at_sampled_timestamp(logs, n)),
            ("q3", logs_at_level(logs, "ERROR", n)),
            ("q4", _ips_of(ips, v)),
            ("q5", _pages_of(logs, v)),
            ("q6", _details_of(p)),
            ("q7", _audience_of(logs, p)),
        ],
        REPORT_COLUMNS,
    )
