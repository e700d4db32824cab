"""Point lookups over the log table, its views and the IP and page tables.

Short lookups (``n`` rows) plan as a per-partition top-k followed by a
final merge (``TakeOrderedAndProject``). Unbounded lookups of one visitor or
page are numbered with :func:`loglens.operators.scan.number_rows`, so a hot
visitor or page (a crawler with a large share of all rows) is still spread
over many tasks. Filters are Column expressions, so they reach the Parquet
scan as pushed filters when the input is a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.scan import number_rows
from loglens.operators.views import logs_by_loglevel, logs_by_timestamp

TIMESTAMP_VIEW = ["timestamp", "visitorid", "pageid", "httpmethod", "httpversion",
                  "loglevel", "statuscode"]
LEVEL_VIEW = ["loglevel", "timestamp", "pageid", "visitorid", "httpmethod",
              "httpversion", "statuscode"]


def first_n(df: DataFrame, order: list[str], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``pos`` 1..n.

    The window only ever sees the ``n`` rows left after the limit.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(pos, F.row_number().over(w))


def sample_logs(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest rows of the timestamp view, by (timestamp, visitorid, pageid)."""
    out = first_n(logs_by_timestamp(logs), ["timestamp", "visitorid", "pageid"], n)
    return out.select("pos", *TIMESTAMP_VIEW)


def logs_at_timestamp(logs: DataFrame, ts: int | Column, n: int = 10) -> DataFrame:
    """Up to ``n`` timestamp-view rows at one millisecond, by (visitorid, pageid)."""
    at = logs_by_timestamp(logs).filter(F.col("timestamp") == ts)
    return first_n(at, ["visitorid", "pageid"], n).select("pos", *TIMESTAMP_VIEW)


def logs_at_level(logs: DataFrame, level: str = "ERROR", n: int = 10) -> DataFrame:
    """The ``n`` oldest rows of one level (exact match), by (timestamp, pageid, visitorid)."""
    at = logs_by_loglevel(logs).filter(F.col("loglevel") == F.lit(level))
    return first_n(at, ["timestamp", "pageid", "visitorid"], n).select("pos", *LEVEL_VIEW)


def ips_for_visitor(ips: DataFrame, visitor: str) -> DataFrame:
    """Every IP-history row of one visitor by (timestamp, ip), no limit."""
    rows = ips.filter(F.col("visitorid") == F.lit(visitor))
    return number_rows(rows, ["timestamp", "ip"]).select("pos", "visitorid", "timestamp", "ip")


def pages_for_visitor(logs: DataFrame, visitor: str) -> DataFrame:
    """Every log row of one visitor by (timestamp, pageid), all levels."""
    rows = logs.filter(F.col("visitorid") == F.lit(visitor)).select(
        "visitorid", "timestamp", "pageid")
    return number_rows(rows, ["timestamp", "pageid"]).select("pos", "visitorid", "timestamp", "pageid")


def details_for_page(pages: DataFrame, page: str) -> DataFrame:
    """Zero or one (pageid, pagename, service) row for an exact page id."""
    return pages.filter(F.col("pageid") == F.lit(page)).select("pageid", "pagename", "service")


def visitors_for_page(logs: DataFrame, page: str) -> DataFrame:
    """Visitor of every visit to one page by (timestamp, visitorid); not distinct."""
    rows = logs.filter(F.col("pageid") == F.lit(page)).select("timestamp", "visitorid")
    return number_rows(rows, ["timestamp", "visitorid"]).select("pos", "visitorid")
