"""First-write-wins tables derived from a feed of records.

The log table keeps, per (timestamp, pageid, visitorid), the record first in
delivery order; the page and IP-history tables read the feed *before*
deduplication, so a record that loses in the log table still adds its page
and its IP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.parse import page_details
from loglens.schema import IP_HISTORY_COLUMNS, LOG_COLUMNS, LOG_KEY, PAGE_COLUMNS


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The whole row first in ``order_by`` order for each distinct ``keys``.

    One hash shuffle on the keys. Whole rows can only be aggregated in sorted
    order; they are sorted after the shuffle, in partitions that fit in memory,
    and not before it, in input splits that may not. ``order_by`` must make
    rows of a key unique for the choice to be repeatable.
    """
    return first_in_place(df.repartition(*keys), keys, order_by)


def first_in_place(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Like :func:`first_per_key`, for rows that are already partitioned by ``keys``."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*order_by)).alias("_first")
    )
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}") for c in df.columns])


def log_table(records: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """The log table: first record per (timestamp, pageid, visitorid).

    ``order_by`` defaults to delivery order (batch_id, seq). Values are kept
    as given, NULLs included; no domain checks.
    """
    order_by = order_by or ["batch_id", "seq"]
    cols = LOG_COLUMNS + [c for c in order_by if c not in LOG_COLUMNS]
    first = first_per_key(records.select(*cols), LOG_KEY, order_by)
    return first.select(*LOG_COLUMNS)


def ip_history(records: DataFrame) -> DataFrame:
    """Distinct (visitorid, timestamp, ip) of all records with a non-NULL ip."""
    return ip_uses(records).distinct()


def ip_uses(records: DataFrame) -> DataFrame:
    """(visitorid, timestamp, ip) of every record with a non-NULL ip, repeats included."""
    return records.select(*IP_HISTORY_COLUMNS).filter(F.col("ip").isNotNull())


def page_table(records: DataFrame) -> DataFrame:
    """One row per distinct pageid with its name and service.

    Pages whose path has fewer than two pieces are left out.
    """
    pages = records.select("pageid").distinct()
    return page_details(pages).filter(F.col("pagename").isNotNull()).select(*PAGE_COLUMNS)
