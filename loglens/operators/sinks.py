"""Keyed, first-write-wins sinks over batch-directory tables.

``insert_if_absent`` is the storage rule of every table here: rows whose
key is already stored are discarded whole, and within one batch the row
first in the given order wins. Each batch writes only its
own folder and checks keys only against earlier batches, so a replayed batch
rewrites identical rows and never adds a row twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators.dedup import first_in_place, ip_uses, page_table
from loglens.operators.views import VIEW_DIVISIONS, VIEW_NAMES, view
from loglens.schema import IP_HISTORY_COLUMNS, LOG_KEY, VIEWS
from loglens.sources.store import (
    DIVISIONS,
    batch_dir,
    merge_range,
    read_stored,
    write_batch,
)


#: Batches of up to this many rows are handled by one task, since dividing them would take longer.
SMALL_BATCH = 50_000


class Extent(NamedTuple):
    """Number of rows of a batch, the days that occur in it, and its first and last timestamp."""

    rows: int
    days: list[int]
    low: int | None
    high: int | None

    @property
    def small(self) -> bool:
        return self.rows <= SMALL_BATCH


def extent_columns(wanted: Column | None = None) -> list[Column]:
    """Aggregates for the fields of an :class:`Extent`, of the ``wanted`` rows or of all; there are less than 50,000 days."""
    wanted = F.lit(True) if wanted is None else wanted
    time = F.when(wanted, F.col("timestamp"))
    return [F.count_if(wanted), F.collect_set(F.when(wanted, F.expr(DIVISIONS["day"]))), F.min(time), F.max(time)]


def extent_of(rows: DataFrame) -> Extent:
    """The extent of ``rows``."""
    return Extent(*rows.agg(*extent_columns()).first())


def insert_if_absent(
    rows: DataFrame,
    table: str,
    keys: list[str],
    order_by: list[str],
    batch_id: int,
    columns: list[str] | None = None,
    extent: Extent | None = None,
) -> DataFrame:
    """Store the rows of batch ``batch_id`` whose key is new; return them.

    The table is created on first use. When ``timestamp`` is part of the key,
    the table is divided by day and only the days that occur in the batch are
    read (exact, because a match has an equal timestamp): one late line costs
    one day more, not all days since.

    Rows and stored keys are shuffled once, into ranges that are both compared
    and stored. ``extent`` may be that of more rows than these, if it is known.
    """
    spark = rows.sparkSession
    columns = columns or rows.columns
    dated = "timestamp" in keys
    if extent is None:
        extent = extent_of(rows if dated else rows.withColumn("timestamp", F.lit(None).cast("long")))
    schema = T.StructType([rows.schema[k] for k in keys] + ([T.StructField("day", T.IntegerType())] if dated else []))
    stored = read_stored(spark, table, schema, before=batch_id)
    known = None
    if stored is not None:
        known = stored_keys(stored, keys, rows, extent) if dated else stored.select(*keys)
    if extent.small:
        first = first_in_place(rows.coalesce(1), keys, order_by)
        if known is not None:
            met = known.join(F.broadcast(rows.select(*keys)), keys, "left_semi")
            first = first.join(F.broadcast(met), keys, "left_anti")
    else:
        marked = rows.withColumn("_new", F.lit(True))
        if known is not None:
            # A key with a NULL equals no other key.
            marked = marked.unionByName(known.dropna().withColumn("_new", F.lit(False)), allowMissingColumns=True)
        ranges = marked.repartitionByRange(*sorted(keys, key=lambda k: k != "timestamp"))
        # Where a key is stored, its mark comes before all rows of the batch.
        first = first_in_place(ranges, keys, ["_new", *order_by]).filter("_new")
    write_batch(first.select(*columns), table, batch_id, sort_by=keys, divide_by="day" if dated else None, in_place=True)
    columns = [c for c in columns if c != "batch_id"]
    # A batch without new rows leaves no file to take the columns from.
    return spark.read.schema(first.select(*columns).schema).parquet(batch_dir(table, batch_id)).select(*columns)


def stored_keys(stored: DataFrame, keys: list[str], rows: DataFrame, extent: Extent | None = None) -> DataFrame:
    """The keys in ``stored`` on the days of ``rows``."""
    _, days, low, high = extent or extent_of(rows)
    if low is None:
        return stored.select(*keys).limit(0)
    return stored.filter(F.col("day").isin(days) & F.col("timestamp").between(low, high)).select(*keys)


def without_removed(rows: DataFrame, erased: str, retention: str) -> DataFrame:
    """``rows`` without visitors listed in the table ``erased`` and times before the one in ``retention``, if these exist."""
    visitors, kept = (read_stored(rows.sparkSession, table) for table in (erased, retention))
    if kept is not None:
        rows = rows.filter(F.col("timestamp") >= kept.agg(F.max("kept_from")).first()[0])
    return rows if visitors is None else rows.join(visitors, "visitorid", "left_anti").select(rows.columns)


def load_log_table(records: DataFrame, table: str, batch_id: int,
                   order_by: list[str] | None = None, extent: Extent | None = None) -> DataFrame:
    """Load typed records into the log table (key timestamp, pageid, visitorid)."""
    order_by = order_by or ["batch_id", "seq"]
    return insert_if_absent(records, table, LOG_KEY, order_by, batch_id, extent=extent)


def load_page_table(records: DataFrame, table: str, batch_id: int, extent: Extent | None = None) -> DataFrame:
    """Load the page dimension from all records (losers included)."""
    pages = page_table(records)
    return insert_if_absent(pages, table, ["pageid"], ["pageid"], batch_id, extent=extent)


def load_ip_history(records: DataFrame, table: str, batch_id: int, extent: Extent | None = None) -> DataFrame:
    """Load the visitor IP history from all records with an ip (losers included)."""
    return insert_if_absent(ip_uses(records), table, IP_HISTORY_COLUMNS, IP_HISTORY_COLUMNS, batch_id, extent=extent)


def store_views(accepted: DataFrame, root: str, batch_id: int, extent: Extent | None = None) -> None:
    """Append the rows the log table accepted in a batch to the four stored views."""
    small = extent is not None and extent.small

    def append(name: str) -> None:
        rows = view(accepted.coalesce(1) if small else accepted, name)
        write_batch(rows, f"{root}/{name}", batch_id, sort_by=VIEWS[name][0], divide_by=VIEW_DIVISIONS.get(name), in_place=small)

    with ThreadPoolExecutor(len(VIEW_NAMES)) as pool:
        list(pool.map(append, VIEW_NAMES))


def append_views(accepted: DataFrame, root: str, batch_id: int, extent: Extent | None = None) -> DataFrame:
    """Like :func:`store_views`; returns the appended rows of all views, tagged by ``view``."""
    store_views(accepted, root, batch_id, extent)
    spark, out = accepted.sparkSession, None
    for name in VIEW_NAMES:
        rows, path = view(accepted, name), f"{root}/{name}"
        part = spark.read.schema(rows.schema).parquet(batch_dir(path, batch_id)).select(*rows.columns).withColumn("view", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def compact(table: str) -> str:
    """Merge all batches of a stored table but the newest into few, large files, and return the table.

    The rows are range-partitioned and sorted on the log key, so files cover
    disjoint key ranges. Later loads see every stored key, so first write wins
    keeps holding, and a stream that writes the table just goes on.
    """
    spark = _session()
    stored = read_stored(spark, table)
    if stored is None:
        raise FileNotFoundError(table)
    keys = [k for k in LOG_KEY if k in stored.columns] or stored.columns[:1]
    merge_range(spark, table, None, stored.agg(F.max("batch_id")).first()[0], keys)
    return table


def _session():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark
