"""The four re-keyed views of the log table.

Each view has one row per log-table row whose view key is not NULL; none
aggregates and none carries the IP. Stored, each is laid out for its lookup:
the level view partitioned by level, the others range-sorted on their key so
that Parquet min/max statistics skip row groups for a key equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.schema import VIEWS

VIEW_NAMES = list(VIEWS)
#: Views that are divided by folders when batches are appended to them.
VIEW_DIVISIONS = {"logs_by_loglevel": "level", "logs_by_timestamp": "day"}
_UNION_COLUMNS = [
    "timestamp", "pageid", "visitorid", "loglevel",
    "httpmethod", "httpversion", "statuscode",
]


def view(logs: DataFrame, name: str) -> DataFrame:
    """Project ``logs`` onto view ``name``, dropping rows with a NULL key."""
    keys, cols = VIEWS[name]
    return logs.dropna(subset=keys).select(*cols)


def logs_by_loglevel(logs: DataFrame) -> DataFrame:
    """Logs without ip keyed by level; a NULL level is left out."""
    return view(logs, "logs_by_loglevel")


def logs_by_timestamp(logs: DataFrame) -> DataFrame:
    """Logs without ip keyed by instant; NULL levels are kept."""
    return view(logs, "logs_by_timestamp")


def visitors_by_pageid(logs: DataFrame) -> DataFrame:
    """(pageid, timestamp, visitorid), once per visit."""
    return view(logs, "visitors_by_pageid")


def viewed_pages_by_visitorid(logs: DataFrame) -> DataFrame:
    """(visitorid, timestamp, pageid), once per visit, all levels."""
    return view(logs, "viewed_pages_by_visitorid")


def all_views(logs: DataFrame) -> DataFrame:
    """All four views in one frame, tagged by ``view``; absent columns NULL."""
    out = None
    for name in VIEW_NAMES:
        v = view(logs, name).withColumn("view", F.lit(name))
        for c in _UNION_COLUMNS:
            if c not in v.columns:
                v = v.withColumn(c, F.lit(None).cast(logs.schema[c].dataType))
        v = v.select("view", *_UNION_COLUMNS)
        out = v if out is None else out.unionByName(v)
    return out


def write_view(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    """Store a view laid out for its lookup key.

    The level view is partitioned by ``level``, a copy of loglevel (few
    distinct values, so few directories to prune); a copy, because an empty
    text would come back from a directory name as NULL. Rows of one level are
    split by time over many tasks. The other
    views are range-partitioned and sorted on their key, so files and row
    groups cover disjoint key ranges and a key equality skips most of them.
    Never partition by visitor, page or millisecond: one directory per key.
    """
    keys, _ = VIEWS[name]
    if name == "logs_by_loglevel":
        (df.withColumn("level", F.col("loglevel")).repartitionByRange("loglevel", "timestamp", "pageid", "visitorid")
           .sortWithinPartitions("level", *keys).write.mode(mode).partitionBy("level").parquet(path))
        return
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .write.mode(mode).parquet(path))
