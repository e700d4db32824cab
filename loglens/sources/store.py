"""Where jobs keep what they write, and the batch-directory table layout.

Scratch and table roots come from the session's ``spark.checkpoint.dir``
(a shared, reliable folder on a cluster). Only when it is unset, as in a
local run or a test, does :func:`scratch_root` create a local folder and set
it. Library code never deletes a path it did not create in the same run.

A stored table is a folder of ``batches=<first>-<last>`` folders. Each batch
overwrites only its own, so a replayed batch rewrites the same rows instead of
appending them twice, and readers of batch ``n`` look only at earlier ones.
Merging writes the rows of many batches into one folder for the whole range.
Readers take the widest ranges and skip the folders inside them, so a stream
goes on writing and reading while its past is merged, and the number of
folders grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="loglens-")
        _log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table under the checkpoint folder.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing every earlier step) with a single write job.
    """
    spark = df.sparkSession
    path = new_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of the last change of a folder or file, to notice that it changed."""
    fs, jpath = _fs(spark, path)
    size = fs.getContentSummary(jpath)
    return size.getLength(), size.getFileCount(), fs.getFileStatus(jpath).getModificationTime()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically (where the file system allows) move ``src`` to ``dst``."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a manifest) through Hadoop FS."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


FAN = 8
#: Up to this size stored batches are merged by one task, since dividing them would take longer.
ONE_TASK_BYTES = 8 << 20
_LAST_DAY = 47_482

#: Columns that a table can be divided by on disk, each as an expression over its rows.
DIVISIONS = {
    # Days since 1970-01-01; times before it or after 2099 share the first and the last one.
    "day": f"cast(greatest(0, least({_LAST_DAY}, timestamp div 86400000)) as int)",
    # A copy, because an empty text would come back from a folder name as NULL.
    "level": "loglevel",
}

#: Batch folders written in this run; only these are deleted once they are merged.
_written: set[str] = set()


def batch_dir(table: str, first: int, last: int | None = None) -> str:
    return f"{table.rstrip('/')}/batches={int(first)}-{int(first if last is None else last)}"


def write_batch(df: DataFrame, table: str, batch_id: int, sort_by: list[str] | None = None, divide_by: str | None = None,
                in_place: bool = False) -> None:
    """Store ``df`` as batch ``batch_id`` of ``table``, in place of an earlier try of that batch.

    Rows are sorted so Parquet statistics can skip row groups. ``divide_by``
    (``day`` or ``level``) adds a level of folders that filters can skip.
    With ``in_place`` rows stay in their partitions: for those that are few, or
    already in ranges of ``sort_by``.
    """
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    if divide_by:
        # Few files for each folder, and more than one task for a large folder.
        out = out.withColumn(divide_by, F.expr(DIVISIONS[divide_by]))
    if divide_by and not in_place:
        out = out.hint("rebalance", divide_by)
    elif sort_by and not in_place:
        # Ranges are sorted in memory; a whole input split might not fit.
        out = out.repartitionByRange(*sort_by)
    if sort_by:
        out = out.sortWithinPartitions(*([divide_by] if divide_by else []), *sort_by)
    path = batch_dir(table, batch_id)
    out.write.mode("overwrite").parquet(path, partitionBy=divide_by)
    _written.add(path)


def _batch_ranges(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """First and last batch of each folder of ``table``."""
    fs, path = _fs(spark, table)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    ranges = [name.removeprefix("batches=").rsplit("-", 1) for name in names if name.startswith("batches=")]
    return sorted(((int(a), int(b)) for a, b in ranges), key=lambda r: (r[0], -r[1]))


def _widest(ranges: list[tuple[int, int]], before: int | None = None) -> list[tuple[int, int]]:
    """The ranges that together hold each batch below ``before`` once; ranges are apart or inside each other."""
    found: list[tuple[int, int]] = []
    for first, last in ranges:
        if (before is None or last < before) and (not found or first > found[-1][1]):
            found.append((first, last))
    return found


def _read_ranges(spark: SparkSession, table: str, ranges: list[tuple[int, int]], schema=None) -> DataFrame | None:
    if not ranges:
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(*(batch_dir(table, *r) for r in ranges))
    except Exception as exc:  # folders of batches without rows
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Unable to infer schema" in str(exc):
            return None
        raise


def read_stored(spark: SparkSession, table: str, schema=None, before: int | None = None) -> DataFrame | None:
    """Rows of a stored table with their ``batch_id``, optionally only of batches ``< before``.

    Returns None when the table does not exist yet (created on first write).
    """
    rows = _read_ranges(spark, table, _widest(_batch_ranges(spark, table), before), schema)
    return None if rows is None else rows.drop("batches")


def merge_range(spark: SparkSession, table: str, start: int | None, before: int, sort_by: list[str],
                combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge the batches from ``start`` up to, not including, ``before`` into one folder of few, large files.

    ``combine`` reduces the rows, if they can be added up. The merged folder
    appears in one step. Folders inside a range merged earlier are deleted if
    this run wrote them; the ones merged now stay for those who read them.
    """
    ranges = _batch_ranges(spark, table)
    fs, _ = _fs(spark, table)
    for inner in set(ranges) - set(_widest(ranges)):
        path = batch_dir(table, *inner)
        if path in _written:
            fs.delete(_fs(spark, path)[1], True)
            _written.discard(path)
    parts = [r for r in _widest(ranges, before) if start is None or r[0] >= start]
    rows = _read_ranges(spark, table, parts) if len(parts) > 1 else None
    if rows is None:
        return
    divide_by = next((name for name in DIVISIONS if name in rows.columns), None)
    rows = rows.drop("batches")
    if combine:
        rows = combine(rows).coalesce(1)
    else:
        order = [divide_by, *sort_by] if divide_by else sort_by
        stored = sum(fs.getContentSummary(_fs(spark, batch_dir(table, *part))[1]).getLength() for part in parts)
        rows = rows.coalesce(1) if stored <= ONE_TASK_BYTES else rows.repartitionByRange(*order)
        rows = rows.sortWithinPartitions(*order)
    hidden = f"{table.rstrip('/')}/_merging-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(hidden, partitionBy=divide_by)
    target = batch_dir(table, parts[0][0], parts[-1][1])
    rename(spark, hidden, target)
    _written.add(target)


def merge_batches(spark: SparkSession, table: str, batch_id: int, sort_by: list[str],
                  combine: Callable[[DataFrame], DataFrame] | None = None, fan: int = FAN) -> None:
    """Once batch ``batch_id`` is stored, merge the batches before it if it completes a range.

    Every ``fan`` batches are merged, every ``fan`` of such ranges again, and so
    on: a row is rewritten once for each power of ``fan``. The newest batch
    stays apart, since a stream may still replay it.
    """
    width = 1
    while batch_id > 0 and batch_id % (width * fan) == 0:
        width *= fan
    if width > 1:
        merge_range(spark, table, batch_id - width, batch_id, sort_by, combine)


def copy_stored(spark: SparkSession, table: str, target: str, keep) -> DataFrame | None:
    """Copy the rows of a stored table for which ``keep`` holds, batch by batch; returns those of ``table``."""
    rows = _read_ranges(spark, table, _widest(_batch_ranges(spark, table)))
    if rows is None:
        return None
    folders = ["batches", *(name for name in DIVISIONS if name in rows.columns)]
    rows.filter(keep).write.partitionBy(*folders).parquet(target)
    return rows.drop("batches")
