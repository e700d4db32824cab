"""Runnable jobs: each reads the input tables in ``folder`` and returns a DataFrame.

A job takes ``(spark, folder)``, where ``folder`` holds ``log_records``,
``log_lines``, ``page_list`` and ``ip_count_history`` as Parquet datasets.
Jobs that store tables write under the session's checkpoint folder (see
:mod:`loglens.sources.store`) and return what they stored, read back.
Parameters have the documented defaults and can be passed as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import dedup, parse, sketches, views
from loglens.operators.sinks import (
    append_views,
    compact,
    insert_if_absent,
    load_ip_history,
    load_log_table,
    load_page_table,
    without_removed,
)
from loglens.operators.trigger import growth_since_firing
from loglens.operators.trigger import growth_trigger as _growth_trigger
from loglens.plans import analytics, firings, journeys, related
from loglens.plans.stored import loaded_logs, load_tables, table_paths
from loglens.schema import LOG_COLUMNS, LOG_KEY, LOG_SCHEMA, RECORD_SCHEMA
from loglens.sources import tables
from loglens.sources.landed import publish_text, read_landed
from loglens.sources.store import DIVISIONS, checkpointed, new_folder, read_stored, write_batch
from loglens.streaming.erasure import erase_visitor as _erase_visitor
from loglens.streaming.erasure import expire_rows

DELIVERY_ORDER = ["batch_id", "seq"]
ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_log_records(spark, folder)


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.log_table(_records(spark, folder))


def _ips(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.ip_history(_records(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_log_lines(spark, folder)


# ---------------------------------------------------------------- parsing


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines, one row per (file_name, line_no), as landed."""
    return parse.distinct_lines(_lines(spark, folder)).select(
        "file_name", "line_no", "arrived_at", "value")


def split_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """8-field landed lines split into ``fields``."""
    lines = parse.distinct_lines(_lines(spark, folder).select("file_name", "line_no", "value"))
    return parse.split_log_lines(lines)


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of 8-field landed lines, numbers parsed, no domain checks."""
    lines = parse.distinct_lines(_lines(spark, folder).select("file_name", "line_no", "value"))
    return parse.parse_logs(lines)


def validate_logs(spark: SparkSession, folder: str, on_invalid: str = "fail") -> DataFrame:
    """Valid typed records of landed lines; ``on_invalid='fail'`` raises on any bad line."""
    lines = parse.distinct_lines(_lines(spark, folder).select("file_name", "line_no", "value"))
    if on_invalid == "fail":
        parse.ensure_valid(lines)
    return parse.validate_logs(lines, on_invalid=on_invalid)


def valid_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid typed records of landed lines, without the invalid ones."""
    return validate_logs(spark, folder, on_invalid="drop")


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected landed line with its first broken rule, stored as a table."""
    lines = _lines(spark, folder).select("file_name", "line_no", "value")
    rejected = parse.distinct_lines(parse.quarantine(lines))
    path = new_folder(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def page_details(spark: SparkSession, folder: str) -> DataFrame:
    """Page name and service of every page-list entry."""
    pages = tables.read_page_list(spark, folder)
    return parse.page_details(pages).select("entry_no", "pageid", "pagename", "service")


def visitor_ips(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, visitorid, timestamp, ip) of every record."""
    return _records(spark, folder).select("seq", "visitorid", "timestamp", "ip")


def classify_loglevel(spark: SparkSession, folder: str) -> DataFrame:
    """Derived level and agreement flag of every record with a status code."""
    rec = _records(spark, folder).filter(F.col("statuscode").isNotNull())
    return parse.classify_loglevel(rec).select(
        "seq", "statuscode", "loglevel", "derived_level", "follows")


def format_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed-line text of every record without NULL fields."""
    return parse.format_log_lines(_records(spark, folder), keep=["seq"])


# ---------------------------------------------------------------- tables


def load_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load all records into a new log table and return its rows."""
    rec = _records(spark, folder)
    table = new_folder(spark, "logs")
    top = rec.agg(F.max("batch_id")).first()[0] or 0
    load_log_table(rec, table, top)
    return read_stored(spark, table).select(*LOG_COLUMNS)


def load_page_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the page dimension of all records into a new table."""
    table = new_folder(spark, "pages")
    return load_page_table(_records(spark, folder), table, 0)


def load_visitor_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Load the visitor IP history of all records into a new table."""
    table = new_folder(spark, "ips")
    return load_ip_history(_records(spark, folder), table, 0)


def busiest_batch(records: DataFrame) -> int:
    """Batch with the most records (smallest id on ties); the default demo batch."""
    row = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("batch_id")).first()
    return int(row["batch_id"]) if row else 0


def _stored_before(rec: DataFrame, batch: int, table: str) -> None:
    earlier = rec.filter(F.col("batch_id") < batch)
    first = dedup.first_per_key(earlier, LOG_KEY, DELIVERY_ORDER)
    write_batch(first, table, max(batch - 1, 0), sort_by=LOG_KEY, divide_by="day")


def insert_if_absent_batch(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Rows one batch adds to a log table that already holds all earlier batches."""
    rec = _records(spark, folder)
    b = busiest_batch(rec) if batch is None else int(batch)
    table = new_folder(spark, "logs")
    _stored_before(rec, b, table)
    cols = ["seq", "batch_id"] + LOG_COLUMNS
    added = insert_if_absent(rec.filter(F.col("batch_id") == b), table, LOG_KEY,
                             DELIVERY_ORDER, b, columns=cols)
    return added.withColumn("batch_id", F.lit(b).cast("long")).select(*cols)


def maintain_views_batch(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """View rows appended for the log rows one batch adds."""
    rec = _records(spark, folder)
    b = busiest_batch(rec) if batch is None else int(batch)
    root = new_folder(spark, "views")
    table = f"{root}/logs"
    _stored_before(rec, b, table)
    accepted = insert_if_absent(rec.filter(F.col("batch_id") == b), table, LOG_KEY,
                                DELIVERY_ORDER, b, columns=["seq", "batch_id"] + LOG_COLUMNS)
    appended = append_views(accepted, root, b)
    return appended.select("view", "timestamp", "pageid", "visitorid", "loglevel",
                           "httpmethod", "httpversion", "statuscode")


def compact_log_table(spark: SparkSession, folder: str, slots: int = 900) -> DataFrame:
    """Store the log table in small per-batch files, compact it, and return its rows.

    The small-file table is what hourly loads leave behind: each key's first
    record, in one batch for every ``slots`` delivery slots of 4 seconds. After compaction a reload of every record adds nothing,
    showing that first write wins still holds.
    """
    rec = _records(spark, folder)
    first = dedup.first_per_key(rec, LOG_KEY, DELIVERY_ORDER)
    table = new_folder(spark, "logs-small")
    hourly = first.withColumns({"batch_id": F.expr(f"batch_id div {int(slots)}"), "day": F.expr(DIVISIONS["day"])})
    hourly = hourly.withColumn("batches", F.format_string("%d-%d", "batch_id", "batch_id"))
    hourly.repartitionByRange("batch_id").write.partitionBy("batches", "day").parquet(table)
    compact(table)
    top = read_stored(spark, table).agg(F.max("batch_id")).first()[0]
    again = load_log_table(rec, table, int(top) + 1)
    if again.take(1):
        raise AssertionError("compaction lost stored keys")
    return read_stored(spark, table, before=int(top) + 1).select(*LOG_COLUMNS)


def batch_load_log_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every landed line into the log table under ``root`` in one batch run.

    Without ``root`` a new table is made. The run takes the next free batch
    id, so it never overwrites a batch of a stream or of an earlier run, and
    loading the same files again adds nothing.
    """
    lines = _lines(spark, folder)
    root = root or new_folder(spark, "landed-load")
    stored = read_stored(spark, f"{root}/logs")
    last = stored.agg(F.max("batch_id")).first()[0] if stored is not None else None
    batch = 0 if last is None else last + 1
    checked = parse.with_reject_reason(lines)
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "value", "reason").dropDuplicates(["file_name", "line_no"])
    write_batch(rejected, f"{root}/quarantine", batch)
    valid = checked.filter(F.col("reason").isNull()).select(*ARRIVAL_ORDER, *LOG_COLUMNS)
    valid = without_removed(valid, table_paths(root)["erased"], table_paths(root)["retention"])
    load_log_table(valid, f"{root}/logs", batch, order_by=ARRIVAL_ORDER)
    return read_stored(spark, f"{root}/logs").select(*LOG_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """Lines under ``root`` that were rejected and not repaired since."""
    paths = table_paths(root)
    lines, repaired = read_stored(spark, paths["quarantine"]), read_stored(spark, paths["repaired"])
    return lines if lines is None or repaired is None else lines.join(repaired, ["file_name", "line_no"], "left_anti")


def repair_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the quarantined lines that can be repaired, take them out of the quarantine, and return the new log rows.

    For tables that batch runs load: this is a batch of its own, and a stream
    would use the same number again. A second run finds nothing to repair.
    """
    lines = quarantined_lines(spark, root)
    if lines is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    paths = table_paths(root)
    # Any of these tables may hold the newest batch.
    tried = [read_stored(spark, paths[name]) for name in ("logs", "quarantine", "repaired")]
    batch = 1 + max(t.agg(F.max("batch_id")).first()[0] or 0 for t in tried if t is not None)
    valid = checkpointed(parse.valid_log_lines(parse.repair_lines(lines.select(*ARRIVAL_ORDER, "value"))))
    write_batch(valid.select("file_name", "line_no").distinct(), paths["repaired"], batch)
    wanted = without_removed(valid, paths["erased"], paths["retention"])
    return load_tables(wanted, root, batch, ARRIVAL_ORDER).select(*LOG_COLUMNS)


def reload_repaired_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed lines, repair what was rejected for letter case or white space, and return the rows this adds."""
    root = new_folder(spark, "landed-load")
    batch_load_log_files(spark, folder, root)
    return repair_quarantine(spark, root)


def expire_old_rows(spark: SparkSession, folder: str, cutoff: int = 1_773_532_800_000) -> DataFrame:
    """Load all records into the stored tables, remove rows before ``cutoff`` (by default 2026-03-15) and count them."""
    root = new_folder(spark, "ingest")
    load_tables(_records(spark, folder), root)
    return expire_rows(spark, root, cutoff)[1].select("table_name", F.col("rows_erased").alias("rows_expired"), "rows_left", "oldest_left")


def erase_visitor(spark: SparkSession, folder: str, visitor: str = "Visitor-42") -> DataFrame:
    """Load all records into the stored tables, erase one visitor from each and count the rows."""
    rec = _records(spark, folder)
    root = new_folder(spark, "ingest")
    load_tables(rec, root)
    return _erase_visitor(spark, root, visitor)[1]


# ---------------------------------------------------------------- views


def logs_by_loglevel(spark: SparkSession, folder: str) -> DataFrame:
    """The level view, stored partitioned by level."""
    path = new_folder(spark, "logs_by_loglevel")
    views.write_view(views.logs_by_loglevel(_logs(spark, folder)), "logs_by_loglevel", path)
    return spark.read.parquet(path).select(*views.VIEWS["logs_by_loglevel"][1])


def _stored_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = new_folder(spark, name)
    views.write_view(views.view(_logs(spark, folder), name), name, path)
    return spark.read.parquet(path)


def logs_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """The timestamp view, stored range-sorted by (timestamp, visitorid, pageid)."""
    return _stored_view(spark, folder, "logs_by_timestamp")


def visitors_by_pageid(spark: SparkSession, folder: str) -> DataFrame:
    """The page view, stored range-sorted by (pageid, timestamp, visitorid)."""
    return _stored_view(spark, folder, "visitors_by_pageid")


def viewed_pages_by_visitorid(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor view, stored range-sorted by (visitorid, timestamp, pageid)."""
    return _stored_view(spark, folder, "viewed_pages_by_visitorid")


# ---------------------------------------------------------------- lookups


def sample_logs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return loaded_logs(spark, folder).sample_logs(n)


def logs_at_timestamp(spark: SparkSession, folder: str, ts: int | None = None, n: int = 10) -> DataFrame:
    """Rows at ``ts``; by default the earliest timestamp of the log table."""
    return loaded_logs(spark, folder).logs_at_timestamp(ts, n)


def logs_at_level(spark: SparkSession, folder: str, level: str = "ERROR", n: int = 10) -> DataFrame:
    return loaded_logs(spark, folder).logs_at_level(level, n)


def ips_for_visitor(spark: SparkSession, folder: str, visitor: str = "Visitor-42") -> DataFrame:
    return loaded_logs(spark, folder).ips_for_visitor(visitor)


def pages_for_visitor(spark: SparkSession, folder: str, visitor: str = "Visitor-42") -> DataFrame:
    return loaded_logs(spark, folder).pages_for_visitor(visitor)


def details_for_page(spark: SparkSession, folder: str, page: str = "/docs/checkout") -> DataFrame:
    return loaded_logs(spark, folder).details_for_page(page)


def visitors_for_page(spark: SparkSession, folder: str, page: str = "/docs/checkout") -> DataFrame:
    return loaded_logs(spark, folder).visitors_for_page(page)


def logs_at_sampled_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_logs(spark, folder).logs_at_timestamp(None)


def error_visitor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """IPs (q4) and pages (q5) of the visitor behind the oldest error."""
    return loaded_logs(spark, folder).report(("q4", "q5"), ["section", "pos", "visitorid", "timestamp", "ip", "pageid"])


def first_page_audience(spark: SparkSession, folder: str) -> DataFrame:
    """That visitor's first page (q6) and everyone who visited it (q7)."""
    return loaded_logs(spark, folder).report(("q6", "q7"), ["section", "pos", "pageid", "pagename", "service", "visitorid"])


def stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-section report, written as a table and read back."""
    return checkpointed(loaded_logs(spark, folder).report())


# ---------------------------------------------------------------- visitor journeys


def visitor_sessions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    return journeys.visitor_sessions(_records(spark, folder), gap_ms)


def page_transitions(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    return journeys.page_transitions(_records(spark, folder), gap_ms)


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.visitor_retention(_records(spark, folder))


def visitor_peak_rate(spark: SparkSession, folder: str, window_ms: int = 60_000) -> DataFrame:
    return journeys.visitor_peak_rate(_records(spark, folder), window_ms)


def error_aftermath(spark: SparkSession, folder: str, gap_ms: int = 1_800_000) -> DataFrame:
    return journeys.error_aftermath(_logs(spark, folder), gap_ms)


def report_at_each_firing(spark: SparkSession, folder: str, threshold: int = 5000) -> DataFrame:
    return firings.report_at_each_firing(_records(spark, folder), threshold)


def linked_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.linked_visitors(_records(spark, folder))


def related_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return related.related_pages(_records(spark, folder), k)


def error_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.error_rate_by_hour(_logs(spark, folder))


# ---------------------------------------------------------------- analytics


def top_visitors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_visitors(_logs(spark, folder), k)


def top_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_pages(_logs(spark, folder), k)


def service_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.service_traffic(_logs(spark, folder))


def hourly_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_level_counts(_logs(spark, folder))


def shared_ips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.shared_ips(_ips(spark, folder))


def oldest_logs_per_level(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return analytics.oldest_logs_per_level(_logs(spark, folder), n)


def first_page_per_visitor(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_page_per_visitor(_logs(spark, folder))


def error_visitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.error_visitor_summary(_logs(spark, folder), _ips(spark, folder))


def page_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.page_audience_sizes(_logs(spark, folder))


def visitor_ip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.visitor_ip_summary(_ips(spark, folder))


def conflicting_copies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.conflicting_copies(_records(spark, folder))


def status_version_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.status_version_shares(_records(spark, folder))


def generator_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.generator_rule_audit(_records(spark, folder))


def late_lines(spark: SparkSession, folder: str, threshold_ms: int = 3_600_000) -> DataFrame:
    return analytics.late_lines(_lines(spark, folder), threshold_ms)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeated_lines(_lines(spark, folder))


def invalid_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.invalid_line_summary(_lines(spark, folder))


# ---------------------------------------------------------------- sketches


def ip_sketches(spark: SparkSession, folder: str) -> DataFrame:
    sk = sketches.ip_sketches(_records(spark, folder))
    return sk.select("batch_id", "sketch", "approx_ips")


def approx_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_ips(sketches.ip_sketches(_records(spark, folder)))


def running_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.running_distinct_ips(sketches.ip_sketches(_records(spark, folder)))


def exact_running_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.exact_running_distinct_ips(_records(spark, folder)).select(
        "batch_id", "new_ips", "distinct_ips")


def growth_trigger(spark: SparkSession, folder: str, threshold: int = 5000) -> DataFrame:
    hist = tables.read_ip_count_history(spark, folder)
    return _growth_trigger(hist, "batch_id", "ip_count", threshold).select(
        "batch_id", "ip_count", "fired", "baseline")


def exact_growth_trigger(spark: SparkSession, folder: str, threshold: int = 5000) -> DataFrame:
    counts = sketches.exact_running_distinct_ips(_records(spark, folder))
    return _growth_trigger(counts.select("batch_id", "distinct_ips"), "batch_id",
                           "distinct_ips", threshold).select(
        "batch_id", "distinct_ips", "fired", "baseline")


def new_ips_since_report(spark: SparkSession, folder: str, threshold: int = 5000) -> DataFrame:
    """IPs seen for the first time since the trigger last fired, after each batch.

    Each IP is counted in the batch that it first appears in, so the count is
    exact. The difference of two sketches would err in proportion to all IPs
    ever seen, and soon by more than the threshold.
    """
    counts = sketches.exact_running_distinct_ips(_records(spark, folder)).select("batch_id", "distinct_ips")
    return growth_since_firing(counts, "batch_id", "distinct_ips", threshold).select(
        "batch_id", F.col("since").alias("since_batch_id"), F.col("growth").alias("new_ips"), "fired")


def ip_growth_monitor(spark: SparkSession, folder: str, threshold: int = 5000) -> DataFrame:
    """Running estimate per batch with the trigger applied to it, stored as state.

    The state table keeps (batch_id, approx_ips, baseline, fired) for every
    batch; only the last batch's merged sketch is kept, because it alone is
    needed to continue the running merge.
    """
    per_batch = sketches.ip_sketches(_records(spark, folder))
    running = sketches.running_distinct_ips(per_batch)
    fired = _growth_trigger(running, "batch_id", "approx_ips", threshold)
    root = new_folder(spark, "ip-monitor")
    fired.select("batch_id", "approx_ips", "fired", "baseline").write.parquet(f"{root}/state")
    per_batch.agg(F.max("batch_id").alias("batch_id"), F.hll_union_agg("sketch").alias("sketch")) \
        .write.parquet(f"{root}/sketch")
    return spark.read.parquet(f"{root}/state")


def daily_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct IPs per UTC day; the day sketches are stored for merging."""
    daily = sketches.daily_ip_sketches(_records(spark, folder))
    path = new_folder(spark, "daily-ip-sketches")
    daily.select("day", "rows", "sketch").write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("day", "rows", F.hll_sketch_estimate("sketch").alias("approx_ips"))


def combined_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct IPs over valid landed lines and typed records, estimated and exact."""
    rec_ips = _records(spark, folder).select("ip").filter(F.col("ip").isNotNull())
    line_ips = parse.valid_log_lines(_lines(spark, folder).select("value")).select("ip")
    est = sketches.merge_estimate(
        sketches.ip_sketches(rec_ips.withColumn("_src", F.lit(0)), by="_src"),
        sketches.ip_sketches(line_ips.withColumn("_src", F.lit(1)), by="_src"),
    )
    exact = rec_ips.unionByName(line_ips).agg(F.count_distinct("ip")).scalar()
    return est.select("approx_ips", exact.alias("exact_ips"))


# ---------------------------------------------------------------- generator


def synth_logs(spark: SparkSession, folder: str, files: int = 50, records: int = 1000,
               visitors: int = 1000, seed: int = 7, start: int = 1_772_323_200_000) -> DataFrame:
    from loglens.operators.synth import synth_logs as _synth

    return _synth(spark, tables.read_page_list(spark, folder), files, records, visitors, seed, start)


def generate_log_files(spark: SparkSession, folder: str, target: str | None = None,
                       files: int = 50, records: int = 1000, visitors: int = 1000,
                       seed: int = 7, start: int = 1_772_323_200_000) -> DataFrame:
    """Generate logs, publish one complete text file per file_no, read them back."""
    from loglens.operators.synth import synth_logs as _synth

    rows = _synth(spark, tables.read_page_list(spark, folder), files, records, visitors, seed, start)
    lines = parse.format_log_lines(rows, keep=["file_no", "line_no"])
    target = target or new_folder(spark, "landing")
    publish_text(lines, target, file_column="file_no", order=["line_no"])
    return read_landed(spark, target).select(F.col("file_name").cast("int").alias("file_no"), "line_no", "value")


def write_log_files(spark: SparkSession, folder: str, target: str | None = None,
                    rows_per_file: int = 1000) -> DataFrame:
    """Export the log table as landed-format files of at most ``rows_per_file`` lines."""
    logs = _logs(spark, folder)
    rejected = parse.null_field_rows(logs)
    target = target or new_folder(spark, "export")
    rejected.write.parquet(f"{target}-rejected")
    lines = parse.format_log_lines(logs)
    publish_text(lines, target, rows_per_file=rows_per_file)
    return read_landed(spark, target).select("value")


__all__ = [n for n in dir() if not n.startswith("_") and n not in (
    "DataFrame", "SparkSession", "F", "annotations", "DELIVERY_ORDER", "ARRIVAL_ORDER",
    "LOG_COLUMNS", "LOG_KEY", "RECORD_SCHEMA")]
