"""Stored tables: merged while a stream runs, read by key, and equal to a plain computation."""

import os
import random

import pytest
from pyspark.sql import functions as F
from loglens.operators.sinks import load_log_table
from loglens.plans import jobs, report
from loglens.schema import  RECORD_SCHEMA, VIEWS
from loglens.sources.store import new_folder

DAY = 86_400_000
BATCHES = 18


def made_up_records(batches, rows=30):
    rng = random.Random(5)
    out = []
    for k in range(batches * rows):
        # The oldest error arrives late, so that it changes whom the report is about.
        day = 0 if k == (batches - 3) * rows else rng.randint(1, 4) + k // 200
        level = "ERROR" if day == 0 else rng.choice(["INFO", "ERROR", "error", None, "DEBUG"])
        out.append((k, k // rows, 1_772_000_000_000 + day * DAY + rng.randint(0, 9), f"/{rng.choice('ab')}/{rng.randint(0, 5)}",
                    f"v{rng.randint(0, 6)}", rng.choice([None, f"10.0.{rng.randint(0, 9)}.{k % 50}"]), level, "GET", "HTTP/1.1", 200))
    return out


def rows_of(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def test_level_lookup_reads_one_level_without_deduplication(spark, data_dir):
    plan = jobs.logs_at_level(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert "(level#" in plan.split("PartitionFilters:")[1].split("]")[0] and "ERROR" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_lookups_match_the_log_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    logs = jobs.load_logs(spark, folder).collect()
    ips = jobs.load_visitor_ips(spark, folder).collect()
    at, page, visitor = logs[7].timestamp, logs[7].pageid, logs[7].visitorid
    same = sorted((r for r in logs if r.timestamp == at), key=lambda r: (r.visitorid, r.pageid))[:10]
    assert [(r.pos, r.visitorid, r.pageid) for r in jobs.logs_at_timestamp(spark, folder, at).orderBy("pos").collect()] == [
        (k, r.visitorid, r.pageid) for k, r in enumerate(same, 1)]
    assert [(r.pos, r.timestamp, r.ip) for r in jobs.ips_for_visitor(spark, folder, visitor).orderBy("pos").collect()] == [
        (k, *r) for k, r in enumerate(sorted((r.timestamp, r.ip) for r in ips if r.visitorid == visitor), 1)]
    assert [(r.pos, r.timestamp, r.pageid) for r in jobs.pages_for_visitor(spark, folder, visitor).orderBy("pos").collect()] == [
        (k, *r) for k, r in enumerate(sorted((r.timestamp, r.pageid) for r in logs if r.visitorid == visitor), 1)]
    assert [(r.pos, r.visitorid) for r in jobs.visitors_for_page(spark, folder, page).orderBy("pos").collect()] == [
        (k, v) for k, (_, v) in enumerate(sorted((r.timestamp, r.visitorid) for r in logs if r.pageid == page), 1)]
    pieces = page.rstrip("/").split("/")
    assert [tuple(r) for r in jobs.details_for_page(spark, folder, page).collect()] == [(page, pieces[-1], pieces[1])]
    for missing in (jobs.logs_at_timestamp(spark, folder, -(1 << 63)), jobs.details_for_page(spark, folder, "x"), jobs.pages_for_visitor(spark, folder, "x")):
        assert missing.count() == 0


def test_sketches_are_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.batch_id: r.distinct_ips for r in jobs.exact_running_distinct_ips(spark, folder).collect()}
    running = {r.batch_id: r.approx_ips for r in jobs.running_distinct_ips(spark, folder).collect()}
    assert running.keys() == exact.keys()
    assert all(abs(running[b] - exact[b]) <= 0.01 * exact[b] for b in exact)
    assert jobs.approx_distinct_ips(spark, folder).first()[0] == pytest.approx(max(exact.values()), rel=0.01)


def test_extreme_timestamps_do_not_stop_a_table_or_report(spark, tmp_path):
    times = [-(1 << 63), (1 << 63) - 1, 0, 1_772_000_000_000]
    records = spark.createDataFrame([(k, k, t, "/a/b", "v", f"10.0.0.{k}", "ERROR", "GET", "HTTP/1.1", 200) for k, t in enumerate(times)], RECORD_SCHEMA)
    records.write.parquet(f"{tmp_path}/log_records.parquet")
    folder = str(tmp_path)
    for job in (jobs.daily_distinct_ips, jobs.error_rate_by_hour, jobs.hourly_level_counts):
        assert job(spark, folder).agg(F.sum("rows")).first()[0] == 4
    assert jobs.visitor_retention(spark, folder).count() >= 2
    table = new_folder(spark, "logs")
    assert [load_log_table(records, table, k).count() for k in (0, 1)] == [4, 0]
    assert jobs.sample_logs(spark, folder).count() == 4
