"""Tables and jobs over the smallest test tables."""

from pyspark.sql import functions as F

from loglens.operators import dedup
from loglens.operators.sinks import load_log_table
from loglens.operators.synth import synth_logs
from loglens.plans import jobs
from loglens.sources import tables
from loglens.sources.store import new_folder, read_stored


def test_load_is_idempotent(spark, data_dir):
    rec = tables.read_log_records(spark, f"{data_dir}/sf0.001")
    table = new_folder(spark, "logs")
    load_log_table(rec, table, 10)
    first = read_stored(spark, table).count()
    load_log_table(rec, table, 10)
    assert read_stored(spark, table).count() == first
    assert load_log_table(rec, table, 11).count() == 0
    assert first == rec.select("timestamp", "pageid", "visitorid").distinct().count()


def test_batch_equals_incremental(spark, data_dir):
    rec = tables.read_log_records(spark, f"{data_dir}/sf0.001")
    full = dedup.log_table(rec)
    added = jobs.insert_if_absent_batch(spark, f"{data_dir}/sf0.001")
    b = added.select(F.max("batch_id")).first()[0]
    accepted = full.join(rec.filter(F.col("batch_id") == b).select("seq", *full.columns),
                         full.columns, "left_semi")
    assert added.count() == accepted.count()


def test_generator_rules(spark, data_dir):
    pages = tables.read_page_list(spark, f"{data_dir}/sf0.001")
    a = synth_logs(spark, pages, files=5, records=1000, seed=3)
    b = synth_logs(spark, pages.repartition(3), files=5, records=1000, seed=3)
    assert a.exceptAll(b).count() == 0
    bad_level = a.filter(
        ((F.col("statuscode") == 500) & (F.col("loglevel") != "ERROR"))
        | ((F.col("statuscode") == 201) & (F.col("httpmethod") != "PUT"))
        | ((F.col("statuscode") == 200) & ~F.col("httpmethod").isin("GET", "HEAD", "DELETE")))
    assert bad_level.count() == 0
    shares = a.groupBy("statuscode").count().collect()
    share = {r.statuscode: r["count"] / 5000 for r in shares}
    assert abs(share[200] - 0.835) < 0.02


def test_conflicting_copies_are_counted_without_repeating_rows(spark):
    from loglens.plans.analytics import conflicting_copies
    from loglens.schema import RECORD_SCHEMA

    ips = ["10.0.0.1", "10.0.0.1", None, "10.0.0.2", None]
    rows = [(9 - k, 3 - k // 2, 5, "/a/b", "v", ip, "INFO", "GET", "HTTP/1.1", 200 + k // 4) for k, ip in enumerate(ips)]
    found = conflicting_copies(spark.createDataFrame([*rows, (20, 1, 6, "/a/b", "v", None, "INFO", "GET", "HTTP/1.1", 200)], RECORD_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [(5, "/a/b", "v", 5, 4, 2, 5, 1)]
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_log_rows_are_not_sorted_before_they_are_shuffled(spark):
    from loglens.operators.dedup import log_table
    from loglens.schema import RECORD_SCHEMA

    plan = log_table(spark.createDataFrame([], RECORD_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan.split("Exchange hashpartitioning")[-1]
