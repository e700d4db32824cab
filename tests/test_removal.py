"""Rows that expire or are repaired, on made-up lines and records."""

from pyspark.sql import functions as F

from loglens.operators.parse import repair_lines
from loglens.plans import jobs
from loglens.plans.stored import table_paths
from loglens.sources.store import new_folder, read_stored

GOOD = "1772330836385;Visitor-1;10.0.0.1;GET;/store/basket;HTTP/1.1;200;INFO"


def test_repaired_lines_are_loaded_once(spark, tmp_path):
    mendable = [
        GOOD.replace("INFO", "info\r"), GOOD.replace("Visitor-1", "Visitor-2").replace("GET", " get"),
        GOOD.replace("Visitor-1", "Visitor-2").replace("GET", "put\t"), GOOD.replace("1772330836385", " 1772330836386 "),
    ]
    lost = [GOOD.replace("INFO", "WARN"), GOOD.replace("INFO", "ınfo"), GOOD.replace("/store/basket", " x"), "a;b", ""]
    lines = [("f", k, value) for k, value in enumerate([GOOD, *mendable, *lost])]
    lines = spark.createDataFrame(lines, "file_name string, line_no int, value string").withColumn("arrived_at", F.timestamp_millis(F.lit(0)))
    lines.write.parquet(f"{tmp_path}/log_lines.parquet")
    root = new_folder(spark, "load")
    assert jobs.batch_load_log_files(spark, str(tmp_path), root).count() == 1
    added = jobs.repair_quarantine(spark, root)
    assert sorted((r.timestamp, r.visitorid, r.httpmethod) for r in added.collect()) == [
        (1772330836385, "Visitor-2", "GET"), (1772330836386, "Visitor-1", "GET")]
    assert sorted(r.value for r in jobs.quarantined_lines(spark, root).collect()) == sorted(lost)
    assert jobs.repair_quarantine(spark, root).count() == 0
    assert read_stored(spark, table_paths(root)["logs"]).count() == 3


def test_repair_leaves_good_lines_alone(spark):
    lines = spark.createDataFrame([(GOOD,), (GOOD.replace("Visitor-1", " v 1 "),), (";;",), ("a;b;c",)], "value string")
    assert repair_lines(lines).collect() == lines.collect()
