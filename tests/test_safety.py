"""Nothing stored is lost, and nothing invalid gets in."""

import os
import time

import pytest

from loglens.operators import parse, scan
from loglens.operators.sinks import compact, load_log_table
from loglens.plans import jobs
from loglens.schema import LOG_COLUMNS
from loglens.sources.store import new_folder, read_stored

GOOD = "1772330836385;Visitor-1;10.0.0.1;GET;/store/basket;HTTP/1.1;200;INFO"


def test_fail_mode_stops_the_write(spark, tmp_path):
    lines = spark.createDataFrame([(GOOD,), (GOOD.replace("INFO", "WARN"),)], "value string")
    with pytest.raises(Exception, match="invalid log line"):
        parse.validate_logs(lines, "fail").write.parquet(f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out/_SUCCESS")
    assert parse.validate_logs(lines, "drop").count() == 1


def test_replay_after_compaction_changes_nothing(spark, data_dir):
    records = jobs._records(spark, f"{data_dir}/sf0.001")
    table, third = new_folder(spark, "logs"), records.count() // 3
    batches = [records.filter(f"seq % 3 = {k}") for k in range(3)]
    for k, batch in enumerate(batches):
        load_log_table(batch, table, k)
    smaller = compact(table)
    before = read_stored(spark, smaller).select(*LOG_COLUMNS).toPandas()
    load_log_table(batches[2], smaller, 2)
    after = read_stored(spark, smaller).select(*LOG_COLUMNS).toPandas()
    assert third < len(before) == len(after)
    assert sorted(map(str, before.values.tolist())) == sorted(map(str, after.values.tolist()))


def test_loading_files_twice_adds_nothing(spark, data_dir):
    root = new_folder(spark, "twice")
    once = jobs.batch_load_log_files(spark, f"{data_dir}/sf0.001", root).count()
    assert jobs.batch_load_log_files(spark, f"{data_dir}/sf0.001", root).count() == once


def test_rows_are_numbered_by_text_over_many_partitions(spark):
    rows = spark.range(300).selectExpr("concat('k', lpad(id, 4, '0')) as name", "1 as busy")
    found = scan.number_rows(rows, ["busy", "name"], partitions=500).orderBy("name").collect()
    assert [r.pos for r in found] == list(range(1, 301))
