"""Landed files: exact line numbers however files are split, and releases that appear at once. All lines are made up."""

import os

from loglens.plans import jobs
from loglens.schema import LINE_FIELDS


def test_exported_files_are_small_and_complete(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    written = jobs.write_log_files(spark, folder, f"{tmp_path}/out", rows_per_file=100)
    logs = jobs.load_logs(spark, folder).dropna().select(*LINE_FIELDS)
    assert sorted(r.value for r in written.collect()) == sorted(";".join(map(str, r)) for r in logs.collect())
    files = [os.path.join(at, f) for at, _, names in os.walk(f"{tmp_path}/out") for f in names if f.startswith("part-")]
    assert len(files) > 10
    for path in files:
        with open(path) as file:
            assert sum(1 for _ in file) <= 100
