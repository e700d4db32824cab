"""Jobs against SQL over the same tables."""

import duckdb
import pandas as pd
import pytest

from loglens.plans import jobs, reference_sql


def _norm(d, cols):
    d = d.copy()
    for c in d.columns:
        if d[c].dtype.kind in "fiu" or str(d[c].dtype).startswith("Int"):
            d[c] = pd.to_numeric(d[c]).astype("float64").round(9)
    return d.astype(str).sort_values(cols).reset_index(drop=True)


@pytest.mark.parametrize("name", [n for n in dir(reference_sql) if n[0].isalpha() and n.isupper()])
def test_job_returns_what_sql_states(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    for t in ["log_records", "log_lines", "page_list", "ip_count_history"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = getattr(jobs, name.lower())(spark, folder).toPandas()
    want = con.execute(getattr(reference_sql, name)).df()
    assert list(got.columns) == list(want.columns)
    assert _norm(got, list(got.columns)).equals(_norm(want, list(got.columns)))
