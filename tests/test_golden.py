"""Two delivery batches of eight lines with known results (first write wins,
ordering, and the report chain)."""

import pytest

from loglens.operators import dedup, lookups, parse
from loglens.plans import report

BATCH0 = [
    "1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO",
    "2000;Visitor-2;10.0.0.3;POST;/shop/cart/pay;HTTP/2.0;500;ERROR",
    "2000;Visitor-10;10.0.0.4;GET;/shop/home;HTTP/1.0;200;DEBUG",
    "1000;Visitor-10;10.0.0.4;HEAD;/docs;HTTP/1.1;404;WARNING",
]
BATCH1 = [
    "1000;Visitor-2;10.0.0.9;DELETE;/shop/home;HTTP/1.1;500;ERROR",
    "3000;Visitor-10;10.0.0.4;PUT;/shop/home;HTTP/1.1;201;EVENT",
    "1500;Visitor-3;10.0.0.5;PATCH;/a%2fb/c+d;HTTP/1.0;403;WARNING",
    "2000;Visitor-10;10.0.0.4;GET;/shop/home;HTTP/1.0;200;DEBUG",
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(b, s + 1, v) for b, batch in enumerate([BATCH0, BATCH1])
            for s, v in enumerate(batch, start=4 * b)]
    lines = spark.createDataFrame(rows, "batch_id long, seq long, value string")
    return parse.validate_logs(lines, on_invalid="fail")


def test_log_table_first_write_wins(records):
    logs = dedup.log_table(records).collect()
    assert len(logs) == 6
    home = [r for r in logs if r.timestamp == 1000 and r.visitorid == "Visitor-2"]
    assert home[0].ip == "10.0.0.2"


def test_side_tables_read_before_dedup(records):
    assert dedup.page_table(records).count() == 4
    ips = dedup.ip_history(records)
    assert ips.count() == 7
    assert ips.filter("ip = '10.0.0.9'").count() == 1


def test_sample_order(records):
    logs = dedup.log_table(records)
    got = [(r.timestamp, r.visitorid) for r in lookups.sample_logs(logs).orderBy("pos").collect()]
    assert got == [(1000, "Visitor-10"), (1000, "Visitor-2"), (1500, "Visitor-3"),
                   (2000, "Visitor-10"), (2000, "Visitor-2"), (3000, "Visitor-10")]


def test_report_chain(records):
    logs = dedup.log_table(records)
    ips = dedup.ip_history(records)
    rep = report.stats_report(logs, ips).orderBy("section", "pos").collect()
    sections = {}
    for r in rep:
        sections.setdefault(r.section, []).append(r)
    assert [len(sections.get(f"q{i}", [])) for i in range(1, 8)] == [6, 2, 1, 3, 2, 1, 3]
    assert [r.ip for r in sections["q4"]] == ["10.0.0.2", "10.0.0.9", "10.0.0.3"]
    assert [r.pageid for r in sections["q5"]] == ["/shop/home", "/shop/cart/pay"]
    q6 = sections["q6"][0]
    assert (q6.pageid, q6.pagename, q6.service) == ("/shop/home", "home", "shop")
    assert [r.visitorid for r in sections["q7"]] == ["Visitor-2", "Visitor-10", "Visitor-10"]


def test_empty_report(spark, records):
    logs = dedup.log_table(records).limit(0)
    ips = dedup.ip_history(records).limit(0)
    assert report.stats_report(logs, ips).count() == 0
