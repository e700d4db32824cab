"""Splitting, number parsing, domain checks and page paths on edge cases."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import parse

GOOD = "1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO"


def _reason(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    return parse.with_reject_reason(df).first()["reason"]


@pytest.mark.parametrize("value,reason", [
    (GOOD, None),
    (GOOD + ";", None),
    (GOOD + ";;", None),
    ("", "fields"),
    ("1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200", "fields"),
    (GOOD + ";x", "fields"),
    ("1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;", "fields"),
    ("+5;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO", None),
    ("-5;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO", None),
    (" 5;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO", "timestamp"),
    ("5.0;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO", "timestamp"),
    ("1e3;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO", "timestamp"),
    ("9223372036854775808;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO", "timestamp"),
    ("1000;;not-an-ip;GET;/shop/home;HTTP/1.1;418;INFO", None),
    ("1000;Visitor-2;10.0.0.2;get;/shop/home;HTTP/1.1;200;INFO", "httpmethod"),
    ("1000;Visitor-2;10.0.0.2;OPTIONS;/shop/home;HTTP/1.1;200;INFO", "httpmethod"),
    ("1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/2;200;INFO", "httpversion"),
    ("1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;WARN", "loglevel"),
    ("1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;200;INFO\r", "loglevel"),
    ("1000;Visitor-2;10.0.0.2;GET;/shop/home;HTTP/1.1;2 0;INFO", "statuscode"),
    ("1000;Visitor-2;10.0.0.2;GET;/;HTTP/1.1;200;INFO", "pageid"),
    ("1000;Visitor-2;10.0.0.2;GET;a;HTTP/1.1;200;INFO", "pageid"),
    ("1000;Visitor-2;10.0.0.2;GET;;HTTP/1.1;200;INFO", "pageid"),
])
def test_reject_reason(spark, value, reason):
    assert _reason(spark, value) == reason


@pytest.mark.parametrize("pageid,name,service", [
    ("/a/b/c", "c", "a"), ("/a", "a", "a"), ("/a/b/", "b", "a"), ("a/b", "b", "b"),
    ("//a", "a", ""), ("/a%2fb/c+d", "c+d", "a%2fb"), ("/", None, None), ("a", None, None),
    ("", None, None),
])
def test_page_details(spark, pageid, name, service):
    row = parse.page_details(spark.createDataFrame([(pageid,)], "pageid string")).first()
    assert (row.pagename, row.service) == (name, service)


def test_format_inverts_parse(spark):
    lines = spark.createDataFrame([(1, GOOD), (2, "+7;Visitor-3;x;PUT;/a/b;HTTP/2.0;201;EVENT")],
                                  "seq long, value string")
    parsed = parse.parse_logs(lines)
    back = parse.format_log_lines(parsed, keep=["seq"]).orderBy("seq").collect()
    assert back[0].value == GOOD
    assert back[1].value == "7;Visitor-3;x;PUT;/a/b;HTTP/2.0;201;EVENT"


def test_fail_mode_raises(spark):
    lines = spark.createDataFrame([("1000;V;ip;GET;/a/b;HTTP/1.1;200;WARN",)], "value string")
    with pytest.raises(parse.InvalidLogLines):
        parse.ensure_valid(lines)
    assert parse.validate_logs(lines, on_invalid="drop").count() == 0


def test_classify(spark):
    df = spark.createDataFrame([(500, "ERROR"), (200, "DEBUG"), (404, "error"), (201, None)],
                               "statuscode int, loglevel string")
    got = parse.classify_loglevel(df).select("derived_level", "follows").collect()
    assert [(r.derived_level, r.follows) for r in got] == [
        ("ERROR", True), ("INFO", True), ("WARNING", False), ("EVENT", False)]
    assert F is not None
