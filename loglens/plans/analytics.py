"""Aggregate reports over the log table, the IP history and the landed lines.

All of them are grouped aggregations that Spark plans as partial (map-side)
then final aggregates, so a hot visitor, page or level is combined inside
each task before the shuffle. Distinct counts use Spark's two-level rewrite
(group by key and value first), which also spreads a hot key. Whole-table
totals are scalar subqueries rather than joins or unpartitioned windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import ascii_int, derived_level, line_fields, page_service
from loglens.functions.fields import reject_reason
from loglens.operators.parse import distinct_lines
from loglens.schema import (
    HTTP_METHODS,
    KNOWN_STATUS_CODES,
    LOG_KEY,
)

_HOUR_MS = 3_600_000


def _total(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery (one value, no join)."""
    return df.agg(F.count(F.lit(1))).scalar()


def _ranked(grouped: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_visitors(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors with the most log rows, with their share of all rows."""
    visits = logs.groupBy("visitorid").agg(F.count(F.lit(1)).alias("visits"))
    ranked = _ranked(visits, [F.col("visits").desc(), F.col("visitorid").asc()], k)
    return ranked.select(
        "rank", "visitorid", "visits", (F.col("visits") / _total(logs)).alias("share"))


def top_pages(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited pages, with their distinct visitors."""
    per_page = logs.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitorid").alias("distinct_visitors"),
    )
    ranked = _ranked(per_page, [F.col("visits").desc(), F.col("pageid").asc()], k)
    return ranked.select("rank", "pageid", "visits", "distinct_visitors")


def service_traffic(logs: DataFrame) -> DataFrame:
    """Visits, pages, visitors and ERROR rows per service (second path piece)."""
    with_service = logs.withColumn("service", page_service("pageid")).filter(
        F.col("service").isNotNull())
    return with_service.groupBy("service").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("pageid").alias("pages"),
        F.count_distinct("visitorid").alias("visitors"),
        F.count(F.when(F.col("loglevel") == F.lit("ERROR"), 1)).alias("errors"),
    )


def _start(ts: Column, length: int) -> Column:
    """Start of the period that holds ``ts``; NULL where it lies below the smallest BIGINT."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(length)))


def hourly_level_counts(logs: DataFrame) -> DataFrame:
    """Log rows per (hour of event time, level); NULL level is its own group."""
    hour = _start(F.col("timestamp"), _HOUR_MS).alias("hour_start")
    return logs.groupBy(hour, "loglevel").agg(F.count(F.lit(1)).alias("rows"))


def shared_ips(ips: DataFrame) -> DataFrame:
    """IPs used by two or more visitors in the IP history."""
    per_ip = ips.groupBy("ip").agg(
        F.count_distinct("visitorid").alias("visitors"),
        F.count(F.lit(1)).alias("uses"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_ip.filter(F.col("visitors") >= 2)


def page_audience_sizes(logs: DataFrame) -> DataFrame:
    """Visits, distinct visitors and first/last visit time per page."""
    return logs.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitorid").alias("distinct_visitors"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def visitor_ip_summary(ips: DataFrame) -> DataFrame:
    """Distinct IPs, IP uses and first/last time per visitor of the IP history."""
    return ips.groupBy("visitorid").agg(
        F.count_distinct("ip").alias("distinct_ips"),
        F.count(F.lit(1)).alias("ip_uses"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def first_page_per_visitor(logs: DataFrame) -> DataFrame:
    """Each visitor's first page by (timestamp, pageid), last time and visits."""
    per = logs.groupBy("visitorid").agg(
        F.min(F.struct("timestamp", "pageid")).alias("_first"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("visits"),
    )
    return per.select(
        "visitorid",
        F.col("_first.timestamp").alias("first_timestamp"),
        F.col("_first.pageid").alias("first_pageid"),
        "last_timestamp",
        "visits",
    )


def conflicting_copies(records: DataFrame) -> DataFrame:
    """Keys delivered more than once: copies, variants, IPs and the winning copy.

    ``variants`` counts distinct (ip, level, method, version, status), a NULL
    counting as a value; the winner is first in (batch_id, seq) order.

    Rows are shuffled once, by key. Variants, then addresses, then keys are
    counted up within that partitioning, so no row is repeated for a count.
    """
    first = F.min("_w").alias("_w")
    rows = records.select(*LOG_KEY, "ip", "loglevel", "httpmethod", "httpversion", "statuscode", "batch_id", "seq").repartition(*LOG_KEY)
    rows = rows.withColumn("_w", F.struct("batch_id", "seq"))
    per_variant = rows.groupBy(*LOG_KEY, "ip", "loglevel", "httpmethod", "httpversion", "statuscode").agg(
        F.count("*").alias("copies"), first)
    per_ip = per_variant.groupBy(*LOG_KEY, "ip").agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"), first)
    per_key = per_ip.groupBy(*LOG_KEY).agg(
        F.sum("copies").alias("copies"), F.sum("variants").alias("variants"), F.count("ip").alias("distinct_ips"), first)
    return per_key.filter(F.col("copies") >= 2).select(
        *LOG_KEY, "copies", "variants", "distinct_ips",
        F.col("_w.seq").alias("winner_seq"), F.col("_w.batch_id").alias("winner_batch_id"),
    )


def late_lines(lines: DataFrame, threshold_ms: int = _HOUR_MS) -> DataFrame:
    """Lines whose event time is more than ``threshold_ms`` before their file arrived.

    Filters before removing re-landed copies, so only late lines shuffle.
    """
    f = line_fields("value")
    ts = ascii_int(F.get(f, 0))
    checked = lines.select(
        "file_name", "line_no", F.when(F.size(f) == 8, ts).alias("timestamp"),
        F.unix_micros("arrived_at").alias("_us"),
    ).filter(F.col("timestamp").isNotNull())
    # As a decimal, the smallest timestamps do not overflow; beyond BIGINT the largest value stands.
    exact = F.floor(F.col("_us") / 1000).cast("decimal(20,0)") - F.col("timestamp").cast("decimal(20,0)")
    lateness = F.least(exact, F.lit(2**63 - 1).cast("decimal(20,0)")).cast("long").alias("lateness_ms")
    late = checked.select("file_name", "line_no", "timestamp", lateness).filter(
        F.col("lateness_ms") > threshold_ms)
    return late.dropDuplicates(["file_name", "line_no"])


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts found at two or more (file, line) positions."""
    per_value = distinct_lines(lines).groupBy("value").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("file_name").alias("files"),
        F.min(F.struct("arrived_at", "file_name", "line_no")).alias("_f"),
    )
    return per_value.filter(F.col("positions") >= 2).select(
        "value", "positions", "files",
        F.col("_f.file_name").alias("first_file"), F.col("_f.line_no").alias("first_line"),
    )


def status_version_shares(records: DataFrame) -> DataFrame:
    """Share of each status code and each HTTP version among records."""
    parts = []
    for name, col in (("statuscode", F.col("statuscode").cast("string")),
                      ("httpversion", F.col("httpversion"))):
        present = records.select(col.alias("value")).filter(F.col("value").isNotNull())
        counts = present.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(
            F.lit(name).alias("field"), "value", "rows",
            (F.col("rows") / _total(present)).alias("share")))
    return parts[0].unionByName(parts[1])


def generator_rule_audit(records: DataFrame) -> DataFrame:
    """Checked and violating records for each traffic rule of the generator."""
    s, lvl, m = F.col("statuscode"), F.col("loglevel"), F.col("httpmethod")
    expected = derived_level(s)
    follows = (lvl == expected) | ((expected == F.lit("INFO")) & (lvl == F.lit("DEBUG")))

    vid = F.col("visitorid")
    n = F.when(vid.rlike(r"^Visitor-[1-9][0-9]{0,2}\z"),
               F.substring(vid, 9, 3).cast("int"))
    in_range = n.between(6, 249)
    octets = F.split(F.col("ip"), r"\.", -1)
    ip_ok = F.col("ip").rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z")

    def near(i: int) -> Column:
        o = F.get(octets, i)
        return F.coalesce(o.try_cast("long").between(n - 5, n + 5), F.lit(False))

    rules = [
        ("known_status", s.isNotNull(), ~s.isin(*KNOWN_STATUS_CODES)),
        ("level_follows_status", s.isNotNull() & lvl.isNotNull(), ~follows),
        ("created_is_put", (s == 201) & m.isNotNull(), m != F.lit("PUT")),
        ("ok_method", (s == 200) & m.isNotNull(), ~m.isin("GET", "HEAD", "DELETE")),
        ("ip_near_visitor", F.coalesce(in_range, F.lit(False)) & F.coalesce(ip_ok, F.lit(False)),
         ~(near(1) & near(2) & near(3))),
    ]
    aggs = []
    for name, applies, breaks in rules:
        a = F.coalesce(applies, F.lit(False))
        aggs.append(F.count(F.when(a, 1)).alias(f"{name}__checked"))
        aggs.append(F.count(F.when(a & F.coalesce(breaks, F.lit(False)), 1)).alias(f"{name}__violations"))
    totals = records.agg(*aggs)
    stacked = ", ".join(f"'{name}', `{name}__checked`, `{name}__violations`" for name, _, _ in rules)
    return totals.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, checked, violations)")


def invalid_line_summary(lines: DataFrame) -> DataFrame:
    """Landed lines per first failing check, plus ``valid``, with shares."""
    distinct = distinct_lines(lines.select("file_name", "line_no", "value"))
    reasons = distinct.select(
        F.coalesce(reject_reason(line_fields("value")), F.lit("valid")).alias("reason"))
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("reason", "lines", (F.col("lines") / _total(distinct)).alias("share"))


def oldest_logs_per_level(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` oldest rows of every non-NULL level, by (timestamp, pageid, visitorid).

    The rank filter plans as a partial per-task group limit before the
    shuffle, so a dominant level sends only ``n`` rows per task.
    """
    w = Window.partitionBy("loglevel").orderBy("timestamp", "pageid", "visitorid")
    ranked = logs.filter(F.col("loglevel").isNotNull()).withColumn("pos", F.row_number().over(w))
    return ranked.filter(F.col("pos") <= n).select(
        "loglevel", "pos", "timestamp", "pageid", "visitorid",
        "httpmethod", "httpversion", "statuscode")


def error_visitor_summary(logs: DataFrame, ips: DataFrame, level: str = "ERROR") -> DataFrame:
    """The report chain for every visitor with an error row at once.

    Per visitor: first error, first page, distinct IPs, and the audience of
    that first page. Three grouped tables joined on visitor and page; each is
    bounded by the number of visitors or pages, never by the row count.
    """
    errors = logs.filter(F.col("loglevel") == F.lit(level)).groupBy("visitorid").agg(
        F.min(F.struct("timestamp", "pageid")).alias("_e"))
    first_page = logs.groupBy("visitorid").agg(F.min(F.struct("timestamp", "pageid")).alias("_p"))
    ip_counts = ips.groupBy("visitorid").agg(F.count_distinct("ip").alias("distinct_ips"))
    audience = logs.groupBy("pageid").agg(
        F.count(F.lit(1)).alias("audience_visits"),
        F.count_distinct("visitorid").alias("audience_visitors"),
    ).withColumnRenamed("pageid", "first_pageid")
    chain = (
        errors.join(first_page, "visitorid")
        .select(
            "visitorid",
            F.col("_e.timestamp").alias("first_error_timestamp"),
            F.col("_e.pageid").alias("first_error_pageid"),
            F.col("_p.pageid").alias("first_pageid"),
        )
        .join(ip_counts, "visitorid", "left")
        .join(audience, "first_pageid", "left")
    )
    return chain.select(
        "visitorid", "first_error_timestamp", "first_error_pageid", "first_pageid",
        F.coalesce(F.col("distinct_ips"), F.lit(0)).cast("long").alias("distinct_ips"),
        "audience_visits", "audience_visitors",
    )


__all__ = [
    "conflicting_copies",
    "error_visitor_summary",
    "first_page_per_visitor",
    "generator_rule_audit",
    "hourly_level_counts",
    "invalid_line_summary",
    "late_lines",
    "oldest_logs_per_level",
    "page_audience_sizes",
    "repeated_lines",
    "service_traffic",
    "shared_ips",
    "status_version_shares",
    "top_pages",
    "top_visitors",
    "visitor_ip_summary",
]


def error_rate_by_hour(logs: DataFrame) -> DataFrame:
    """Share of ERROR rows per UTC hour of event time; hours without rows are absent."""
    ts = F.col("timestamp")
    hour = _start(ts, _HOUR_MS).alias("hour_start")
    per_hour = logs.select(hour, "loglevel").groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("loglevel") == "ERROR").alias("errors"))
    return per_hour.withColumn("error_share", F.col("errors") / F.col("rows"))
