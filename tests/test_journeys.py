"""Visitor journeys and reports at firings against plain loops over made-up records."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from loglens.operators.dedup import log_table
from loglens.operators.trigger import growth_since_firing
from loglens.plans.firings import report_at_each_firing
from loglens.plans.related import related_pages
from loglens.schema import RECORD_SCHEMA


def made_up(seed, n, span, batches=12):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        ts = rng.choice([-(1 << 63), (1 << 63) - 1, (1 << 63) - 3]) if k % 97 == 0 else rng.randint(-span, span)
        rows.append((k, k * batches // n, ts, f"/p/{rng.randint(0, 4)}", rng.choice(["", "a", "b", "b", "b", "é"]),
                     rng.choice([None, f"10.0.0.{rng.randint(0, 300)}"]), rng.choice(["INFO", "ERROR", "error", None]), "GET", "HTTP/1.1", 200))
    return rows


def first_rows(rows):
    logs = {}
    for _, _, ts, page, visitor, _, level, *_ in rows:
        logs.setdefault((ts, page, visitor), level)
    return logs


@pytest.mark.parametrize("busy", [0, 4, 12, 1000])
def test_related_pages(spark, busy):
    rng = random.Random(5)
    views = [(f"/{rng.randint(0, 5)}/{rng.randint(0, 9)}", f"v{rng.randint(0, 30)}") for _ in range(150)]
    views += [(f"/{a}/{b}", crawler) for a in range(6) for b in range(10) for crawler in ("bot", "spider")[: 1 + (b > 6)]]
    views += [("/alone", ""), ("/alone", "once"), ("/0/0", "")]
    visitors = defaultdict(set)
    for page, visitor in views:
        if visitor:
            visitors[page].add(visitor)
    expected = set()
    for page, own in visitors.items():
        shared = [(-Fraction(len(own & v), len(own | v)), q, len(own & v)) for q, v in visitors.items() if q != page and own & v]
        expected |= {(page, rank, q, n, float(-s)) for rank, (s, q, n) in enumerate(sorted(shared)[:3], 1)}
    found = related_pages(spark.createDataFrame(views, "pageid string, visitorid string"), 3, busy)
    assert set(map(tuple, found.collect())) == expected


@pytest.mark.parametrize(("threshold", "errors"), [(40, True), (25, True), (60, False)])
def test_report_at_each_firing(spark, threshold, errors):
    rows = [r if errors else (*r[:6], "INFO", *r[7:]) for r in made_up(3, 500, 500)]
    expected, baseline = [], 0
    for batch in range(12):
        known = [r for r in rows if r[1] <= batch]
        ips = len({r[5] for r in known if r[5]})
        if ips - baseline <= threshold:
            continue
        baseline = ips
        logs = first_rows(known)
        first = min((key for key, level in logs.items() if level == "ERROR"), default=None)
        if first is None:
            expected.append((batch, ips, *[None] * 7))
            continue
        visitor = first[2]
        pages = sorted((t, p) for t, p, v in logs if v == visitor)
        audience = [v for _, p, v in logs if p == pages[0][1]]
        uses = {(r[2], r[5]) for r in known if r[4] == visitor and r[5]}
        expected.append((batch, ips, visitor, first[0], len(uses), len(pages), pages[0][1], len(audience), len(set(audience))))
    found = report_at_each_firing(spark.createDataFrame(rows, RECORD_SCHEMA), threshold).collect()
    assert len(expected) > 1
    assert sorted(map(tuple, found)) == expected


def test_growth_since_firing(spark):
    rng = random.Random(4)
    counts = [(0, 0)]
    while len(counts) < 60:
        counts.append((counts[-1][0] + rng.randint(1, 3), counts[-1][1] + rng.choice([0, 3, 9, 30])))
    expected, since, base = [], None, 0
    for step, count in counts:
        fired = count - base > 20
        expected.append((step, since, count - base, fired))
        since, base = (step, count) if fired else (since, base)
    found = growth_since_firing(spark.createDataFrame(counts, "batch_id long, ips long"), "batch_id", "ips", 20)
    assert sorted(map(tuple, found.collect())) == expected
