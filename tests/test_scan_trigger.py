"""Distributed scans and the growth trigger against plain Python folds."""

import random

import numpy as np

from loglens.operators import scan
from loglens.operators.trigger import growth_trigger


def _fold(counts, threshold):
    base, out = 0, []
    for c in counts:
        fired = c - base > threshold
        if fired:
            base = c
        out.append((fired, base))
    return out


def test_running_scans(spark):
    rng = random.Random(3)
    rows = [(k, rng.randint(-5, 20)) for k in rng.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    ks = sorted(rows)
    got = scan.running_sum(df, ["k"], "v", "s").orderBy("k").toPandas()
    assert (got.s.values == np.cumsum([v for _, v in ks])).all()
    got = scan.running_max(df, ["k"], "v", "m").orderBy("k").toPandas()
    assert (got.m.values == np.maximum.accumulate([v for _, v in ks])).all()
    got = scan.number_rows(df, ["k"], "pos").orderBy("k").toPandas()
    assert list(got.pos) == list(range(1, len(rows) + 1))


def test_trigger_example(spark):
    counts = [3000, 5000, 5001, 10001, 10002, 22000, 25001, 27001]
    df = spark.createDataFrame(list(enumerate(counts)), "batch_id long, ip_count long")
    got = growth_trigger(df, "batch_id", "ip_count", 5000).orderBy("batch_id").collect()
    assert [(r.fired, r.baseline) for r in got] == _fold(counts, 5000)


def test_trigger_random_sequences(spark):
    rng = random.Random(11)
    up = np.cumsum([rng.choice([0, 0, 300, 2000, 7000]) for _ in range(300)]).tolist()
    jumpy = [rng.randint(0, 30000) for _ in range(200)]
    for counts, threshold in ((up, 5000), (up, 500), (jumpy, 5000)):
        ids = sorted(rng.sample(range(10 * len(counts)), len(counts)))
        df = spark.createDataFrame(list(zip(ids, counts)), "batch_id long, ip_count long")
        got = growth_trigger(df, "batch_id", "ip_count", threshold).orderBy("batch_id").collect()
        assert [(r.fired, r.baseline) for r in got] == _fold(counts, threshold)
