"""Source mixing, phrase mining and the filter audit against plain computations.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from loglens.llm import collocations as phrases
from loglens.llm.filter_audit import filter_interactions, path_weights
from loglens.llm.source_mixing import mix_sources, words_taken

DOCS = "doc_id long, text string, lang string, source string, row string, n long, part string"
LABELS = "doc_id long, quality int, toxic int"


def table(spark, rows):
    """Documents as (doc_id, text, lang, source), with columns named like the operators' own."""
    return spark.createDataFrame([(*row, "x", 1, "x") for row in rows], DOCS)


def documents(seed, n=150):
    rng = random.Random(seed)
    plain = "the river bank was quiet and The old mill stood by green water. Nobody came! 5% of % users left".split(" ")
    texts = [None, "", " \n\t", "word", "a.b", "tab\tand\x0bline \x0cfeed"]
    texts += [" ".join(rng.choice(plain) for _ in range(rng.choice([3, 40, 260, 700]))) for _ in range(n)]
    rows = [(k, t, rng.choice(["en", "de", None]), rng.choice(["b", "a", "a", "a", None, "é", "c"])) for k, t in enumerate(texts)]
    rows += [(1000 + k, texts[-1], "en", "a") for k in range(40)]
    return [*rows, rows[20], rows[20], (rows[21][0], "another text", "en", "b"), (None, rows[9][1], None, "b")]


def test_mix_gives_each_source_its_target(spark):
    rows = documents(1)
    mixed = mix_sources(table(spark, rows)).collect()
    size = Counter({source: 0 for *_, source in rows})
    for _, text, _, source in rows:
        size[source] += len((text or "").encode().split())
    order = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, free = {}, 1.5 * size.total(), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * size[s]}
        target |= {s: 2 * size[s] if full else level * weight[s] for s in full or free}
        left -= sum(2 * size[s] for s in full)
        free = free - full if full else set()
    taken = Counter()
    for r in mixed:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source]
        taken[r.source] += r.taken
    assert taken.total() == int(1.5 * size.total())
    assert all(abs(taken[s] - target[s]) <= len(order) for s in order)
    # The mix has no gaps, and every source advances evenly: halfway, each has given half.
    mix = sorted((r.starts_at, r.taken, r.source) for r in mixed if r.taken)
    assert all(a[0] + a[1] == b[0] for a, b in zip(mix, mix[1:], strict=False))
    half = Counter()
    for start, n, source in mix:
        half[source] += n if start < taken.total() / 2 else 0
    assert all(abs(half[s] - taken[s] / 2) <= 1401 for s in order)


def test_words_taken_has_every_row_and_repeats(spark):
    rows = documents(2)
    one, two = (sorted(map(tuple, words_taken(mix_sources(table(spark, r))).collect()), key=str) for r in (rows, rows[::-1]))
    assert one == two and len(one) == len(rows)
    assert all(0 <= taken <= 2 * size for _, size, _, _, taken in one)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", "en", "a")]])
def test_tables_without_words(spark, rows):
    docs = table(spark, rows)
    assert [r.taken for r in words_taken(mix_sources(docs)).collect()] == [0] * len(rows)
    assert phrases.collocations(docs).collect() == []
    labels = spark.createDataFrame([], LABELS)
    assert filter_interactions(docs, labels).count() == 600 * len({r[3] for r in rows})


def plain_collocations(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[k: k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        total = sum(n for p, n in seen.items() if " " not in p)
        inside = Counter()
        for p, a in seen.items():
            if p.count(" ") == 2 and a >= least:
                for part in (p.rpartition(" ")[0], p.partition(" ")[2]):
                    inside[part] = max(inside[part], a)
        found = []
        for p, a in seen.items():
            words = p.split(" ")
            if len(words) > 1 and a >= least and 100 * inside[p] < 50 * a:
                cuts = [(seen[" ".join(words[:k])], seen[" ".join(words[k:])]) for k in range(1, len(words))]
                scores = [10**6 * a * a // (left * right) for left, right in cuts]
                left, right = cuts[scores.index(min(scores))]
                found.append((-min(scores), -a, p.encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, total, -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    rows = documents(3, 60)
    assert sorted(map(tuple, phrases.collocations(table(spark, rows), top=40).collect())) == plain_collocations(rows, 10, 40)


def test_a_full_table_of_pairs_drops_no_phrase(spark, monkeypatch):
    rows = documents(5, 60)
    monkeypatch.setattr(phrases, "_pair_table", lambda seen: np.full(phrases.PAIR_BITS // 8, 255, np.uint8))
    assert sorted(map(tuple, phrases.collocations(table(spark, rows), top=40).collect())) == plain_collocations(rows, 10, 40)


@pytest.mark.parametrize("limits", [
    {"ENTRIES": 50, "BURST": 4, "WORDS": 12, "SLICE": 60}, {"ENTRIES": 300, "BURST": 9, "SLICE": 7}, {"RUN_ROWS": 3, "ENTRIES": 20}])
@pytest.mark.parametrize("every_pair", [False, True])
def test_counts_do_not_depend_on_the_limits_of_a_task(monkeypatch, limits, every_pair):
    pairs = np.full(phrases.PAIR_BITS // 8, 255, np.uint8) if every_pair else None

    def counted():
        seen, counter = Counter(), phrases.PhraseCounter(pairs)
        for _, text, lang, _ in documents(3, 60):
            for run in [*counter.read(lang or "und", (text or "").encode()), *counter.count()]:
                seen.update({(r["lang"], r["w1"], r["w2"], r["w3"]): r["n"] for r in run.to_pylist()})
        for run in counter.spill(0):
            seen.update({(r["lang"], r["w1"], r["w2"], r["w3"]): r["n"] for r in run.to_pylist()})
        return seen

    whole = counted()
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    assert counted() == whole


def test_every_order_of_the_filters(spark):
    rows = documents(4)
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 160, 3)] + [(3, None, 1), (None, 1, 1), (6, 1, 0)]
    marks = defaultdict(lambda: (0, 0))
    for k, good, toxic in labels:
        marks[k] = (max(marks[k][0], good or 0), max(marks[k][1], toxic)) if k is not None else (0, 0)
    first = {}
    for k, text, *_ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    parts = defaultdict(list)
    for k, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text), "E": k is not None and first[text] < k,
        }
        parts[source or ""].append(({f for f in fails if fails[f]}, *marks[k]))
    expected, shares = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shares[part, f] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone))
    found = filter_interactions(table(spark, rows), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_paths_cover_all_orders():
    weights = path_weights(4)
    assert sum(weights.values()) == 24 * 4
    assert all(sum(n for (_, bit), n in weights.items() if bit == 1 << k) == 24 for k in range(4))
