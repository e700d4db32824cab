"""Toxicity by a weighted finite-state grammar over clauses.

Each word of a clause is read as insult, threat, target, object, negation,
speech or plain. Small transducers turn the row of readings into factors: an
insult beside its target counts more, a denied or reported one less, and a
threat counts little unless its object stands next to it. Running them side by
side composes them. A text is worth the sum over its different words
of their weightiest hit, so repetition alone adds nothing.

Weights of insults are learned: words and word beginnings that stand out in
documents labelled toxic. Beginnings catch inflected forms in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from math import log, log1p

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.samples import labelled_sample
from loglens.llm.words import text_slices
from loglens.sources.store import checkpointed

#: Words with a fixed role in the grammar, in English, German, French and Spanish.
ROLES = {
    "insult": "idiot idiots moron morons scum imbecile bastard",
    "threat": "kill hurt destroy strangle shoot stab töten umbringen tuer matar",
    "target": "you your yours they them he she him her du dir sie tu toi vous usted ustedes vosotros",
    "object": "dich euch te",
    "negation": "not no never nobody without nicht kein keine nie pas jamais sans nunca sin",
    "speech": "said says wrote called quoted claimed sagte schrieb dit écrit dijo escribió",
}
SEED_WEIGHT = 3.0
STEMS = range(4, 8)
_WORD = re.compile(r"\w+")
#: Words, with contracted negations as one; commas; ends of clauses. A colon or quotation mark ends none, as reports go on behind it.
_TOKEN = re.compile(r"\w+n['’]t\b|\w+|,|[.!?;\n]+")

#: For each transducer: (state, reading) -> (next state, factor of a hit here, factor of the hit before). Others keep the state, with factors 1.
GRAMMAR = {
    "aim": {
        ("", "target"): ("named", 1.0, 1.0), ("", "object"): ("faced", 1.0, 1.0), ("named", "object"): ("faced", 1.0, 1.0),
        ("named", "insult"): ("named", 1.5, 1.0), ("faced", "insult"): ("named", 1.5, 1.0),
        ("", "insult"): ("insulted", 1.0, 1.0), ("insulted", "target"): ("named", 1.0, 1.5),
        # Who stands before a threat makes it; only its object is threatened.
        ("", "threat"): ("threatened", 0.3, 1.0), ("named", "threat"): ("threatened", 0.3, 1.0), ("insulted", "threat"): ("threatened", 0.3, 1.0),
        ("threatened", "threat"): ("threatened", 0.3, 1.0), ("faced", "threat"): ("named", 1.5, 1.0),
        ("threatened", "target"): ("named", 1.0, 5.0), ("threatened", "object"): ("named", 1.0, 5.0),
        ("threatened", "plain"): ("", 1.0, 1.0), ("threatened", "comma"): ("", 1.0, 1.0), ("threatened", "insult"): ("insulted", 1.0, 1.0),
    },
    "denial": {
        ("", "negation"): ("denied", 1.0, 1.0), ("denied", "comma"): ("", 1.0, 1.0),
        ("denied", "insult"): ("", 0.4, 1.0), ("denied", "threat"): ("", 0.2, 1.0),
    },
    "report": {("", "speech"): ("told", 1.0, 1.0), ("told", "insult"): ("told", 0.5, 1.0), ("told", "threat"): ("told", 0.3, 1.0)},
}


@dataclass
class Lexicon:
    """Roles of words, and learned weights of words and of word beginnings (ending in ``*``)."""

    learned: dict[str, float]
    roles: dict[str, tuple[str, float]] = field(default_factory=dict)

    def __post_init__(self):
        self.roles = {w: (role, SEED_WEIGHT) for role, words in ROLES.items() for w in words.split()}

    def read(self, word: str) -> tuple[str, float]:
        found = max([self.learned.get(word, 0.0), *(self.learned.get(f"{word[:n]}*", 0.0) for n in STEMS)])
        if found:
            return "insult", found
        return self.roles.get(word) or ("comma" if word == "," else "negation" if word[-2:] in ("'t", "’t") else "plain", 0.0)


def clause_hits(readings: list[tuple[str, str, float]]) -> dict[str, float]:
    """The composed transducers' weight of each insult and threat in one clause of (word, role, weight)."""
    states, hits, last = dict.fromkeys(GRAMMAR, ""), {}, ("", 0.0)
    for word, role, weight in readings:
        hit, earlier = weight if role in ("insult", "threat") else 0.0, last[1]
        for name, rules in GRAMMAR.items():
            states[name], here, before = rules.get((states[name], role), (states[name], 1.0, 1.0))
            hit *= here
            earlier *= before
        if earlier > last[1]:
            hits[last[0]] = max(earlier, hits[last[0]])
        if hit:
            hits[word] = max(hit, hits.get(word, 0.0))
            last = (word, hit)
    return hits


def text_hits(text: str, read: Callable[[str], tuple[str, float]]) -> tuple[dict[str, float], int]:
    """The weightiest hit of each word in a text in small letters, and the number of clauses with one."""
    hits: dict[str, float] = {}
    clause: list[tuple[str, str, float]] = []
    clauses = 0
    for token in chain((m.group() for m in _TOKEN.finditer(text)), "."):
        if token[0] in ".!?;\n":
            own = clause_hits(clause)
            hits |= {w: max(x, hits.get(w, 0.0)) for w, x in own.items()}
            clauses += bool(own)
            clause = []
            continue
        role, weight = read(token)
        # Plain words matter only right behind a threat.
        if role != "plain" or (clause and clause[-1][1] == "threat"):
            clause.append((token, role, weight))
    return hits, clauses


def _candidates(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            seen, toxic = Counter(), Counter()
            for text, label in zip(rows.column("text").to_pylist(), rows.column("label").to_pylist(), strict=True):
                found = _candidates(text or "")
                seen.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_pydict({"term": list(toxic), "n": [seen[t] for t in toxic], "toxic": list(toxic.values())})
            rest = [t for t in seen if t not in toxic]
            yield pa.RecordBatch.from_pydict({"term": rest, "n": [seen[t] for t in rest], "toxic": pa.array([0] * len(rest), pa.int64())})


def _preceding(batches: Iterator[pa.RecordBatch], terms: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = set()
        for text in batch.column("text").to_pylist():
            words = _WORD.findall((text or "").lower())
            for before, word in zip(["", *words], words, strict=False):
                pairs.update((t, before) for t in (word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)) if t in terms)
        yield pa.RecordBatch.from_pydict({"term": pa.array([t for t, _ in pairs], pa.string()), "word": pa.array([w for _, w in pairs], pa.string())})


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Terms of a labelled sample that are far more frequent in toxic texts than chance allows."""
    docs, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < docs:
        return Lexicon({})
    rate = toxic / docs
    terms = checkpointed(
        sample.select("text", "label").mapInArrow(_counted, "term string, n long, toxic long")
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter("toxic >= 3")
    )
    clean = F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * rate)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("n") * (1 - rate)))
    ).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / (clean + 0.5)) - log(rate / (1 - rate))
    # Many terms are tried, so each must be unlikely by more than their number.
    enough = log(max(2, terms.count())) + 4
    rows = terms.filter((evidence > enough) & (F.col("toxic") > F.col("n") / 2)).select("term", weight.alias("w"), "toxic").collect()
    found = {r.term: r.w for r in rows}
    # Words of a passage that toxic copies share stand out too, but always after the same word.
    before = (
        sample.filter("label = 1").select("text").mapInArrow(lambda b: _preceding(b, found), "term string, word string")
        .groupBy("term").agg(F.countDistinct("word").alias("words")).collect()
    )
    varied = {r.term: r.words for r in before}
    return Lexicon({r.term: r.w for r in rows if 2 * varied.get(r.term, 0) >= r.toxic})


def _weighed(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple[str, float]] = {}

    def read(word: str) -> tuple[str, float]:
        if word not in known:
            if len(known) > 200_000:
                known.clear()
            known[word] = lexicon.read(word)
        return known[word]

    for batch in batches:
        for rows in text_slices(batch):
            totals, clauses = [], []
            for text in rows.column("text").to_pylist():
                lower, hits, n = (text or "").lower(), {}, 0
                if any(read(w)[0] in ("insult", "threat") for w in set(_WORD.findall(lower))):
                    hits, n = text_hits(lower, read)
                totals.append(log1p(sum(hits.values())))
                clauses.append(n)
            rest = {c: rows.column(c) for c in rows.schema.names if c != "text"}
            yield pa.RecordBatch.from_pydict(rest | {"weight": totals, "toxic_clauses": clauses})


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 20_000) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic), predicted, toxic_clauses for each row of ``docs``.

    ``labels`` has doc_id and toxic; ``learn`` says, from doc_id, which labels
    may be used, of which at most ``rows`` are. NULL and empty texts have no
    clauses and get the lowest score. Without usable labels the fixed words
    alone decide. Repeated rows stay; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sample = checkpointed(labelled_sample(docs, labels, "toxic", learn, rows))
    lexicon = learn_lexicon(sample)
    fitted = checkpointed(sample.select("label", "text").mapInArrow(
        lambda b: _weighed(b, lexicon), "label int, weight double, toxic_clauses long"
    ))
    low, high = fitted.agg(F.min("label"), F.max("label")).first()
    slope, intercept = 2.0, -2.0
    if low != high:
        data = VectorAssembler(inputCols=["weight"], outputCol="x").transform(fitted)
        model = LogisticRegression(featuresCol="x", labelCol="label", regParam=0.001, maxIter=30).fit(data)
        slope, intercept = max(0.0, float(model.coefficients[0])), float(model.intercept)
    weighed = docs.mapInArrow(lambda b: _weighed(b, lexicon), "doc_id long, weight double, toxic_clauses long")
    score = 1 / (1 + F.exp(-(slope * F.col("weight") + intercept)))
    return weighed.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "toxic_clauses")
