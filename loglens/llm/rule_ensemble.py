"""A quality classifier made of few readable rules.

Shallow trees over plain statistics of the texts propose conjunctions such as
"symbol share > 0.1 and mean word length <= 4". A logistic regression with a
lasso penalty keeps the useful ones. The result is compiled into one Spark
column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.samples import labelled_sample
from loglens.llm.words import text_slices
from loglens.sources.store import checkpointed

STATISTICS = (
    "log_words", "word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "bar_share",
    "distinct_share", "top_share", "line_words", "repeated_line_share", "stop_share", "odd_word_share",
)
_KINDS = {
    "symbol_share": b"#*$%&|<>", "digit_share": b"0123456789", "mark_share": b"!?", "bar_share": b"|",
    "upper_share": bytes(range(65, 91)), "stop_share": b".",
}


def _statistics(text: str) -> dict[str, float]:
    data = text.encode()
    words = data.split()
    if not words:
        return dict.fromkeys(STATISTICS, 0.0)
    seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters = sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct = set(words)
    shares = {kind: int(seen[list(chars)].sum()) / letters for kind, chars in _KINDS.items()}
    return shares | {
        "log_words": log(1 + len(words)), "word_length": letters / len(words),
        "distinct_share": len(distinct) / len(words) ** 0.8,
        "top_share": sum(a == b for a, b in zip(words, words[1:], strict=False)) / len(words),
        "line_words": len(words) / len(lines), "repeated_line_share": 1 - len(set(lines)) / len(lines),
        "odd_word_share": sum(not w[-1:].isalnum() and w[-1] < 128 for w in distinct) / len(distinct),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            found = [_statistics(text or "") for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id")} | {c: [x[c] for x in found] for c in STATISTICS})


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text; all are 0 for a text without words."""
    return docs.select("doc_id", "text").mapInArrow(_measured, "doc_id long, " + ", ".join(f"{c} double" for c in STATISTICS))


Condition = tuple[str, bool, float]


@dataclass
class RuleEnsemble:
    """Conjunctions of (statistic, above, threshold) with their weights."""

    intercept: float
    rules: dict[tuple[Condition, ...], float]

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        total = sum((w * _holds(rule).cast("double") for rule, w in self.rules.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, (F.col(c) > x if above else F.col(c) <= x for c, above, x in rule))


def _paths(node, path: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """The conditions that lead to each node of a tree but its root."""
    if path:
        yield path
    if node.subtreeDepth():
        name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), (*path, (name, False, at)))
        yield from _paths(node.rightChild(), (*path, (name, True, at)))


def fit_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from statistics and ``label``; with one label only, the score is constant."""
    sample = checkpointed(sample)
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        return RuleEnsemble(log((ones + 0.5) / (n - ones + 0.5)), {})
    wide = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(sample)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=7
    ).fit(wide)
    rules = sorted({tuple(sorted(path)) for tree in forest.trees for path in _paths(tree._java_obj.rootNode())})
    held = sample.select("label", *(_holds(rule).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="rules").transform(held)
    lasso = LogisticRegression(
        featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=40, standardization=False
    ).fit(held.select("rules", "label"))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(float(lasso.intercept), {rule: w for rule, w in weights if w})


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 20_000) -> DataFrame:
    """doc_id, score (0 to 1, higher: label 1 likelier) and predicted for each row of ``docs``.

    ``labels`` has doc_id and quality; ``learn`` says, from doc_id, which
    labels may be used, of which at most ``rows`` are. NULL and empty texts
    have all statistics 0 and get the score of that. Repeated rows stay;
    other columns are ignored; without documents there are no rows.
    """
    measured = checkpointed(text_statistics(docs))
    score = fit_rules(labelled_sample(measured, labels, "quality", learn, rows)).score()
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
