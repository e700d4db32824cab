"""What each filter of a chain removes, for every order in which the chain can run.

The states of a chain are the subsets of filters already applied, and an edge
adds one filter to a subset. Counting the paths that reach an edge from the
empty set (forward) and leave it for the full one (backward) gives the number
of orders that take it, so each filter's share over all orders (its Shapley
value) is one weighted sum over edges. Every single order is read from the same
edges. Documents are only counted by the set of filters that they fail.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.store import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ["n", "good", "toxic"]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text that is not NULL: too short, repetitive, upper case, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.size(F.regexp_extract_all(text, F.lit("[A-Z]"), F.lit(0))) > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _mask(conditions: list[Column]) -> Column:
    bits = [F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(conditions)]
    return sum(bits[1:], bits[0])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each source by the filters that they fail.

    Bits 0 to 3 of ``mask`` are the text filters in order. Bit 4 marks a text
    that a document with a smaller doc_id has too. The smallest one is found
    for every distinct text at once, so a group of copies of any size shrinks
    to one row in each task before it is shuffled.
    """
    marks = labels.groupBy("doc_id").agg(
        *(F.coalesce(F.max((F.col(label) == 1).cast("long")), F.lit(0)).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic"))))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), _mask(list(text_filters(text).values())).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("key"),
    ).join(marks, "doc_id", "left")
    group = ["doc_id", "key", "part", "mask"]
    # Rows of one document are counted together, whether or not its id is repeated.
    own = checkpointed(rows.groupBy(*group).agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:])))
    same = own.groupBy("doc_id", "key").agg(F.collect_list(F.struct("part", "mask", *COUNTS)).alias("rows"))
    first = same.filter("doc_id is not null").groupBy("key").agg(F.min_by("rows", "doc_id").alias("rows"))
    # A document without an id has no smaller one, so it is an original too.
    originals = first.unionByName(same.filter("doc_id is null").select("key", "rows")).select(F.inline("rows")).groupBy("part", "mask").agg(
        *(F.sum(c).alias(c) for c in COUNTS))
    copy = F.col("mask").bitwiseOR(F.lit(1 << 4)).alias("mask")
    return (
        own.select("part", copy, *COUNTS)
        .unionByName(originals.select("part", copy, *((-F.col(c)).alias(c) for c in COUNTS)))
        .unionByName(originals)
        .groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))
    )


def path_weights(filters: int) -> dict[tuple[int, int], int]:
    """Number of orders that apply filter ``bit`` right after those in ``state``, by (state, bit)."""
    full = (1 << filters) - 1
    bits = [1 << k for k in range(filters)]
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full):
        for bit in bits:
            if not state & bit:
                reach[state | bit] += reach[state]
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | bit] for bit in bits if not state & bit)
    return {(state, bit): reach[state] * leave[state | bit] for state in range(full) for bit in bits if not state & bit}


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Every order of ``filters``, step by step, over documents counted by ``part`` and ``mask``.

    ``filters`` has a letter for each bit of ``mask``. The number of orders
    grows with the factorial of their number, so keep to eight or fewer.
    No counts give no rows.
    """
    spark = counts.sparkSession
    weights = path_weights(len(filters))
    edges = F.array(*(F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit"), F.lit(w).alias("orders")) for (s, b), w in weights.items()))
    at = counts.select("*", F.inline(edges))
    fails, early = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("state")) != 0
    total = lambda condition, value="n": F.sum(F.when(condition, F.col(value)).otherwise(0))
    steps = at.groupBy("part", "state", "bit", "orders").agg(
        total(~fails & ~early).alias("kept"), total(fails & ~early).alias("removed"), total(fails & early).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(fails & ~early, "good").alias("good_lost"), total(fails & ~early, "toxic").alias("toxic_lost"),
    )
    shapley = steps.groupBy("part", "bit").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    paths = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, k in enumerate(order, 1):
            paths.append(("".join(filters[i] for i in order), step, state, 1 << k))
            state |= 1 << k
    walked = spark.createDataFrame(paths, "filter_order string, step int, state int, bit int")
    return steps.join(shapley, ["part", "bit"]).join(F.broadcast(walked), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from each source, for all 120 orders of ``ABCDE``.

    Reads doc_id, text and source of ``docs`` and doc_id, quality and toxic of
    ``labels``; other columns are ignored. A NULL text is empty, a NULL source
    is the part named by the empty string. Repeated rows count each; equal
    texts of one doc_id are no copies of each other. A document has a label if
    any of its label rows is 1. No documents give no rows.
    """
    return audit_orders(failure_counts(docs, labels), "ABCDE")
