"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed shuffled order, read up to
a given number of times. A document leaves its queue at a virtual finish time:
the words of its source up to its end, divided by the words that the source
should give. All queues together, sorted by that time, are the mix; it ends
where the total budget of words is used up. Sources are thus interleaved
evenly all along, and no source is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.scan import number_rows, running_sum
from loglens.sources.store import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """(source, source_size, start, target): words that each source should give.

    ``sizes`` has source and size (words) of each document. Sources in code
    point order, NULL last, take ``weights`` in turn and split ``share`` times
    all words by weight; a target ends at ``passes`` times its source, and what
    is cut goes to the others by weight. ``start`` counts the words of earlier
    sources. The common level of words for each unit of weight follows from running totals over
    the sources in the order in which they fill up, so their number may grow.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.col("source").asc_nulls_last()
    placed = running_sum(number_rows(total, [order]), [order], "source_size", "end")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("pos") - 1) % len(weights) + 1).cast("int"))
    placed = placed.select("source", "source_size", (F.col("end") - F.col("source_size")).alias("start"), "pos", weight.cast("long").alias("weight"))
    full_at = F.col("source_size") * passes / F.col("weight")
    filling = running_sum(placed.withColumn("full_at", full_at), ["full_at", "pos"], "source_size", "filled")
    filling = checkpointed(running_sum(filling, ["full_at", "pos"], "weight", "weighed"))
    words, all_weights = filling.agg(F.sum("source_size"), F.sum("weight")).first()
    # With the sources before one at their ends, the others share the rest; the first for which that is possible sets the level.
    rest = F.lit(words) * share - passes * (F.col("filled") - F.col("source_size"))
    level = rest / (F.lit(all_weights) - F.col("weighed") + F.col("weight"))
    found = filling.select("full_at", level.alias("level")).filter("level <= full_at").agg(F.min_by("level", "full_at")).first()[0]
    return filling.select(
        "source", "source_size", "start", F.least(F.col("source_size") * float(passes), F.col("weight") * F.lit(found or 0.0)).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, passes: int = 2, size: Column | None = None, seed: int = 7
) -> DataFrame:
    """The queue of every source, each document once for each pass: its place in the mix and the words taken.

    Returns row (a number for each row of ``docs``), doc_id, source, size, source_size, target, pass (from 0), finish
    (virtual time), starts_at (words of the mix before it) and taken. Rows with
    ``taken > 0``, sorted by ``starts_at``, are the mix. A document in which
    its source reaches the target is divided there, so each source gives its
    target to within a word, and all of them ``share`` times all words.

    Reads doc_id, source and text of ``docs`` (or ``size``, a column of words).
    A NULL text has no words. Repeated rows are documents of their own. The
    order depends on doc_id and ``seed`` only; rows equal in both are
    interchangeable. No documents, or none with words, give an empty mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) if size is None else size
    # Stored, since dealing rows into ranges looks at them twice.
    sizes = checkpointed(docs.select("doc_id", "source", words.cast("long").alias("size")))
    shuffled = [F.col("source").asc_nulls_last(), "_key", "doc_id", "size"]
    queued = running_sum(sizes.withColumn("_key", F.xxhash64("doc_id", F.lit(seed))), shuffled, "size", "end")
    queued = checkpointed(queued.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "size", "end"))
    targets = checkpointed(source_targets(queued, weights, share, passes))
    budget = int(share * (queued.agg(F.sum("size")).first()[0] or 0))

    own = queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    own = own.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).withColumn(
        "end", F.col("end") - F.col("start") + F.col("pass") * F.col("source_size"))
    begin, border = F.col("end") - F.col("size"), F.floor("target")
    piece = lambda a, b: F.struct(a.alias("begin"), b.alias("end"))
    pieces = F.when((begin < border) & (border < F.col("end")), F.array(piece(begin, border), piece(border, F.col("end")))).otherwise(
        F.array(piece(begin, F.col("end"))))
    parts = own.withColumn("pieces", pieces).drop("start", "end").select("*", F.inline("pieces")).select(
        "row", "doc_id", "source", "size", "source_size", "target", "pass", (F.col("end") - F.col("begin")).alias("words"),
        F.coalesce(F.try_divide("end", "target"), F.lit(0.0)).alias("finish"))
    mixed = running_sum(parts, ["finish", "row", "pass"], "words", "_until")
    starts = F.col("_until") - F.col("words")
    return mixed.withColumn("starts_at", starts).withColumn(
        "taken", F.greatest(F.lit(0), F.least(F.col("words"), F.lit(budget) - starts))).drop("_until", "words")


def words_taken(mixed: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken, one row for each row of the mixed documents."""
    return mixed.groupBy("row").agg(
        *(F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")), F.sum("taken").alias("taken")).drop("row")
