"""Removal of runs of lines that an earlier document already holds.

Winnowing picks, in every stretch of lines with ``min_words`` words, the line
with the smallest hash as fingerprint. Any repeated run of that length holds
a whole stretch, so it shares a fingerprint with its first copy. Stretches
around shared fingerprints are then compared as a whole and joined into
maximal runs, and every run but the first copy is cut. One row a line, never a
pair of documents, crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.store import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def _stretches(keyed: DataFrame, min_words: int) -> DataFrame:
    """For each line that ``min_words`` words follow: the stretch, its hash and its fingerprint."""
    lines = (
        keyed.select("doc", "key", F.posexplode(F.split("text", "\n")).alias("line", "value"))
        .select("doc", "key", "line", F.xxhash64("value").alias("hash"), F.regexp_count("value", F.lit(WORD)).alias("words"))
        .filter("words > 0")
        .repartition("key")
        .dropDuplicates(["key", "line"])
    )
    in_order = Window.partitionBy("key").orderBy("line")
    ahead = Window.partitionBy("key").orderBy("start").rangeBetween(0, min_words - 1)
    return (
        lines.withColumn("start", F.sum("words").over(in_order) - F.col("words"))
        .select(
            "doc", "key", "line",
            F.max("line").over(ahead).alias("last"),
            F.sum("words").over(ahead).alias("words"),
            F.min(F.struct("hash", "line")).over(ahead).alias("least"),
            F.collect_list("hash").over(ahead).alias("hashes"),
        )
        .filter(F.col("words") >= min_words)
        .select("doc", "key", "line", "last", F.col("least.hash").alias("fingerprint"), F.col("least.line").alias("at"), F.xxhash64("hashes").alias("run"))
    )


def repeated_runs(keyed: DataFrame, min_words: int = 50) -> DataFrame:
    """key, cuts: the sorted (line, last) runs of each text that an earlier text, or the text itself, holds before.

    ``keyed`` has doc (the order of documents), key (names a text) and text.
    """
    stretches = checkpointed(_stretches(keyed, min_words))
    place = F.struct("doc", "key", "at")
    shared = checkpointed(
        stretches.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low != high").select("fingerprint")
    )
    anchored = stretches.join(shared, "fingerprint", "left_semi")
    first = checkpointed(
        anchored.groupBy("run").agg(F.min(F.struct("doc", "key", "line")).alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    )
    later = anchored.join(first, "run").filter(F.struct("doc", "key", "line") != F.col("first"))
    before = Window.partitionBy("key").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce(F.col("line") > F.max("last").over(before), F.lit(True))
    up_to = Window.partitionBy("key").orderBy("line")
    return (
        later.select("key", "line", "last", new.cast("int").alias("new"))
        .withColumn("run", F.sum("new").over(up_to))
        .groupBy("key", "run").agg(F.min("line").alias("line"), F.max("last").alias("last"))
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("line", "last"))).alias("cuts"))
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and the column ``cuts``.

    A run is a stretch of whole lines (split at ``\\n``) with ``min_words``
    words or more; its first copy, by doc_id and line, stays. ``cuts`` lists
    the removed (line, last) ranges, counted from 0; it is empty where the
    text is unchanged. No row is dropped: a text made up of copies becomes
    empty, a NULL text stays NULL. Rows equal in doc_id and text count as one
    document and are cut alike. All other columns stay, whatever their names.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    texts = keyed.select(F.col("row.doc_id").alias("doc"), "key", F.col("row.text").alias("text"))
    both = keyed.join(repeated_runs(texts, min_words), "key", "left")
    lines = F.split("row.text", "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda c: c["last"] + 1))
    stops = F.concat(F.transform("cuts", lambda c: c["line"]), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda p: F.slice(lines, p["a"] + 1, p["b"] - p["a"])))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    none = F.array().cast("array<struct<line:int,last:int>>")
    names = [F.col("row")[c].alias(c) if c != "text" else text.alias("text") for c in docs.columns if c != "cuts"]
    return both.select(*names, F.coalesce("cuts", none).alias("cuts"))
