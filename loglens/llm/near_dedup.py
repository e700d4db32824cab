"""Near-duplicate documents by circulant MinHash.

Two random permutations make a whole signature: the first scatters a text's
shingles over a circle of 2^32 places, the second, shifted by k places, gives
coordinate k. Documents that agree in all coordinates of a band become
candidates; each link is then confirmed on the full shingle sets.

Texts with the same shingle set form one class first. A bucket of n classes
does not emit its pairs: every class is held against a few hubs. Classes that
are still unconnected after that meet each other, in crowded buckets as blocks
of one-bit sketches of which only likely pairs leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import hashed_words, mix64, text_slices
from loglens.operators.components import connected_components
from loglens.sources.store import checkpointed

BANDS, ROWS = 32, 4
HUB_ROUNDS = 2
CROWD, BLOCK = 64, 4096
SKETCH = range(1 << 12, (1 << 12) + 2048)
FILTER_BITS = 1 << 25
_CHUNK = 1 << 16
_FACTORS = tuple(mix64(np.arange(11, 16, dtype=np.uint64)) | np.uint64(1))


def shingle_sets(column: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles as hashes; shorter texts are one shingle."""
    hashes, first = hashed_words(column)
    factors = _FACTORS if words == 5 else mix64(np.arange(11, 11 + words, dtype=np.uint64)) | np.uint64(1)
    run = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k, factor in enumerate(factors):
        run += hashes[k: k + len(run)] * factor
    run = mix64(run)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(run[a: b - words + 1]))
        else:
            short = (hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a) if b > a else hashes[:0]
            out.append(mix64(short))
    return out


def coordinates(sets: list[np.ndarray], shifts: range) -> np.ndarray:
    """MinHash coordinates (rows) of non-empty sets (columns), one for each shift."""
    place = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    signature = np.full((len(shifts), len(sets)), np.uint32(0xFFFFFFFF))
    for at in range(0, len(place), _CHUNK):
        part = place[at: at + _CHUNK]
        lo, hi = np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, at + len(part))
        offsets = np.maximum(starts[lo:hi] - at, 0)
        x, y = np.empty_like(part), np.empty_like(part)
        for k, least in zip(shifts, signature, strict=True):
            # The second permutation, read from k places further on the circle.
            np.add(part, np.uint32(k), out=x)
            for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
                np.right_shift(x, np.uint32(shift), out=y)
                np.bitwise_xor(x, y, out=x)
                if factor > 1:
                    np.multiply(x, np.uint32(factor), out=x)
            np.minimum(least[lo:hi], np.minimum.reduceat(x, offsets), out=least[lo:hi])
    return signature


def signature_bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of each non-empty set, one row a set."""
    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for k, row in enumerate(coordinates(sets, range(BANDS * ROWS))):
        keys[:, k // ROWS] = mix64(keys[:, k // ROWS] + row + np.uint64(k + 1))
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            sets = shingle_sets(rows.column("text"), words)
            full = [s for s in sets if len(s)]
            keys = iter(signature_bands(full) if full else [])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix64(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
            )


def signatures(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, two checksums of the shingle set and its band keys (NULL if empty)."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _signed(batches, words),
        "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>",
    )


def _possible(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` has no value of ``wanted``, the first column of another table.

    No row is shuffled for it. The bits of hashed values are broadcast as
    FILTER_BITS / 64 rows at most, however many values there are; a fuller
    table of bits lets more rows pass and never drops a wanted one.
    """
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    bits = (
        wanted.select(slot(wanted.columns[0]).alias("slot"))
        .groupBy(F.expr("slot div 64").alias("slots")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    )
    return (
        rows.withColumn("slot", slot(column)).join(F.broadcast(bits), F.expr("slot div 64 = slots"))
        .filter(F.getbit("bits", F.expr("cast(slot % 64 as int)")) == 1).select(rows.columns)
    )


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    hub_id, hub = None, None
    for batch in batches:
        for rows in text_slices(batch):
            sets = shingle_sets(rows.column("text"), words)
            keep = []
            for k, (own, other) in enumerate(zip(sets, rows.column("hub").to_pylist(), strict=True)):
                if other != hub_id:
                    hub_id, hub = other, shingle_sets(rows.column("hub_text").slice(k, 1), words)[0]
                common = len(np.intersect1d(own, hub, assume_unique=True))
                keep.append(100 * common >= percent * (len(own) + len(hub) - common))
            yield pa.RecordBatch.from_arrays([rows.column("rep"), rows.column("hub")], ["rep", "hub"]).filter(pa.array(keep))


def confirmed_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The (rep, hub) pairs whose full shingle sets are similar enough."""
    # Both sides rename both columns: so Spark sees one and the same shuffle of the texts and runs it once.
    own = docs.select(F.col("doc_id").alias("rep"), F.col("text").alias("own_text"))
    hub = docs.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
    return pairs.hint("merge").join(own, "rep").join(hub, "hub").select("rep", "hub", F.col("own_text").alias("text"), "hub_text").mapInArrow(
        lambda batches: _confirmed(batches, words, percent), "rep long, hub long"
    )


def _sketched(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            sets = shingle_sets(rows.column("text"), words)
            packed = np.packbits((coordinates(sets, SKETCH) & np.uint32(1)).astype(np.uint8), axis=0).T
            columns = [rows.column("rep"), *(pa.array([x.tobytes() for x in part]) for part in (packed, signature_bands(sets)))]
            yield pa.RecordBatch.from_arrays(columns, ["rep", "sketch", "bands"])


def _likely(group: pa.Table, percent: int) -> pa.Table:
    """Pairs of one or two blocks of a bucket whose one-bit sketches agree as similar sets' do.

    A pair that also shares an earlier band is left to the bucket of that one.
    """
    rep, component, n, block = (group.column(c).to_numpy() for c in ("rep", "component", "n", "block"))
    sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(rep), -1)
    bands = np.frombuffer(b"".join(group.column("bands").to_pylist()), dtype=np.int64).reshape(len(rep), -1)
    bands = bands[:, : group.column("band")[0].as_py()]
    alike = (1 + percent / 100) / 2
    most = len(SKETCH) * (1 - alike) + 4.5 * np.sqrt(len(SKETCH) * alike * (1 - alike))
    two = block.min() != block.max()
    found = []
    for k in range(len(rep)):
        other = (component != component[k]) & (rep < rep[k] if not two else block > block[k])
        other &= 100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k])
        other = np.flatnonzero(other)
        apart = np.bitwise_count(sketch[other] ^ sketch[k]).sum(axis=1, dtype=np.int64)
        other = other[apart <= most]
        other = other[~(bands[other] == bands[k]).any(axis=1)]
        found += [(max(rep[k], x), min(rep[k], x)) for x in rep[other]]
    left, right = zip(*found, strict=True) if found else ((), ())
    return pa.table({"rep": pa.array(left, pa.int64()), "hub": pa.array(right, pa.int64())})


def _crowded_pairs(held: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Likely pairs in buckets with many members, held against each other in blocks."""
    texts = docs.join(held.select(F.col("rep").alias("doc_id")).distinct(), "doc_id").select(F.col("doc_id").alias("rep"), "text")
    sketches = texts.mapInArrow(lambda batches: _sketched(batches, words), "rep long, sketch binary, bands binary")
    blocks = F.ceil(F.col("in_bucket") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        held.withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
        .select("*", other.alias("other"))
        .withColumn("pair", F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
        .join(sketches, "rep")
        .groupBy("band", "key", "pair.a", "pair.b")
        .applyInArrow(lambda group: _likely(group, percent), "rep long, hub long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, class_id.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is ``percent`` or more. ``component_id`` is the
    smallest doc_id reachable over links, ``class_id`` the smallest doc_id
    with the same shingle set; ``kept`` marks one document of each component.
    Texts without words (NULL, empty, white space) link with nothing. Rows
    with a NULL doc_id are left out; columns other than doc_id and text are
    ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    signed = checkpointed(signatures(docs, words))
    same_set = ["n_shingles", "sum_a", "sum_b"]
    classes = checkpointed(
        signed.filter("n_shingles > 0").groupBy(*same_set).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("rep"))
    )
    members = classes.select(
        "rep", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "key")
    )
    # A key is a hash that its band went into, so it names the bucket alone.
    shared = checkpointed(members.groupBy("key").agg(F.count("*").alias("in_bucket")).filter("in_bucket > 1").select("key"))
    buckets = checkpointed(_possible(members, "key", shared).join(shared, "key").select("band", "key", "rep", "n"))
    # Only texts that share a bucket are compared, so only they travel with the pairs.
    candidates = checkpointed(buckets.select(F.col("rep").alias("doc_id")).distinct())
    # Not a semi join: Spark would move that before the filter, and all texts would be shuffled.
    texts = checkpointed(_possible(docs, "doc_id", candidates).join(candidates.hint("merge"), "doc_id"))
    labels = _connected(texts, buckets, words, percent)
    known = classes.select(*same_set, "rep").join(labels, F.col("rep") == F.col("node"), "left").select(
        *same_set, F.col("rep").alias("class_id"), F.coalesce("component", "rep").alias("component_id")
    )
    empty = F.col("n_shingles") == 0
    return (
        signed.drop("bands")
        .join(known, same_set, "left")
        .withColumn("component_id", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")))
        .withColumn("class_id", F.when(empty, F.col("doc_id")).otherwise(F.col("class_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "class_id")
    )


def _connected(docs: DataFrame, buckets: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all classes with a link, from the shared buckets."""
    links = tried = None
    held = buckets.withColumn("component", F.col("rep"))
    similar = (F.col("component") != F.col("hub_component")) & (
        100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    )
    for turn in range(HUB_ROUNDS + 1):
        as_hub = F.struct(F.col("rep").alias("hub"), F.col("component").alias("hub_component"), F.col("n").alias("hub_n"))
        if turn < HUB_ROUNDS:
            order = F.xxhash64("rep", F.lit(turn)) if turn else F.col("rep")
            hubs = held.groupBy("band", "key").agg(F.min_by(as_hub, order).alias("h")).select("band", "key", "h.*")
            pairs = held.join(hubs, ["band", "key"]).filter(similar)
        else:
            few = held.filter(F.col("in_bucket") <= CROWD)
            pairs = few.join(few.select("band", "key", as_hub.alias("h")).select("band", "key", "h.*"), ["band", "key"])
            pairs = pairs.filter(similar & (F.col("hub") < F.col("rep"))).select("rep", "hub")
            pairs = pairs.unionByName(_crowded_pairs(held.filter(F.col("in_bucket") > CROWD), docs, words, percent))
        pairs = pairs.groupBy("rep", "hub").agg(F.count("*").alias("bands"))
        if turn == 0:
            pairs = pairs.groupBy("rep").agg(F.max_by("hub", F.struct("bands", -F.col("hub"))).alias("hub"))
        else:
            pairs = pairs.join(tried, ["rep", "hub"], "left_anti")
        pairs = checkpointed(pairs.select("rep", "hub"))
        found = checkpointed(confirmed_links(pairs, docs, words, percent))
        links = found if links is None else links.unionByName(found)
        tried = pairs if tried is None else tried.unionByName(pairs)
        labels = connected_components(links, "rep", "hub")
        if turn < HUB_ROUNDS:
            now = buckets.join(labels.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
                "component", F.coalesce("component", "rep")
            )
            open_ = now.groupBy("band", "key").agg(
                F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("in_bucket")
            ).filter("low < high").drop("low", "high")
            held = checkpointed(now.join(open_, ["band", "key"]))
    return labels
