"""Word pairs and triples that occur together more often than their parts suggest.

Each task counts phrases in a trie of word numbers: neighbouring first words
share a hash container, and a container that grows too large bursts into one
for each first word. When the trie is full, its largest subtrees are
written out whole as sorted runs of (phrase, count), which Spark shuffles by
phrase prefix and merges. Memory is bounded whatever the texts hold.

Words and pairs are counted first. A triple can only be frequent if both of
its pairs are, so triples are then counted where a table of bits of fixed size
has both pairs. A full table lets more triples through; it never drops one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loglens.llm.words import mix64
from loglens.sources.store import checkpointed

#: Everything that ends a piece of text becomes a full stop; tabs become spaces.
_BORDERS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"........." + b" ")
SLICE = 1 << 20
ID_BITS = 21
FIRST, GROUP = 2 * ID_BITS, 2 * ID_BITS + 6
#: Entries kept in a task, entries at which a container bursts, and words remembered.
ENTRIES, BURST, WORDS = 1_000_000, 4096, 300_000
RUN_ROWS = 100_000
PAIR_BITS = 1 << 27


def _slices(text: bytes) -> Iterator[bytes]:
    """``text`` in lower case, cut between words into parts of about ``SLICE`` bytes; borders are words of their own."""
    at = 0
    while at < len(text):
        end = at + SLICE
        part = text[at:end].translate(_BORDERS)
        while end < len(text) and (cut := max(part.rfind(b" "), part.rfind(b"."))) < 0:
            end += SLICE
            part = text[at:end].translate(_BORDERS)
        if end < len(text):
            part = part[: cut + 1]
        at += len(part)
        yield part.lower().replace(b".", b" . ")


class WordIds(dict):
    """Numbers for words, from 1; a border is 0."""

    def __init__(self) -> None:
        super().__init__({b".": 0})
        self.words, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxh64_intdigest(word))
        return number


def pair_bits(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of each pair of words in a language, all given by their hashes."""
    both = first * np.uint64(0x9E3779B97F4A7C15) + second + lang
    return mix64(both) & np.uint64(PAIR_BITS - 1)


class PhraseTrie:
    """Counts of phrases of up to three words in one language.

    A phrase is one number made of three word numbers; 0 stands for a border.
    Phrases whose first words have near numbers share a hash container until it
    bursts into one for each first word. Rare words thus stay together.
    """

    def __init__(self) -> None:
        self.groups: dict[int, Counter] = {}
        self.words: dict[int, dict[int, Counter]] = {}

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        keys = phrases.tolist()
        for group, a, b in _runs_of(phrases >> GROUP):
            if group in self.words:
                inner = self.words[group]
                for word, c, d in _runs_of(phrases[a:b] >> FIRST):
                    inner.setdefault(word, Counter()).update(keys[a + c: a + d])
                continue
            node = self.groups.setdefault(group, Counter())
            node.update(keys[a:b])
            if len(node) > BURST:
                inner = self.words[group] = {}
                for key, n in self.groups.pop(group).items():
                    inner.setdefault(key >> FIRST, Counter())[key] = n

    def __len__(self) -> int:
        return sum(map(len, self.groups.values())) + sum(len(c) for inner in self.words.values() for c in inner.values())

    def spill(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole subtrees, largest first, until ``left`` entries remain: a sorted run of phrases and their counts."""
        total = len(self)
        subtrees = [(len(c), self.groups, group) for group, c in self.groups.items()]
        subtrees += [(len(c), inner, word) for inner in self.words.values() for word, c in inner.items()]
        phrases, counts = [], []
        for size, home, key in sorted(subtrees, key=lambda s: -s[0]):
            if total <= left:
                break
            total -= size
            node = home.pop(key)
            phrases.extend(node.keys())
            counts.extend(node.values())
        phrases, counts = np.array(phrases, np.int64), np.array(counts, np.int64)
        order = np.argsort(phrases)
        return phrases[order], counts[order]


def _runs_of(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array with its first position and the one after its last."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return zip(values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)], strict=True)


RUN = "lang string, w1 binary, w2 binary, w3 binary, n long"


class PhraseCounter:
    """Tries of all languages in a task, and the words still to be counted.

    Without ``pairs``, words and pairs are counted. With it, a table of bits,
    those triples are counted of which it has both pairs.
    """

    def __init__(self, pairs: np.ndarray | None = None) -> None:
        self.pairs = pairs
        self.tries: dict[str, PhraseTrie] = {}
        self.waiting: dict[str, list[int]] = {}
        self.ids = WordIds()

    def read(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Take in one text; yields what no longer fits."""
        own = self.waiting.setdefault(lang, [])
        for part in _slices(text):
            own.extend(map(self.ids.__getitem__, part.split()))
            if len(own) > SLICE or len(self.ids) > WORDS:
                # The last two words stay, to be counted with those that follow them.
                yield from self.count(own)
        own.extend((0, 0))

    def count(self, unfinished: list[int] | None = None) -> Iterator[pa.RecordBatch]:
        """Count the waiting words, then spill if the tries or the word numbers have grown too large."""
        hashes = np.array(self.ids.hashes, np.uint64) if self.pairs is not None else None
        for lang, own in self.waiting.items():
            n = max(0, len(own) - 2) if own is unfinished else len(own)
            first, second, third = self._phrases(lang, np.array([*own, 0, 0], np.int64), n, hashes)
            if len(first):
                self.tries.setdefault(lang, PhraseTrie()).add((first << FIRST) | (second << ID_BITS) | third)
            del own[:n]
        if len(self.ids) > WORDS:
            yield from self.spill(0)
            kept = [self.ids.words[i] or b"." for i in unfinished or ()]
            self.ids = WordIds()
            if kept:
                unfinished[:] = map(self.ids.__getitem__, kept)
        elif sum(map(len, self.tries.values())) > ENTRIES:
            yield from self.spill(2)

    def _phrases(self, lang: str, at: np.ndarray, n: int, hashes: np.ndarray | None) -> tuple[np.ndarray, ...]:
        """The phrases to count that start at the first ``n`` of the words ``at``."""
        if hashes is None:
            first, second = at[:n], at[1: n + 1]
            word = first > 0
            return first[word], second[word], np.int64(0)
        whole = np.flatnonzero((at[:n] > 0) & (at[1: n + 1] > 0) & (at[2: n + 2] > 0))
        lang_hash = np.array([xxh64_intdigest(lang.encode())], np.uint64)
        for k in (0, 1):
            bit = pair_bits(lang_hash, hashes[at[whole + k]], hashes[at[whole + k + 1]])
            whole = whole[(self.pairs[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return at[whole], at[whole + 1], at[whole + 2]

    def spill(self, part: int) -> Iterator[pa.RecordBatch]:
        """Give up all entries, or leave one ``part``-th of them, as sorted runs of phrases.

        Of words and pairs, each word has a row of its own, and one row
        without any word has the number of all.
        """
        names = pa.array([None, *self.ids.words[1:]], pa.binary())
        for lang, trie in self.tries.items():
            phrases, counts = trie.spill(len(trie) // part if part else 0)
            if not len(phrases):
                continue
            number = (1 << ID_BITS) - 1
            first, second, third = phrases >> FIRST, (phrases >> ID_BITS) & number, phrases & number
            if self.pairs is None:
                starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                words, sums, pair = first[starts], np.add.reduceat(counts, starts), second > 0
                none = np.zeros(len(words) + 1, np.int64)
                first, second = np.concatenate((first[pair], words, [0])), np.concatenate((second[pair], none))
                third, counts = np.zeros(len(first), np.int64), np.concatenate((counts[pair], sums, [sums.sum()]))
            for k in range(0, len(first), RUN_ROWS):
                columns = [names.take(pa.array(column[k: k + RUN_ROWS])) for column in (first, second, third)]
                n = pa.array(counts[k: k + RUN_ROWS])
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), *columns, n], ["lang", "w1", "w2", "w3", "n"])


def _merged_runs(docs: DataFrame, pairs: Broadcast | None, min_count: int) -> DataFrame:
    """(lang, phrase, size, n) of the phrases seen ``min_count`` times or more, of one and two words or, with ``pairs``, of three."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(pairs and pairs.value)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield from counter.read(lang, text.as_py() or b"")
            yield from counter.count()
        yield from counter.spill(0)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    # Runs of one prefix meet in one partition; a frequent first word is spread by the second.
    merged = texts.mapInArrow(runs, RUN).repartition("lang", "w1", "w2").groupBy("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"))
    words = F.filter(F.array("w1", "w2", "w3"), lambda w: w.isNotNull())
    return checkpointed(merged.filter(F.col("n") >= min_count).select(
        "lang", F.array_join(F.transform(words, lambda w: w.cast("string")), " ").alias("phrase"), F.size(words).alias("size"), "n"))


def _pair_table(seen: DataFrame) -> np.ndarray:
    """Bits of all pairs in ``seen``; its size is fixed, whatever their number."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(lang, *phrase.split(" ")) for lang, phrase in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            hashes = np.array([[xxh64_intdigest(w.encode()) for w in pair] for pair in pairs], np.uint64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(pair_bits(*hashes.T).astype(np.int64))], ["bit"])

    bits = seen.filter("size = 2").select("lang", "phrase").mapInArrow(blocks, "bit long")
    found = bits.groupBy(F.expr("bit div 32").alias("block")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toArrow()
    table = np.zeros(PAIR_BITS // 32, np.uint32)
    table[found["block"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return table.view(np.uint8)


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, size, n): phrases of one to three words seen ``min_count`` times or more.

    The phrase of size 0 counts all words of its language.
    """
    short = _merged_runs(docs, None, min_count)
    pairs = docs.sparkSession.sparkContext.broadcast(_pair_table(short))
    return short.unionByName(_merged_runs(docs, pairs, min_count))


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language whose parts attract each other most.

    Texts are lower-cased (A-Z), cut at punctuation and line ends, and split
    at spaces and tabs. A phrase seen ``a`` times whose parts are seen l and r times scores
    a * a / (l * r) in millionths, at the cut where that is lowest. Phrases seen less than
    ``min_count`` times are left out, and so are those of which a longer one
    makes up ``inside_percent`` or more. Columns: lang, rank, phrase, a, l, r, n
    (words of the language), score.

    Reads text and lang of ``docs``; a NULL lang is ``und``, a NULL text
    empty. Repeated rows count each time. Equal scores go by count, then by
    phrase. No documents give no rows.
    """
    seen = phrase_counts(docs, min_count)
    known = lambda phrase, n: seen.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    found = seen.filter("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = found.filter("size > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    alone = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("inside") < inside_percent * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best).cast("long"))
    totals = seen.filter("size = 0").select("lang", "n")
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
