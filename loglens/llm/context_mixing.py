"""Log probabilities of texts by logistic mixing of bit predictors.

A text is the row of its words and one end mark. Each word is a path of bits
through a binary tree in which frequent words lie near the root. Several
predictors guess every bit: the counts of words in the language of the text so
far, and hashed contexts of one and of two previous words. Their guesses are
added in the logistic domain with weights that depend on how much the
contexts have seen (the gate) and that are learned online.

Words outside the tree start with the path of an escape mark. Their share of
what is left follows from their counts. New words among them are spelled bit
by bit, mixed likewise from contexts of the last 1 to 4 bytes and of the whole
word so far. Which language's counts hold is refined word by word from the
text itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import joined, mix64, text_slices, word_hashes, word_spans
from loglens.sources.store import checkpointed

ORDERS = (1, 2, 3, 4, 0)  # bytes of context; 0: the whole word so far
LANGUAGES = 8
#: Taken off every count and given to new words; weight of the chosen language against all together.
DISCOUNT, CHOSEN = 0.75, 0.97
SLOT_BITS = 22
GATES = 16
FREQUENT = 100_000
_BLOCKS, _CHUNK = 64, 1 << 19
_END, _STOP = b"\x00", b" "
_K = [mix64(np.array([k + 101], dtype=np.uint64)) | np.uint64(1) for k in range(16)]
WORD_GATES = 12
#: Curvature that weights start with: how much evidence it takes to move them.
_SPELLING_PRIOR, _WORD_PRIOR = 5.0, 50.0
_TOKENS = 1 << 15
#: Hash under which the end mark is counted; a word has it with probability 2^-64.
END_HASH = 1


def _contexts(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each predictor, the hashed context of every byte of the spelled words."""
    size = np.diff(np.append(starts, len(data)))
    at = np.arange(len(data)) - np.repeat(starts, size)
    value = data.astype(np.uint64) + np.uint64(1)
    out = []
    last = np.zeros(len(data), dtype=np.uint64)
    for back in range(1, max(ORDERS) + 1):
        last[back:] += np.where(at[back:] >= back, value[:-back], 0).astype(np.uint64) * _K[back]
        if back in ORDERS:
            out.append(mix64(last + _K[8] * np.uint64(back)))
    odd, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    powers, undo = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data) - 1, b, np.uint64))) for b in (odd, inverse))
    total = np.append(np.uint64(0), np.cumsum(mix64(value) * powers, dtype=np.uint64))
    before = (total[:-1] - np.repeat(total[starts], size)) * np.repeat(undo[starts], size)
    return [*out, mix64(before + _K[9])]


def _bits(data: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each of the eight bits of all bytes: the bit, and the slot of each predictor."""
    node = np.ones(len(data), dtype=np.uint64)
    for shift in range(7, -1, -1):
        bit = (data >> shift) & 1
        step = node * _K[10]
        yield bit, [(mix64(c + step) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for c in contexts]
        node = node * np.uint64(2) + bit


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    parts = [w if w == _END else w + _STOP for w in words]
    starts = np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1])).astype(np.int64)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def _chunks(words: list[bytes]) -> Iterator[slice]:
    ends, start = np.cumsum([len(w) + 1 for w in words]), 0
    while start < len(words):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _CHUNK, side="right")))
        yield slice(start, stop)
        start = stop


def count_bits(words: list[bytes], table: np.ndarray) -> None:
    """Add words to ``table``: how often each slot saw a zero and a one."""
    for part in _chunks(words):
        data, starts = _spelled(words[part])
        for bit, slots in _bits(data, _contexts(data, starts)):
            for slot in slots:
                np.add.at(table, slot * 2 + bit, np.float32(1))


def _log_odds(zero: np.ndarray, one: np.ndarray, prior: float) -> np.ndarray:
    return np.log((one + np.float32(prior)) / (zero + np.float32(prior)))


def _steps_passed(seen: np.ndarray, steps: tuple[float, ...]) -> np.ndarray:
    return sum((seen >= step).astype(np.int8) for step in steps)


def _cost(bit: np.ndarray, guesses: list[np.ndarray], gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Minus the natural logarithm of each bit's probability under the gated sum of all guesses."""
    odds = np.zeros(len(bit), dtype=np.float32)
    for guess, weight in zip(guesses, weights.T.astype(np.float32), strict=True):
        odds += guess * weight[gate]
    odds = np.clip(odds, -16, 16)
    return np.log(1 + np.exp(np.where(bit == 1, -odds, odds)))


@dataclass
class BitMixer:
    """Evidence by slot, and the weights of each gate."""

    table: np.ndarray
    weights: np.ndarray

    #: Sightings at which the gate changes: of the whole word so far, and of three bytes.
    WORD_SEEN, BYTES_SEEN = (0.5, 20, 500), (3, 50, 1000)

    @classmethod
    def from_counts(cls, table: np.ndarray) -> BitMixer:
        weights = np.tile([0.0, 0.1, 0.4, 0.4, 0.0], (GATES, 1))
        return cls(table.reshape(-1, 2).astype(np.float32), weights)

    def _inputs(self, slots: list[np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's guess as log odds, and the gate, without one sighting of the bits ``own``."""
        guesses, sure = [], []
        for slot in slots:
            zero, one = self.table[slot].T
            zero, one = np.maximum(zero - (own == 0), 0), np.maximum(one - (own == 1), 0)
            guesses.append(_log_odds(zero, one, 0.2))
            sure.append(zero + one)
        gate = np.digitize(sure[-1], self.WORD_SEEN) * 4 + np.digitize(sure[2], self.BYTES_SEEN)
        return np.stack(guesses, axis=1), gate

    @cached_property
    def _by_slot(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of every slot, and its part of the gate as the whole word so far and as three bytes."""
        zero, one = self.table.T
        seen = zero + one
        return _log_odds(zero, one, 0.2), 4 * _steps_passed(seen, self.WORD_SEEN), _steps_passed(seen, self.BYTES_SEEN)

    def learn(self, words: list[bytes], curve: np.ndarray) -> None:
        """Refine the weights batch by batch with online Newton steps; each batch is predicted before it is learned from."""
        for at in range(0, len(words), 500):
            data, starts = _spelled(words[at: at + 500])
            seen = [(bit, *self._inputs(slots, bit)) for bit, slots in _bits(data, _contexts(data, starts))]
            bit, x, gate = (np.concatenate(part) for part in zip(*seen, strict=True))
            guess = 1 / (1 + np.exp(-np.clip((x * self.weights[gate]).sum(axis=1), -16, 16)))
            for g in np.unique(gate):
                own = gate == g
                xs = x[own]
                curve[g] += (xs * (guess[own] * (1 - guess[own]))[:, None]).T @ xs
                self.weights[g] += np.linalg.solve(curve[g], xs.T @ (bit[own] - guess[own]))

    def log10(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability; over all words they sum to 1 at most."""
        out = np.zeros(len(words))
        guess, word_gate, bytes_gate = self._by_slot
        for part in _chunks(words):
            data, starts = _spelled(words[part])
            total = np.zeros(len(data))
            for bit, slots in _bits(data, _contexts(data, starts)):
                total -= _cost(bit, [guess[slot] for slot in slots], word_gate[slots[-1]] + bytes_gate[slots[2]], self.weights)
            out[part] = np.add.reduceat(total, starts)
        return out / np.log(10)


def _distinct_words(batches: Iterator[pa.RecordBatch], languages: int) -> Iterator[pa.RecordBatch]:
    for batch in (rows for whole in batches for rows in text_slices(whole)):
        data, starts = joined(batch.column("text"))
        begin, end, first = word_spans(data, starts)
        language = np.repeat(batch.column("language").to_numpy(), np.diff(first))
        keys, at, which = np.unique(word_hashes(data, begin), return_index=True, return_inverse=True)
        # Rows that are not learned from have the language -1, counted first and left out.
        times = np.bincount(which * (languages + 1) + language + 1, minlength=len(keys) * (languages + 1)).reshape(len(keys), -1)
        plain = data.tobytes().lower()
        words = [plain[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict(
            {"key": keys.view(np.int64), "word": pa.array(words, pa.binary())} | {f"t{k}": times[:, k + 1] for k in range(languages)}
        )


def word_table(docs: DataFrame, languages: int) -> DataFrame:
    """key, word, and times: its count in each language's rows to learn from. The end mark is a word too."""
    counts = [f"t{k}" for k in range(languages)]
    marks = docs.agg(*(F.count_if(F.col("language") == k).alias(c) for k, c in enumerate(counts)))
    end = marks.select(F.lit(END_HASH).cast("long").alias("key"), F.lit(bytearray(_END)).alias("word"), *counts)
    words = docs.mapInArrow(lambda b: _distinct_words(b, languages), "key long, word binary, " + ", ".join(f"{c} long" for c in counts))
    summed = words.groupBy("key").agg(F.max("word").alias("word"), *(F.sum(c).alias(c) for c in counts)).unionByName(end)
    return summed.select("key", "word", F.array(*counts).alias("times"), sum((F.col(c) for c in counts), F.lit(0)).alias("total"))


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(2 << SLOT_BITS, dtype=np.float32)
    for batch in batches:
        count_bits(batch.column("word").to_pylist(), table)
    yield _in_blocks(table)


def _in_blocks(table: np.ndarray) -> pa.RecordBatch:
    parts = np.split(table, _BLOCKS)
    return pa.RecordBatch.from_pydict({"block": pa.array(range(_BLOCKS), pa.int32()), "counts": [p.tobytes() for p in parts]})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(counts.as_buffer(), dtype=np.float32)
            total[block] = total[block] + part if block in total else part
    yield pa.RecordBatch.from_pydict({"block": pa.array(list(total), pa.int32()), "counts": pa.array([t.tobytes() for t in total.values()], pa.binary())})


_BLOCK = "block int, counts binary"


def _sum_of_tables(blocks: DataFrame, slots: int) -> np.ndarray:
    table = np.zeros((_BLOCKS, 2 * slots // _BLOCKS), dtype=np.float32)
    for row in blocks.repartition("block").mapInArrow(_summed, _BLOCK).toLocalIterator():
        table[row.block] = np.frombuffer(row.counts, dtype=np.float32)
    return table.ravel()


def _prior(weights: np.ndarray, strength: float) -> np.ndarray:
    return np.tile(np.eye(weights.shape[1]) * strength, (len(weights), 1, 1))


_WEIGHTS = "weights array<double>, curve array<double>"


def _evidence(weights: np.ndarray, curve: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"weights": [weights.ravel().tolist()], "curve": [curve.ravel().tolist()]})


def combined_weights(parts: DataFrame, start: np.ndarray, strength: float) -> np.ndarray:
    """The weights that all parts learned, each part counting as much as its curvature says.

    Every part starts from ``start``, which counts once and not once for each part.
    """
    prior = _prior(start, strength)
    curve, pull = prior.copy(), prior @ start[:, :, None]
    for row in parts.collect():
        own = np.array(row.curve).reshape(curve.shape)
        curve += own - prior
        pull += own @ np.array(row.weights).reshape(start.shape)[:, :, None] - prior @ start[:, :, None]
    return np.linalg.solve(curve, pull)[:, :, 0]


def _spelling_weights(batches: Iterator[pa.RecordBatch], mixer: BitMixer) -> Iterator[pa.RecordBatch]:
    curve, mixer = _prior(mixer.weights, _SPELLING_PRIOR), BitMixer(mixer.table, mixer.weights.copy())
    for batch in batches:
        mixer.learn(batch.column("word").to_pylist(), curve)
    yield _evidence(mixer.weights, curve)


def fit_mixer(words: DataFrame) -> BitMixer:
    """Count the bits of all distinct words, and learn the weights from all of them, on the executors."""
    known = words.filter((F.col("total") > 0) & (F.col("key") != END_HASH))
    mixer = BitMixer.from_counts(_sum_of_tables(known.select("word").mapInArrow(_tables, _BLOCK), 1 << SLOT_BITS))
    counted = words.sparkSession.sparkContext.broadcast(mixer)
    parts = known.select("word").mapInArrow(lambda b: _spelling_weights(b, counted.value), _WEIGHTS)
    weights = combined_weights(parts, mixer.weights, _SPELLING_PRIOR)
    counted.destroy()
    return BitMixer(mixer.table, weights)


def _word_scores(times: np.ndarray, new: np.ndarray, tokens: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """log10 probability of words in each language, from their counts and their probability as new words."""
    def share(count: np.ndarray, n: np.ndarray, v: np.ndarray) -> np.ndarray:
        return (np.maximum(count - DISCOUNT, 0) + DISCOUNT * v * new[:, None]) / np.maximum(n, 1)

    anywhere = share(times.sum(axis=1, keepdims=True), tokens[-1:], distinct[-1:])
    own = np.where(tokens[:-1] > 0, share(times, tokens[:-1], distinct[:-1]), anywhere)
    return np.log10(np.maximum(CHOSEN * own + (1 - CHOSEN) * anywhere, 1e-300))


def _scored_words(batches: Iterator[pa.RecordBatch], mixer: BitMixer, tokens: np.ndarray, distinct: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        times = batch.column("times").flatten().to_numpy().reshape(batch.num_rows, -1)
        spelled = mixer.log10(batch.column("word").to_pylist())
        # A new word is never the end mark, so only real words are spelled.
        new = np.where(batch.column("key").to_numpy() == END_HASH, 0, 10.0 ** np.maximum(spelled, -290))
        scores = _word_scores(times, new, tokens, distinct).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("total"), pa.array(list(scores), pa.list_(pa.float32()))], ["key", "total", "scores"]
        )


class WordTree:
    """Paths of bits for listed words: 0 is the end mark, the last one the escape mark for all others."""

    def __init__(self, counts: np.ndarray):
        n = len(counts)
        heap = [(int(c) + 1, k) for k, c in enumerate(counts)]
        heapq.heapify(heap)
        above, side = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int8)
        for node in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left] = above[right] = node
            side[right] = 1
            heapq.heappush(heap, (a + b, node))
        word, at, steps = np.arange(n), np.arange(n), []
        while len(word):
            steps.append((word, above[at] - n, side[at]))
            inner = above[at] != 2 * n - 2
            word, at = word[inner], above[at][inner]
        words, nodes, bits = (np.concatenate(part) for part in zip(*steps, strict=True))
        order = np.argsort(words, kind="stable")
        self.nodes, self.bits = nodes[order].astype(np.int32), bits[order]
        self.length = np.bincount(words, minlength=n)
        self.start = np.cumsum(self.length) - self.length

    def steps(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all bits of a row of words: the word's place in the row, the node and the bit."""
        size = self.length[words]
        place = np.repeat(np.arange(len(words)), size)
        at = np.arange(len(place)) + np.repeat(self.start[words] - (np.cumsum(size) - size), size)
        return place, self.nodes[at], self.bits[at]

    def log_odds(self, share: np.ndarray) -> np.ndarray:
        """For each node, the log odds of a one when word k has the probability ``share[k]``."""
        word = np.repeat(np.arange(len(self.length)), self.length)
        both = np.bincount(self.nodes * 2 + self.bits, weights=share[word], minlength=2 * len(share) - 2).reshape(-1, 2)
        return np.log(both[:, 1]) - np.log(both[:, 0])


def _context_slots(node: np.ndarray, before: np.ndarray, second: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots, of a power of two, for a node after the previous word and after the previous two."""
    step, shift = (node.astype(np.uint64) + np.uint64(1)) * _K[11], np.uint64(65 - slots.bit_length())
    return tuple((mix64(c + step) >> shift).astype(np.int32) for c in (before * _K[12], before * _K[13] + (second + np.uint64(1)) * _K[14]))


@dataclass
class WordMixer:
    """Mixes the language's counts with the contexts of one and two previous words."""

    tree: WordTree
    languages: np.ndarray  # log odds by language and node
    table: np.ndarray  # zeros and ones seen, by slot
    weights: np.ndarray

    def chunks(self, words: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
        """The bits of running text, part by part; every text ends with word 0 and knows none of the one before."""
        before = np.append(0, words[:-1]).astype(np.uint64)
        second = np.where(before == 0, 0, np.append(0, before[:-1])).astype(np.uint64)
        for at in range(0, len(words), _TOKENS):
            part = slice(at, at + _TOKENS)
            place, node, bit = self.tree.steps(words[part])
            yield part, place, node, bit, _context_slots(node, before[part][place], second[part][place], len(self.table) // 2)

    def count(self, words: np.ndarray) -> None:
        self.__dict__.pop("_by_slot", None)
        for _, _, _, bit, slots in self.chunks(words):
            for slot in slots:
                np.add.at(self.table, slot * 2 + bit, np.float32(1))

    @cached_property
    def _by_slot(self) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of every slot, and how often it was seen: never, up to 3 times, up to 30 times, or more."""
        zero, one = (self.table[k::2].astype(np.float32) for k in (0, 1))
        seen = zero + one
        return _log_odds(zero, one, 0.4), (seen > 0).astype(np.int8) + (seen > 3) + (seen > 30)

    def _inputs(self, language: np.ndarray, node: np.ndarray, slots: tuple[np.ndarray, np.ndarray], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's guess as log odds, and the gate, without one sighting of the bits ``own``."""
        x, gate = np.empty((3, len(node)), np.float32), np.zeros(len(node), np.int8)
        x[0] = self.languages[language, node]
        for k, slot in enumerate(slots):
            zero, one = self.table[slot * 2].astype(np.float32), self.table[slot * 2 + 1].astype(np.float32)
            zero, one = np.maximum(zero - (own == 0), 0), np.maximum(one - (own == 1), 0)
            x[k + 1] = _log_odds(zero, one, 0.4)
            seen = zero + one
            gate += ((seen > 0).astype(np.int8) + (seen > 3) + (seen > 30)) if k == 0 else 4 * ((seen > 0).astype(np.int8) + (seen > 3))
        return x, gate

    def learn(self, words: np.ndarray, language: np.ndarray, curve: np.ndarray) -> None:
        """Refine the weights with online Newton steps; each part is predicted, without its own counts, before it is learned from."""
        for part, place, node, bit, slots in self.chunks(words):
            x, gate = self._inputs(language[part][place], node, slots, bit)
            guess = 1 / (1 + np.exp(-np.clip((x * self.weights[gate].T).sum(axis=0), -16, 16)))
            for g in np.unique(gate):
                own = gate == g
                xs = x[:, own].astype(float)
                curve[g] += (xs * (guess[own] * (1 - guess[own]))) @ xs.T
                self.weights[g] += np.linalg.solve(curve[g], xs @ (bit[own] - guess[own]))

    def log10(self, words: np.ndarray, language: np.ndarray) -> np.ndarray:
        """log10 probability of each word of running text."""
        out = np.empty(len(words))
        guess, seen = self._by_slot
        for part, place, node, bit, (one, two) in self.chunks(words):
            gate = seen[one] + 4 * np.minimum(seen[two], 2)
            guesses = [self.languages[language[part][place], node], guess[one], guess[two]]
            out[part] = -np.bincount(place, weights=_cost(bit, guesses, gate, self.weights))
        return out / np.log(10)


@dataclass
class ListedWords:
    """The frequent words by hash, and log10 probabilities by language of them, the end mark (first) and all others (last)."""

    keys: np.ndarray
    total: np.ndarray
    scores: np.ndarray

    def read(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Running text: word, hash and language before it, for all words and end marks; where each text starts; its bytes."""
        data, starts = joined(column)
        begin, _, first = word_spans(data, starts)
        found = word_hashes(data, begin).view(np.int64)
        at = np.full(len(found), len(self.total) - 1)
        if len(self.keys):
            near = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            at = np.where(self.keys[near] == found, near + 1, at)
        ends = first[1:]
        words, hashes = np.insert(at, ends, 0), np.insert(found, ends, END_HASH)
        first = first + np.arange(len(first))
        # The language that explains the text best so far is the one for the next word.
        known = (words > 0) & (words < len(self.total) - 1)
        so_far = np.vstack([np.zeros((1, self.scores.shape[1])), np.cumsum(np.where(known[:, None], self.scores[words], 0), axis=0, dtype=float)])
        language = (so_far[:-1] - np.repeat(so_far[first[:-1]], np.diff(first), axis=0)).argmax(axis=1).astype(np.int8)
        return words, hashes, language, first, np.diff(starts)


def _context_table(batches: Iterator[pa.RecordBatch], listed: ListedWords, mixer: WordMixer, slots: int) -> Iterator[pa.RecordBatch]:
    own = WordMixer(mixer.tree, mixer.languages, np.zeros(2 * slots, np.float32), mixer.weights)
    for batch in batches:
        for rows in text_slices(batch):
            own.count(listed.read(rows.column("text"))[0])
    yield _in_blocks(own.table)


def _learned_weights(batches: Iterator[pa.RecordBatch], listed: ListedWords, mixer: WordMixer) -> Iterator[pa.RecordBatch]:
    curve, mixer = _prior(mixer.weights, _WORD_PRIOR), replace(mixer, weights=mixer.weights.copy())
    for batch in batches:
        for rows in text_slices(batch):
            words, _, language, _, _ = listed.read(rows.column("text"))
            mixer.learn(words, language, curve)
    yield _evidence(mixer.weights, curve)


def _halved(table: np.ndarray) -> np.ndarray:
    """Counts in half precision; both counts of a slot shrink alike where one is too large for it."""
    pairs = table.reshape(-1, 2)
    return (pairs * np.minimum(1, 60_000 / np.maximum(pairs.max(axis=1, keepdims=True), 1))).astype(np.float16).ravel()


def fit_word_mixer(learned: DataFrame, listed: ListedWords) -> tuple[Broadcast, np.ndarray]:
    """The listed words and their mixer, sent to all executors, and the mixer's weights.

    Contexts are counted over all texts of ``learned``, in slots that grow with
    their words up to 2^``SLOT_BITS``; weights are learned from all of them too.
    """
    context = learned.sparkSession.sparkContext
    tree = WordTree(listed.total)
    odds = np.stack([tree.log_odds(10.0 ** s) for s in listed.scores.T.astype(float)]).astype(np.float32)
    weights = np.tile([1.0, 0.0, 0.0], (WORD_GATES, 1))
    slots = 1 << min(SLOT_BITS, max(12, int(listed.total.sum()).bit_length() + 3))
    plain = context.broadcast((listed, WordMixer(tree, odds, np.zeros(0, np.float16), weights)))
    table = _sum_of_tables(learned.select("text").mapInArrow(lambda b: _context_table(b, *plain.value, slots), _BLOCK), slots)
    plain.destroy()
    full = context.broadcast((listed, WordMixer(tree, odds, _halved(table), weights)))
    parts = learned.select("text").mapInArrow(lambda b: _learned_weights(b, *full.value), _WEIGHTS)
    return full, combined_weights(parts, weights, _WORD_PRIOR)


_DOC = "row long, doc_id long, learned boolean, n_bytes long, n_tokens long, n_known long, base double, score double, rare array<long>, state array<byte>"


def _added_up(batches: Iterator[pa.RecordBatch], listed: ListedWords, mixer: WordMixer, weights: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent words of each text; the others are listed with the language chosen before them."""
    row = TaskContext.get().partitionId() << 40
    mixer = replace(mixer, weights=weights)
    total, other = listed.total, len(listed.total) - 1
    base = np.log10((total + 1) / (size + 1))
    for batch in batches:
        for rows in text_slices(batch):
            words, hashes, language, first, n_bytes = listed.read(rows.column("text"))
            rare = words == other
            # What an escape mark leaves open is the word's share among all words outside the tree.
            score = mixer.log10(words, language) - np.where(rare, listed.scores[other, language], 0)
            sums = lambda x: np.diff(np.append(0, np.cumsum(x))[first])
            offsets = np.append(0, np.cumsum(rare))[first].astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + rows.num_rows), "doc_id": rows.column("doc_id"), "learned": rows.column("learned"),
                "n_bytes": n_bytes, "n_tokens": np.diff(first), "n_known": sums((~rare & (total[words] > 0)).astype(np.int64)),
                "base": sums(np.where(rare, 0, base[words])), "score": sums(score),
                "rare": pa.ListArray.from_arrays(offsets, hashes[rare]), "state": pa.ListArray.from_arrays(offsets, language[rare]),
            })
            row += rows.num_rows


def text_log_probabilities(docs: DataFrame, learn: Column) -> DataFrame:
    """doc_id, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte for each row of ``docs``.

    ``learn`` chooses, from doc_id, the rows to learn from; their column lang
    sorts the counts by language (the ``LANGUAGES`` most frequent ones, all
    others and NULL together), but no text is scored with the help of its
    own. ``score`` is the log10 probability of the text, ``base_score`` that
    under word counts plus one; ``bits_per_byte`` is NULL for no bytes. NULL and empty texts consist of the end mark
    alone. Repeated rows each get their own result; other columns are
    ignored; no rows give none.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(learn, F.lit(False)).alias("learned"))
    names = [r.lang for r in docs.filter("learned and lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES - 1).collect()]
    place = sum((F.when(F.col("lang") == name, k - len(names)).otherwise(0) for k, name in enumerate(names)), F.lit(len(names)))
    docs = docs.withColumn("language", F.when(F.col("learned"), F.coalesce(place, F.lit(len(names)))).otherwise(-1).cast("int"))
    n = len(names) + 1
    words = checkpointed(word_table(docs, n))
    columns = [*(F.col("times")[k] for k in range(n)), F.col("total")]
    sizes = words.agg(*(F.sum(c) for c in columns), *(F.count_if(c > 0) for c in columns)).first()
    tokens, distinct = np.array(sizes[: n + 1], dtype=float), np.array(sizes[n + 1:], dtype=float)
    mixer = docs.sparkSession.sparkContext.broadcast(fit_mixer(words))
    scored = checkpointed(words.mapInArrow(lambda b: _scored_words(b, mixer.value, tokens, distinct), "key long, total long, scores array<float>"))
    end = scored.filter(F.col("key") == END_HASH).first()
    top = scored.filter(F.col("key") != END_HASH).orderBy(F.desc("total"), "key").limit(FREQUENT).orderBy("key").collect()
    scores = np.array([end.scores, *(r.scores for r in top)], dtype=float)
    left = np.log10(np.maximum(1 - (10.0 ** scores).sum(axis=0), 1e-9))
    counts = [end.total, *(r.total for r in top)]
    listed = ListedWords(
        np.array([r.key for r in top], dtype=np.int64), np.array([*counts, max(0, int(tokens[-1]) - sum(counts))]), np.vstack([scores, left]).astype(np.float32))
    mixer.destroy()
    model, weights = fit_word_mixer(docs.filter("learned"), listed)
    size = int(tokens[-1] + distinct[-1])
    sums = checkpointed(docs.select("doc_id", "text", "learned").mapInArrow(lambda b: _added_up(b, *model.value, weights, size), _DOC))
    model.destroy()
    rare = (
        sums.select("row", F.explode(F.arrays_zip("rare", "state")).alias("word")).select("row", F.col("word.rare").alias("key"), "word.state")
        .join(scored, "key").groupBy("row").agg(
            F.count_if(F.col("total") > 0).alias("more_known"), F.sum(F.log10((F.col("total") + 1) / F.lit(float(size + 1)))).alias("more_base"),
            F.sum(F.get("scores", F.col("state").cast("int")).cast("double")).alias("more_score"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    score = plus("score", "more_score")
    return sums.drop("rare", "state").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(int(tokens[-1])).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), score.alias("score"),
        F.when(F.col("n_bytes") > 0, -score * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
