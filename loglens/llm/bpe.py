"""Byte-pair encoding of whole texts, and back, with bounded work for long runs.

A tokenizer that splits at white space encodes each word on its own, so a
text is the row of its words' tokens and each distinct word is encoded once.
A long run without white space is cut in halves down to pieces of bounded
size. The pieces are encoded in parallel; at each join, a growing window
around it is encoded anew until its tokens meet those of both sides.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loglens.llm.words import release_memory, text_slices

PIECE = 2048
#: Bytes of words and their ids that a task remembers, and what Python adds to each.
REMEMBERED, OVERHEAD = 40 << 20, 190


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


Piece = tuple[list[int], list[tuple[int, int]]]


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[Piece]:
    return [(e.ids, e.offsets) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _join(tokenizer: Tokenizer, text: str, left: Piece, right: Piece, cut: int) -> Piece:
    """The encoding of ``text`` from those of text[:cut] and text[cut:]."""
    size = 64
    right = (right[0], [(a + cut, b + cut) for a, b in right[1]])
    while True:
        lo, hi = max(0, cut - size), min(len(text), cut + size)
        ids, offsets = _encode(tokenizer, [text[lo:hi]])[0]
        window = [(i, (a + lo, b + lo)) for i, (a, b) in zip(ids, offsets, strict=True)]
        # Both sides must agree with the window on a stretch of tokens well inside it.
        a = _meet(list(zip(*left, strict=True)), window, lo, cut) if lo else (0, 0)
        b = _meet(list(zip(*right, strict=True)), window, cut, hi, last=True) if hi < len(text) else (len(right[0]), len(window))
        if a and b and a[1] <= b[1]:
            middle = window[a[1]: b[1]]
            return (
                left[0][: a[0]] + [i for i, _ in middle] + right[0][b[0]:],
                left[1][: a[0]] + [o for _, o in middle] + right[1][b[0]:],
            )
        if lo == 0 and hi == len(text):
            return ids, offsets
        size *= 2


AGREED = 8


def _meet(side: list, window: list, lo: int, hi: int, last: bool = False) -> tuple[int, int] | None:
    """Where side and window share ``AGREED`` tokens in a row, as positions in both; the middle of that run."""
    places = {token: k for k, token in enumerate(side) if lo <= token[1][0] and token[1][1] <= hi}
    run = 0
    order = range(len(window) - 1, -1, -1) if last else range(len(window))
    for k in order:
        at = places.get(window[k])
        run = run + 1 if at is not None else 0
        if run == AGREED:
            back = AGREED // 2 if last else -(AGREED // 2)
            return at + back, k + back
    return None


def encode_run(tokenizer: Tokenizer, text: str, piece: int = PIECE) -> list[int]:
    """Token ids of a run of any length, by joining the encodings of its halves."""
    cuts = [0, len(text)]
    while max(b - a for a, b in zip(cuts, cuts[1:], strict=False)) > piece:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:], strict=False))})
    parts = _encode(tokenizer, [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
    while len(parts) > 1:
        joined = []
        for k in range(0, len(parts), 2):
            a, cut, b = cuts[k], cuts[k + 1], cuts[k + 2]
            joined.append(_join(tokenizer, text[a:b], parts[k], parts[k + 1], cut - a))
        parts, cuts = joined, cuts[::2]
    return parts[0][0]


class Words:
    """Ids of words, and their decoded text where it differs, remembered up to a fixed number of bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.size = 0
        self.ids: dict[bytes, str] = {}
        self.plain: dict[bytes, bytes] = {}

    def forget(self) -> None:
        """Forget the half of the words that was learnt last; frequent words are mostly met early."""
        kept = list(islice(self.ids, len(self.ids) // 2))
        self.ids = {w: self.ids[w] for w in kept}
        self.plain = {w: self.plain[w] for w in kept if w in self.plain}
        self.size //= 2

    def learn(self, words: list[bytes]) -> None:
        """Make sure that the ids and the decoded text of all these words are known."""
        if self.size > REMEMBERED:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.ids]
        long = [w for w in new if len(w) > PIECE]
        short = [w for w in new if len(w) <= PIECE]
        ids = [encode_run(self.tokenizer, w.decode()) for w in long]
        ids += [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in short], add_special_tokens=False)]
        texts = map(str.encode, self.tokenizer.decode_batch(ids, skip_special_tokens=False))
        new, ids = long + short, [" ".join(map(str, i)) for i in ids]
        other = {word: text for word, text in zip(new, texts, strict=True) if word != text}
        self.ids.update(zip(new, ids, strict=True))
        self.plain.update(other)
        self.size += sum(map(len, new)) + sum(map(len, ids)) + sum(map(len, other.values())) + OVERHEAD * (len(new) + len(other))


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
    release_memory()
    words = Words(load_tokenizer(definition))
    for whole in batches:
        for batch in text_slices(whole):
            split = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            words.learn([w for own in split for w in own])
            ids = [" ".join(filter(None, map(words.ids.__getitem__, own))) for own in split]
            texts = [b" ".join(filter(None, map(words.plain.get, own, own))) for own in split]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(i.encode()).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
            }
            if with_ids:
                ends = np.append(0, np.cumsum(columns["n_tokens"].to_numpy())).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(ends, np.array(" ".join(filter(None, ids)).split(), dtype=np.int32))
            yield pa.RecordBatch.from_pydict(columns)
    del words
    release_memory()


def encode_documents(docs: DataFrame, definition: str, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, digests of the ids and of the decoded text and, if asked for, the ids.

    ``definition`` is the JSON of a tokenizer that splits at white space and
    decodes tokens with spaces between them. NULL texts count as empty: no
    tokens. One row comes out for every row of ``docs``, repeated ones too;
    columns other than doc_id and text are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" if with_ids else ""
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encoded(b, definition, with_ids), schema)
