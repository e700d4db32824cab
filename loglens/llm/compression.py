"""Quality rules from compression: repetitive text packs too well, noise too badly.

Each text is packed whole and in chunks of fixed size. A ratio is packed bytes
over plain bytes. What a normal ratio is depends on the length, because a
short text has little to refer back to, so every length class has a band of
its own. It is measured: the middle half of the ratios that texts of the class
have, widened by three times its width on each side.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.store import checkpointed

#: Plain bytes up to which outer limits hold, then the lowest and highest ratio that any text may have.
OUTER = (
    (64, 0.50, 1.40),
    (256, 0.45, 1.00),
    (1024, 0.35, 0.80),
    (4096, 0.28, 0.70),
    (16384, 0.25, 0.65),
    (float("inf"), 0.20, 0.60),
)
CHUNK = 4096
#: Share of chunks out of their band, by bytes, from which a text fails.
BAD_SHARE = 0.5
SYMBOLS = b"[#*$%&|<>]"
#: Two length classes for each doubling of the bytes; the last one holds all longer texts.
CLASSES = 80
#: Widening of the middle half, and the least distance from it as a share of the ratio.
WIDENED, LEAST = 3.0, 0.05
_COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"
_PACKED = "size long, packed long, chunks array<int>, last_chunk int"


def counts(text: str) -> dict[str, int]:
    """The plain statistics of one text: words, symbols, equal lines, repeated three-word windows."""
    data = text.encode()
    words = data.split()
    chars = sum(len(w) for w in words)
    if len(text) != len(data):
        chars = len(b"".join(words).decode())
    lines = Counter(line for line in data.split(b"\n") if line.split())
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times, inside, end = Counter(windows), 0, 0
    if len(times) < len(windows):
        for at, window in enumerate(windows):
            if times[window] > 1:
                inside += at + 3 - max(at, end)
                end = at + 3
    return {
        "n_words": len(words), "word_chars": chars, "n_symbols": len(re.findall(SYMBOLS, data)),
        "n_dup_lines": sum(lines.values()) - len(lines), "n_repeat_words": inside,
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
    schema = pa.schema([
        ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        ("base_failed", pa.bool_()), ("size", pa.int64()), ("packed", pa.int64()), ("chunks", pa.list_(pa.int32())), ("last_chunk", pa.int32()),
    ])
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
            found, data = counts(text or ""), (text or "").encode()
            n = found["n_words"]
            chunks = range(0, len(data), CHUNK) if len(data) > CHUNK else ()
            rows.append(found | {
                "doc_id": doc_id, "base_failed": n < 50 or 100 * found["n_repeat_words"] > 50 * n,
                "size": len(data), "packed": len(packer.compress(data)),
                "chunks": [len(packer.compress(data[at: at + CHUNK])) for at in chunks], "last_chunk": (len(data) - 1) % CHUNK + 1,
            })
        yield pa.RecordBatch.from_pylist(rows, schema)


def measured_bands(packed: DataFrame) -> list[tuple[float, float]]:
    """Lowest and highest normal ratio of every length class, from all texts that pass the base rules.

    Equal pairs of size and ratio count once, so copies of one text do not
    narrow a band. A class without texts has the outer limits alone.
    """
    length = F.least(F.floor(2 * F.log2("size")), F.lit(CLASSES - 1)).cast("int")
    ratios = packed.filter("not base_failed").select("size", "packed").distinct()
    quarters = ratios.groupBy(length.alias("length")).agg(F.percentile_approx(F.col("packed") / F.col("size"), [0.25, 0.75], 10_000).alias("q"))
    bands = [next((low, high) for most, low, high in OUTER if 2 ** (k / 2) <= most) for k in range(CLASSES)]
    for row in quarters.collect():
        first, third = row.q
        (low, high), width = bands[row.length], max(WIDENED * (third - first), LEAST * third)
        bands[row.length] = (max(low, first - width), min(high, third + width))
    return bands


def compression_rules(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts, base_failed, kept, ratio, bad_share.

    ``kept`` is false for a text that fails the base rules (under 50 words, or
    over half of its words in repeated three-word windows), whose ratio lies
    outside its length's band, or of which half or more lies in chunks of
    4 KiB outside theirs. NULL texts count as empty and fail. A NULL doc_id is
    kept as it is; other columns are ignored; no rows give no rows.
    """
    packed = checkpointed(docs.select("doc_id", "text").mapInArrow(_measured, f"{_COUNTS}, {_PACKED}"))
    bands = measured_bands(packed)
    lows, highs = (F.array(*(F.lit(float(band[side])) for band in bands)) for side in (0, 1))

    def outside(size: Column, ratio: Column) -> Column:
        length = F.least(F.floor(2 * F.log2(size)), F.lit(CLASSES - 1)).cast("int")
        return ~ratio.between(F.get(lows, length), F.get(highs, length))

    ratio = F.col("packed") / F.greatest("size", F.lit(1))
    whole, last = F.lit(CHUNK), F.col("last_chunk")
    full = F.slice("chunks", F.lit(1), F.greatest(F.size("chunks") - 1, F.lit(0)))
    bad_bytes = F.size(F.filter(full, lambda p: outside(whole, p / whole))) * whole + F.when(
        (F.size("chunks") > 0) & outside(last, F.try_element_at("chunks", F.lit(-1)) / last), last).otherwise(0)
    names = [c.split()[0] for c in _COUNTS.split(", ")]
    return packed.select(*names, ratio.alias("ratio"), (bad_bytes / F.greatest("size", F.lit(1))).alias("bad_share"), outside(F.col("size"), ratio).alias("_out")).select(
        *names, (~F.col("base_failed") & ~F.col("_out") & (F.col("bad_share") < BAD_SHARE)).alias("kept"), "ratio", "bad_share")
