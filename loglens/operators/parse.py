"""Line splitting, parsing, validation and the per-record projections.

Every function here is a narrow (shuffle-free) column transform that works on
batch and streaming DataFrames alike, except :func:`distinct_lines`, which
removes re-landed copies with one shuffle on (file_name, line_no).
Extra input columns (file name, position, batch and sequence numbers) pass
through so that later first-write-wins steps can order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import (
    ascii_int,
    derived_level,
    field,
    line_fields,
    page_name,
    page_service,
    reject_reason,
)
from loglens.schema import LINE_FIELDS, LOG_COLUMNS

_FIELDS = "_fields"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a file landed twice counts once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def _passthrough(df: DataFrame, drop: list[str]) -> list[str]:
    return [c for c in df.columns if c not in drop]


def split_log_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Split ``value`` on ``;`` into ``fields``; keep only 8-field lines.

    Trailing ``;`` are removed first, so ``a;...;h;`` keeps its 8 fields while
    an empty last field, 7 or 9 fields and empty lines are dropped silently.
    """
    keep = _passthrough(lines, [value])
    return (
        lines.select(*keep, line_fields(value).alias("fields"))
        .filter(F.size("fields") == 8)
    )


def _typed(fields: Column) -> list[Column]:
    out = {
        "timestamp": ascii_int(field(fields, "timestamp")).alias("timestamp"),
        "statuscode": ascii_int(field(fields, "statuscode"), bigint=False).alias("statuscode"),
    }
    for name in LINE_FIELDS:
        out.setdefault(name, field(fields, name).alias(name))
    return [out[c] for c in LOG_COLUMNS]


def parse_logs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed log records, in table column order, from 8-field lines.

    Numbers that are not ASCII ``[+-]digits`` in range become NULL here;
    :func:`validate_logs` decides what to do with them.
    """
    split = split_log_lines(lines, value)
    keep = _passthrough(split, ["fields"])
    return split.select(*keep, *_typed(F.col("fields")))


def with_reject_reason(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (first failing check, NULL if valid) and the typed fields.

    Unlike :func:`parse_logs` this keeps every line, including those without
    eight fields, so that rejected lines can be quarantined.
    """
    keep = _passthrough(lines, [])
    f = line_fields(value)
    return lines.select(*keep, f.alias(_FIELDS)).select(
        *keep,
        reject_reason(F.col(_FIELDS)).alias("reason"),
        *_typed(F.col(_FIELDS)),
    )


def valid_log_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed records of the valid lines only (invalid lines silently dropped)."""
    checked = with_reject_reason(lines, value)
    keep = [c for c in checked.columns if c not in (value, "reason")]
    return checked.filter(F.col("reason").isNull()).select(*keep)


def quarantine(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rejected lines, unchanged, with the first rule each one breaks."""
    checked = with_reject_reason(lines, value)
    keep = _passthrough(lines, [])
    return checked.filter(F.col("reason").isNotNull()).select(*keep, "reason")


_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repair_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with stray white space and letter case mended where neither carries meaning.

    Spaces, tabs and carriage returns around the numbers, level, method and
    version go, and the last three get capital ASCII letters. Visitor, IP and
    page stay as they are, and so do lines without eight fields.
    """
    def mended(name: str, own: Column) -> Column:
        bare = F.regexp_replace(own, r"^[ \t\r]+|[ \t\r]+$", "")
        return {"timestamp": bare, "statuscode": bare}.get(name, F.translate(bare, _SMALL, _LARGE))

    fields = line_fields(value)
    kept = ("visitorid", "ip", "pageid")
    parts = [field(fields, name) if name in kept else mended(name, field(fields, name)) for name in LINE_FIELDS]
    return lines.withColumn(value, F.when(F.size(fields) == len(LINE_FIELDS), F.concat_ws(";", *parts)).otherwise(F.col(value)))


class InvalidLogLines(ValueError):
    """Raised when ``validate_logs(..., on_invalid="fail")`` finds a bad line."""


def validate_logs(lines: DataFrame, on_invalid: str = "fail", value: str = "value") -> DataFrame:
    """Keep 8-field lines whose numbers, level, method, version and path are valid.

    With ``on_invalid="drop"`` invalid records are skipped. With ``"fail"``
    the returned DataFrame raises as soon as an action meets an invalid
    record, whatever columns it reads, so a write fed by it never commits;
    use :func:`ensure_valid` to check eagerly before any write starts.
    """
    if on_invalid not in ("fail", "drop"):
        raise ValueError("on_invalid must be 'fail' or 'drop'")
    split = split_log_lines(lines, value)
    keep = _passthrough(split, ["fields"])
    checked = split.select(*keep, reject_reason(F.col("fields")).alias("_reason"),
                           *_typed(F.col("fields")))
    if on_invalid == "drop":
        return checked.filter(F.col("_reason").isNull()).drop("_reason")
    # In a filter the check cannot be pruned as an unused column.
    error = F.raise_error(F.concat(F.lit("invalid log line: "), F.col("_reason"))).cast("boolean")
    return checked.filter(F.when(F.col("_reason").isNull(), F.lit(True)).otherwise(error)).drop("_reason")


def ensure_valid(lines: DataFrame, value: str = "value") -> None:
    """Raise :class:`InvalidLogLines` if any 8-field line is invalid.

    Runs one distributed filter and fetches at most one row.
    """
    split = split_log_lines(lines, value)
    bad = split.select(reject_reason(F.col("fields")).alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    first = bad.take(1)
    if first:
        raise InvalidLogLines(f"invalid log line ({first[0]['reason']})")


def page_details(df: DataFrame, pageid: str = "pageid") -> DataFrame:
    """Add ``pagename`` (last path piece) and ``service`` (piece at index 1).

    Trailing ``/`` are removed first; no URL decoding, trimming or case change.
    Both are NULL when the path has fewer than two pieces.
    """
    return df.withColumn("pagename", page_name(pageid)).withColumn("service", page_service(pageid))


def visitor_ips(records: DataFrame) -> DataFrame:
    """Project each record to (visitorid, timestamp, ip), other columns kept."""
    keep = [c for c in records.columns if c not in ("visitorid", "timestamp", "ip")]
    return records.select(*keep, "visitorid", "timestamp", "ip")


def classify_loglevel(df: DataFrame, is_debug: Column | bool = False) -> DataFrame:
    """Add ``derived_level`` (the level the status implies) and ``follows``.

    ``follows`` is true when the stored level equals the derived one, or the
    stored level is DEBUG where INFO is derived; it is false for a NULL level.
    """
    d = derived_level("statuscode", is_debug)
    lvl = F.col("loglevel")
    follows = F.coalesce(
        (lvl == d) | ((lvl == F.lit("DEBUG")) & (d == F.lit("INFO"))), F.lit(False)
    )
    return df.withColumn("derived_level", d).withColumn("follows", follows)


def format_log_lines(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Serialize records to ``timestamp;visitorid;ip;...;loglevel`` in ``value``.

    Records with any NULL log field are left out: ``concat_ws`` would skip a
    NULL and shift the later fields. Integers print in plain decimal.
    """
    keep = keep or []
    complete = F.lit(True)
    for c in LINE_FIELDS:
        complete = complete & F.col(c).isNotNull()
    value = F.concat_ws(";", *[F.col(c).cast("string") for c in LINE_FIELDS])
    return records.filter(complete).select(*keep, value.alias("value"))


def null_field_rows(records: DataFrame) -> DataFrame:
    """Records that :func:`format_log_lines` rejects for a NULL field."""
    incomplete = F.lit(False)
    for c in LINE_FIELDS:
        incomplete = incomplete | F.col(c).isNull()
    return records.filter(incomplete)
