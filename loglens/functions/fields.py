"""Scalar column expressions for log lines, numbers, page paths and levels.

All of them are built from Spark SQL built-ins so they stay inside
whole-stage code generation and work on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.schema import (
    HTTP_METHODS,
    HTTP_VERSIONS,
    LINE_FIELDS,
    LOG_LEVELS,
)

# Optional sign and ASCII digits only, anchored at the very end of the input
# (``\z``), so a trailing carriage return or newline is not accepted.
_ASCII_INT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c: str | Column, chars: str) -> Column:
    """Remove every trailing occurrence of the characters in ``chars``."""
    return F.rtrim(_col(c), F.lit(chars))


def line_fields(value: str | Column) -> Column:
    """Split a landed line on ``;`` after removing trailing ``;``.

    Inner empty fields stay ``''``; nothing is trimmed or case-folded.
    """
    return F.split(strip_trailing(value, ";"), ";", -1)


def field(fields: str | Column, name: str) -> Column:
    """The named field of a split line (see ``LINE_FIELDS`` for positions)."""
    return F.get(_col(fields), LINE_FIELDS.index(name))


def ascii_int(c: str | Column, bigint: bool = True) -> Column:
    """Parse ``[+-]digits`` within BIGINT (or INT) range, else NULL.

    ``'+5'`` is 5; ``' 5'``, ``'5.0'``, ``'1e3'``, ``''`` and overflow are NULL.
    """
    c = _col(c)
    target = "bigint" if bigint else "int"
    return F.when(c.rlike(_ASCII_INT), c.try_cast(target))


def page_pieces(pageid: str | Column) -> Column:
    """Path pieces of a page id after removing all trailing ``/``."""
    return F.split(strip_trailing(pageid, "/"), "/", -1)


def page_name(pageid: str | Column) -> Column:
    """Last path piece, or NULL when the path has fewer than two pieces."""
    p = page_pieces(pageid)
    return F.when(F.size(p) >= 2, F.element_at(p, -1))


def page_service(pageid: str | Column) -> Column:
    """Second path piece (index 1), or NULL under two pieces."""
    p = page_pieces(pageid)
    return F.when(F.size(p) >= 2, F.get(p, 1))


def derived_level(statuscode: str | Column, is_debug: Column | bool = False) -> Column:
    """The level a status code implies: 500 ERROR, 403/404 WARNING, 201 EVENT.

    Any other code gives DEBUG when ``is_debug`` holds and INFO otherwise.
    """
    s = _col(statuscode)
    other = F.when(is_debug if isinstance(is_debug, Column) else F.lit(is_debug),
                   F.lit("DEBUG")).otherwise(F.lit("INFO"))
    return (
        F.when(s == 500, F.lit("ERROR"))
        .when(s.isin(403, 404), F.lit("WARNING"))
        .when(s == 201, F.lit("EVENT"))
        .otherwise(other)
    )


def reject_reason(fields: str | Column) -> Column:
    """First failing check of a split line, or NULL when the line is valid.

    Checks in order: field count, timestamp, level, method, version, status
    code, page path. Case, spaces and carriage returns are part of a field.
    """
    f = _col(fields)

    def at(name: str) -> Column:
        return F.get(f, LINE_FIELDS.index(name))

    return (
        F.when(F.size(f) != 8, F.lit("fields"))
        .when(ascii_int(at("timestamp")).isNull(), F.lit("timestamp"))
        .when(~at("loglevel").isin(*LOG_LEVELS), F.lit("loglevel"))
        .when(~at("httpmethod").isin(*HTTP_METHODS), F.lit("httpmethod"))
        .when(~at("httpversion").isin(*HTTP_VERSIONS), F.lit("httpversion"))
        .when(ascii_int(at("statuscode"), bigint=False).isNull(), F.lit("statuscode"))
        .when(F.size(page_pieces(at("pageid"))) < 2, F.lit("pageid"))
    )
