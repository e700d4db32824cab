"""Column expressions used by the operators (all JVM-side built-ins)."""

from loglens.functions.fields import (
    ascii_int,
    derived_level,
    field,
    line_fields,
    page_name,
    page_pieces,
    page_service,
    reject_reason,
    strip_trailing,
)

__all__ = [
    "ascii_int",
    "derived_level",
    "field",
    "line_fields",
    "page_name",
    "page_pieces",
    "page_service",
    "reject_reason",
    "strip_trailing",
]
