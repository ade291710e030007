"""Comma-separated fields of data lines (points, raw samples, logs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """All ','-separated parts; empty parts, also trailing ones, count."""
    return F.split(_col(line), ",", -1)


def field_count(line: str | Column) -> Column:
    """Number of ','-separated parts: the commas plus one.

    Counted without splitting, so the filters that Catalyst pushes below a
    shuffle stay cheap string scans.
    """
    c = _col(line)
    return (F.length(c) - F.length(F.replace(c, F.lit(","), F.lit(""))) + 1).cast("int")


def first_field(line: str | Column) -> Column:
    """Text before the first ',' (the whole line when there is none)."""
    return F.substring_index(_col(line), ",", 1)


def last_field(line: str | Column) -> Column:
    """Text after the last ',' (the whole line when there is none)."""
    return F.substring_index(_col(line), ",", -1)


def field_from_end(line: str | Column, k: int) -> Column:
    """The k-th part counted from the end (k=1 is the last), for lines with
    at least k parts, without splitting."""
    return F.substring_index(F.substring_index(_col(line), ",", -k), ",", 1)


def nth_field(line: str | Column, index0: int) -> Column:
    """Part at a 0-based position, null past the end, without splitting."""
    c = _col(line)
    part = F.substring_index(F.substring_index(c, ",", index0 + 1), ",", -1)
    return F.when(field_count(c) > index0, part)


def field(parts: Column, index0: int | Column) -> Column:
    """Part at a 0-based position, null past the end."""
    return F.get(parts, index0)


def as_long(text: Column) -> Column:
    return text.try_cast("bigint")


def as_double(text: Column) -> Column:
    """A decimal number; type suffixes, hex and names of numbers are null."""
    return F.when(~text.rlike("[^0-9eE+. -]"), text.try_cast("double"))


def as_int_array(parts: Column) -> Column:
    """Array of text cells -> array<int>; bad cells become null in place.

    An array-level try-cast converts element by element inside generated
    code (no per-element lambda).
    """
    return parts.try_cast("array<int>")


def sensors_per_side(fields: Column) -> Column:
    """Strain sensors per side for a raw line of ``fields`` parts.

    A raw line holds l1..ln, r1..rn, x, y, z, alpha, beta, gamma, v, t.
    """
    return F.when(fields >= 7, F.floor((fields - 7) / 2)).otherwise(0).cast("int")
