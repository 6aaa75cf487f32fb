"""Parsing column functions: numbers, flags and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# A plain decimal number, optionally signed, with surrounding white space.
# Patterns end in \z, not $: in Java, $ also matches before a final line break.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: ColumnOrName) -> Column:
    """True when the text is a plain decimal number such as ``85000.0``.

    ``n/a``, the empty string and text with ``$`` or ``,`` are not; null is null.
    """
    return _col(c).rlike(PLAIN_DECIMAL)


def decimal_or_null(c: ColumnOrName) -> Column:
    """The value of a plain decimal number as a double, otherwise null."""
    c = _col(c)
    stripped = F.regexp_replace(c, r"^\s+|\s+\z", "")
    return F.when(is_plain_decimal(c), stripped.try_cast(T.DoubleType()))


def salary_mean(mx: ColumnOrName, md: ColumnOrName, mn: ColumnOrName) -> Column:
    """Mean of one posting's maximum, median and minimum salary; null unless
    all three are plain decimal numbers."""
    return (decimal_or_null(mx) + decimal_or_null(md) + decimal_or_null(mn)) / 3.0


def parse_boolean(c: ColumnOrName) -> Column:
    """True only for ``true`` in any letter case, untrimmed; never null."""
    return F.lower(_col(c)).eqNullSafe("true")


def utc_hour(ts: ColumnOrName) -> Column:
    """The start of the UTC hour of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_month(ts: ColumnOrName) -> Column:
    """The first day of the UTC month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")
