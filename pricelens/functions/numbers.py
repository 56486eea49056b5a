"""Reading numbers, dates and integers out of text fields.

Two readings of a numeric field are offered:

* ``finite_decimal`` — the strict reading used by validating jobs: an
  optional sign, digits with an optional fraction, and an optional
  exponent, with white space around it ignored.  ``NaN``, ``Infinity``,
  the empty string, ``$9000``, ``12 500`` and words are all unreadable.
* ``lenient_number`` — the reading of the strict jobs, which also take
  ``NaN`` and ``Infinity`` (optionally signed).  Jobs built on it fail
  rather than skip when a field is unreadable.

Both return NULL for an unreadable field.  The pattern gates the cast, so
the session's ANSI setting never decides what is readable and forms such
as ``1d`` or hexadecimal floats, which a plain cast would accept, are
rejected.

Each reader mentions its input once (the pattern's group is cast, and an
unmatched field casts from the empty string to NULL), so a field
expression passed in is evaluated once per row; a conditional form would
repeat it, because Spark does not share expressions between branches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.lines import as_column

_UNSIGNED_DECIMAL = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Optional sign, digits, optional fraction and exponent, padded by white space.
FINITE_DECIMAL_PATTERN = rf"^\s*([+-]?{_UNSIGNED_DECIMAL})\s*$"
# The same, or NaN / Infinity with an optional sign.
LENIENT_NUMBER_PATTERN = rf"^\s*([+-]?(?:NaN|Infinity|{_UNSIGNED_DECIMAL}))\s*$"
# A calendar date written yyyy-MM-dd, padded by white space.
ISO_DATE_PATTERN = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"
# Decimal digits with an optional sign, padded by white space.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

_INF = float("inf")


def _matched(text: Column | str, pattern: str) -> Column:
    """The pattern's group, without padding; the empty string when it does not match."""
    return F.regexp_extract(as_column(text), pattern, 1)


def finite_decimal(text: Column | str) -> Column:
    """The field as DOUBLE when it is a finite decimal literal, else NULL.

    A literal too large for a double (``1e400``) is not finite and gives NULL."""
    value = _matched(text, FINITE_DECIMAL_PATTERN).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(_INF)), F.lit(-_INF))


def lenient_number(text: Column | str) -> Column:
    """The field as DOUBLE when it is a decimal literal, NaN or Infinity, else NULL."""
    return _matched(text, LENIENT_NUMBER_PATTERN).try_cast("double")


def iso_date(text: Column | str) -> Column:
    """The field as DATE when it is a real calendar date ``yyyy-MM-dd``, else NULL."""
    return _matched(text, ISO_DATE_PATTERN).try_cast("date")


def int64(text: Column | str) -> Column:
    """The field as BIGINT when it is a signed integer fitting 64 bits, else NULL."""
    return _matched(text, INTEGER_PATTERN).try_cast("bigint")
