"""Positional fields of delimited text lines, as Spark column expressions.

A line is split at every separator after its trailing separators are
removed, so ``"Ford,"`` has no field 1 and a line made only of separators
has no field 0.  Nothing is trimmed and quotes carry no meaning: the quoted
make ``"X, Inc"`` splits into the fields ``"X`` and `` Inc"``.

Every helper returns NULL where the field does not exist, so callers decide
whether a missing field is skipped, quarantined or fails the job.  Fields 0
and 1 are cut with ``substring_index``; deeper fields use one ``split``.
All of it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.lines import as_column


def without_trailing(line: Column | str, sep: str = ",") -> Column:
    """The line with every trailing separator removed."""
    return F.rtrim(as_column(line), F.lit(sep))


def field(line: Column | str, index: int, sep: str = ",") -> Column:
    """Field ``index`` (0-based) of the line, or NULL when it has none.

    Fields 0 and 1 are cut from the raw line; trailing separators only
    matter when the cut piece is empty, so only then is the line trimmed
    to decide whether the field exists (``"Ford,"`` has no field 1,
    ``"Ford,,5"`` has an empty one, ``",,,"`` has no field 0).  The cut
    piece is mentioned once, in the final branch, so Spark evaluates it
    once per row even inside a filter.
    """
    if index < 0:
        raise ValueError(f"field index must be >= 0, got {index}")
    line = as_column(line)
    if index == 0:
        only_separators = line.startswith(sep) & (without_trailing(line, sep) == "")
        return F.when(only_separators, F.lit(None)).otherwise(F.substring_index(line, sep, 1))
    if index == 1:
        first_sep = F.instr(line, sep)
        after_first = F.substring(line, first_sep + 1, F.lit(1))
        # Field 1 is empty here; it exists only if a non-separator follows.
        only_trailing = after_first.isin("", sep) & (F.instr(without_trailing(line, sep), sep) == 0)
        return (
            F.when(first_sep == 0, F.lit(None))
            .when(only_trailing, F.lit(None))
            .otherwise(F.substring_index(F.substring_index(line, sep, 2), sep, -1))
        )
    return F.get(F.split(without_trailing(line, sep), re.escape(sep)), index)


def field_count(line: Column | str, sep: str = ",", keep_trailing: bool = True) -> Column:
    """Number of pieces of the line split at every separator.

    With ``keep_trailing`` the trailing empty pieces count, which is what
    a fixed-width layout check such as "exactly 7 fields" needs.
    """
    line = as_column(line)
    body = line if keep_trailing else without_trailing(line, sep)
    return F.size(F.split(body, re.escape(sep), -1))


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """All pieces of the line split at every separator, trailing empties kept."""
    return F.split(as_column(line), re.escape(sep), -1)


def require(value: Column, line: Column | str, what: str) -> Column:
    """``value``, or a job failure quoting the line where ``value`` is NULL.

    ``coalesce`` evaluates ``value`` once and reaches the failure only when
    it is NULL."""
    message = F.concat(F.lit(f"{what} in line: "), F.coalesce(as_column(line), F.lit("<null>")))
    return F.coalesce(value, F.raise_error(message))


def first_field(column: str = "value") -> Column:
    """Field 0, which is empty for a line made only of commas."""
    return F.coalesce(field(column, 0), F.lit(""))


def _compose(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def folded(text: Column | str) -> Column:
    """The text without surrounding Unicode white space, in normalization form C
    and lower case.  Spark has no function for the form, so an Arrow-batched one
    does that step; use this on distinct values, not on every line."""
    stripped = F.regexp_replace(as_column(text), r"(?U)^\s+|\s+$", "")
    return F.lower(F.pandas_udf(_compose, "string")(stripped))
