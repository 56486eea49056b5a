"""Expressions specific to daily quote files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.fields import field
from pricelens.functions.lines import as_column


def month_of_line(line: Column | str) -> Column:
    """Text between the first and second ``-`` of the whole line (to the end if
    there is no second one), or NULL when the line has no ``-``.  On a quote
    line this is the month number of the date, the year dropped."""
    return field(as_column(line), 1, sep="-")


def ticker_of_file(path: Column | str) -> Column:
    """Text between ``quotes/`` and the next ``/`` of a quote file's path."""
    return F.regexp_extract(as_column(path), r"quotes/([^/]*)", 1)
