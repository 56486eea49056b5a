"""Classification of raw text lines: blank, header or data.

A blank line is the empty string only; a line of spaces is data.  A header
is any line that contains the header text, case-sensitive, anywhere in the
line, so a header repeated in the middle of a file is dropped too, while
``Car,Price`` written in other case stays a data line.  A NULL line, which
no text source produces, is treated as blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header line of the car advertisement files; its presence marks a header.
CAR_HEADER = "car,price"
# Header line of the daily stock quote files.
QUOTE_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for the empty string and for NULL; never NULL itself."""
    line = as_column(line)
    return line.isNull() | (line == "")


def is_header(line: Column | str, header: str) -> Column:
    """True where the (non-blank) line contains the header text."""
    line = as_column(line)
    return line.isNotNull() & (line != "") & line.contains(header)


def is_data_line(line: Column | str, header: str) -> Column:
    """True for every line that is neither blank nor a header."""
    line = as_column(line)
    return line.isNotNull() & (line != "") & ~line.contains(header)


def line_kind(line: Column | str, header: str) -> Column:
    """``'blank'``, ``'header'`` or ``'data'`` for each line."""
    line = as_column(line)
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(line.contains(header), F.lit("header"))
        .otherwise(F.lit("data"))
    )
