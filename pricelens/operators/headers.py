"""Removing blank and header lines from raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import CAR_HEADER, is_blank, is_data_line


def drop_header(lines: DataFrame, header: str = CAR_HEADER, column: str = "value") -> DataFrame:
    """Rows whose line is not empty and does not contain ``header`` anywhere.

    The test is case-sensitive and on the whole line, so repeated headers in
    the middle of a file go too; a line of spaces is kept.  Applying it
    twice gives the same result.  Both conditions reach a Parquet scan as
    pushed filters.
    """
    return lines.where(is_data_line(column, header))


def split_header(
    lines: DataFrame, header: str = CAR_HEADER, column: str = "value"
) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)``: the rows of ``drop_header`` and the rest.

    ``rejected`` holds the rejected rows with an added ``reason`` of
    ``'blank'`` (empty or NULL line) or ``'header'``.  Together the two sides
    hold every input row exactly once.
    """
    kept = drop_header(lines, header, column)
    rejected = lines.where(~is_data_line(column, header)).withColumn(
        "reason", F.when(is_blank(column), F.lit("blank")).otherwise(F.lit("header"))
    )
    return kept, rejected
