"""Evaluating derived columns once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column's defining expression into the filter.
For parse-heavy columns (splits, patterns, casts) that means every row is
parsed once in the filter and again in the projection, and a validity flag
built from several parsed fields repeats all of them.  Passing the rows
through a generator stops that: a filter on generated columns cannot move
below the generator, so the projection runs once and the filter reads its
results.  The generator stays inside the same whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame) -> DataFrame:
    """``df`` with the same columns and rows, evaluated before any filter
    placed on top of it."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
