"""Text sources: raw lines from files, or from an in-memory list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "value STRING"


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    *,
    recursive: bool = False,
    repair_utf8: bool = False,
) -> DataFrame:
    """One row per text line, as ``value STRING``.

    ``path`` may be a file, a folder, a glob or a list of them; compressed
    files (gzip, bzip2, ...) are decompressed by their extension.  Header
    and blank lines are kept, nothing is trimmed, and a path matching no
    file fails with Spark's path-not-found error.  Splittable files are read
    in parallel by ``spark.sql.files.maxPartitionBytes``-sized splits.

    ``repair_utf8`` replaces invalid UTF-8 byte sequences with U+FFFD, so
    keys that print alike also group alike.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    paths = [path] if isinstance(path, str) else list(path)
    lines = reader.load(paths)
    if repair_utf8:
        lines = lines.select(F.make_valid_utf8("value").alias("value"))
    return lines


def from_values(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """A ``value STRING`` dataset holding the given strings, duplicates kept."""
    return spark.createDataFrame([(v,) for v in values], LINES_SCHEMA)


def from_lists(lists: DataFrame, column: str) -> DataFrame:
    """A ``value STRING`` dataset of all strings in an array column, duplicates
    kept.  Unlike ``from_values`` nothing passes through the driver."""
    return lists.select(F.explode(column).alias("value"))
