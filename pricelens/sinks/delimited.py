"""Delimited text reports and line folders."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricelens.sinks.files import fresh_path, list_files, remove_own_folder, replace_file

# CSV settings under which every string survives a write and a read back:
# spaces are kept and quotes inside a value are doubled, as in RFC 4180.
# Spark's defaults already write the empty string as "" and NULL as nothing.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(
    df: DataFrame,
    prefix: str,
    header: Sequence[str] | None = None,
    suffix: str = ".csv",
    single_file: bool = True,
) -> str:
    """Write ``df`` as comma-separated text with one header line.

    With ``single_file`` the result is exactly one file named
    ``prefix + suffix``, replacing an earlier one; rows are in no set
    order.  The rows are gathered into one writer task by a shuffle, so the
    upstream aggregate still runs in parallel; use it for reports, whose
    size is the number of groups.  An empty input gives a header-only file.
    Without ``single_file`` a folder ``prefix + suffix`` is written in
    parallel, one part per partition.

    ``header`` renames the columns; it defaults to the column names.
    Returns the path written.
    """
    if header is not None:
        df = df.toDF(*header)
    target = prefix + suffix
    if not single_file:
        df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", "true").csv(target)
        return target

    spark = df.sparkSession
    parent = posixpath.dirname(target) or "."
    staging = fresh_path(parent, "." + posixpath.basename(target) + ".staging")
    (
        df.repartition(1)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .csv(staging)
    )
    parts = sorted(n for n in list_files(spark, staging) if n.startswith("part-"))
    if len(parts) != 1:
        remove_own_folder(spark, staging)
        raise RuntimeError(f"expected one part file in {staging}, found {parts}")
    replace_file(spark, posixpath.join(staging, parts[0]), target)
    remove_own_folder(spark, staging)
    return target


def read_delimited(spark, path: str, schema: str) -> DataFrame:
    """Read a file written by ``write_delimited`` back with a given schema.

    Only an unquoted empty field reads as NULL; the quoted ``""`` that the
    writer emits for the empty string reads back as the empty string.  (By
    default Spark maps both to NULL; a NUL-character null marker, which no
    written field equals, keeps them apart.)"""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("nullValue", "\u0000")
        .schema(schema)
        .csv(path)
    )


def write_lines(df: DataFrame, folder: str, column: str = "value") -> str:
    """Write one text line per row into ``folder``, in parallel, replacing it."""
    df.select(column).write.mode("overwrite").text(folder)
    return folder
