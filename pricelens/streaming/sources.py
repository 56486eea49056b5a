"""Streaming sources: landed-line tables growing in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import SCHEMAS


def landed_lines_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str = "ad_lines",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over Parquet files of landed lines that keep
    arriving in ``landing_dir``, read with the table's declared schema.

    The file source records every file it has taken in the query's
    checkpoint, so each landed file is processed exactly once across
    restarts.  ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
