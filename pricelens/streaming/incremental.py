"""Incremental ingest and upsert driven by the stream's micro-batches.

Each micro-batch is written under its batch id, replacing whatever an
interrupted earlier attempt of the same batch left, so a replayed batch
never duplicates rows; which files were handled is recorded by the file
source in the checkpoint.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelens.plans.car_prices import update_price_sketches
from pricelens.plans.cars import ad_ingest
from pricelens.plans.tables import upsert_quote_lines
from pricelens.streaming.running import _trigger

BATCH = "batch_id"


def _batch_dir(table_path: str, batch_id: int) -> str:
    return posixpath.join(table_path, f"{BATCH}={batch_id}")


def ingest_ads_incrementally(
    lines: DataFrame,
    listings_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the valid ad lines of each new micro-batch to the listing
    table and its invalid data lines to the quarantine table."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch's files: in memory its lines would take several times their size.
        listings, quarantine = ad_ingest(batch)
        listings.write.mode("overwrite").parquet(_batch_dir(listings_path, batch_id))
        quarantine.write.mode("overwrite").parquet(_batch_dir(quarantine_path, batch_id))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    return _trigger(writer, available_now, interval).start()


def read_ingested(spark, table_path: str) -> DataFrame:
    """All rows appended by ``ingest_ads_incrementally`` to one table."""
    return spark.read.parquet(table_path).drop(BATCH)


def upsert_quotes_stream(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge the valid quote lines of each micro-batch into the quote table;
    per ticker and date the line delivered last wins, and replaying a batch
    changes nothing."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_quote_lines(batch, table_path)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def price_sketches_stream(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge the ad files of each micro-batch into the table of price sketches.  A delivery
    must land in one piece; ``read_price_percentiles`` reads the current percentiles."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        update_price_sketches(batch, table_path)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()
