"""Structured Streaming jobs over landed lines that keep arriving."""

from pricelens.streaming.arrivals import overdue_quote_files, raise_arrival_alerts
from pricelens.streaming.incremental import (
    ingest_ads_incrementally,
    price_sketches_stream,
    read_ingested,
    upsert_quotes_stream,
)
from pricelens.streaming.running import (
    append_lines,
    budget_listings_filter,
    car_counts_running,
    car_price_running,
    date_counts_running,
    month_close_running,
    publish_running,
    read_running,
)
from pricelens.streaming.sources import landed_lines_stream

__all__ = [
    "append_lines",
    "budget_listings_filter",
    "car_counts_running",
    "car_price_running",
    "date_counts_running",
    "ingest_ads_incrementally",
    "landed_lines_stream",
    "month_close_running",
    "overdue_quote_files",
    "price_sketches_stream",
    "publish_running",
    "raise_arrival_alerts",
    "read_ingested",
    "read_running",
    "upsert_quotes_stream",
]
