"""Operators: DataFrame -> DataFrame steps that the jobs are composed of."""

from pricelens.operators.aggregates import count_by_value, frequency_lines, mean_by_key
from pricelens.operators.deliveries import latest_delivery, latest_per_key
from pricelens.operators.headers import drop_header, split_header
from pricelens.operators.observe import log_rows, pass_logged, preview, preview_rows, tap
from pricelens.operators.once import compute_once

__all__ = [
    "compute_once",
    "count_by_value",
    "drop_header",
    "frequency_lines",
    "latest_delivery",
    "latest_per_key",
    "log_rows",
    "pass_logged",
    "mean_by_key",
    "preview",
    "preview_rows",
    "split_header",
    "tap",
]
