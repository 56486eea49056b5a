"""In-flight metrics and bounded previews."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def tap(
    df: DataFrame, observation: Observation | str = "tap", *metrics: Column
) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while recording metrics in flight.

    ``metrics`` are aggregate columns with aliases; by default the row
    count ``n_rows``.  Returns the passed-on DataFrame and the
    ``Observation`` (a new one when a name is given), whose ``get`` holds
    the metrics once a DataFrame action has consumed the passed-on rows.
    Each call starts from zero.  An observed plan keeps filters placed
    after it from reaching the scan, so tap only where the metric is wanted.
    """
    if isinstance(observation, str):
        observation = Observation(observation)
    if not metrics:
        metrics = (F.count(F.lit(1)).alias("n_rows"),)
    return df.observe(observation, *metrics), observation


def preview_rows(lines: DataFrame, n: int = 20, column: str = "value") -> DataFrame:
    """The first ``n`` rows in ascending order of ``column`` (binary, i.e.
    Unicode code point order), repeats kept.  Runs as a per-partition top-n
    followed by one merge of at most ``n`` rows per partition."""
    return lines.orderBy(F.col(column).asc()).limit(n)


def preview(
    lines: DataFrame,
    n: int = 20,
    emit: Callable[[str], object] = print,
    column: str = "value",
) -> list[str]:
    """Pass the first ``n`` sorted lines to ``emit`` (``print`` by default)
    and return them.  At most ``n`` rows reach the driver."""
    shown = [row[0] for row in preview_rows(lines, n, column).collect()]
    for line in shown:
        emit(line)
    return shown


def pass_logged(df: DataFrame) -> DataFrame:
    """Pass ``df`` on unchanged and log the first column of every row: logger
    ``pricelens.results``, level INFO, on the standard error of the executors,
    where the rows are.  Nothing is gathered on the driver."""

    def write_log(batches):
        import logging
        import sys

        logger = logging.getLogger("pricelens.results")
        logger.setLevel(logging.INFO)
        if not logger.handlers:  # workers start without any
            handler = logging.StreamHandler(sys.stderr)
            handler.setFormatter(logging.Formatter("%(levelname)s %(name)s: %(message)s"))
            logger.addHandler(handler)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                logger.info("%s", value)
            yield batch

    return df.mapInArrow(write_log, df.schema)


def log_rows(df: DataFrame) -> None:
    """Log every row as ``pass_logged`` does.  Runs as a DataFrame action, so
    observations on ``df`` are reported when it finishes."""
    pass_logged(df).write.format("noop").mode("overwrite").save()
