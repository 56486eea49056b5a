"""What each re-delivery of a landed file did to its lines.

Only files that were delivered more than once are looked at.  The lines of two successive
deliveries meet in one task, which keeps the longest common series of lines.  Corrected
files differ in few lines, so the search stays within a band around equal positions
and widens it only until no better series can lie outside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines by which positions may differ at first.
BAND = 64


def common_lines(old: np.ndarray, new: np.ndarray) -> list[tuple[int, int]]:
    """Positions of the longest series of equal values in both, in the same order; of
    several, the one whose pairs of positions come first."""
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    same = [(i, i) for i in range(start)]
    old, new = old[start:], new[start:]
    n, m = len(old), len(new)
    if not n or not m:
        return same
    band = abs(n - m) + BAND
    while True:
        # left[i][c]: longest series of old[i:] and new[i + c - band:] within the band.
        width = 2 * band + 1
        left = np.zeros((n + 1, width + 1), dtype=np.int32)
        places = np.arange(width) - band
        for i in range(n - 1, -1, -1):
            at = i + places
            inside = (at >= 0) & (at < m)
            equal = inside & (new[np.clip(at, 0, m - 1)] == old[i])
            # One line further in both is the same column; one further in old alone is the one before.
            best = np.maximum(np.where(equal, left[i + 1, :width] + 1, 0), np.r_[0, left[i + 1, : width - 1]])
            left[i, :width] = np.maximum.accumulate(best[::-1])[::-1]
        most = int(left[0, band])
        if n + m - 2 * most <= band or band >= max(n, m):
            break
        band *= 2
    i, j = 0, 0
    while most:
        columns = np.arange(max(j - i + band, 0), min(m - i + band, width))
        hits = columns[(new[i + columns - band] == old[i]) & (left[i + 1, columns] == most - 1)] if len(columns) else columns
        if len(hits):
            j = i + int(hits[0]) - band
            same.append((start + i, start + j))
            j, most = j + 1, most - 1
        i += 1
    return same


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["line_no", "value"])
    codes, _ = pd.factorize(rows["value"])
    is_new = rows["is_new"].to_numpy()
    old, new = rows[~is_new], rows[is_new]
    same = [(-1, -1), *common_lines(codes[~is_new], codes[is_new]), (len(old), len(new))]
    found = []
    for (i, j), (next_i, next_j) in zip(same, same[1:]):
        for k in range(max(next_i - i, next_j - j) - 1):
            gone, come = i + 1 + k < next_i, j + 1 + k < next_j
            before = (int(old["line_no"].iloc[i + 1 + k]), old["value"].iloc[i + 1 + k]) if gone else (None, None)
            after = (int(new["line_no"].iloc[j + 1 + k]), new["value"].iloc[j + 1 + k]) if come else (None, None)
            found.append((rows["file"].iloc[0], rows["delivery"].iloc[0], "changed" if gone and come else "removed" if gone else "added",
                          before[0], after[0], before[1], after[1]))
    out = pd.DataFrame(found, columns=["file", "landed_at", "change", "old_line_no", "new_line_no", "old_value", "new_value"])
    return out.astype({"old_line_no": "Int64", "new_line_no": "Int64"})


def delivery_diff(lines: DataFrame) -> DataFrame:
    """Lines that each delivery of a file changed, removed or added, compared with the file's
    delivery before it: ``file``, ``landed_at``, ``change``, and number and text of the old and
    new line.

    ``lines`` has ``file``, ``landed_at``, ``line_no`` and ``value``; rows that repeat count once.
    Lines between the same kept neighbours pair up in order.  An unchanged delivery has no
    rows."""
    lines = lines.select("file", "landed_at", "line_no", "value")
    times = Window.partitionBy("file").orderBy("landed_at")
    deliveries = lines.select("file", "landed_at").distinct().select(
        "file", "landed_at", F.lag("landed_at").over(times).alias("before"), F.lead("landed_at").over(times).alias("after"))
    again = deliveries.where("before is not null or after is not null")
    # A delivery is the new side of its own comparison and the old side of the next one's.
    sides = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("landed_at")).alias("delivery"), F.lit(True).alias("is_new")),
                    F.struct(F.col("after").alias("delivery"), F.lit(False).alias("is_new")))
    rows = lines.join(again.select("file", "landed_at", F.inline(sides)).where("delivery is not null"), ["file", "landed_at"])
    return rows.drop("landed_at").distinct().groupBy("file", "delivery").applyInPandas(
        _compare, "file string, landed_at timestamp_ntz, change string, old_line_no long, new_line_no long, old_value string, new_value string")
