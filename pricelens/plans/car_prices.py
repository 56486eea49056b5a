"""Price levels of car makes over the current content of each ad file: a cube of all
subtotals, percentiles kept current file by file, and a usual price for each ad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import CAR_HEADER, field
from pricelens.operators import latest_delivery
from pricelens.plans.cars import LINEAGE
from pricelens.plans.validation import LATEST_ADS_SQL, ad_classified_sql, classify_ad_lines
from pricelens.sinks.merge import merge_into_table, read_merged

#: Parts of the ads whose prices estimate those of the other parts.
FOLDS = 8
#: Ads by which a group's mean price is drawn to that of the group around it.
PULL = 10.0
#: Size of a price sketch; its rank error stays far below 1 % however often it is merged.
SKETCH_SIZE = 2000


def current_prices(lines: DataFrame, *more: str, header: str = CAR_HEADER) -> DataFrame:
    """``file``, ``line_no``, ``landed_at``, ``car``, ``price`` and the columns ``more`` of
    the readable ad lines in each file's latest delivery."""
    columns = [*LINEAGE, "car", "price", *more]
    priced = classify_ad_lines(lines, header, [*columns, "reason"]).where(F.col("reason") == "ok").select(*columns)
    return latest_delivery(priced, deliveries=lines.select("file", "landed_at"))


def ad_price_cube(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Mean price and number of readable ads for every selection of feed, month and make.

    ``by_source``, ``by_month`` and ``by_car`` tell which columns a row is about; the others
    are null.  A file belongs to the month in which it first landed.  Ads are summed up to
    one row per combination first, so only these rows are multiplied for the subtotals."""
    months = lines.groupBy("file").agg(F.date_format(F.min("landed_at"), "yyyy-MM").alias("month"))
    cells = current_prices(lines, "source", header=header).join(months, "file").groupBy("source", "month", "car").agg(
        F.sum("price").alias("total"), F.count(F.lit(1)).alias("ads"))
    chosen = lambda name: (F.grouping(name) == 0).alias(f"by_{name}")
    return cells.cube("source", "month", "car").agg(
        chosen("source"), chosen("month"), chosen("car"), (F.sum("total") / F.sum("ads")).alias("avg_price"), F.sum("ads").alias("n"),
    ).select("by_source", "by_month", "by_car", "source", "month", "car", "avg_price", "n")


def car_fair_price(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """What each ad's car usually costs: ``file``, ``line_no``, ``car``, ``price`` and
    ``fair_price`` for every readable price above 0.

    Ads are dealt into folds.  An ad's estimate is the geometric mean price of its make and
    model in the other folds, so its own price has no part in it.  A model with few ads is
    drawn to the mean of its make, and a make to that of all ads."""
    model = F.lower(F.trim(F.coalesce(field("value", 8), F.lit(""))))
    ads = current_prices(lines.withColumn("model", model), "model", header=header).where("price > 0")
    ads = ads.withColumn("fold", F.pmod(F.xxhash64("file", "line_no"), F.lit(FOLDS)).cast("int"))
    sums = ads.groupBy("car", "model", "fold").agg(F.sum(F.log("price")).alias("total"), F.count(F.lit(1)).alias("n"))

    def others(keys: list[str], name: str) -> DataFrame:
        """Per fold: sum and number of the ads with these keys in all other folds."""
        each = F.explode(F.array(*map(F.lit, range(FOLDS)))).alias("fold")
        spread = sums.groupBy(*keys, F.col("fold").alias("own")).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        return spread.select(*keys, "own", "total", "n", each).where("own <> fold").groupBy(*keys, "fold").agg(
            F.sum("total").alias(f"{name}_total"), F.sum("n").alias(f"{name}_n"))

    found = sums.select("car", "model", "fold").join(others([], "all"), "fold", "left")
    found = found.join(others(["car"], "make"), ["car", "fold"], "left").join(others(["car", "model"], "model"), ["car", "model", "fold"], "left")
    estimate = F.coalesce(F.col("all_total") / F.col("all_n"), F.lit(0.0))
    for name in ("make", "model"):
        total, n = F.coalesce(f"{name}_total", F.lit(0.0)), F.coalesce(f"{name}_n", F.lit(0))
        estimate = (total + PULL * estimate) / (n + PULL)
    usual = found.select("car", "model", "fold", F.exp(estimate).alias("fair_price"))
    return ads.join(usual, ["car", "model", "fold"]).select("file", "line_no", "car", "price", "fair_price")


def price_sketches(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """One row per delivery and make: ``file``, ``landed_at``, ``car``, ``n`` and a ``sketch`` of its
    readable prices.  A delivery without any has one row with a null ``car``, so that it
    can still replace an earlier one."""
    rows = classify_ad_lines(lines, header, [*LINEAGE, "car", "price", "reason"])
    priced = F.col("reason") == "ok"
    rows = rows.select(*LINEAGE, F.when(priced, F.col("car")).alias("car"), F.when(priced, F.col("price")).alias("price")).distinct()
    return rows.groupBy("file", "landed_at", "car").agg(
        F.count("price").alias("n"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))


def _latest_sketches(rows: DataFrame) -> DataFrame:
    return latest_delivery(rows, dedupe=False).dropDuplicates(["file", "landed_at", "car"])


def update_price_sketches(lines: DataFrame, table_path: str, num_buckets: int = 64) -> None:
    """Merge newly landed ad files into the table of price sketches.

    Each delivery of a file must come whole, in one call.  A newer delivery replaces its
    file's sketches; one that is older or already merged changes nothing.  Files that
    landed before are not read again.  ``num_buckets`` is fixed when the table is made."""
    bucket = F.pmod(F.xxhash64("file"), F.lit(num_buckets))
    sketches = price_sketches(lines).persist()  # the merge reads them twice
    merge_into_table(sketches, table_path, bucket, f"sketches-{num_buckets}", _latest_sketches)
    sketches.unpersist()


def price_percentiles(sketches: DataFrame, shares: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Per make: ``n`` and, for each share, a price of which about that share of the
    make's prices is at or below (``p05``, ``p50``, ``p95``).

    A make can be in every file, so sketches are merged before they are shuffled."""
    merged = sketches.where("car is not null").groupBy("car").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("car", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(100 * share):02d}") for share in shares])


def read_price_percentiles(spark: SparkSession, table_path: str) -> DataFrame:
    """``price_percentiles`` of all files merged so far."""
    return price_percentiles(read_merged(spark, table_path))


# ---- reference SQL (DuckDB dialect) for tests --------------------------------

AD_PRICE_CUBE_SQL = f"""
WITH {LATEST_ADS_SQL}, {ad_classified_sql('latest_ads')},
months AS (SELECT file, strftime(min(landed_at), '%Y-%m') AS month FROM ad_lines GROUP BY file)
SELECT grouping(source) = 0 AS by_source, grouping(month) = 0 AS by_month, grouping(car) = 0 AS by_car,
       source, month, car, avg(price) AS avg_price, count(*) AS n
FROM ad_classified JOIN months USING (file) WHERE reason = 'ok'
GROUP BY CUBE (source, month, car) HAVING count(*) > 0
"""
