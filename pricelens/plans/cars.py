"""Car advertisement jobs: mean price and listing counts per make, budget
listings, price-token frequencies and line-quality summaries.

Each job takes a DataFrame of raw lines (a ``value`` column, plus lineage
columns where the job reports them) and returns a DataFrame; the caller
picks source and sink (see ``pricelens.plans.reports``).  Makes are exact
text: case, padding, quotes and Unicode form all distinguish makes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import CAR_HEADER, field, first_field, folded, is_data_line
from pricelens.operators import (
    BUDGET_CEILING,
    BUDGET_MAKES,
    count_by_value,
    drop_header,
    extract_field,
    keep_keys,
    keep_price_at_most,
    latest_delivery,
    mean_by_key,
    parse_key_value,
    split_header,
    valid_price_at_most,
)
from pricelens.operators.filters import key_in
from pricelens.plans.pairs import token_frequency
from pricelens.plans.validation import (
    AD_CLASSIFIED_SQL,
    LATEST_ADS_SQL,
    ad_classified_sql,
    classify_ad_lines,
)

LINEAGE = ("file", "line_no", "landed_at")


def car_avg_price(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Mean price per make over all data lines, strictly: any data line
    without a numeric field 1 (NaN and Infinity count as numbers) fails the
    job with a message quoting it."""
    pairs = parse_key_value(drop_header(lines, header))
    return mean_by_key(pairs, "car", "price", "avg_price")


def car_listing_counts(lines: DataFrame, header: str = CAR_HEADER) -> tuple[DataFrame, DataFrame]:
    """``(counts, rejected)``: ad lines per make (field 0; prices never read)
    and the rejected blank and header lines with their reason."""
    kept, rejected = split_header(lines, header)
    return count_by_value(extract_field(kept, 0, "car"), "car"), rejected


def car_price_frequency(pairs_lines: DataFrame) -> DataFrame:
    """``'price:count'`` lines over the price text (field 1, compared as
    text) of ``make,price`` lines."""
    return token_frequency(pairs_lines)


def car_budget_listings(
    lines: DataFrame,
    makes: Sequence[str] = BUDGET_MAKES,
    ceiling: float = BUDGET_CEILING,
    header: str = CAR_HEADER,
) -> DataFrame:
    """Raw lines of the given makes with a non-zero price of at most
    ``ceiling``.  Prices are read only for those makes, and an unreadable
    one fails the job.  One fused filter; no shuffle."""
    return keep_price_at_most(keep_keys(drop_header(lines, header), makes), ceiling).select("value")


def car_budget_listings_valid(
    lines: DataFrame,
    makes: Sequence[str] = BUDGET_MAKES,
    ceiling: float = BUDGET_CEILING,
    header: str = CAR_HEADER,
) -> DataFrame:
    """Like ``car_budget_listings`` but lines with unreadable prices are
    skipped instead of failing the job."""
    keep = is_data_line("value", header) & key_in(makes) & valid_price_at_most(ceiling)
    return lines.where(keep).select("value")


def ad_ingest(lines: DataFrame, header: str = CAR_HEADER) -> tuple[DataFrame, DataFrame]:
    """``(listings, quarantine)`` from raw ad lines with lineage.

    ``listings`` has one typed row per valid data line (file, line_no,
    landed_at, source, car, price, value); ``quarantine`` one row per
    invalid data line (file, line_no, landed_at, value, reason of
    ``no_price`` or ``bad_price``).  Blank and header lines go to neither.
    """
    classified = classify_ad_lines(lines, header)
    listings = classified.where(F.col("reason") == "ok").select(
        *LINEAGE, "source", "car", "price", "value"
    )
    quarantine = classified.where(F.col("reason").isin("no_price", "bad_price")).select(
        *LINEAGE, "value", "reason"
    )
    return listings, quarantine


def car_avg_price_valid(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Mean price per make over lines with a readable price (finite decimal);
    unreadable lines are left to the quarantine of ``ad_ingest``."""
    valid = classify_ad_lines(lines, header, ["car", "price", "reason"]).where(F.col("reason") == "ok")
    return mean_by_key(valid, "car", "price", "avg_price")


def car_make_summary(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Per make, in one aggregate: data lines, lines with a readable price
    and the mean of those prices (NULL when there are none)."""
    classified = classify_ad_lines(lines, header, ["car", "price", "reason"])
    data = classified.where(~F.col("reason").isin("blank", "header"))
    return data.groupBy("car").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("price").alias("n_priced"),
        F.avg("price").alias("avg_price"),
    )


def car_price_outliers(lines: DataFrame, k: float = 3.0, header: str = CAR_HEADER) -> DataFrame:
    """Readable ad lines whose price lies more than ``k`` population
    standard deviations from the mean price of their make -- typically a
    digit too many or too few.  Every readable line counts in the make's
    statistics, repeats included.

    The statistics are one small aggregate per make, joined back on the
    make: broadcast when adaptive execution measures it small, otherwise a
    shuffle join whose hot-make partitions are split.  A window over the
    make would instead put a hot make in one task."""
    valid = classify_ad_lines(lines, header, [*LINEAGE, "car", "price", "reason"]).where(
        F.col("reason") == "ok"
    ).drop("reason")
    stats = valid.groupBy("car").agg(
        F.avg("price").alias("avg_price"), F.stddev_pop("price").alias("stddev_price")
    )
    flagged = valid.join(stats, "car").where(
        F.abs(F.col("price") - F.col("avg_price")) > F.lit(float(k)) * F.col("stddev_price")
    )
    return flagged.select(*LINEAGE, "car", "price", "avg_price", "stddev_price")


def ad_reject_counts(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Number of ad lines per validation outcome (``blank``, ``header``,
    ``no_price``, ``bad_price``, ``ok``)."""
    return count_by_value(classify_ad_lines(lines, header, ["reason"]), "reason")


def ad_price_token_frequency(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """How often each raw price text (field 1, unchanged) occurs on data
    lines; lines without field 1 are skipped."""
    data = classify_ad_lines(drop_header(lines, header), header, ["price_text"])
    tokens = data.where(F.col("price_text").isNotNull()).select(F.col("price_text").alias("token"))
    return count_by_value(tokens, "token")


def ad_file_summary(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Per delivery (file, landed_at): lines, blank lines, header lines,
    data lines and data lines with a readable price."""
    classified = classify_ad_lines(lines, header, ["file", "landed_at", "reason"])
    reason = F.col("reason")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return classified.groupBy("file", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(reason == "blank").alias("n_blank"),
        n(reason == "header").alias("n_header"),
        n(~reason.isin("blank", "header")).alias("n_data"),
        n(reason == "ok").alias("n_priced"),
    )


def ad_latest_delivery(lines: DataFrame) -> DataFrame:
    """Current content of every ad file: the lines of its latest delivery,
    identical copies collapsed; earlier deliveries leave nothing."""
    return latest_delivery(lines.select("file", "line_no", "value", "landed_at", "source"))


def ad_price_corrections(lines: DataFrame) -> DataFrame:
    """Lines of re-delivered ad files whose text changed between the
    previous and the latest delivery of the file (same line number).

    Deliveries are ranked per file on the small table of distinct
    (file, landed_at) pairs.  One join tags the lines of each file's two
    newest deliveries with their rank, and one aggregate per
    (file, line_no) puts the two versions of a line side by side; copies
    of a delivery carry the same text, so taking the maximum keeps it."""
    rows = lines.select("file", "line_no", "landed_at", "value")
    deliveries = rows.select("file", "landed_at").distinct()
    newest_first = Window.partitionBy("file").orderBy(F.col("landed_at").desc())
    # A file delivered once has nothing to compare, so its lines stay out of the join.
    ranked = deliveries.withColumn("rank", F.row_number().over(newest_first)).withColumn(
        "again", F.count(F.lit(1)).over(Window.partitionBy("file"))
    ).where((F.col("rank") <= 2) & (F.col("again") > 1)).drop("again")
    tagged = rows.join(ranked, ["file", "landed_at"])

    def of(rank: int, column: str):
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    versions = tagged.groupBy("file", "line_no").agg(
        of(2, "landed_at").alias("previous_landed_at"),
        of(1, "landed_at").alias("landed_at"),
        of(2, "value").alias("previous_value"),
        of(1, "value").alias("value"),
    )
    return versions.where(F.col("value") != F.col("previous_value"))


def car_avg_price_latest(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Mean and number of readable prices per make over the current content
    of each file (re-deliveries and listed-twice copies count once).

    Lines are parsed where they are read; only (lineage, make, price) of
    valid lines are matched to the latest delivery of their file, which is
    decided over all lines, and then deduplicated."""
    classified = classify_ad_lines(lines, header, [*LINEAGE, "car", "price", "reason"])
    priced = classified.where(F.col("reason") == "ok").select("file", "line_no", "landed_at", "car", "price")
    current = latest_delivery(priced, deliveries=lines.select("file", "landed_at"))
    return current.groupBy("car").agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n"))


def car_listing_counts_latest(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Ad lines per make over the current content of each file.  A line of commas alone
    counts under an empty make."""
    data = lines.where(is_data_line("value", header))
    makes = data.select("file", "line_no", "landed_at", first_field().alias("car"))
    current = latest_delivery(makes, deliveries=lines.select("file", "landed_at"))
    return count_by_value(current.select("car"), "car")


def car_monthly_price_trend(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Per make and month: mean and number of readable prices in the current
    content of each file, and the mean's ratio to the make's previous month.
    A file belongs to the month in which it first landed."""
    classified = classify_ad_lines(lines, header, [*LINEAGE, "car", "price", "reason"])
    priced = classified.where(F.col("reason") == "ok").select("file", "line_no", "landed_at", "car", "price")
    current = latest_delivery(priced, deliveries=lines.select("file", "landed_at"))
    months = lines.groupBy("file").agg(F.date_format(F.min("landed_at"), "yyyy-MM").alias("month"))
    means = current.join(months, "file").groupBy("car", "month").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n")
    )
    before = F.lag("avg_price").over(Window.partitionBy("car").orderBy("month"))
    return means.withColumn("ratio", F.when(before > 0, F.col("avg_price") / before))


def car_make_spellings(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """Every spelling of a make in the data lines, how often it occurs (``n``), and
    the most frequent spelling of the same make (``main_car``; ties go to the first
    by code point).

    Spellings that differ only in case, surrounding white space or Unicode form are
    the same make.  Lines are counted first, so only distinct spellings are compared."""
    counts = count_by_value(drop_header(lines, header).select(first_field().alias("car")), "car")
    same_make = Window.partitionBy("make").orderBy(F.desc("n"), "car")
    return counts.withColumn("make", folded("car")).select("car", "n", F.first("car").over(same_make).alias("main_car"))


# ---- reference SQL (DuckDB dialect) for tests --------------------------------

_AD = f"WITH {AD_CLASSIFIED_SQL}"
_DATA = "reason NOT IN ('blank', 'header')"
_LATEST = f"WITH {LATEST_ADS_SQL}, {ad_classified_sql('latest_ads')}"

AD_INGEST_SQL = (
    f"{_AD} SELECT file, line_no, landed_at, source, car, price, value "
    "FROM ad_classified WHERE reason = 'ok'"
)
AD_QUARANTINE_SQL = (
    f"{_AD} SELECT file, line_no, landed_at, value, reason "
    "FROM ad_classified WHERE reason IN ('no_price', 'bad_price')"
)
CAR_AVG_PRICE_VALID_SQL = (
    f"{_AD} SELECT car, avg(price) AS avg_price FROM ad_classified WHERE reason = 'ok' GROUP BY car"
)
CAR_PRICE_MEAN_AND_COUNT_SQL = (
    f"{_AD} SELECT car, avg(price) AS avg_price, count(*) AS n FROM ad_classified "
    "WHERE reason = 'ok' GROUP BY car"
)
CAR_LISTING_COUNTS_SQL = (
    f"{_AD} SELECT car, count(*) AS n FROM ad_classified WHERE {_DATA} GROUP BY car"
)
CAR_BUDGET_LISTINGS_VALID_SQL = (
    f"{_AD} SELECT value FROM ad_classified WHERE {_DATA} "
    "AND car IN ('Ford', 'Tesla', 'TATA', 'Infiniti') AND price <> 0 AND price <= 10000.0"
)
CAR_MAKE_SUMMARY_SQL = (
    f"{_AD} SELECT car, count(*) AS n_lines, count(price) AS n_priced, avg(price) AS avg_price "
    f"FROM ad_classified WHERE {_DATA} GROUP BY car"
)
CAR_PRICE_OUTLIERS_SQL = f"""{_AD}, valid AS (SELECT * FROM ad_classified WHERE reason = 'ok'),
stats AS (SELECT car, avg(price) AS avg_price, stddev_pop(price) AS stddev_price FROM valid GROUP BY car)
SELECT v.file, v.line_no, v.landed_at, v.car, v.price, s.avg_price, s.stddev_price
FROM valid v JOIN stats s ON v.car = s.car
WHERE abs(v.price - s.avg_price) > 3.0 * s.stddev_price"""
AD_REJECT_COUNTS_SQL = f"{_AD} SELECT reason, count(*) AS n FROM ad_classified GROUP BY reason"
AD_PRICE_TOKEN_FREQUENCY_SQL = (
    f"{_AD} SELECT price_text AS token, count(*) AS n FROM ad_classified "
    f"WHERE {_DATA} AND price_text IS NOT NULL GROUP BY price_text"
)
AD_FILE_SUMMARY_SQL = f"""{_AD}
SELECT file, landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'header') AS n_header,
       count(*) FILTER (WHERE {_DATA}) AS n_data,
       count(*) FILTER (WHERE reason = 'ok') AS n_priced
FROM ad_classified GROUP BY file, landed_at"""
AD_LATEST_DELIVERY_SQL = (
    f"WITH {LATEST_ADS_SQL} SELECT file, line_no, value, landed_at, source FROM latest_ads"
)
CAR_AVG_PRICE_LATEST_SQL = (
    f"{_LATEST} SELECT car, avg(price) AS avg_price, count(*) AS n FROM ad_classified "
    "WHERE reason = 'ok' GROUP BY car"
)
AD_PRICE_CORRECTIONS_SQL = """
WITH deliveries AS (SELECT DISTINCT file, landed_at FROM ad_lines),
ranked AS (
  SELECT file, landed_at, row_number() OVER (PARTITION BY file ORDER BY landed_at DESC) AS rank
  FROM deliveries
),
latest AS (
  SELECT DISTINCT a.file, a.line_no, a.landed_at, a.value
  FROM ad_lines a JOIN ranked r ON a.file = r.file AND a.landed_at = r.landed_at WHERE r.rank = 1
),
previous AS (
  SELECT DISTINCT a.file, a.line_no, a.landed_at, a.value
  FROM ad_lines a JOIN ranked r ON a.file = r.file AND a.landed_at = r.landed_at WHERE r.rank = 2
)
SELECT l.file, l.line_no, p.landed_at AS previous_landed_at, l.landed_at,
       p.value AS previous_value, l.value
FROM latest l JOIN previous p ON l.file = p.file AND l.line_no = p.line_no
WHERE l.value <> p.value"""
CAR_LISTING_COUNTS_LATEST_SQL = (
    f"{_LATEST} SELECT coalesce(car, '') AS car, count(*) AS n FROM ad_classified WHERE {_DATA} GROUP BY 1"
)
CAR_MONTHLY_PRICE_TREND_SQL = f"""
{_LATEST},
months AS (SELECT file, strftime(min(landed_at), '%Y-%m') AS month FROM ad_lines GROUP BY file),
means AS (
    SELECT car, month, avg(price) AS avg_price, count(*) AS n
    FROM ad_classified JOIN months USING (file) WHERE reason = 'ok' GROUP BY car, month
),
moves AS (SELECT *, lag(avg_price) OVER (PARTITION BY car ORDER BY month) AS before FROM means)
SELECT car, month, avg_price, n, CASE WHEN before > 0 THEN avg_price / before END AS ratio FROM moves
"""
CAR_MAKE_SPELLINGS_SQL = r"""
WITH counts AS (
    SELECT split_part(value, ',', 1) AS car, count(*) AS n FROM ad_lines
    WHERE value <> '' AND NOT contains(value, 'car,price') GROUP BY 1
)
SELECT car, n, first_value(car) OVER (
    PARTITION BY lower(nfc_normalize(regexp_replace(car, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')))
    ORDER BY n DESC, car
) AS main_car FROM counts
"""
