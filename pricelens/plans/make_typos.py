"""Car makes that look like a typing error of a more common one.

All makes one edit apart are found without comparing pairs.  Makes that differ in one
character are equal without it, and those that differ by a swap are equal with the
two characters sorted.  So each make is filed under these forms, and each form needs
to keep only its most frequent make.  A make with a character less is looked up directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import CAR_HEADER, first_field, folded
from pricelens.operators import compute_once, count_by_value, drop_header


def make_counts_folded(lines: DataFrame, header: str = CAR_HEADER) -> DataFrame:
    """``car`` and ``n``: data lines per make, without regard to case, surrounding white
    space and Unicode form; empty makes are left out."""
    counts = count_by_value(drop_header(lines, header).select(first_field().alias("car")), "car")
    # Computed here, so that no filter makes Spark fold every line instead.
    spelt = compute_once(counts.select(folded("car").alias("car"), "n"))
    return spelt.groupBy("car").agg(F.sum("n").alias("n")).where("car <> ''")


def car_make_typos(makes: DataFrame) -> DataFrame:
    """Makes one edit away from a more common one: ``car``, ``n``, ``likely_car`` (the most
    common such make, the first by code point of equal ones) and ``likely_n``.

    An edit inserts, deletes or replaces a character or swaps two neighbours.  ``makes`` has one row
    per ``car`` with its ``n``.  Work grows with the square of a make's length."""
    rank = F.struct((-F.col("n")).alias("less"), "car")  # the most common make is the least
    length = F.length("car")
    piece = lambda start, size: F.substring(F.col("car"), start, size)
    without = lambda i: F.concat(piece(F.lit(1), i - 1), piece(i + 1, length))
    two = lambda i: F.array_join(F.array_sort(F.array(piece(i, F.lit(1)), piece(i + 1, F.lit(1)))), "")
    places = F.sequence(F.lit(1), length)
    swaps = F.when(length > 1, F.sequence(F.lit(1), length - 1)).otherwise(F.array().cast("array<int>"))
    replaced = F.transform(places, lambda i: F.struct(F.lit("replaced").alias("edit"), i.alias("place"), without(i).alias("form")))
    swapped = F.transform(swaps, lambda i: F.struct(
        F.lit("swapped").alias("edit"), i.alias("place"), F.concat(piece(F.lit(1), i - 1), two(i), piece(i + 2, length)).alias("form")))
    forms = makes.select("car", rank.alias("own"), F.inline(F.concat(replaced, swapped)))
    best = forms.groupBy("edit", "place", "form").agg(F.min("own").alias("likely"), F.count(F.lit(1)).alias("makes"))
    alike = forms.join(best.where("makes > 1"), ["edit", "place", "form"]).select("car", "likely")

    shorter = makes.select("car", rank.alias("own"), F.explode(F.array_distinct(F.transform(places, without))).alias("other"))
    met = shorter.join(makes.select(F.col("car").alias("other"), rank.alias("likely")), "other")
    both = alike.union(met.select("car", "likely")).union(met.select("other", "own"))
    likely = both.groupBy("car").agg(F.min("likely").alias("likely"))
    found = makes.join(likely, "car").where(-F.col("likely.less") > F.col("n"))
    return found.select("car", "n", F.col("likely.car").alias("likely_car"), (-F.col("likely.less")).alias("likely_n"))
