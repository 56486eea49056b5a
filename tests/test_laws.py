"""Laws that hold for any input lines, checked on generated dirty lines."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens.operators import drop_header, split_header
from pricelens.plans import cars

PIECES = ["Ford", "ford", " Ford", "", "car", "price", "9000", "-0.0", "NaN", "1e3", " 12", "x", '"A', ' B"']
line = st.lists(st.sampled_from(PIECES), max_size=4).map(",".join)
lines_strategy = st.lists(line, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def ad_frame(spark, values, partitions=1):
    stamp = dt.datetime(2021, 1, 1)
    rows = [("ads/f.csv", i, v, stamp, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ, source STRING")
    return df.repartition(partitions)


@SETTINGS
@given(lines_strategy)
def test_header_split_partitions_input(spark, values):
    df = ad_frame(spark, values, 3)
    kept, rejected = split_header(df)
    both = [r.value for r in kept.collect()] + [r.value for r in rejected.collect()]
    assert Counter(both) == Counter(values)
    once = sorted(r.value for r in drop_header(df).collect())
    assert sorted(r.value for r in drop_header(drop_header(df)).collect()) == once


@SETTINGS
@given(lines_strategy)
def test_counts_and_outcomes_sum_up(spark, values):
    values = [v for v in values if v == "" or v.rstrip(",") != ""]  # lines of only commas have no make
    df = ad_frame(spark, values, 2)
    counts, rejected = cars.car_listing_counts(df)
    n_rejected = rejected.count()
    assert sum(r.n for r in counts.collect()) == len(values) - n_rejected
    outcomes = {r.reason: r.n for r in cars.ad_reject_counts(df).collect()}
    assert sum(outcomes.values()) == len(values)
    listings, quarantine = cars.ad_ingest(df)
    assert listings.count() + quarantine.count() == len(values) - n_rejected
    summary = cars.car_make_summary(df).collect()
    assert sum(r.n_lines for r in summary) == len(values) - n_rejected
    assert all(r.n_priced <= r.n_lines for r in summary)


@SETTINGS
@given(lines_strategy)
def test_results_do_not_depend_on_partitioning(spark, values):
    one = sorted(tuple(r) for r in cars.car_avg_price_valid(ad_frame(spark, values, 1)).collect())
    many = sorted(tuple(r) for r in cars.car_avg_price_valid(ad_frame(spark, values, 4)).collect())
    assert [r[0] for r in one] == [r[0] for r in many]
    for a, b in zip(one, many):
        assert abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]))
