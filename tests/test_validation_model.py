"""Line validation against a plain-Python model of the same rules, on
generated dirty lines (brute force, row by row)."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens.plans.validation import classify_ad_lines, classify_quote_lines

DECIMAL = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")
DATE = re.compile(r"\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*")
INTEGER = re.compile(r"\s*([+-]?[0-9]+)\s*")
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def split_fields(line):
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def finite(text):
    m = DECIMAL.fullmatch(text) if text is not None else None
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


def model_ad(line):
    if line == "":
        return "blank", None
    if "car,price" in line:
        return "header", None
    parts = split_fields(line)
    if len(parts) < 2:
        return "no_price", None
    price = finite(parts[1])
    return ("ok", price) if price is not None else ("bad_price", None)


def model_quote(line):
    if line == "":
        return "blank"
    if "Date,Open,High,Low,Close,Adj Close,Volume" in line:
        return "header"
    parts = line.split(",")
    if len(parts) != 7:
        return "field_count"
    m = DATE.fullmatch(parts[0])
    try:
        ok_date = m is not None and dt.date.fromisoformat(m.group(1)) is not None
    except ValueError:
        ok_date = False
    if not ok_date:
        return "bad_date"
    m = INTEGER.fullmatch(parts[6])
    ok_volume = m is not None and -(2**63) <= int(m.group(1)) < 2**63
    if any(finite(p) is None for p in parts[1:6]) or not ok_volume:
        return "bad_number"
    return "ok"


AD_PIECES = ["Ford", " 9000", "9000", "1.5e3", "-0.0", "NaN", "Infinity", "", "$5", "12 500", "car", "price", "1e999", ".5", "7."]
ad_line = st.lists(st.sampled_from(AD_PIECES), max_size=4).map(",".join)
QUOTE_PIECES = ["2020-03-02", "2020-02-30", " 2021-12-31 ", "2020-3-2", "10.5", "null", "0", "-1", "1e3",
                "100", "99999999999999999999", " 7 ", "NaN", ""]
DATES = ["2020-03-02", "2020-02-29", "2021-02-29", " 2021-12-31 ", "2020-3-2"]
PRICES = ["10.5", " 7 ", "1e3", "-1", "0", "null", "NaN", "1e999"]
VOLUMES = ["100", "-5", "0", " 12 ", "9223372036854775807", "9223372036854775808", "1.5", "null"]
structured = st.tuples(
    st.sampled_from(DATES), st.lists(st.sampled_from(PRICES), min_size=5, max_size=5), st.sampled_from(VOLUMES)
).map(lambda t: ",".join([t[0], *t[1], t[2]]))
quote_line = st.one_of(
    structured, structured, st.lists(st.sampled_from(QUOTE_PIECES), min_size=0, max_size=8).map(",".join)
)


@SETTINGS
@given(st.lists(ad_line, min_size=1, max_size=30))
def test_ad_validation_matches_model(spark, values):
    stamp = dt.datetime(2021, 1, 1)
    rows = [("ads/f.csv", i, v, stamp, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ, source STRING")
    got = {r.line_no: (r.reason, r.price) for r in classify_ad_lines(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == model_ad(v), v


@SETTINGS
@given(st.lists(quote_line, min_size=1, max_size=30))
def test_quote_validation_matches_model(spark, values):
    stamp = dt.datetime(2021, 1, 1)
    rows = [("quotes/ABC/2020.csv", i, v, stamp) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING, landed_at TIMESTAMP_NTZ")
    got = {r.line_no: r.reason for r in classify_quote_lines(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == model_quote(v), v
