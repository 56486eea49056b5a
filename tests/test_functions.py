import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions import (
    field,
    finite_decimal,
    int64,
    is_data_line,
    iso_date,
    lenient_number,
    line_kind,
    month_of_line,
    ticker_of_file,
)


def model_fields(line: str, sep: str = ","):
    """Split at every separator and drop trailing empty pieces, except that
    the empty line keeps its one empty field."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_field(line, i, sep=","):
    parts = model_fields(line, sep)
    return parts[i] if i < len(parts) else None


def eval_column(spark, values, col):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    return [r[0] for r in df.select(col).collect()]


@pytest.mark.parametrize(
    "line,expected",
    [
        ("Ford,9000", ["Ford", "9000"]),
        ("Ford,", ["Ford", None]),
        (",", [None, None]),
        ("", ["", None]),
        (" ", [" ", None]),
        ('"Ford, Inc",5', ['"Ford', ' Inc"']),
        ("a,,b", ["a", ""]),
        (",300", ["", "300"]),
        ("TATA,7500,extra", ["TATA", "7500"]),
    ],
)
def test_field_edges(spark, line, expected):
    got = eval_column(spark, [line], F.array(field("value", 0), field("value", 1)))[0]
    assert list(got) == expected


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=",a -", max_size=8), min_size=1, max_size=30))
def test_field_matches_model(spark, values):
    cols = F.array(*[field("value", i) for i in range(4)])
    got = eval_column(spark, values, cols)
    for v, g in zip(values, got):
        assert list(g) == [model_field(v, i) for i in range(4)], v


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="2019-0,", max_size=10), min_size=1, max_size=20))
def test_month_matches_model(spark, values):
    got = eval_column(spark, values, month_of_line("value"))
    assert got == [model_field(v, 1, "-") for v in values]


FINITE = re.compile(r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*")


def model_finite(text):
    if text is None or not FINITE.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


@pytest.mark.parametrize(
    "text",
    ["9000", " 12", "12 ", "1e3", "1.000e+04", "-0.0", "0", "-5", "+5", ".5", "5.", "10000.01",
     "NaN", "Infinity", "-Infinity", "", " ", "null", "n/a", "$9000", "12 500", "call", "1d",
     "0x1p3", "1e400", "e5", "1e", "--1", "Price"],
)
def test_finite_decimal(spark, text):
    got = eval_column(spark, [text], finite_decimal("value"))[0]
    assert got == model_finite(text)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- xN", max_size=7), min_size=1, max_size=30))
def test_finite_decimal_matches_model(spark, values):
    got = eval_column(spark, values, finite_decimal("value"))
    assert got == [model_finite(v) for v in values]


def test_lenient_number_accepts_nan_and_infinity(spark):
    got = eval_column(spark, ["NaN", "Infinity", "-Infinity", " 7 ", "null", "", "1e3"],
                      lenient_number("value"))
    assert math.isnan(got[0])
    assert got[1:] == [math.inf, -math.inf, 7.0, None, None, 1000.0]


def test_dates_and_integers(spark):
    got = eval_column(spark, ["2020-03-02", " 2020-02-29 ", "2021-02-29", "2020-3-2", "x"],
                      iso_date("value"))
    assert [str(g) if g else None for g in got] == ["2020-03-02", "2020-02-29", None, None, None]
    got = eval_column(spark, ["100", "-5", " +7 ", "9223372036854775807", "9223372036854775808",
                              "1.0", "null"], int64("value"))
    assert got == [100, -5, 7, 9223372036854775807, None, None, None]


def test_line_kind_and_data_lines(spark):
    values = ["", " ", "car,price", "x,car,price,y", "Car,Price", "Ford,1", None]
    assert eval_column(spark, values, line_kind("value", "car,price")) == [
        "blank", "data", "header", "header", "data", "data", "blank"]
    assert eval_column(spark, values, is_data_line("value", "car,price")) == [
        False, True, False, False, True, True, False]


def test_ticker_of_file(spark):
    got = eval_column(spark, ["quotes/ABC/2020.csv", "x/quotes/Q-1/2019.csv"], ticker_of_file("value"))
    assert got == ["ABC", "Q-1"]
