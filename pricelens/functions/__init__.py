"""Column expressions shared by all jobs: line kinds, fields and number readers."""

from pricelens.functions.fields import field, field_count, first_field, folded, require, split_fields, without_trailing
from pricelens.functions.lines import (
    CAR_HEADER,
    QUOTE_HEADER,
    as_column,
    is_blank,
    is_data_line,
    is_header,
    line_kind,
)
from pricelens.functions.numbers import (
    FINITE_DECIMAL_PATTERN,
    LENIENT_NUMBER_PATTERN,
    finite_decimal,
    int64,
    iso_date,
    lenient_number,
)
from pricelens.functions.quotes import month_of_line, ticker_of_file

__all__ = [
    "CAR_HEADER",
    "FINITE_DECIMAL_PATTERN",
    "LENIENT_NUMBER_PATTERN",
    "QUOTE_HEADER",
    "as_column",
    "field",
    "field_count",
    "first_field",
    "finite_decimal",
    "folded",
    "int64",
    "is_blank",
    "is_data_line",
    "is_header",
    "iso_date",
    "lenient_number",
    "line_kind",
    "month_of_line",
    "require",
    "split_fields",
    "ticker_of_file",
    "without_trailing",
]
