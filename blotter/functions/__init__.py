"""Column expressions: each takes and returns ``pyspark.sql.Column`` objects."""

from blotter.functions.parsing import (
    parse_double,
    parse_int,
    parse_money,
    pad_zip,
    strict_date,
    strict_year,
    strip_outer,
    tokens,
)
from blotter.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS, age_band
from blotter.functions.status import OPEN_STATUSES, flag_not_in, is_closed
from blotter.functions.text import fold_case, format_line, python_pair, shortest_decimal

__all__ = [
    "AGE_BAND_EDGES",
    "AGE_BAND_LABELS",
    "OPEN_STATUSES",
    "age_band",
    "flag_not_in",
    "fold_case",
    "format_line",
    "is_closed",
    "pad_zip",
    "parse_double",
    "parse_int",
    "parse_money",
    "python_pair",
    "shortest_decimal",
    "strict_date",
    "strict_year",
    "strip_outer",
    "tokens",
]
