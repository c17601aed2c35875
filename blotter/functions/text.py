"""Text rendering of result rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col


def fold_case(c, to: str = "upper") -> Column:
    """Upper- or lower-case a key."""
    if to not in ("upper", "lower"):
        raise ValueError("to must be 'upper' or 'lower'")
    return F.upper(as_col(c)) if to == "upper" else F.lower(as_col(c))


def format_line(template: str, *cols) -> Column:
    """Render columns into one line with a printf-style template, e.g. ``'%d\\t%s\\t%.6f\\t%d'``."""
    return F.format_string(template, *(as_col(c) for c in cols))


def shortest_decimal(x, scale: int = 6) -> Column:
    """Shortest round-trip text of a double already rounded to ``scale`` decimals.

    For such values in [1e-4, 1e16) the shortest form is the fixed-point form with
    trailing zeros removed (keeping one digit after the point), e.g. 10000.5 and
    10000.0. Outside that range Spark's own text form is used.
    """
    x = as_col(x)
    fixed = F.format_string(f"%.{scale}f", x)
    trimmed = F.regexp_replace(fixed, "0+$", "")
    trimmed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    plain = (F.abs(x) >= 1e-4) & (F.abs(x) < 1e16)
    return F.when(x.isNull(), F.lit(None)).when(plain, trimmed).otherwise(x.cast("string"))


def python_pair(left, right, quote_left: bool = True) -> Column:
    """Render two values as a printed pair, e.g. ``('Ενήλικοι', 1234)``."""
    left = as_col(left)
    left_txt = F.concat(F.lit("'"), left, F.lit("'")) if quote_left else left.cast("string")
    return F.concat(F.lit("("), left_txt, F.lit(", "), as_col(right).cast("string"), F.lit(")"))
