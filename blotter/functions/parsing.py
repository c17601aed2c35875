"""Parsers for the string-typed raw columns.

All parsers are null-safe and never raise under ANSI mode: input that does not
match the expected format becomes NULL. They are built from native Spark
expressions (shape checks plus ``try_*`` conversions) so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

# Report and occurrence dates: two-digit month, day and 12-hour clock, e.g. "01/07/2010 12:00:00 AM".
DATE_PATTERN = "MM/dd/yyyy hh:mm:ss a"
# The same shape as a regex, with the clock checked too (hour 01-12, minutes and seconds 00-59).
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
# White space a number may carry around it; the casts below trim it themselves.
_SPACE = " \t\n\r\f\u000b"
# Characters a plain decimal or scientific number may contain.
_DOUBLE_CHARS = "0123456789.+-eE" + _SPACE
_INT_CHARS = "0123456789-" + _SPACE


def _sql_chars(chars: str) -> str:
    """A Spark SQL string literal holding ``chars`` (control characters as unicode escapes)."""
    return "'" + "".join(ch if ch.isalnum() or ch in ".+- $," else f"\\u{ord(ch):04x}" for ch in chars) + "'"


def _name(c) -> str | None:
    """Backquoted column name when ``c`` is a plain name; expressions built from text then
    cost one call into the JVM instead of one per operator."""
    return f"`{c}`" if isinstance(c, str) and c.isidentifier() else None


def _only(c: Column, allowed: str) -> Column:
    """True when ``c`` has no character outside ``allowed`` (a native per-character map, no regex)."""
    return F.translate(c, allowed, "") == ""


def strip_outer(c) -> Column:
    """Remove all leading and trailing white space (spaces, tabs, line breaks).

    ``trim`` only removes spaces, so a regex is used.
    """
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def strict_date(c, shape: str = DATE_SHAPE) -> Column:
    """Calendar day of a ``MM/dd/yyyy hh:mm:ss AM|PM`` string, else NULL.

    The regex rejects unpadded fields, ISO dates, lower-case markers and
    impossible clock times; the day is then rebuilt as ``yyyy-MM-dd`` and cast,
    which rejects impossible days such as 02/30. Equivalent to parsing with
    :data:`DATE_PATTERN`, without a formatter call per row.
    """
    name = _name(c)
    if name:
        iso = f"concat(substring({name}, 7, 4), '-', substring({name}, 1, 2), '-', substring({name}, 4, 2))"
        pattern = shape.replace("\\", "\\\\")  # SQL text reads a backslash as an escape
        return F.expr(f"CASE WHEN {name} RLIKE '{pattern}' THEN try_cast({iso} AS DATE) END")
    c = as_col(c)
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(shape), iso.try_cast("date"))


def strict_year(c) -> Column:
    """Calendar year of a strict report-date string, else NULL."""
    return F.year(strict_date(c))


def parse_int(c) -> Column:
    """Integer after trimming outer white space; only an optional minus and digits qualify.

    A character check, then a cast (which trims white space itself and rejects
    signs in the wrong place), so no regex runs and no trimmed copy is built.
    """
    name = _name(c)
    if name:
        return F.expr(f"CASE WHEN translate({name}, {_sql_chars(_INT_CHARS)}, '') = '' THEN try_cast({name} AS INT) END")
    c = as_col(c)
    return F.when(_only(c, _INT_CHARS), c.try_cast("int"))


def parse_double(c) -> Column:
    """Plain decimal or scientific number as a double, else NULL (junk, 'NaN', empty).

    The cast accepts the number forms (with outer white space); the character
    check rejects what the cast would also accept but is not a plain number:
    'NaN', 'Infinity', type suffixes such as '1.5d' and hexadecimal forms.
    """
    name = _name(c)
    if name:
        return F.expr(f"CASE WHEN translate({name}, {_sql_chars(_DOUBLE_CHARS)}, '') = '' THEN try_cast({name} AS DOUBLE) END")
    c = as_col(c)
    return F.when(_only(c, _DOUBLE_CHARS), c.try_cast("double"))


def parse_money(c) -> Column:
    """Money text such as '$1,204,377' as a double: every '$' and ',' removed first."""
    return parse_double(F.regexp_replace(as_col(c), "[$,]", ""))


def pad_zip(c, width: int = 5) -> Column:
    """ZIP code trimmed and left-padded with zeros; longer codes are kept whole (``lpad`` would cut them)."""
    s = strip_outer(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def tokens(c, sep: str = " ") -> Column:
    """Split at single separators and drop empty tokens; NULL input gives NULL.

    ``array_remove`` is a native expression (a lambda ``filter`` would be
    interpreted element by element).
    """
    parts = F.split(as_col(c), re.escape(sep))
    return F.array_remove(parts, "")
