"""Places of pattern matches in texts, as built-in column functions.

Lengths are added up in blocks, so a text with very many matches takes time in
proportion to them, where growing one array by each match would copy it each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For an array of integers of 0 or more, what ``combine`` makes of the first 1, 2, ... of them; it must be associative."""

    def within(some: Column) -> Column:
        last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.aggregate(some, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(combine(last(done), x).cast("int"))))

    def joined(blocks: Column) -> Column:
        tops = within(F.transform(blocks, lambda b: F.element_at(b, -1)))
        carried = lambda t: F.transform(
            blocks, lambda b, i: let(F.coalesce(F.get(t, i - 1), F.lit(0)), lambda before: F.transform(b, lambda x: combine(before, x).cast("int")))
        )
        return F.flatten(let(tops, carried))

    numbers = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / F.lit(BLOCK)).cast("int"))
    blocks = F.transform(numbers, lambda b: within(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
    return F.when(F.size(values) > 0, let(blocks, joined)).otherwise(F.array().cast("array<int>"))


def pattern_spans(text: Column, pattern: str, around: int = 0) -> Column:
    """Array of ``start, end, value, before, after`` for the matches of ``pattern``: code points, end exclusive.

    ``before`` and ``after`` hold up to ``around`` characters of what lies between a match and its
    neighbours, with a space where that is all there is. A NULL text gives NULL.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("wholes"))

    def placed(p: Column) -> Column:
        ends = running(F.transform(p["wholes"], lambda w, i: F.length(F.get(p["gaps"], i)) + F.length(w)), lambda a, b: a + b)
        side = lambda cut, c: cut(c, F.lit(around + 1)) if around else F.lit("")
        span = lambda e: lambda w, i: F.struct(
            (F.get(e, i) - F.length(w)).alias("start"),
            F.get(e, i).alias("end"),
            w.alias("value"),
            side(F.right, F.concat(F.lit(" "), F.get(p["gaps"], i))).alias("before"),
            side(F.left, F.concat(F.get(p["gaps"], i + 1), F.lit(" "))).alias("after"),
        )
        return let(ends, lambda e: F.transform(p["wholes"], span(e)))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.when(text.rlike(pattern), let(parts, placed)).when(text.isNotNull(), none)
