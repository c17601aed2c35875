"""Case status: which statuses count as open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

# Status descriptions that mean the case is still open; matched exactly, case and spaces included.
OPEN_STATUSES = ("UNK", "Invest Cont")


def flag_not_in(c, values: Sequence[str]) -> Column:
    """0 when the value is exactly one of ``values``, otherwise 1; NULL stays NULL."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c.isin(*values), 0).otherwise(1)


def is_closed(status, open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """1 when the status is not one of the open statuses, 0 when it is; NULL stays NULL."""
    return flag_not_in(status, open_statuses)
