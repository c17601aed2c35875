"""Victim age bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions._util import as_col

# Band boundaries in years: each edge starts the next band (under 18, 18-24, 25-64, 65 and over).
AGE_BAND_EDGES = (18, 25, 65)
# Band labels in ascending age order: children, young adults, adults, seniors.
AGE_BAND_LABELS = ("Παιδιά", "Νεαροί ενήλικοι", "Ενήλικοι", "Ηλικιωμένοι")


def age_band(
    age, edges: Sequence[int] = AGE_BAND_EDGES, labels: Sequence[str] = AGE_BAND_LABELS
) -> Column:
    """Label a number by range. Bands are closed on the left; there is no lower bound.

    NULL stays NULL, so callers decide whether unknown ages are dropped or kept.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    age = as_col(age)
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(age < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
