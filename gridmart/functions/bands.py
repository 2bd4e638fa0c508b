"""Banding: turn a measure into a labelled class with an explicit unknown class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart.functions.values import guarded_ratio


def band(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "right",
    unknown: str = "Unknown",
    known: Column | None = None,
) -> Column:
    """Label ``value`` by ``edges``; the result is never NULL.

    ``labels`` has one more entry than ``edges``. With ``closed="right"`` a band
    includes its upper edge (``value <= edge``); with ``closed="left"`` it excludes
    it (``value < edge``). Rows where ``known`` is false or ``value`` is NULL get
    ``unknown``. ``known`` defaults to ``value > 0``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have exactly one more entry than edges")
    if closed not in ("right", "left"):
        raise ValueError("closed must be 'right' or 'left'")
    ok = (value > 0) if known is None else known
    expr = F.when(value.isNull() | ~F.coalesce(ok, F.lit(False)), F.lit(unknown))
    for edge, label in zip(edges, labels[:-1]):
        test = value <= F.lit(edge) if closed == "right" else value < F.lit(edge)
        expr = expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def ratio_band(num: Column, den: Column, edges: Sequence[float], labels: Sequence[str],
               closed: str = "left", unknown: str = "Unknown") -> Column:
    """Band of ``num / den``; ``unknown`` unless both are positive (see ``guarded_ratio``)."""
    ratio = guarded_ratio(num, den)
    return band(ratio, edges, labels, closed=closed, unknown=unknown, known=ratio.isNotNull())
