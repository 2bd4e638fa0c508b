"""Wide-to-long reshaping with several measures per category, in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    categories: Sequence[Mapping[str, object]],
    measures: Sequence[str],
    keep_if_any: Sequence[str] | None = None,
    tail: Sequence[str] = (),
) -> DataFrame:
    """Turn one wide row into one row per category, carrying several measures each.

    Each category is a mapping with literal attributes (for example ``source_code``)
    and, for every name in ``measures``, the wide column that holds it. A long row
    is kept when any of ``keep_if_any`` (default: all measures) is not NULL.
    Columns in ``tail`` are copied after the measures. Implemented as
    ``inline(array(struct...))`` so the input is scanned once, not once per category.
    """
    if not categories:
        raise ValueError("at least one category is required")
    attrs = [k for k in categories[0] if k not in measures]
    structs = []
    for cat in categories:
        fields = [F.lit(cat[a]).alias(a) for a in attrs]
        fields += [F.col(str(cat[m])).cast("double").alias(m) for m in measures]
        structs.append(F.struct(*fields))
    long = df.select(*ids, *tail, F.inline(F.array(*structs)))
    keep = list(keep_if_any or measures)
    cond = F.lit(False)
    for m in keep:
        cond = cond | F.col(m).isNotNull()
    return long.where(cond).select(*ids, *attrs, *measures, *tail)
