"""Top-k and banding helpers shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based ``rank`` column in front.

    ``order`` must be total (ties broken by keys) for the result to be
    deterministic.  ``limit`` after ``orderBy`` plans as a per-partition top-k
    followed by a merge of ``k`` rows per partition, so no full sort or single
    partition of the input is needed; the rank is then numbered over those
    ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def band(value: Column, edges: Sequence, upper_closed: bool = False) -> Column:
    """1-based band index of ``value`` among ascending ``edges``.

    With ``upper_closed`` False, band i holds ``edges[i-2] <= v < edges[i-1]``;
    with True, ``edges[i-2] < v <= edges[i-1]``.  NULL stays NULL.
    """
    expr = None
    for i, edge in enumerate(edges, start=1):
        test = value <= edge if upper_closed else value < edge
        expr = F.when(test, F.lit(i)) if expr is None else expr.when(test, F.lit(i))
    return expr.when(value.isNotNull(), F.lit(len(edges) + 1))
