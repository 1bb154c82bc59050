"""Connected components with intermediate results beside those of the other corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.llm.texts import stored
from cardwatch.operators import graph


def connected_components(edges: DataFrame) -> DataFrame:
    return graph.connected_components(edges, lambda df: stored(df, "graph"))
