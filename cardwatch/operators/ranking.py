"""Position of each row within its group, without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, group_col: str, slice_col: str, order_cols: Sequence[str], slices: DataFrame | None = None) -> DataFrame:
    """Add ``position``: 1-based rank of each row within ``group_col`` in ``order_cols`` order.

    ``order_cols`` must make the order total and must sort ``slice_col`` (for
    example a calendar day derived from the first order column) in the same
    direction.  A window partitioned by the group alone would put a hot group
    (say a third of all rows) into one task.  Instead rows are numbered within
    their (group, slice) and a small table of slice sizes, one row per group
    and slice, gives each slice the number of the group's rows in earlier
    slices.  Every step is deterministic, so a retried task sees the same
    numbers.  With ``slices`` (group and slice columns), only the rows of those
    slices are ranked and returned; the others are merely counted.
    """
    within = Window.partitionBy(group_col, slice_col).orderBy(*order_cols)
    ranked = df if slices is None else df.join(slices, [group_col, slice_col], "left_semi")
    local = ranked.withColumn("_local", F.row_number().over(within))
    sizes = df.groupBy(group_col, slice_col).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group_col).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    joined = local.join(offsets, on=[group_col, slice_col], how="inner")
    return joined.withColumn("position", F.col("_offset") + F.col("_local")).drop("_local", "_offset")
