"""Order-dependent computations that stay distributed.

A window ordered over a whole table (or over one huge group) runs in a single
task.  These helpers split that work in two levels: the rows are put in range
partitions, a small table of per-partition totals is accumulated, and each
partition is finished in parallel with its offset added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.sources.store import fixed_table


def in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` stored in range partitions of ``order``, every row with its partition's number ``__part``.

    Spark takes the bounds from a sample of the rows, so partitions are even
    however the values are spread.  The table is stored because bounds that are
    drawn twice may differ.
    """
    return fixed_table(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "seq", group: Sequence[str] = ()) -> DataFrame:
    """1-based position of every row in a total order, within ``group`` if given; no group is sorted in one task."""
    ranged = in_ranges(df, [F.col(g) for g in group] + list(order))
    block = ["__part", *group]
    sizes = ranged.groupBy(*block).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*block, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy(*block).orderBy(*order)))
    return (local.join(offsets, block).withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
            .select(*[c for c in df.columns if c != name], name))


def running_totals(df: DataFrame, group: Sequence[str], order_col: str, sums: Sequence[str],
                   descending: bool = False, suffix: str = "_cum") -> DataFrame:
    """Cumulative sums of ``sums`` per group in ``order_col`` order, up to and including each row.

    ``df`` should hold one row per (group, order value), for example a value
    histogram.  NULL values in ``group`` are not allowed.
    """
    if not group:
        return running_totals(df.withColumn("__all", F.lit(0)), ["__all"], order_col, sums, descending, suffix).drop("__all")
    ordering = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = in_ranges(df, [F.col(g) for g in group] + [ordering])
    block = ["__part", *group]
    totals = ranged.groupBy(*block).agg(*[F.sum(s).alias(f"__t_{s}") for s in sums])
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*block, *[F.coalesce(F.sum(f"__t_{s}").over(before), F.lit(0)).alias(f"__o_{s}") for s in sums])
    within = Window.partitionBy(*block).orderBy(ordering).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(offsets, block).select(*df.columns, *[
        (F.col(f"__o_{s}") + F.sum(s).over(within)).alias(f"{s}{suffix}") for s in sums])
