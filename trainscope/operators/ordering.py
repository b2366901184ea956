"""Positions and running maxima over a total order, without a single-task window.

A window with no partition key sends every row to one task. These helpers instead
range-partition the rows on the order, number them inside each partition, and add the
sizes (or maxima) of all earlier partitions, which form a table of one row per
partition. That table is broadcast: its size is bounded by the partition count.

The range-partitioned, numbered rows are materialized once (see
:func:`trainscope.session.materialize`) so that partition ids and row numbers are fixed
before both the per-partition totals and the rows themselves read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainscope.session import materialize, shuffle_partitions

_PART = "_range_part"
_ROW = "_range_row"
_OFFSET = "_range_offset"
_BEFORE = "_range_before"


def _tag(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
    )
    return materialize(ranged)


def _row_in_part() -> Column:
    # monotonically_increasing_id is (partition id << 33) + position in the partition.
    return F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)


def with_position(
    df: DataFrame, order: Sequence[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based BIGINT position of each row in ``order``.

    ``order`` must be total (end it with a unique key) for positions to be reproducible.
    """
    tagged = _tag(df, order, num_partitions)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFFSET))
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + _row_in_part() + 1).cast("long"))
        .drop(_PART, _ROW, _OFFSET)
    )


def with_group_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    One global numbering over (group, order) splits even a group that holds most rows
    over many tasks; a group's first position, an aggregate, is subtracted after.
    """
    positioned = with_position(
        df, [F.col(c).asc_nulls_first() for c in group_cols] + list(order), "_gpos", num_partitions
    )
    starts = positioned.groupBy(*group_cols).agg(F.min("_gpos").alias("_gstart"))
    renamed = starts.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "_gstart")
    cond = [positioned[c].eqNullSafe(renamed[f"_g_{c}"]) for c in group_cols]
    return (
        positioned.join(renamed, cond)
        .withColumn(name, (F.col("_gpos") - F.col("_gstart") + 1).cast("long"))
        .drop("_gpos", "_gstart", *[f"_g_{c}" for c in group_cols])
    )


def with_max_before(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly before each row in
    ``order`` (NULL for the first row)."""
    tagged = _tag(df, order, num_partitions)
    part_max = tagged.groupBy(_PART).agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before_part = part_max.select(_PART, F.max("_pmax").over(earlier).alias(_BEFORE))
    within = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(F.broadcast(before_part), _PART)
        .withColumn(name, F.greatest(F.max(value).over(within), F.col(_BEFORE)))
        .drop(_PART, _ROW, _BEFORE)
    )
