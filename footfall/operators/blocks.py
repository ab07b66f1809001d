"""Looking back along a long series without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import floor_div


def with_latest(
    rows: DataFrame, keys: Sequence[str], order: str, size: int, value: Column, strictly: bool = False
) -> DataFrame:
    """Add ``latest``: the greatest non-null ``value`` of the same ``keys`` up to the row's place in ``order``.

    Rows at the same place count too, unless ``strictly``.  The series, an integer column, is cut
    into blocks of ``size``: only rows of one block are sorted together, and each block
    passes on a single value.  So a device or topic partition that holds most rows is
    spread over as many tasks as its series has blocks.
    """
    blocks = rows.withColumn("_block", floor_div(order, size))
    inside = Window.partitionBy(*keys, "_block").orderBy(order).rangeBetween(
        Window.unboundedPreceding, -1 if strictly else Window.currentRow
    )
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = blocks.groupBy(*keys, "_block").agg(F.max(value).alias("_last")).select(
        *keys, "_block", F.max("_last").over(before).alias("_earlier")
    )
    return (
        blocks.withColumn("latest", F.max(value).over(inside))
        .join(passed_on, [*keys, "_block"])
        .withColumn("latest", F.coalesce("latest", "_earlier"))
        .select(*rows.columns, "latest")
    )
