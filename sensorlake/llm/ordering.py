"""Number the rows of a large table in one order over all partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spark numbers the rows of each partition from partition << ROW_BITS.
ROW_BITS = 33


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """`rows` with `position`: 0, 1, 2 and so on in the given order.

    Rows are dealt to partitions by range and sorted there, so no task holds
    more than its share; only the partitions' sizes, one row each, are added up
    in one place. `rows` are kept in the checkpoint folder first, as finding the
    ranges reads them once and dealing them out again; so are the sorted rows, as another
    run of the same sort could cut the ranges elsewhere. Rows that tie in
    `order` stay together in one partition, so let it end with what tells rows apart.
    """
    placed = rows.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("position", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("position", ROW_BITS)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("position").bitwiseAND((1 << ROW_BITS) - 1)
    return placed.join(F.broadcast(before), part == F.col("part")).withColumn("position", place).drop("part", "before")
