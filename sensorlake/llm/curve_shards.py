"""Shards cut from a Hilbert curve through several columns, for pruning files by any of them.

Each column is cut into ranges that hold about equally many rows, which makes
every row a cell of a grid. Rows are sorted by the place of their cell on a
Hilbert curve, on which neighbours are neighbours in the grid too, and the
sorted rows are cut into shards of equal length. So a shard holds narrow ranges
of all columns at once, and a reader that filters by any of them skips most
files by their statistics. Only built-in functions are used.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.ordering import numbered

#: Each column is cut into two to this power ranges.
CELL_BITS = 5
_TEXT_BYTES = 6


def curve_steps(dimensions: int) -> list[int]:
    """The curve's rule for one halving of the grid: entry `state * corners + corner` holds the next state and the corner's rank.

    A state is the corner where the curve enters a cube and the direction in
    which it leaves. The corners follow in Gray code, turned to fit the state;
    each smaller cube is entered next to where the one before was left.
    """
    corners = 1 << dimensions
    turn = lambda x, by: (x << by % dimensions | x >> dimensions - by % dimensions) & corners - 1
    gray = lambda i: i ^ i >> 1
    rank = {gray(i): i for i in range(corners)}
    ones = lambda i: (i ^ i + 1).bit_length() - 1  # set bits at the end
    enters = lambda i: gray((i - 1) // 2 * 2) if i else 0
    leaves = lambda i: ones(i - 1 if i % 2 == 0 else i) % dimensions if i else 0
    steps = []
    for entry in range(corners):
        for direction in range(dimensions):
            for corner in range(corners):
                i = rank[turn(corner ^ entry, dimensions - (direction + 1) % dimensions)]
                next_entry = entry ^ turn(enters(i), direction + 1)
                next_direction = (direction + leaves(i) + 1) % dimensions
                steps.append((next_entry * dimensions + next_direction) * corners + i)
    return steps


def curve_index(cells: list[Column], bits: int = CELL_BITS) -> Column:
    """Place on the Hilbert curve of the grid cell with these coordinates, each below two to the power `bits`."""
    corners = 1 << len(cells)
    steps = F.array(*[F.lit(step) for step in curve_steps(len(cells))])

    def corner(cell: Column, level: int) -> Column:
        parts = [F.shiftleft(F.shiftright(cell[f"c{i}"], level).bitwiseAND(1), i) for i in range(len(cells))]
        return sum(parts[1:], parts[0]).cast("int")

    def follow(done: Column, corner: Column) -> Column:
        step = F.get(steps, done["state"] * corners + corner)
        return F.struct(
            F.floor(step / corners).cast("int").alias("state"), (done["index"] * corners + step % corners).cast("long").alias("index")
        )

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    cell = F.array(F.struct(*[c.cast("int").alias(f"c{i}") for i, c in enumerate(cells)]))
    levels = lambda cell: F.array(*[corner(cell, level) for level in reversed(range(bits))])
    return F.get(F.transform(cell, lambda cell: F.aggregate(levels(cell), start, follow, lambda done: done["index"])), 0)


def _numbers(rows: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as numbers in the same order; of texts, the bytes after those that all of them begin with."""
    texts = [c for c in columns if rows.schema[c].dataType.typeName() == "string"]
    ends = rows.agg(F.lit(0), *[end(F.hex(c)) for c in texts for end in (F.min, F.max)]).first()[1:]
    shared = {c: len(os.path.commonprefix([a or "", b or ""])) // 2 * 2 for c, a, b in zip(texts, ends[::2], ends[1::2], strict=True)}
    digits = 2 * _TEXT_BYTES
    number = lambda c: F.conv(F.rpad(F.substring(F.hex(c), shared[c] + 1, digits), digits, "0"), 16, 10)
    return [(number(c) if c in shared else F.col(c)).cast("double") for c in columns]


def grid_cells(rows: DataFrame, columns: list[str], bits: int = CELL_BITS) -> list[Column]:
    """For each column, the number of the range that its value lies in; ranges hold about equally many rows, nulls come first."""
    numbers = _numbers(rows, columns)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(number, shares) for number in numbers]).first()
    below = lambda number, at: F.size(F.filter(F.lit(at or []).cast("array<double>"), lambda cut: cut < number))
    return [F.when(number.isNull(), 0).otherwise(below(number, at)) for number, at in zip(numbers, cuts, strict=True)]


def curve_shards(rows: DataFrame, columns: list[str], shards: int, ties: list[str], bits: int = CELL_BITS) -> DataFrame:
    """`rows` with `curve`, `shard` from 0 and `slot`, the row's place in its shard; columns with these names are replaced.

    Shards follow each other on the Hilbert curve through `columns` (numbers,
    timestamps or texts) and differ by one row at most; with fewer rows than shards
    some stay empty. Rows of one cell are ordered by `ties`, which should tell
    rows apart, so that even a cell with most rows is cut and sorted by many
    tasks. Nulls count as the least value. All rows are kept, repeated ones
    too; an empty table gives an empty one.
    """
    curve = curve_index(grid_cells(rows, columns, bits), bits)
    order = [f"tie{i}" for i in range(len(ties))]
    placed = rows.select(F.struct(*rows.columns).alias("row"), curve.alias("curve"), *[F.col(c).alias(o) for c, o in zip(ties, order, strict=True)])
    placed = numbered(placed, *[F.col(c) for c in ("curve", *order)])
    total = F.lit(placed.count())
    div = lambda a, b: F.call_function("div", a, b)
    shard = div(F.col("position") * shards, total)
    slot = F.col("position") - div(shard * total + (shards - 1), F.lit(shards))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("curve", "shard", "slot")]
    return placed.select(*kept, "curve", shard.cast("int").alias("shard"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `curve_shards` as Parquet, a folder with one sorted file for each shard."""
    shards = (sharded.agg(F.max("shard")).first()[0] or 0) + 1
    sharded.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
