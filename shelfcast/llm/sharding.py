"""Shards of equal row counts, cut from rows that a Hilbert curve has put in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.llm.common import small_side, stored
from shelfcast.operators.ranking import numbered


def _turned(value: int, by: int, width: int) -> int:
    """``value`` of ``width`` bits rotated left."""
    by %= width
    return (value << by | value >> (width - by)) & ((1 << width) - 1)


def curve_steps(dimensions: int) -> list[tuple[int, int]]:
    """(part, next state) for each state and corner of the cube, at place ``state * 2**dimensions + corner``.

    A cube is cut in half along each dimension. ``corner`` has one bit per dimension and
    names the half-size cube a point lies in, ``part`` is the place of that cube on
    the curve, and the next state says how the curve is turned and mirrored inside it.
    """
    corners = 1 << dimensions
    steps = []
    for state in range(dimensions * corners):
        entry, turn = state % corners, state // corners
        for corner in range(corners):
            gray = _turned(corner ^ entry, -(turn + 1), dimensions)
            part = 0
            while gray:
                part ^= gray
                gray >>= 1
            first = (part - 1) // 2 * 2 if part else 0
            opening = first ^ first >> 1
            even = part - 1 if part and part % 2 == 0 else part
            direction = 0 if part == 0 else (even ^ even + 1).bit_length() - 1
            next_entry = entry ^ _turned(opening, turn + 1, dimensions)
            steps.append((part, (turn + direction + 1) % dimensions * corners + next_entry))
    return steps


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with the given coordinates, each of ``bits`` bits."""
    n = len(cells)
    table = F.array(*[F.lit(part << 16 | state) for part, state in curve_steps(n)])

    def deeper(at: Column, level: Column) -> Column:
        corner = F.lit(0)
        for i, cell in enumerate(cells):
            corner = corner + F.expr(f"shiftleft(1, {i})") * F.getbit(cell.cast("long"), level).cast("int")
        step = F.get(table, at["state"] * (1 << n) + corner)
        return F.struct((at["index"] * (1 << n) + F.shiftright(step, 16)).alias("index"), step.bitwiseAND(F.lit(0xFFFF)).alias("state"))

    levels = F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1))
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(levels, start, deeper, lambda at: at["index"])


def _quantised(rows: DataFrame, dimensions: list[str], bits: int) -> tuple[DataFrame, list[str]]:
    """``rows`` with one cell number per dimension, growing with its value; null lies in the first cell.

    Numbers are cut at quantiles, so that cells hold similar shares of the rows. Other
    values are spread evenly over the cells by their rank among the distinct ones.
    """
    numbers = [d for d in dimensions if isinstance(rows.schema[d].dataType, NumericType)]
    cells = {d: f"_cell{i}" for i, d in enumerate(dimensions)}
    if numbers:
        shares = [i / (1 << bits) for i in range(1, 1 << bits)]
        cuts = rows.agg(*[F.percentile_approx(d, shares).alias(f"_cuts{cells[d]}") for d in numbers])
        rows = rows.join(F.broadcast(cuts), how="cross")  # a single row
        for d in numbers:
            below = F.size(F.filter(f"_cuts{cells[d]}", lambda cut: cut < F.col(d)))
            rows = rows.withColumn(cells[d], F.when(F.col(d).isNull() | F.col(f"_cuts{cells[d]}").isNull(), 0).otherwise(below)).drop(f"_cuts{cells[d]}")
    for d in dimensions:
        if d not in numbers:
            values = numbered(rows.where(F.col(d).isNotNull()).select(F.col(d).alias("_value")).distinct(), ["_value"], "_rank")
            code = F.expr(f"_rank * {1 << bits} div {max(values.count(), 1)}").cast("int")
            coded = values.select("_value", code.alias("_code"))
            rows = rows.join(small_side(coded), F.col(d) == F.col("_value"), "left").withColumn(cells[d], F.coalesce("_code", F.lit(0))).drop("_value", "_code")
    return rows, list(cells.values())


def hilbert_shards(rows: DataFrame, dimensions: list[str], ties: list[str], shards: int = 16, bits: int = 5) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard from 0.

    Rows are put in the order of a Hilbert curve through the space of ``dimensions``, each
    cut into 2**``bits`` cells, and the order is cut into runs whose lengths differ by
    one at most. A shard therefore covers a narrow range of every dimension, and a filter
    on any of them skips most shards by their minimum and maximum. Rows of one cell are
    ordered by ``ties``, which should tell rows apart; equal rows may swap places.
    Nulls count as the smallest value. Pass narrow rows, without texts: they are
    written twice and sorted. An empty table stays empty; with fewer rows than shards, some
    shards are empty. Columns named shard or slot are replaced.
    """
    if len(dimensions) * bits > 62 or len(dimensions) > 6:
        raise ValueError("at most 6 dimensions, and 62 bits together")
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed, cells = _quantised(stored(rows, "shard-rows"), dimensions, bits)
    placed = placed.withColumn("_curve", curve_index([F.col(c) for c in cells], bits)).drop(*cells)
    placed = numbered(placed, ["_curve", *ties], "_place")
    total = placed.count()
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        *names, F.col("shard").cast("int").alias("shard"), (F.col("_place") - first).cast("long").alias("slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write the output of ``hilbert_shards``, or a join with it, as one Parquet folder per shard, rows in slot order.

    Large shards are cut into several files, written by several tasks.
    """
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
