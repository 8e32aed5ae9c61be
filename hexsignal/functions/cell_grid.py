"""How H3 cells lie on the grid: validity, parents, centres and neighbours.

Validity and parents are read off the bits of an id with built-in expressions. An id holds
its resolution in bits 52-55, its base cell in bits 45-51 and a digit of three bits for
each of 15 resolutions below; digits finer than the cell's own resolution are 7.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsignal.functions import icosa as I
from hexsignal.functions.hexgrid import cell_ring, with_cell_ids

FINEST = 15


def _finer_digits(resolution: int) -> int:
    """Bits of all digits finer than a resolution."""
    return (1 << (3 * (FINEST - resolution))) - 1


def cell_parent(cell: Column, resolution: int) -> Column:
    """Id of the cell at a coarser ``resolution`` that holds this one by the id hierarchy."""
    without = cell.bitwiseAND(F.lit(~(15 << 52)))
    return without.bitwiseOR(F.lit(resolution << 52 | _finer_digits(resolution)))


def is_cell(cell: Column, resolution: int) -> Column:
    """Whether an integer is the id of an H3 cell of this resolution; false for NULL."""
    base = F.shiftright(cell, 45).bitwiseAND(127)
    digits = [F.shiftright(cell, 3 * (FINEST - r)).bitwiseAND(7) for r in range(1, resolution + 1)]
    # A pentagon has no cells in the direction of digit 1: its first digit but 0 is another.
    first = F.coalesce(*[F.when(d != 0, d) for d in digits], F.lit(0)) if digits else F.lit(0)
    valid = ((F.shiftright(cell, 52) == (1 << 7 | resolution)) & (base < I.NUM_BASE_CELLS)
             & (cell.bitwiseAND(_finer_digits(resolution)) == _finer_digits(resolution))
             & ~(base.isin(*sorted(I.PENTAGONS)) & (first == 1)))
    for d in digits:
        valid = valid & (d != 7)
    return F.coalesce(valid, F.lit(False))


@F.pandas_udf(T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]))
def cell_centre(cells: pd.Series) -> pd.DataFrame:
    """Centre of each cell in degrees, for valid ids."""
    return pd.DataFrame(dict(zip(("latitude", "longitude"), I.cell_centres(cells.to_numpy("int64")))))


def _vector(lat: Column, lng: Column) -> list[Column]:
    lat, lng = F.radians(lat), F.radians(lng)
    return [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]


def neighbours(cells: DataFrame, cell: str = "h3_index", resolution: int = 10) -> DataFrame:
    """(``cell``, neighbour) for each cell of the grid that shares an edge with a given one.

    The centre of a cell, mirrored at the middle of one of its edges, lies in the cell
    beyond that edge. That holds across the borders of base cells and around pentagons.
    """
    ring = F.col("ring")
    edges = cells.select(cell, cell_ring(cell).alias("ring"), cell_centre(cell).alias("centre")).select(
        cell, "centre", F.explode(F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"),
                                               F.slice(ring, 2, F.size(ring) - 1).alias("b"))).alias("edge"))
    centre = _vector(F.col("centre.latitude"), F.col("centre.longitude"))
    ends = [_vector(F.col("edge")[k][1], F.col("edge")[k][0]) for k in ("a", "b")]
    x, y, z = [a + b - c for a, b, c in zip(*ends, centre)]
    beyond = edges.select(cell, x.alias("x"), y.alias("y"), z.alias("z")).select(
        cell, F.degrees(F.atan2("z", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))).alias("latitude"),
        F.degrees(F.atan2("y", "x")).alias("longitude"))
    return with_cell_ids(beyond, out="neighbour", resolution=resolution).select(cell, "neighbour").distinct()
