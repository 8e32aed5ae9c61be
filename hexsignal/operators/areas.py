"""Coverage by area: connected gaps of weak signal, roll-ups to coarser cells, and areas
large enough that no single device can be recognised in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsignal.functions.cell_grid import cell_parent, neighbours
from hexsignal.operators.cells import CELL, LABEL
from hexsignal.operators.components import components

#: Below this mean signal a cell is weak: the lowest quarter of the map's -120 to -60 dBm scale.
WEAK_DBM = -105.0


def gap_cells(cells: DataFrame, weak_below: float = WEAK_DBM) -> DataFrame:
    """(h3_index, gap_id) of every weak cell.

    A gap is a largest set of weak cells that are connected through shared edges; its id is
    the lowest cell id in it. Cells without readings connect nothing.
    """
    weak = cells.where(F.col(LABEL) < weak_below).select(CELL).checkpoint()
    # Each pair of neighbours is found from both sides; one is enough.
    pairs = neighbours(weak).where(F.col("neighbour") < F.col(CELL))
    edges = pairs.join(weak.select(F.col(CELL).alias("neighbour")), "neighbour").select(
        F.col(CELL).alias("u"), F.col("neighbour").alias("v"))
    found = components(edges)
    return weak.join(found, F.col(CELL) == F.col("node"), "left").select(CELL, F.coalesce("root", CELL).alias("gap_id"))


def coverage_gaps(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Size, readings, mean signal and mean tower distance of each gap, from its member cells."""
    return (members.join(cells, CELL).groupBy("gap_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("measurement_count").alias("measurement_count"),
        F.avg(LABEL).alias(LABEL), F.avg("avg_distance_to_nearest_tower").alias("avg_distance_to_nearest_tower")))


def coverage_pyramid(cells: DataFrame, finest: int = 10) -> DataFrame:
    """Measured coverage at every resolution from ``finest`` to 0, each rolled up from the next finer one.

    avg_rsrp is the mean over all readings, min_avg_rsrp the lowest mean of one finest cell.
    """
    level = cells.select(CELL, F.lit(1).cast("long").alias("n_cells"), "measurement_count",
                         (F.col(LABEL) * F.col("measurement_count")).alias("total"), F.col(LABEL).alias("lowest"))
    levels = [level]
    for resolution in range(finest - 1, -1, -1):
        level = level.groupBy(cell_parent(F.col(CELL), resolution).alias(CELL)).agg(
            F.sum("n_cells").alias("n_cells"), F.sum("measurement_count").alias("measurement_count"),
            F.sum("total").alias("total"), F.min("lowest").alias("lowest"))
        levels.append(level)
    return reduce(DataFrame.unionByName, [
        level.select(F.lit(finest - k).alias("resolution"), CELL, "n_cells", "measurement_count",
                     (F.col("total") / F.col("measurement_count")).alias(LABEL), F.col("lowest").alias("min_avg_rsrp"))
        for k, level in enumerate(levels)])


FEWEST_DEVICES = 5


def anonymous_coverage(readings: DataFrame, devices: DataFrame, fewest: int = FEWEST_DEVICES, finest: int = 10) -> DataFrame:
    """Measured coverage per area, each as small as it can be with readings of ``fewest`` devices.

    ``readings`` have a cell and a signal, ``devices`` are pairs (h3_index, device). From the
    finest resolution on, areas with enough devices are released and the cells of all others
    join the next coarser area. Cells that stay short of devices at resolution 0 never appear.
    """
    waiting = devices.select(CELL, "device").distinct().checkpoint()
    released = []
    for resolution in range(finest, -1, -1):
        area = cell_parent(F.col(CELL), resolution)
        # Pairs are distinct per cell; across an area's cells a device still counts once.
        enough = (waiting.select(area.alias("area"), "device").distinct().groupBy("area")
                  .agg(F.count(F.lit(1)).alias("n_devices")).where(F.col("n_devices") >= fewest))
        placed = waiting.withColumn("area", area).join(enough, "area", "left").checkpoint()
        released.append(placed.where("n_devices is not null").select(CELL, "area", "n_devices").distinct()
                        .withColumn("resolution", F.lit(resolution)))
        waiting = placed.where("n_devices is null").select(CELL, "device")
        if waiting.isEmpty():
            break
    cells = readings.groupBy(CELL).agg(F.count(F.lit(1)).alias("n"), F.sum("rsrp").alias("total"))
    return (reduce(DataFrame.unionByName, released).join(cells, CELL).groupBy(F.col("area").alias(CELL), "resolution").agg(
        F.first("n_devices").alias("n_devices"), F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias(LABEL)))
