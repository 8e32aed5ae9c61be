"""Where to build new towers, so that every cell with weak signal gets one nearby."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsignal.operators.areas import WEAK_DBM
from hexsignal.operators.cells import CELL, LABEL
from hexsignal.operators.spatial import DEFAULT_RADIUS_M, pairs_in_range

_ROW_IN_PARTITION = (1 << 33) - 1


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with each row's place in the given order, from 1, without gathering the rows in one task.

    ``order`` must leave no ties. Only row counts per partition are added up in one place.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), place.alias("_place")).checkpoint()
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return parts.join(F.broadcast(starts), "_part").select((F.col("_before") + F.col("_place") + 1).alias(name), *df.columns)


def plan_sites(cells: DataFrame, weak_below: float = WEAK_DBM, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Sites for new towers, the most useful first, until each weak cell has one within ``radius_m``.

    Every weak cell is a possible site. The plan is that of choosing one site after another,
    each time the one that reaches most weak cells still without a site (then the lowest id).
    Sites that reach no cell in common don't affect each other. So each round chooses at
    once all sites that come first at every cell they reach. Reaching fewer cells than
    before is the only way a site can change, hence the order of choice is that of
    (most new cells, lowest id) over all rounds.
    """
    weak = cells.where(F.col(LABEL) < weak_below).select(CELL, "latitude", "longitude", "measurement_count").checkpoint()
    reach = (pairs_in_range(weak, CELL, radius_m).withColumnsRenamed({CELL: "site", "near": CELL})
             .join(weak.select(CELL, "measurement_count"), CELL).checkpoint())
    rounds = []
    while not rounds or not reach.isEmpty():
        gain = reach.groupBy("site").agg(F.count(F.lit(1)).alias("n"), F.sum("measurement_count").alias("m"))
        first = F.min(F.struct((-F.col("n")).alias("rank"), "site", "m")).alias("first")
        best = reach.select("site", CELL).join(gain, "site").groupBy(CELL).agg(first)
        chosen = (best.groupBy("first").agg(F.count(F.lit(1)).alias("n_new_cells")).where(F.col("n_new_cells") == -F.col("first.rank"))
                  .select(F.col("first.site").alias("site"), "n_new_cells", F.col("first.m").alias("new_measurement_count"))).checkpoint()
        rounds.append(chosen)
        covered = reach.join(chosen, "site", "left_semi").select(CELL).distinct()
        reach = reach.join(covered, CELL, "left_anti").checkpoint()
    sites = reduce(DataFrame.union, rounds).withColumnRenamed("site", CELL)
    placed = sites.join(weak.select(CELL, "latitude", "longitude"), CELL).select(
        CELL, "latitude", "longitude", "n_new_cells", "new_measurement_count")
    return numbered(placed, "site_rank", F.col("n_new_cells").desc(), F.col(CELL).asc())
