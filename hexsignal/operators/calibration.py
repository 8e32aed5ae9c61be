"""Mean signal per cell, corrected for handsets that read too high or too low.

Each device has an offset and each cell a level. A cell's level is the mean of its readings
less their devices' offsets. A device's offset is the sum of its readings less their cells'
levels, divided by its number of readings plus ``PRIOR_ROWS``, which keeps devices with few
readings near 0. Together these are one linear equation per device. They are solved by
conjugate gradients, where each round is two joins and two sums over (cell, device) pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsignal.operators.cells import CELL

PRIOR_ROWS = 10.0


def cell_device_sums(readings: DataFrame) -> DataFrame:
    """(h3_index, device, n, total): readings and the sum of their signal per cell and device.

    A missing device id counts as one device. Joins need a value for it, so ids get a prefix here.
    """
    device = F.coalesce(F.concat(F.lit("="), F.col("device")), F.lit("")).alias("device")
    return readings.groupBy(CELL, device).agg(F.count(F.lit(1)).alias("n"), F.sum("rsrp").alias("total"))


def device_offsets(sums: DataFrame, prior_rows: float = PRIOR_ROWS, tolerance_db: float = 1e-3, most_rounds: int = 500) -> DataFrame:
    """(device, n_readings, offset_db) of every device; no offset is off by more than ``tolerance_db``."""
    def cell_part(values: DataFrame) -> DataFrame:
        """Per device the sum, over its readings, of the cell's mean of ``value``."""
        means = sums.join(values, "device").groupBy(CELL).agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
        return sums.join(means, CELL).groupBy("device").agg(F.sum(F.col("n") * F.col("mean")).alias("shared"))

    cells = sums.groupBy(CELL).agg((F.sum("total") / F.sum("n")).alias("mean"))
    rest = F.sum(F.col("total") - F.col("n") * F.col("mean"))
    state = sums.join(cells, CELL).groupBy("device").agg(F.sum("n").alias("n_readings"), rest.alias("rest")).select(
        "device", "n_readings", (F.col("n_readings") + prior_rows).alias("weight"), F.lit(0.0).alias("offset_db"),
        "rest", (F.col("rest") / (F.col("n_readings") + prior_rows)).alias("step")).checkpoint()
    heaviest = state.agg(F.max("weight")).first()[0] or prior_rows
    # The smallest eigenvalue is at least prior_rows, which turns the wanted accuracy into a bound on what is left.
    enough = (tolerance_db * prior_rows) ** 2 / heaviest
    for _ in range(most_rounds):
        moved = state.join(cell_part(state.select("device", F.col("step").alias("value"))), "device").select(
            *state.columns, (F.col("weight") * F.col("step") - F.col("shared")).alias("change")).checkpoint()
        left, along, mixed, squared = moved.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("weight")), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("rest") * F.col("change") / F.col("weight")), F.sum(F.col("change") * F.col("change") / F.col("weight"))).first()
        if not left or left <= enough:
            return state.select("device", "n_readings", "offset_db")
        length = left / along
        turn = max(0.0, left - 2 * length * mixed + length * length * squared) / left
        rest = F.col("rest") - length * F.col("change")
        state = moved.select("device", "n_readings", "weight", (F.col("offset_db") + length * F.col("step")).alias("offset_db"),
                             rest.alias("rest"), (rest / F.col("weight") + turn * F.col("step")).alias("step"))
    raise ArithmeticError(f"device offsets are still off by up to {math.sqrt(left * heaviest) / prior_rows:.3g} dB")


def device_names(offsets: DataFrame) -> DataFrame:
    """``offsets`` with device ids as the readings have them."""
    return offsets.withColumn("device", F.when(F.col("device") != "", F.expr("substring(device, 2)")))


def calibrated_coverage(sums: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per cell its readings, devices, plain mean signal and mean signal without the devices' offsets."""
    own = F.sum(F.col("total") - F.col("n") * F.col("offset_db")) / F.sum("n")
    return sums.join(offsets.select("device", "offset_db"), "device").groupBy(CELL).agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_devices"),
        (F.sum("total") / F.sum("n")).alias("raw_rsrp"), own.alias("calibrated_rsrp"))
