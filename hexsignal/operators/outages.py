"""What the failure of a tower would do to coverage."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsignal.operators.areas import WEAK_DBM
from hexsignal.operators.cells import CELL, FEATURES, rollup
from hexsignal.operators.model import predict
from hexsignal.operators.readings import model_inputs
from hexsignal.operators.spatial import DEFAULT_RADIUS_M, with_near_sites


def cells_without_towers(readings: DataFrame, sites: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(tower_id, h3_index, features): each cell that a tower matters to, as it would be without that tower.

    A tower matters to a cell if it is the nearest one of a reading there, or within the
    radius. All readings of such a cell are rolled up anew, once per tower that matters,
    each with its next tower in place of the missing one. Towers that matter to a cell are
    few, however many readings it holds.
    """
    ids = F.transform(F.filter("near", lambda t: t["distance_m"] <= radius_m), lambda t: t["tower_id"])
    near = with_near_sites(readings, sites, radius_m, k=2).where("near is not null").select(
        *readings.columns, F.slice(F.array_sort("near"), 1, 2).alias("two"), ids.alias("in_range")).checkpoint()
    matter = near.select(CELL, F.explode(F.array_union("in_range", F.array(F.col("two")[0]["tower_id"]))).alias("tower_id")).distinct()
    first = F.col("two")[0]
    left = F.when(first["tower_id"] == F.col("tower_id"), F.get("two", F.lit(1))).otherwise(first)
    count = F.size("in_range") - F.array_contains("in_range", F.col("tower_id")).cast("int")
    without = near.join(matter, CELL).select(
        "tower_id", *readings.columns, left.alias("next"), count.cast("long").alias("tower_count_within_500m")).select(
        "*", F.col("next.distance_m").alias("distance_to_nearest_tower"), F.col("next.tower_id").alias("nearest_tower_id"),
        F.col("next.tower_type").alias("nearest_tower_type"), F.col("next.freq_band").alias("nearest_tower_freq_band"))
    return rollup(model_inputs(without, ["tower_id", "latitude", "longitude", "timestamp"]), "tower_id", CELL).select(
        "tower_id", CELL, *FEATURES)


def tower_outage_impact(cells: DataFrame, without: DataFrame, sites: DataFrame, model: PipelineModel,
                        weak_below: float = WEAK_DBM) -> DataFrame:
    """Per tower the cells it matters to, with mean distance and expected signal before and after its failure."""
    now = predict(model, cells).select(CELL, F.col("avg_distance_to_nearest_tower").alias("distance"), F.col("prediction").alias("signal"))
    then = predict(model, without).select("tower_id", CELL, "avg_distance_to_nearest_tower", "prediction")
    newly_weak = (F.col("prediction") < weak_below) & (F.col("signal") >= weak_below)
    impact = then.join(now, CELL).groupBy("tower_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("distance").alias("distance_m"),
        F.avg("avg_distance_to_nearest_tower").alias("distance_without_m"),
        F.avg(F.col("prediction") - F.col("signal")).alias("change_db"), F.count_if(newly_weak).alias("n_new_weak_cells"))
    return sites.select("tower_id").join(impact, "tower_id", "left").select(
        "tower_id", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"), "distance_m", "distance_without_m",
        "change_db", F.coalesce("n_new_weak_cells", F.lit(0)).cast("long").alias("n_new_weak_cells"))
