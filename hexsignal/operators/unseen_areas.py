"""How well signal can be predicted where nobody has measured: validation that leaves out
whole neighbourhoods, and estimates from position and towers alone."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsignal.functions.cell_grid import cell_centre, cell_parent, is_cell
from hexsignal.operators.cells import CELL, FEATURES, LABEL, SPLIT_SEED
from hexsignal.operators.model import BoostParams, predict, train_regressor
from hexsignal.operators.readings import FREQ_BAND_CODES, TOWER_TYPE_CODES, code_of
from hexsignal.operators.spatial import with_tower_columns

AREA_RESOLUTION = 8
FOLDS = 5


def area_fold(cell: Column, folds: int = FOLDS, resolution: int = AREA_RESOLUTION, seed: int = SPLIT_SEED) -> Column:
    """Fold of a cell, from 0 on. All cells with one parent at ``resolution`` share it."""
    digest = F.md5(F.concat(cell_parent(cell, resolution).cast("string"), F.lit(f":{seed}")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def spatial_validation(cells: DataFrame, params: BoostParams = BoostParams(), folds: int = FOLDS) -> DataFrame:
    """Error of the model in each fold of areas when fitted on the other folds only.

    baseline_rmse is the error of predicting the other folds' mean label. Fits nothing, and
    gives NULL errors, where the other folds have no cells. Registers no model.
    """
    rows = cells.select(CELL, LABEL, *FEATURES, area_fold(F.col(CELL), folds).alias("fold")).checkpoint()
    # One row per fold.
    held = {r.fold: (r.n, r.total) for r in rows.groupBy("fold").agg(F.count(LABEL).alias("n"), F.sum(LABEL).alias("total")).collect()}

    def scored(fold: int) -> DataFrame:
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        n = sum(c for f, (c, _) in held.items() if f != fold)
        if not n:
            return own.select("fold", LABEL, *[F.lit(None).cast("double").alias(c) for c in ("prediction", "mean")])
        mean = sum(total for f, (_, total) in held.items() if f != fold) / n
        return predict(train_regressor(others, params=params), own).select("fold", LABEL, "prediction", F.lit(mean).alias("mean"))

    if not held:
        return rows.groupBy("fold").agg(*[F.count(F.lit(1)).alias("n_cells")], *[
            F.avg(LABEL).alias(c) for c in ("rmse", "mae", "baseline_rmse")])
    # The fits are many short jobs, which fill the cluster only side by side.
    with ThreadPool(len(held)) as pool:
        parts = pool.map(inheritable_thread_target(cells.sparkSession)(scored), sorted(held))
    error, plain = F.col("prediction") - F.col(LABEL), F.col("mean") - F.col(LABEL)
    return reduce(DataFrame.unionByName, parts).groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"))


PLACE_FEATURES = ["latitude", "longitude", "distance_to_nearest_tower", "tower_count_within_500m",
                  "nearest_tower_type_enc", "nearest_tower_freq_band_enc"]
PLACE_PARAMS = BoostParams(rounds=60, step_size=0.08)
#: Estimates stay within the range of labels that the model has seen, widened by so many dBm.
MARGIN_DBM = 10.0


def described_places(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Cells with their centre and what is known of the towers around it."""
    placed = cells.withColumn("centre", cell_centre(CELL)).select(*cells.columns, "centre.latitude", "centre.longitude")
    return with_tower_columns(placed, sites).select(
        *cells.columns, "latitude", "longitude", "distance_to_nearest_tower", "tower_count_within_500m",
        code_of(F.col("nearest_tower_type"), TOWER_TYPE_CODES).alias("nearest_tower_type_enc"),
        code_of(F.col("nearest_tower_freq_band"), FREQ_BAND_CODES).alias("nearest_tower_freq_band_enc"))


def predict_unmeasured_cells(labels: DataFrame, requested: DataFrame, sites: DataFrame,
                             params: BoostParams = PLACE_PARAMS, resolution: int = 10) -> DataFrame:
    """Estimated signal of requested cells without readings, and of holdout cells to check against.

    ``labels`` has every measured cell with its split, ``requested`` cell ids of any quality.
    The model is fitted on training cells and sees only their place. Without any, estimates are NULL.
    """
    new = (requested.select(CELL).where(is_cell(F.col(CELL), resolution)).distinct().join(labels, CELL, "left_anti")
           .select(CELL, F.lit(None).cast("double").alias(LABEL), F.lit("requested").alias("split")))
    places = described_places(labels.select(CELL, LABEL, "split").unionByName(new), sites).checkpoint()
    train, rest = places.where("split = 'train'"), places.where("split <> 'train'")
    low, high = train.agg(F.min(LABEL), F.max(LABEL)).first()
    if low is None:
        scored = rest.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = predict(train_regressor(train, PLACE_FEATURES, params=params), rest)
    bounded = F.greatest(F.lit(low).cast("double") - MARGIN_DBM, F.least(F.lit(high).cast("double") + MARGIN_DBM, "prediction"))
    return scored.select(CELL, *PLACE_FEATURES, F.col(LABEL).alias("actual_rsrp"), bounded.alias("prediction"))
