"""Where and how long the signal model can be trusted: error by tower distance and by age,
and ranges that should hold a cell's real signal."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsignal.operators.cells import CELL, FEATURES, LABEL, exact_quantiles, split_draw
from hexsignal.operators.history import monday, utc_date
from hexsignal.operators.model import BoostParams, predict, train_regressor

BAND_M = 500


def _errors() -> list:
    """Error measures of ``prediction`` against ``actual``; NULL without rows that have both."""
    error = F.col("prediction") - F.col("actual")
    return [F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("mean_error")]


def error_by_distance(scored: DataFrame, width_m: int = BAND_M) -> DataFrame:
    """Error of scored cells per band of distance to the nearest tower; cells without a distance form one band."""
    band = (F.floor(F.col("avg_distance_to_nearest_tower") / width_m) * width_m).cast("long")
    return scored.select(band.alias("from_m"), "prediction", F.col(LABEL).alias("actual")).groupBy("from_m").agg(
        F.count(F.lit(1)).alias("n_cells"), *_errors())


def model_aging(known: DataFrame, readings: DataFrame, cutoff: dt.date, params: BoostParams = BoostParams()) -> DataFrame:
    """Weekly error, after ``cutoff``, of a model fitted on the cells known by then.

    ``known`` has those cells with their features and label, ``readings`` all readings with
    their cell. Weeks without readings have no row; cells not known then are only counted.
    """
    since = readings.select(CELL, "rsrp", monday(utc_date(F.col("timestamp"))).alias("week_start")).where(
        F.col("week_start") >= F.lit(cutoff))
    weekly = since.groupBy("week_start", CELL).agg(F.avg("rsrp").alias("actual"))
    mean = known.agg(F.avg(LABEL)).first()[0]
    if mean is None:
        scored = known.select(CELL, F.lit(None).cast("double").alias("prediction"))
    else:
        scored = predict(train_regressor(known, params=params), known).select(CELL, "prediction")
    met = F.col("prediction").isNotNull()
    plain = F.when(met, F.lit(mean).cast("double") - F.col("actual"))
    return weekly.join(scored, CELL, "left").groupBy("week_start").agg(
        F.count_if(met).alias("n_cells"), F.count_if(~met).alias("n_new_cells"), *_errors(),
        F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"))


#: For the size of errors a few shallow trees do: it depends on little more than readings and distance.
SIZE_PARAMS = BoostParams(rounds=40, step_size=0.05, max_depth=3)
#: Half width of a range where no cell tells how large errors are.
UNKNOWN_HALF_WIDTH_DBM = 20.0


def prediction_ranges(cells: DataFrame, unseen: DataFrame, model: PipelineModel, share: float = 0.9,
                      params: BoostParams = SIZE_PARAMS) -> DataFrame:
    """A range around each cell's prediction that holds the signal of an unseen cell with probability ``share``.

    ``unseen`` are cells with labels that the model was not fitted on, and that nobody measures
    the ranges with. One half of them, by a hash of the id, teaches how large errors are for
    which features. The other half tells how many times that size covers the wanted share.
    """
    half = split_draw(F.col(CELL), "range") < 0.5
    errors = predict(model, unseen).withColumn("size", F.abs(F.col("prediction") - F.col(LABEL))).select(
        CELL, *FEATURES, "size", half.alias("teaches")).checkpoint()
    scored = predict(model, cells)
    typical = errors.where("teaches").agg(F.avg("size")).first()[0]
    if typical:
        sizes = train_regressor(errors.where("teaches"), label="size", params=params)
        expected = F.greatest("expected", F.lit(typical / 4))
        with_size = predict(sizes, errors.where("not teaches")).withColumnRenamed("prediction", "expected")
        # One more cell than there are, as the cell to come counts too.
        n = with_size.count()
        times = exact_quantiles(with_size.select((F.col("size") / expected).alias("times")), "times", (min(1.0, share * (n + 1) / max(n, 1)),))[0]
        scored = predict(sizes, scored.withColumnRenamed("prediction", "signal")).withColumnRenamed("prediction", "expected")
        width = expected * F.lit(times) if times is not None else F.lit(UNKNOWN_HALF_WIDTH_DBM)
    else:
        scored, width = scored.withColumnRenamed("prediction", "signal"), F.lit(UNKNOWN_HALF_WIDTH_DBM)
    return scored.select(CELL, "split", F.col(LABEL).alias("actual_rsrp"), F.col("signal").alias("prediction"),
                         (F.col("signal") - width).alias("low_rsrp"), (F.col("signal") + width).alias("high_rsrp"))
