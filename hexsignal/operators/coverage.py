"""Coverage-map jobs: the per-cell view behind the map, its summaries, the
display rounding and decoding, prediction errors, colour scaling and export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import cell_id_to_hex, cell_ring
from hexsignal.operators.cells import CELL, FEATURES, LABEL
from hexsignal.operators.readings import label_of

VIEW_FEATURES = [f for f in FEATURES if f not in ("avg_hour_of_day", "avg_day_of_week")]
VIEW_COLUMNS = [CELL, *VIEW_FEATURES, "actual_rsrp", "split", "predicted_rsrp"]

# Display labels of the category codes on the map.
NETWORK_TYPE_LABELS = {0: "LTE", 1: "NR (5G)", 2: "UMTS", 3: "HSPAP", 4: "HSPA"}
TOWER_TYPE_LABELS = {0: "Macro", 1: "Small Cell"}
FREQ_BAND_LABELS = {0: "n71", 1: "B66", 2: "n41", 3: "B2"}

DEFAULT_SIGNAL_RANGE = (-120.0, -60.0)
ERROR_BANDS = (3.0, 6.0)


def coverage_view(features: DataFrame, labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every feature row with its actual signal, split and prediction where they exist."""
    return (features.select(CELL, *VIEW_FEATURES)
            .join(labels.select(CELL, F.col(LABEL).alias("actual_rsrp"), "split"), CELL, "left")
            .join(predictions.select(CELL, F.col("prediction").alias("predicted_rsrp")), CELL, "left")
            .select(*VIEW_COLUMNS))


def unscored_cells(view: DataFrame) -> DataFrame:
    return view.where(F.col("predicted_rsrp").isNull()).select(CELL, "split")


def round_half_away(c: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, halves away from zero; NULL stays NULL."""
    return F.round(c, scale)


def merge_predictions(view: DataFrame, fresh: DataFrame, score: str = "score") -> DataFrame:
    """Fill missing predictions from fresh scores (at 2 decimals); existing
    predictions are never replaced and a NULL score changes nothing."""
    joined = view.select(CELL, "predicted_rsrp").join(fresh.select(CELL, score), CELL, "left")
    new = round_half_away(F.col(score), 2)
    filled = F.col("predicted_rsrp").isNull() & new.isNotNull()
    return joined.select(CELL, F.coalesce("predicted_rsrp", new).alias("predicted_rsrp"),
                         filled.alias("filled"))


def lookup_cells(view: DataFrame, requested_cells: DataFrame) -> DataFrame:
    """View rows of the cells named at least once in ``requested_cells``."""
    wanted = requested_cells.where(F.col(CELL).isNotNull()).select(CELL)
    return view.join(wanted, CELL, "left_semi")


def display_values(view: DataFrame) -> DataFrame:
    """Actual and predicted signal at 2 decimals, as the map receives them."""
    return view.select(CELL, "split", round_half_away(F.col("actual_rsrp"), 2).alias("actual"),
                       round_half_away(F.col("predicted_rsrp"), 2).alias("predicted"))


def prediction_errors(view: DataFrame, bands=ERROR_BANDS) -> DataFrame:
    """Predicted minus actual (2 decimals) and its band: good, warn or bad."""
    shown = display_values(view)
    err = round_half_away(F.col("predicted") - F.col("actual"), 2)
    size = F.abs(err)
    band = (F.when(err.isNull(), F.lit(None).cast("string"))
            .when(size < bands[0], "good").when(size < bands[1], "warn").otherwise("bad"))
    return shown.select(CELL, err.alias("error"), band.alias("band"))


def error_band_counts(errors: DataFrame) -> DataFrame:
    counts = errors.where(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    bands = errors.sparkSession.createDataFrame([("good",), ("warn",), ("bad",)], "band string")
    return (bands.join(counts, "band", "left")
            .select("band", F.coalesce("n", F.lit(0)).cast("long").alias("n_cells")))


def signal_range(view: DataFrame, default=DEFAULT_SIGNAL_RANGE) -> DataFrame:
    """Lowest and highest displayed actual signal, or the default range."""
    actual = round_half_away(F.col("actual_rsrp"), 2)
    lo, hi = F.min(actual), F.max(actual)
    none = F.count(actual) == 0
    return view.agg(F.when(none, F.lit(default[0])).otherwise(lo).cast("double").alias("lo"),
                    F.when(none, F.lit(default[1])).otherwise(hi).cast("double").alias("hi"))


def scale_signal(view: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Map colour scale (0-1), bar height and percentages of -120..-60 dBm.

    ``bounds`` is the one-row output of :func:`signal_range`; it is joined as a
    broadcast single row.
    """
    rng = signal_range(view) if bounds is None else bounds
    shown = display_values(view).join(F.broadcast(rng))
    width = F.col("hi") - F.col("lo")
    v = F.coalesce("predicted", "actual")
    flat = width == 0
    scaled = F.when(flat | v.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (v - F.col("lo")) / width)))
    height = (F.when(flat, F.lit(None).cast("double"))
              .when(F.col("predicted").isNull(), F.lit(0.0))
              .otherwise(50.0 * F.greatest(F.lit(0.0), (F.col("predicted") - F.col("lo")) / width)))

    def pct(c):
        # greatest and least skip NULLs, so a missing value is kept NULL explicitly
        return F.when(c.isNotNull(), F.least(F.lit(100.0), F.greatest(F.lit(0.0), (c + 120.0) / 60.0 * 100.0)))

    return shown.select(CELL, scaled.alias("scaled"), height.alias("height"),
                        pct(F.col("actual")).alias("actual_pct"),
                        pct(F.col("predicted")).alias("predicted_pct"))


def coverage_counts(view: DataFrame) -> DataFrame:
    pred = F.col("predicted_rsrp").isNotNull()
    return view.agg(
        F.count(F.lit(1)).cast("long").alias("total_cells"),
        F.count_if(pred).cast("long").alias("predicted_cells"),
        F.count_if(~pred).cast("long").alias("unpredicted_cells"),
        F.count_if(F.col("split") == "train").cast("long").alias("train_cells"),
        F.count_if(F.col("split") == "holdout").cast("long").alias("holdout_cells"),
    )


def _error_summary(by):
    diff = F.col("predicted") - F.col("actual")
    return [
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg("actual").alias("avg_actual"),
        F.avg("predicted").alias("avg_predicted"),
    ]


def coverage_metrics(view: DataFrame, by=()) -> DataFrame:
    """Error summary of displayed values over cells having both; no rows gives
    n 0 and NULL metrics (or no group when grouped)."""
    both = display_values(view).where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    if by:
        return both.groupBy(*by).agg(*_error_summary(by))
    return both.agg(*_error_summary(by))


def regression_metrics(df: DataFrame, label: str = LABEL, prediction: str = "prediction",
                       by=()) -> DataFrame:
    """RMSE, MAE and R² = 1 - SSE/SST over rows having both values.

    One pass: SST is n·var_pop(label).  R² is NULL when SST is 0; with no rows
    n is 0 and the rest NULL.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    diff = F.col(prediction) - F.col(label)
    sse = F.sum(diff * diff)
    sst = F.var_pop(label) * F.count(F.lit(1))
    aggs = [F.count(F.lit(1)).cast("long").alias("n"),
            F.sqrt(F.avg(diff * diff)).alias("rmse"),
            F.avg(F.abs(diff)).alias("mae"),
            F.when(sst > 0, 1 - sse / sst).alias("r2")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def prediction_summary(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    both = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("n_hexes"),
        F.avg(label).alias("avg_actual_rsrp"),
        F.avg(prediction).alias("avg_predicted_rsrp"),
        F.avg(F.when(both, F.abs(F.col(label) - F.col(prediction)))).alias("avg_abs_error"),
    )


def compare_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(CELL, LABEL, "prediction", "avg_distance_to_nearest_tower",
                         "dominant_network_type_enc")


def decode_cell_categories(cells: DataFrame) -> DataFrame:
    return cells.select(
        CELL,
        label_of(F.col("dominant_tower_type_enc"), TOWER_TYPE_LABELS).alias("tower_type"),
        label_of(F.col("dominant_freq_band_enc"), FREQ_BAND_LABELS).alias("freq_band"),
        label_of(F.col("dominant_network_type_enc"), NETWORK_TYPE_LABELS).alias("network_type"),
    )


def round_measures(cells: DataFrame) -> DataFrame:
    return cells.select(
        CELL,
        round_half_away(F.col("avg_distance_to_nearest_tower"), 1).alias("avg_distance_to_nearest_tower"),
        round_half_away(F.col("avg_tower_count_within_500m"), 1).alias("avg_tower_count_within_500m"),
        round_half_away(F.col("avg_wifi_rssi"), 1).alias("avg_wifi_rssi"),
        round_half_away(F.col(LABEL), 2).alias(LABEL),
    )


EXPORT_COLUMNS = [
    "h3_hex", "boundary", "latitude", "longitude", "avg_distance_to_nearest_tower",
    "avg_tower_count_within_500m", "avg_wifi_rssi", "measurement_count", "actual_rsrp",
    "predicted_rsrp", "split", "tower_type", "freq_band", "network_type",
]


def coverage_records(view: DataFrame) -> DataFrame:
    """One map record per cell: hex id, outline ring, rounded measures, decoded labels."""
    return view.select(
        cell_id_to_hex(CELL).alias("h3_hex"),
        cell_ring(F.col(CELL)).alias("boundary"),
        "latitude", "longitude",
        round_half_away(F.col("avg_distance_to_nearest_tower"), 1).alias("avg_distance_to_nearest_tower"),
        round_half_away(F.col("avg_tower_count_within_500m"), 1).alias("avg_tower_count_within_500m"),
        round_half_away(F.col("avg_wifi_rssi"), 1).alias("avg_wifi_rssi"),
        "measurement_count",
        round_half_away(F.col("actual_rsrp"), 2).alias("actual_rsrp"),
        round_half_away(F.col("predicted_rsrp"), 2).alias("predicted_rsrp"),
        "split",
        label_of(F.col("dominant_tower_type_enc"), TOWER_TYPE_LABELS).alias("tower_type"),
        label_of(F.col("dominant_freq_band_enc"), FREQ_BAND_LABELS).alias("freq_band"),
        label_of(F.col("dominant_network_type_enc"), NETWORK_TYPE_LABELS).alias("network_type"),
    )


def export_coverage(view: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per cell (NULLs as explicit nulls) and read it back."""
    records = coverage_records(view)
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return view.sparkSession.read.schema(records.schema).json(path)
