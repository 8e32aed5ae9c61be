"""Named jobs over an input folder.

Each function takes a SparkSession and the folder holding the input tables
(``signal_points``, ``tower_sites``, ``score_requests``, ``model_versions``)
and returns a DataFrame.  Jobs that write tables publish them in a folder that
belongs to the input folder (see :class:`hexsignal.plans.signal_jobs.SignalJobs`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsignal.functions.hexgrid import cell_geojson, cell_id_to_hex, parse_cell_hex, with_cell_ids
from hexsignal.operators import areas as A
from hexsignal.operators import calibration as K
from hexsignal.operators import cells as C
from hexsignal.operators import coverage as V
from hexsignal.operators import history as H
from hexsignal.operators import model as M
from hexsignal.operators import model_quality as MQ
from hexsignal.operators import outages as O
from hexsignal.operators import readings as R
from hexsignal.operators import site_planning as P
from hexsignal.operators import spatial as S
from hexsignal.operators import unseen_areas as U
from hexsignal.plans.signal_jobs import SignalJobs
from hexsignal.sources import tables as TB
from hexsignal.sources.catalog import DEFAULT_SCHEMA, SESSION_CATALOG
from hexsignal.streaming import jobs as STREAM

KEY = R.READING_KEY


def _jobs(spark, folder) -> SignalJobs:
    return SignalJobs(spark, folder)


# -- readings ---------------------------------------------------------------

def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings with a usable signal and position, repeats kept."""
    return _jobs(spark, folder).clean()


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped upload rows with their reason, also written to a quarantine table."""
    jobs = _jobs(spark, folder)
    return jobs.publish("quarantine_readings", jobs.rejected())


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).deduped()


def readings_with_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).with_cells()


def reading_sites_in_range(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    return S.reading_sites_in_range(jobs.deduped(), jobs.sites())


def nearest_site(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).with_towers().select(
        *KEY, "nearest_tower_id", "distance_to_nearest_tower", "nearest_tower_type", "nearest_tower_freq_band")


def sites_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).with_towers().select(*KEY, "tower_count_within_500m")


def rank_sites(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    return S.rank_sites(jobs.deduped(), jobs.sites(), 3)


def encode_reading_categories(spark: SparkSession, folder: str) -> DataFrame:
    e = _jobs(spark, folder).enriched()
    return e.select(*KEY, "network_type_enc", "nearest_tower_type_enc", "nearest_tower_freq_band_enc")


def reading_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return R.reading_time_features(_jobs(spark, folder).deduped())


def fill_reading_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return R.fill_reading_defaults(_jobs(spark, folder).with_towers())


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    e = _jobs(spark, folder).enriched()
    return e.select(*KEY, "rsrp", "h3_index", "distance_to_nearest_tower", "tower_count_within_500m",
                    "network_type_enc", "nearest_tower_type_enc", "nearest_tower_freq_band_enc",
                    "hour_of_day", "day_of_week", "wifi_rssi_filled")


def site_serving_summary(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    e = jobs.enriched().select("h3_index", "rsrp", "nearest_tower_id", "distance_to_nearest_tower")
    return S.site_serving_summary(e, jobs.sites())


def stream_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return STREAM.stream_clean_readings(spark, folder, _jobs(spark, folder).published_path("stream"))


# -- cells --------------------------------------------------------------------

def distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    return C.distinct_cells(_jobs(spark, folder).with_cells())


def approx_distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_distinct_cells(_jobs(spark, folder).with_cells())


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the feature build: raw, clean, deduplicated, cells."""
    jobs = _jobs(spark, folder)
    raw = jobs.raw().agg(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
    clean = jobs.clean().agg(F.lit("clean").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
    dedup = jobs.deduped().agg(F.lit("deduplicated").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
    cells = C.distinct_cells(jobs.with_cells()).select(F.lit("cells").alias("stage"),
                                                       F.col("n_cells").alias("n_rows"))
    return (raw.unionByName(clean).unionByName(dedup).unionByName(cells)
            .select("stage", F.col("n_rows").cast("long")))


def build_signal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature and label row per cell; writes signal_features, signal_observations
    and the tower table."""
    return _jobs(spark, folder).build_signal_features()


def dominant_cell_codes(spark: SparkSession, folder: str) -> DataFrame:
    return C.dominant_cell_codes(_jobs(spark, folder).enriched())


def assign_cell_split(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).assign_cell_split()


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.split_counts(_jobs(spark, folder).labels())


def split_labels(spark: SparkSession, folder: str) -> DataFrame:
    return C.select_split(_jobs(spark, folder).labels(), "train")


def validation_split(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).training_parts()


def describe_label(spark: SparkSession, folder: str) -> DataFrame:
    return C.describe_label(C.select_split(_jobs(spark, folder).labels(), "train"))


def approx_label_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_label_quantiles(_jobs(spark, folder).labels())


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    return C.training_set(C.select_split(jobs.labels(), "train"), jobs.features())


def preview_cells(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n cells with the smallest ids, all columns, in id order."""
    return _jobs(spark, folder).cells().orderBy(C.CELL).limit(n)


def cell_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    cells = _jobs(spark, folder).with_cells().select(C.CELL).where(F.col(C.CELL).isNotNull()).distinct()
    return cells.select(C.CELL, cell_geojson(C.CELL).alias("boundary_geojson"))


_POLYGON = T.StructType([T.StructField("type", T.StringType()),
                         T.StructField("coordinates", T.ArrayType(V.cell_ring.returnType))])


def boundary_rings(spark: SparkSession, folder: str) -> DataFrame:
    geo = cell_boundaries(spark, folder)
    return geo.select(C.CELL, F.from_json("boundary_geojson", _POLYGON)["coordinates"][0].alias("boundary"))


def cell_ids_to_text(spark: SparkSession, folder: str) -> DataFrame:
    cells = _jobs(spark, folder).with_cells().select(C.CELL).where(F.col(C.CELL).isNotNull()).distinct()
    return cells.select(C.CELL, cell_id_to_hex(C.CELL).alias("h3_hex"))


def parse_cell_ids(spark: SparkSession, folder: str) -> DataFrame:
    req = TB.read_requests(spark, folder)
    return req.select("request_id", "position", "h3_hex", parse_cell_hex("h3_hex").alias(C.CELL))


def decode_cell_categories(spark: SparkSession, folder: str) -> DataFrame:
    return V.decode_cell_categories(_jobs(spark, folder).cells())


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    return V.round_measures(_jobs(spark, folder).cells())


def tower_listing(spark: SparkSession, folder: str) -> DataFrame:
    return TB.read_sites(spark, folder).orderBy("tower_id")


# -- areas ------------------------------------------------------------------------

def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Connected areas of weak signal; publishes each weak cell's gap as ``gap_cells``."""
    jobs = _jobs(spark, folder)
    return A.coverage_gaps(jobs.cells(), jobs.publish("gap_cells", A.gap_cells(jobs.cells())))


def coverage_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Measured coverage at every H3 resolution from 10 to 0."""
    return A.coverage_pyramid(_jobs(spark, folder).cells())


def anonymous_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage in areas that hold readings of at least five devices each, published as ``anonymous_coverage``."""
    jobs = _jobs(spark, folder)
    devices = with_cell_ids(R.reading_devices(jobs.raw()))
    return jobs.publish("anonymous_coverage", A.anonymous_coverage(jobs.with_cells(), devices))


def plan_tower_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites for new towers, the most useful first, so that each weak cell gets one within 500 m."""
    return P.plan_sites(_jobs(spark, folder).cells())


def calibrated_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's mean signal as if all handsets read alike; publishes ``device_offsets``."""
    jobs = _jobs(spark, folder)
    sums = K.cell_device_sums(with_cell_ids(R.device_readings(jobs.raw()))).checkpoint()
    offsets = K.device_offsets(sums)
    jobs.publish("device_offsets", K.device_names(offsets))
    return K.calibrated_coverage(sums, offsets)


# -- history ----------------------------------------------------------------------

def cell_signal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's mean signal per week, with the change since its previous measured week."""
    return H.cell_signal_trend(_jobs(spark, folder).with_cells())


def cell_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated occupied cells per day, week and month, from one published sketch per day (``cell_sketches``)."""
    jobs = _jobs(spark, folder)
    return H.cell_sketch_rollup(jobs.publish("cell_sketches", H.daily_cell_sketches(jobs.with_cells())))


def reading_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings arrived late on each upload day, and how late."""
    return H.reading_freshness(H.first_arrivals(_jobs(spark, folder).raw()))


# -- coverage map (Champion predictions on holdout cells) ----------------------

def _view(jobs: SignalJobs) -> DataFrame:
    return jobs.coverage_view_with_model()


def coverage_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row with its actual signal, split and holdout prediction."""
    return _view(_jobs(spark, folder))


def unscored_cells(spark: SparkSession, folder: str) -> DataFrame:
    return V.unscored_cells(_view(_jobs(spark, folder)))


def _fresh_scores(jobs: SignalJobs, view: DataFrame) -> DataFrame:
    _, model, lookup, _ = jobs.champion()
    todo = V.unscored_cells(view).select(C.CELL)
    return M.score_cells(model, todo, jobs.features(), lookup).select(C.CELL, F.col("prediction").alias("score"))


def merge_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the view's missing predictions with fresh Champion scores."""
    jobs = _jobs(spark, folder)
    view = _view(jobs)
    return V.merge_predictions(view, _fresh_scores(jobs, view))


def lookup_cells(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    return V.lookup_cells(_view(jobs), parse_cell_ids(spark, folder))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    return V.prediction_errors(_view(_jobs(spark, folder)))


def error_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.error_band_counts(prediction_errors(spark, folder))


def scale_signal(spark: SparkSession, folder: str) -> DataFrame:
    return V.scale_signal(_view(_jobs(spark, folder)))


def signal_range(spark: SparkSession, folder: str) -> DataFrame:
    return V.signal_range(_view(_jobs(spark, folder)))


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.coverage_counts(_view(_jobs(spark, folder)))


def coverage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return V.coverage_metrics(_view(_jobs(spark, folder)))


def coverage_metrics_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Error summary per split after missing predictions are filled."""
    jobs = _jobs(spark, folder)
    view = _view(jobs)
    merged = V.merge_predictions(view, _fresh_scores(jobs, view)).select(C.CELL, "predicted_rsrp")
    filled = view.drop("predicted_rsrp").join(merged, C.CELL, "left")
    return V.coverage_metrics(filled, by=["split"])


def export_coverage_map(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    return V.export_coverage(_view(jobs), jobs.published_path("coverage_map_json"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return V.regression_metrics(_jobs(spark, folder).score_holdout_cells()).select("n", "rmse", "mae", "r2")


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.prediction_summary(_jobs(spark, folder).score_holdout_cells())


def compare_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return V.compare_predictions(_jobs(spark, folder).score_holdout_cells())


# -- model ----------------------------------------------------------------------

def train_signal_model(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).train_signal_model()


def score_holdout_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).score_holdout_cells()


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    scored = _jobs(spark, folder).score_holdout_cells()
    summary = V.prediction_summary(scored)
    metrics = V.regression_metrics(scored)
    return summary.join(metrics.select("rmse", "mae", "r2")).select(
        "n_hexes", "avg_actual_rsrp", "avg_predicted_rsrp", "avg_abs_error", "rmse", "mae", "r2")


def holdout_metrics_by_network(spark: SparkSession, folder: str) -> DataFrame:
    scored = _jobs(spark, folder).score_holdout_cells()
    return V.regression_metrics(scored, by=["dominant_network_type_enc"]).select(
        "dominant_network_type_enc", "n", "rmse", "mae", "r2")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, path = _jobs(spark, folder).champion()
    return M.feature_importance(spark, path)


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    _, model, _, _ = jobs.champion()
    val = jobs.training_parts().where(F.col("part") == "validation").join(jobs.features(), C.CELL, "left")
    return M.validation_curve(model, val)


def promote_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Champion alias per registered model name; writes the alias table."""
    jobs = _jobs(spark, folder)
    aliases = M.promote_latest(jobs.registered_versions())
    return jobs.publish("model_aliases", aliases)


def score_requested_cells(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).score_requested_cells()


def score_holdout_sample(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    jobs = _jobs(spark, folder)
    _, model, lookup, _ = jobs.champion()
    keys = C.select_split(jobs.labels(), "holdout").orderBy(C.CELL).limit(n)
    scored = M.score_cells(model, keys, jobs.features(), lookup)
    return scored.select(C.CELL, C.LABEL, "prediction").orderBy(C.CELL)


def predict_remaining_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Score every cell still lacking a prediction and merge the scores in."""
    jobs = _jobs(spark, folder)
    view = _view(jobs)
    merged = V.merge_predictions(view, _fresh_scores(jobs, view))
    return (view.select(C.CELL, "actual_rsrp", "split").join(merged, C.CELL)
            .select(C.CELL, "actual_rsrp", "split", "predicted_rsrp", F.col("filled").alias("was_scored")))


def run_signal_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return _jobs(spark, folder).run_signal_jobs()


def holdout_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """The Champion's holdout error per 500 m of distance to the nearest tower."""
    return MQ.error_by_distance(_jobs(spark, folder).score_holdout_cells())


def model_aging(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Weekly error of a model fitted on what had been uploaded before ``cutoff`` (UTC)."""
    known = SignalJobs(spark, folder, uploaded_before=f"{cutoff}T00:00:00Z").cells()
    return MQ.model_aging(known, _jobs(spark, folder).with_cells(), cutoff)


def prediction_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's prediction with a range that should hold its signal nine times in ten."""
    jobs = _jobs(spark, folder)
    _, model, _, _ = jobs.champion()
    unseen = jobs.training_parts().where("part = 'validation'").select(C.CELL)
    return MQ.prediction_ranges(jobs.cells(), jobs.cells().join(unseen, C.CELL, "left_semi"), model)


def tower_outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What the failure of each tower would do to the cells around it."""
    jobs = _jobs(spark, folder)
    _, model, _, _ = jobs.champion()
    return O.tower_outage_impact(jobs.cells(), O.cells_without_towers(jobs.with_cells(), jobs.sites()), jobs.sites(), model)


def spatial_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Model error in areas left out of its fit, per fold of areas."""
    return U.spatial_validation(_jobs(spark, folder).cells())


def predict_unmeasured_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Signal estimates for requested cells without readings, and for holdout cells."""
    jobs = _jobs(spark, folder)
    return U.predict_unmeasured_cells(jobs.labels(), parse_cell_ids(spark, folder), jobs.sites())


# -- snapshot publishing and streams -------------------------------------------------

def publish_feature_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Full copy of the feature table, range-partitioned and sorted by key, published
    as a new version that readers switch to once complete."""
    return _jobs(spark, folder).publish_feature_snapshot()


def named_signal_tables(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA,
                        catalog: str = SESSION_CATALOG) -> DataFrame:
    """Save the tower, feature, label and prediction tables under plain names in a catalog
    and schema; one row per table with its row count and columns, as read back by name."""
    counts = [table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                        F.array(*map(F.lit, table.columns)).alias("column_names"))
              for name, table in _jobs(spark, folder).save_named_tables(schema, catalog).items()]
    return reduce(DataFrame.unionByName, counts)


def sync_feature_changes(spark: SparkSession, folder: str,
                         cutoff: str = "2026-03-01T00:00:00Z") -> DataFrame:
    """Cells whose features changed through uploads since ``cutoff``, merged into the
    snapshot that scoring reads. That snapshot is first published as of the cutoff."""
    jobs = _jobs(spark, folder)
    jobs.publish_feature_snapshot(SignalJobs(spark, folder, uploaded_before=cutoff).features())
    return jobs.sync_feature_snapshot(cutoff)


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _jobs(spark, folder)
    snapshot = jobs.published("feature_snapshot")
    if snapshot is None:
        snapshot = jobs.publish_feature_snapshot()
    _, model, lookup, _ = jobs.champion()
    return STREAM.score_request_stream(spark, folder, jobs.published_path("stream"), model, lookup, snapshot)
