"""The chained signal-coverage jobs over one input folder.

``SignalJobs`` runs the feature build, training and holdout scoring in order
and publishes their tables (``signal_features``, ``signal_observations``,
``cell_towers``, ``signal_predictions``) and models in a folder that stays when
inputs or code change; every run replaces the tables' rows and columns.

Intermediate tables lie in a workspace derived from readings, towers and code.
Each is built once and read back afterwards: this cuts lineage, lets later jobs
reuse it, and means a lost executor recomputes at most one stage.
"""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import with_cell_ids
from hexsignal.operators import cells as C
from hexsignal.operators import coverage as V
from hexsignal.operators import model as M
from hexsignal.operators import readings as R
from hexsignal.operators import spatial as S
from hexsignal.plans.snapshots import apply_changes, feature_changes
from hexsignal.sources import tables as T
from hexsignal.sources.catalog import save_named_table


def _code_digest() -> str:
    """Digest of the packages that the intermediate tables depend on."""
    root = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for package in ("functions", "operators", "plans", "sources"):
        for p in sorted((root / package).glob("*.py")):
            h.update(p.read_bytes())
    return h.hexdigest()[:10]


CODE_DIGEST = _code_digest()


class SignalJobs:
    """Feature build, training and scoring over the tables in ``folder``.

    ``uploaded_before`` restricts readings to uploads before an instant, for
    building an earlier snapshot of the same inputs.
    """

    def __init__(self, spark: SparkSession, folder: str, uploaded_before: str | None = None,
                 work: str | None = None):
        self.spark = spark
        self.folder = folder
        self.uploaded_before = uploaded_before
        base = work or T.workspace(spark, folder)
        tag = CODE_DIGEST + ("" if uploaded_before is None else "-before-" +
                             hashlib.sha1(uploaded_before.encode()).hexdigest()[:8])
        self.work = f"{base}/{tag}"
        self.lasting = work or T.lasting_folder(spark, folder)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(T.shared_root(spark))

    # -- inputs ---------------------------------------------------------
    def raw(self) -> DataFrame:
        raw = T.read_raw_readings(self.spark, self.folder)
        if self.uploaded_before is not None:
            raw = raw.where(F.col("ED_UPLOADED_AT") < F.to_timestamp(F.lit(self.uploaded_before)))
        return raw

    def sites(self) -> DataFrame:
        return T.read_sites(self.spark, self.folder)

    def requests(self) -> DataFrame:
        return T.read_requests(self.spark, self.folder)

    def registered_versions(self) -> DataFrame:
        return T.read_model_versions(self.spark, self.folder)

    # -- cached tables ----------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    def _table(self, name: str, build) -> DataFrame:
        """Read intermediate table ``name`` if it was built, else build it.

        The name points at a complete copy only, so a build that stopped half-way is never read.
        """
        stored = T.read_current(self.spark, self.path(name))
        if stored is None:
            T.publish_version(build(), self.path(name))
            stored = T.read_current(self.spark, self.path(name))
        return stored

    # -- published tables ---------------------------------------------------
    def published_path(self, name: str) -> str:
        return f"{self.lasting}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the published table's rows and columns, and return a reader over it."""
        T.publish_version(df, self.published_path(name))
        return self.published(name)

    def published(self, name: str) -> DataFrame | None:
        return T.read_current(self.spark, self.published_path(name))

    # -- readings ---------------------------------------------------------
    def clean(self) -> DataFrame:
        return R.clean_readings(self.raw())

    def rejected(self) -> DataFrame:
        return R.rejected_readings(self.raw())

    def deduped(self) -> DataFrame:
        return self._table("deduped_readings", lambda: R.dedupe_readings(self.clean()))

    def with_cells(self) -> DataFrame:
        return self._table("readings_with_cells", lambda: with_cell_ids(self.deduped()))

    def with_towers(self) -> DataFrame:
        """Readings with their cell, nearest tower and towers in range."""
        return self._table("readings_with_towers", lambda: S.with_tower_columns(self.with_cells(), self.sites()))

    def enriched(self) -> DataFrame:
        """Per-reading model inputs before roll-up."""
        return R.model_inputs(self.with_towers())

    # -- cells --------------------------------------------------------------
    def cells(self) -> DataFrame:
        """One row per cell: key, 11 features, label and split."""
        return self._table("cells", lambda: C.rollup_cells(self.enriched()))

    def features(self) -> DataFrame:
        return self.cells().select(C.CELL, *C.FEATURES)

    def labels(self) -> DataFrame:
        return C.label_table(self.cells())

    def build_signal_features(self) -> DataFrame:
        """Publish the feature, label and tower tables; return the cell rows."""
        cells = self.cells()
        T.check_unique_key(cells, [C.CELL])
        self.publish("signal_features", self.features())
        self.publish("signal_observations", self.labels())
        self.publish("cell_towers", self.sites())
        return cells

    def assign_cell_split(self) -> DataFrame:
        """Publish the label table."""
        return self.publish("signal_observations", self.labels())

    def publish_feature_snapshot(self, features: DataFrame | None = None) -> DataFrame:
        """Publish features sorted by key, for keyed reads by the scoring service."""
        features = self.features() if features is None else features
        return self.publish("feature_snapshot", features.repartitionByRange(C.CELL).sortWithinPartitions(C.CELL))

    def sync_feature_snapshot(self, uploaded_since: str) -> DataFrame:
        """Merge what uploads since an instant changed into the published snapshot; returns the changes.

        Only cells that such an upload touches are computed again, from all their readings.
        """
        late = self.raw().where(F.col("ED_UPLOADED_AT") >= F.to_timestamp(F.lit(uploaded_since)))
        touched = with_cell_ids(R.clean_readings(late)).select(C.CELL).distinct().checkpoint()
        readings = self.with_cells().join(touched, C.CELL, "left_semi")
        fresh = C.rollup_cells(R.model_inputs(S.with_tower_columns(readings, self.sites())))
        snapshot = self.published("feature_snapshot")
        changes = feature_changes(snapshot.join(touched, C.CELL, "left_semi"), fresh).checkpoint()
        self.publish_feature_snapshot(apply_changes(snapshot, changes))
        return changes

    def save_named_tables(self, schema: str, catalog: str) -> dict[str, DataFrame]:
        """Save towers, features, labels and holdout predictions by name; returns them as read by name."""
        tables = {"cell_towers": self.sites(), "signal_features": self.features(),
                  "signal_observations": self.labels(), "signal_predictions": self.score_holdout_cells()}
        T.check_unique_key(tables["signal_features"], [C.CELL])
        return {name: save_named_table(df, name, schema, catalog) for name, df in tables.items()}

    # -- model --------------------------------------------------------------
    def registry(self) -> M.Registry:
        """Model versions of this folder; they stay when its tables or the code change."""
        return M.Registry(self.spark, f"{self.lasting}/registry")

    def training_parts(self) -> DataFrame:
        train = C.select_split(self.labels(), "train")
        return C.validation_split(train)

    def train_signal_model(self, params: M.BoostParams = M.BoostParams()) -> DataFrame:
        """Fit on 'fit' cells, evaluate on 'validation' cells, register the next
        version and point the Champion alias at the highest version."""
        parts = self.training_parts()
        feats = self.features()
        rows = parts.join(feats, C.CELL, "left")
        fit = rows.where(F.col("part") == "fit")
        val = rows.where(F.col("part") == "validation")
        model = M.train_regressor(fit, C.FEATURES, C.LABEL, params)
        metrics = M.evaluate(model, val)
        lookup = M.FeatureLookup(table=self.published_path("signal_features"))
        reg = self.registry()
        version = reg.register(M.MODEL_NAME, model, lookup, metrics)
        reg.promote_latest()
        counts = parts.agg(F.count_if(F.col("part") == "fit").alias("f"),
                           F.count_if(F.col("part") == "validation").alias("v")).first()
        return self.spark.createDataFrame(
            [(M.MODEL_NAME, version, int(counts["f"]), int(counts["v"]), metrics["val_rmse"],
              metrics["val_mae"], metrics["val_r2"])],
            "model_name string, version long, fit_rows long, val_rows long, val_rmse double, "
            "val_mae double, val_r2 double")

    def champion(self):
        """(version, pipeline, lookup, path) of the Champion; trains one if none."""
        reg = self.registry()
        try:
            return reg.load(M.MODEL_NAME)
        except LookupError:
            self.train_signal_model()
            return reg.load(M.MODEL_NAME)

    def score_holdout_cells(self) -> DataFrame:
        """Predictions for every holdout cell, written as ``signal_predictions``."""
        version, model, lookup, _ = self.champion()
        name = f"signal_predictions_v{version}"

        def build():
            holdout = C.select_split(self.labels(), "holdout")
            scored = M.score_cells(model, holdout, self.features(), lookup)
            return scored.select(C.CELL, C.LABEL, *C.FEATURES, "prediction")
        return self.publish("signal_predictions", self._table(name, build))

    def score_requested_cells(self, requests: DataFrame | None = None) -> DataFrame:
        """One prediction per distinct (request_id, position), in request order."""
        from hexsignal.functions.hexgrid import parse_cell_hex

        _, model, lookup, _ = self.champion()
        reqs = (self.requests() if requests is None else requests).dropDuplicates(["request_id", "position"])
        parsed = reqs.select("request_id", "position", "h3_hex", parse_cell_hex("h3_hex").alias(C.CELL))
        wanted = parsed.select(C.CELL).where(F.col(C.CELL).isNotNull()).distinct()
        scored = M.score_cells(model, wanted, self.features(), lookup).select(C.CELL, "prediction")
        return (parsed.join(scored, C.CELL, "left")
                .select("request_id", "position", "h3_hex", C.CELL, "prediction")
                .orderBy("request_id", "position"))

    def coverage_view_with_model(self) -> DataFrame:
        preds = self.score_holdout_cells().select(C.CELL, "prediction")
        return V.coverage_view(self.features(), self.labels(), preds)

    def run_signal_jobs(self) -> DataFrame:
        """Feature build, then training with alias, then holdout scoring."""
        self.build_signal_features()
        trained = self.train_signal_model()
        self.score_holdout_cells()
        return trained
