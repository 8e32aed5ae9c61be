"""Signal-strength model: train boosted trees on training cells, keep a
versioned registry with a Champion alias, and score tables of cell keys.

Training and scoring are MLlib jobs over DataFrames; only the fitted model and
scalar metrics reach the driver.  The registry is two small Parquet tables
(versions, aliases) under a registry folder, plus one saved pipeline per
version.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsignal.operators.cells import CELL, FEATURES, LABEL
from hexsignal.operators.coverage import regression_metrics
from hexsignal.sources.tables import path_exists, publish_version, read_current

MODEL_NAME = "signal_strength_predictor"
CHAMPION = "Champion"


@dataclass(frozen=True)
class FeatureLookup:
    """Which features to look up from which table, by which key."""
    table: str
    features: tuple = tuple(FEATURES)
    key: str = CELL


@dataclass(frozen=True)
class BoostParams:
    """Squared-error gradient-boosted trees: 200 rounds at learning rate 0.05,
    depth 5 (up to 32 leaves), seed 42.

    Spark's squared-error loss has gradient 2(F - y), so each tree fits twice
    the residual; ``step_size`` 0.025 therefore shrinks the residual by 0.05
    per round.
    """
    rounds: int = 200
    step_size: float = 0.025
    max_depth: int = 5
    min_instances_per_node: int = 20
    max_bins: int = 255
    feature_subset: str = "0.8"
    subsampling_rate: float = 1.0
    seed: int = 42


def _fill_statement(fills: dict) -> str:
    cols = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {float(v)!r}D) AS `__f_{c}`" for c, v in fills.items())
    return f"SELECT *, {cols} FROM __THIS__"


def train_regressor(fit_rows: DataFrame, features=FEATURES, label: str = LABEL,
                    params: BoostParams = BoostParams()) -> PipelineModel:
    """Fit the pipeline: fill missing features with their fit-set mean (0 for a
    column with no values), assemble, boost."""
    means = fit_rows.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    fills = {c: (means[c] if means is not None and means[c] is not None else 0.0) for c in features}
    fill = SQLTransformer(statement=_fill_statement(fills))
    assemble = VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol="__features")
    gbt = GBTRegressor(
        featuresCol="__features", labelCol=label, predictionCol="prediction", lossType="squared",
        maxIter=params.rounds, stepSize=params.step_size, maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node, maxBins=params.max_bins,
        featureSubsetStrategy=params.feature_subset, subsamplingRate=params.subsampling_rate,
        seed=params.seed, checkpointInterval=10, cacheNodeIds=False)
    return Pipeline(stages=[fill, assemble, gbt]).fit(fit_rows.where(F.col(label).isNotNull()))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` column; helper columns are dropped."""
    out = model.transform(rows)
    return out.drop(*[c for c in out.columns if c.startswith("__f_")], "__features")


def boosted_trees(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


def validation_curve(model: PipelineModel, validation: DataFrame, label: str = LABEL) -> DataFrame:
    """Validation RMSE of the ensemble truncated to its first 1..N rounds."""
    prepared = model.stages[0].transform(validation)
    prepared = model.stages[1].transform(prepared)
    losses = boosted_trees(model).evaluateEachIteration(prepared, "squared")
    spark = validation.sparkSession
    rows = [(i + 1, float(v) ** 0.5) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "round int, val_rmse double")


def feature_importance(spark: SparkSession, model_path: str, features=FEATURES) -> DataFrame:
    """Split-node count per feature across all trees, read from the saved model."""
    trees = spark.read.parquet(f"{model_path}/stages/2_*/data")
    splits = (trees.where(F.col("nodeData.leftChild") >= 0)
              .groupBy(F.col("nodeData.split.featureIndex").alias("i"))
              .agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame(list(enumerate(features)), "i int, feature string")
    return (names.join(splits, "i", "left")
            .select("i", "feature", F.coalesce("n", F.lit(0)).cast("long").alias("importance"))
            .orderBy(F.desc("importance"), "i").drop("i"))


# ---------------------------------------------------------------------------
# Registry
# ---------------------------------------------------------------------------

VERSIONS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("val_rmse", T.DoubleType()),
    T.StructField("val_mae", T.DoubleType()),
    T.StructField("val_r2", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("lookup", T.StringType()),
])


@dataclass
class Registry:
    """Model versions and aliases kept as Parquet tables under ``root``."""
    spark: SparkSession
    root: str
    versions_path: str = field(init=False)
    aliases_path: str = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.versions_path = f"{self.root}/versions"
        self.aliases_path = f"{self.root}/aliases"

    def versions(self) -> DataFrame:
        if path_exists(self.spark, self.versions_path):
            return self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.versions_path)
        return self.spark.createDataFrame([], VERSIONS_SCHEMA)

    def next_version(self, name: str) -> int:
        top = self.versions().where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def register(self, name: str, model: PipelineModel, lookup: FeatureLookup, metrics: dict) -> int:
        """Save ``model`` as the next version of ``name``; assumes one writer."""
        version = self.next_version(name)
        path = f"{self.root}/models/{name}/{version}"
        model.write().overwrite().save(path)
        row = (name, version, uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
               "READY", metrics.get("val_rmse"), metrics.get("val_mae"), metrics.get("val_r2"), path,
               json.dumps(asdict(lookup)))
        self.spark.createDataFrame([row], VERSIONS_SCHEMA).write.mode("append").parquet(self.versions_path)
        return version

    def promote_latest(self, alias: str = CHAMPION) -> DataFrame:
        """Point ``alias`` of every model at its highest version, no quality gate."""
        publish_version(promote_latest(self.versions(), alias), self.aliases_path)
        return read_current(self.spark, self.aliases_path)

    def resolve(self, name: str, alias: str = CHAMPION):
        """(version, model path, lookup) that ``alias`` of ``name`` points at."""
        aliases = read_current(self.spark, self.aliases_path)
        hit = None if aliases is None else aliases.where(
            (F.col("model_name") == name) & (F.col("alias") == alias)).first()
        if hit is None:
            raise LookupError(f"no alias {alias} for {name}")
        v = (self.versions().where((F.col("model_name") == name) & (F.col("version") == hit["version"]))
             .select("model_path", "lookup").first())
        return int(hit["version"]), v["model_path"], FeatureLookup(**{
            k: tuple(x) if isinstance(x, list) else x for k, x in json.loads(v["lookup"]).items()})

    def load(self, name: str, alias: str = CHAMPION) -> tuple[int, PipelineModel, FeatureLookup, str]:
        version, path, lookup = self.resolve(name, alias)
        return version, PipelineModel.load(path), lookup, path


def promote_latest(versions: DataFrame, alias: str = CHAMPION) -> DataFrame:
    """Per model name, the numerically highest version (text '10' beats '9'),
    whatever its status; rows listed twice count once."""
    rows = versions.select(
        "model_name", F.col("version").cast("string").try_cast("long").alias("version"),
        "run_id", "val_rmse", "val_mae", "val_r2").where(F.col("version").isNotNull()).dropDuplicates(
        ["model_name", "version"])
    best = rows.groupBy("model_name").agg(F.max_by(F.struct("version", "run_id", "val_rmse", "val_mae",
                                                            "val_r2"), "version").alias("b"))
    return best.select("model_name", F.lit(alias).alias("alias"), F.col("b.version").alias("version"),
                       F.col("b.run_id").alias("run_id"), F.col("b.val_rmse").alias("val_rmse"),
                       F.col("b.val_mae").alias("val_mae"), F.col("b.val_r2").alias("val_r2"))


def evaluate(model: PipelineModel, rows: DataFrame, label: str = LABEL) -> dict:
    """Validation metrics as plain numbers (one aggregate job)."""
    m = regression_metrics(predict(model, rows), label, "prediction").first()
    return {"n": int(m["n"]), "val_rmse": m["rmse"], "val_mae": m["mae"], "val_r2": m["r2"]}


def score_cells(model: PipelineModel, keys: DataFrame, features: DataFrame,
                lookup: FeatureLookup) -> DataFrame:
    """Inputs, looked-up features and ``prediction``; keys with no feature row
    get NULL features and a NULL prediction (never a score of filled values)."""
    cols = list(lookup.features)
    feats = features.select(lookup.key, *cols, F.lit(True).alias("__known"))
    joined = keys.join(feats, lookup.key, "left")
    known = joined.where(F.col("__known"))
    unknown = joined.where(F.col("__known").isNull()).withColumn("prediction", F.lit(None).cast("double"))
    scored = predict(model, known)
    return scored.unionByName(unknown).drop("__known")
