"""Cell-level jobs: roll readings up to one row per H3 cell, pick dominant
category codes, count cells, and build the label table with its splits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsignal.operators.readings import UNKNOWN_CODE

CELL = "h3_index"

# The 11 model features, in model order.
FEATURES = [
    "latitude",
    "longitude",
    "avg_distance_to_nearest_tower",
    "dominant_tower_type_enc",
    "dominant_freq_band_enc",
    "avg_tower_count_within_500m",
    "dominant_network_type_enc",
    "avg_hour_of_day",
    "avg_day_of_week",
    "avg_wifi_rssi",
    "measurement_count",
]
INT_FEATURES = {"dominant_tower_type_enc", "dominant_freq_band_enc", "dominant_network_type_enc"}
LABEL = "avg_rsrp"
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
VALIDATION_FRACTION = 0.2

# The unknown code loses every tie, so it is ranked as if larger than any code.
_UNKNOWN_SENTINEL = 1 << 30


def dominant_code(c: Column) -> Column:
    """Most frequent code; ties go to the lowest code, except that the unknown
    code -1 loses every tie.  Built on Spark's deterministic ``mode``, whose
    per-group state is one count per distinct code, so partial aggregation keeps
    hot cells cheap."""
    ranked = F.when(c == UNKNOWN_CODE, F.lit(_UNKNOWN_SENTINEL)).otherwise(c)
    m = F.mode(ranked, deterministic=True)
    return F.when(m == _UNKNOWN_SENTINEL, F.lit(UNKNOWN_CODE)).otherwise(m).cast("int")


def split_draw(key: Column, salt: str) -> Column:
    """Uniform draw in [0, 1) from the first 8 hex digits of md5('<key>:<salt>')."""
    digest = F.md5(F.concat(key.cast("string"), F.lit(":" + salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 4294967296.0


def assign_split(key: Column, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """'train' when the key's draw is below ``fraction``, else 'holdout'.  A
    cell's split depends on its key alone, never on other cells or partitioning."""
    return F.when(split_draw(key, str(seed)) < fraction, "train").otherwise("holdout")


def assign_part(key: Column, fraction: float = VALIDATION_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """'validation' for about ``fraction`` of training cells, else 'fit'."""
    return F.when(split_draw(key, f"{seed}:val") < fraction, "validation").otherwise("fit")


def rollup(enriched: DataFrame, *keys: str) -> DataFrame:
    """The 11 features and the label of each group of readings."""
    return enriched.groupBy(*keys).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.avg("distance_to_nearest_tower").alias("avg_distance_to_nearest_tower"),
        dominant_code(F.col("nearest_tower_type_enc")).alias("dominant_tower_type_enc"),
        dominant_code(F.col("nearest_tower_freq_band_enc")).alias("dominant_freq_band_enc"),
        F.avg("tower_count_within_500m").alias("avg_tower_count_within_500m"),
        dominant_code(F.col("network_type_enc")).alias("dominant_network_type_enc"),
        F.avg("hour_of_day").alias("avg_hour_of_day"),
        F.avg("day_of_week").alias("avg_day_of_week"),
        F.avg("wifi_rssi_filled").alias("avg_wifi_rssi"),
        F.count(F.lit(1)).alias("measurement_count"),
        F.avg("rsrp").alias(LABEL),
    )


def rollup_cells(enriched: DataFrame, cell: str = CELL) -> DataFrame:
    """One row per cell: the 11 features, the label and the split."""
    return rollup(enriched, cell).select(cell, *FEATURES, LABEL, assign_split(F.col(cell)).alias("split"))


def dominant_cell_codes(enriched: DataFrame, cell: str = CELL) -> DataFrame:
    return enriched.groupBy(cell).agg(
        dominant_code(F.col("network_type_enc")).alias("dominant_network_type_enc"),
        dominant_code(F.col("nearest_tower_type_enc")).alias("dominant_tower_type_enc"),
        dominant_code(F.col("nearest_tower_freq_band_enc")).alias("dominant_freq_band_enc"),
    )


def distinct_cells(cells: DataFrame, cell: str = CELL) -> DataFrame:
    """Exact number of distinct non-NULL cells."""
    return cells.agg(F.count_distinct(cell).cast("long").alias("n_cells"))


def approx_distinct_cells(cells: DataFrame, cell: str = CELL, lg_k: int = 14) -> DataFrame:
    """One-pass HyperLogLog estimate of distinct cells; insensitive to repeats.

    Uses Spark's mergeable HLL sketch with 2^14 buckets: about 0.8% relative
    standard error, a 16 KB state per partial aggregate whatever the input size,
    and exact coupon lists while a partition holds few distinct values.
    """
    sketch = F.hll_sketch_agg(cell, lg_k)
    return cells.agg(F.hll_sketch_estimate(sketch).cast("long").alias("n_cells_estimate"))


def label_table(cells: DataFrame, cell: str = CELL) -> DataFrame:
    return cells.select(cell, LABEL, "split")


def split_counts(labels: DataFrame) -> DataFrame:
    """Cells per split, with both splits always present."""
    counts = labels.groupBy("split").agg(F.count(F.lit(1)).alias("n_cells"))
    spark = labels.sparkSession
    splits = spark.createDataFrame([("train",), ("holdout",)], "split string")
    return (splits.join(counts, "split", "left")
            .select("split", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells")))


def select_split(labels: DataFrame, split: str = "train", cell: str = CELL) -> DataFrame:
    return labels.where(F.col("split") == split).select(cell, LABEL)


def validation_split(train_labels: DataFrame, cell: str = CELL) -> DataFrame:
    return train_labels.select(cell, LABEL, assign_part(F.col(cell)).alias("part"))


def exact_quantiles(values: DataFrame, column: str, qs) -> list:
    """Exact interpolated quantiles (position q(n - 1)) of a column, computed
    without gathering the values anywhere.

    The values are range-partitioned and sorted, and the sorted copy is
    checkpointed so row positions are stable.  Per-partition counts (one row
    per partition) give each partition's first rank; only the rows at the
    needed ranks are fetched.  Returns one value per q, None with no values.
    """
    v = values.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    ordered = (v.repartitionByRange("v").sortWithinPartitions("v")
               .select("v", F.spark_partition_id().alias("p"),
                       F.monotonically_increasing_id().alias("row_id"))
               .checkpoint())
    counts = sorted((r["p"], r["n"]) for r in ordered.groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in counts)
    if n == 0:
        return [None] * len(qs)
    starts, first = [], 0
    for p, c in counts:
        starts.append((first, p, c))
        first += c

    def row_id(rank):
        for start, p, c in starts:
            if start <= rank < start + c:
                return (p << 33) + (rank - start)
        raise ValueError(rank)
    plan = []
    for q in qs:
        pos = (n - 1) * q
        lo, hi = math.floor(pos), math.ceil(pos)
        plan.append((pos, lo, hi))
    wanted = sorted({row_id(r) for _, lo, hi in plan for r in (lo, hi)})
    found = {r["row_id"]: r["v"] for r in ordered.where(F.col("row_id").isin(wanted)).collect()}
    out = []
    for pos, lo, hi in plan:
        a, b = found[row_id(lo)], found[row_id(hi)]
        out.append(a if lo == hi else (hi - pos) * a + (pos - lo) * b)
    return out


def describe_label(labels: DataFrame, label: str = LABEL) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles, max.

    Quartiles are exact, at position q(n - 1) with linear interpolation, from
    :func:`exact_quantiles`; NULL labels are ignored.
    """
    v = F.col(label)
    p25, p50, p75 = exact_quantiles(labels, label, (0.25, 0.5, 0.75))
    q = [F.lit(x).cast("double") for x in (p25, p50, p75)]
    return labels.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"), F.max(v).alias("max"),
    )


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_label_quantiles(labels: DataFrame, label: str = LABEL, qs=APPROX_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """One-pass quantile sketch of the label; each value is an input label whose
    rank is within n / accuracy of q n."""
    est = labels.agg(F.percentile_approx(F.col(label), F.array(*[F.lit(q) for q in qs]), accuracy)
                     .alias("v"))
    return est.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "v").select(
        F.col("q").cast("double").alias("q"), F.col("v")[F.col("i")].cast("double").alias("value"))


def training_set(train_labels: DataFrame, features: DataFrame, cell: str = CELL,
                 feature_cols=FEATURES, label: str = LABEL) -> DataFrame:
    """Labels with their features looked up by key; the key is dropped."""
    return (train_labels.select(cell, label)
            .join(features.select(cell, *feature_cols), cell, "left")
            .select(*feature_cols, label))
