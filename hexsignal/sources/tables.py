"""Declared schemas, readers and writers for the signal-coverage tables.

Inputs are read with declared schemas so a changed upstream type fails loudly
instead of silently changing results.  Outputs are Parquet folders.  Tables
that readers switch to (the published feature snapshot) are written to a fresh
version folder and then pointed at, so a reader never sees a half-written copy.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_READING_SCHEMA = T.StructType([
    T.StructField("ED_DEVICE_ID", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
    T.StructField("ED_TIMESTAMP", T.TimestampType()),
    T.StructField("ED_UPLOADED_AT", T.TimestampType()),
    T.StructField("ED_ENVIRONMENT_TELEPHONY_PRIMARYCELL_CELLSIGNALSTRENGTH_RSRP", T.StringType()),
    T.StructField("ED_ENVIRONMENT_NET_CONNECTEDWIFISTATUS_RSSILEVEL", T.DoubleType()),
    T.StructField("ED_ENVIRONMENT_TELEPHONY_NETWORKTYPE", T.StringType()),
    T.StructField("ED_ENVIRONMENT_NET_CONNECTIVITYTYPE", T.StringType()),
    T.StructField("ED_ENVIRONMENT_TELEPHONY_PRIMARYCELL_CELLTYPE", T.StringType()),
    T.StructField("ED_ENVIRONMENT_TELEPHONY_SERVICESTATE", T.StringType()),
    T.StructField("ED_EXTRAS", T.StringType()),
])

SITE_SCHEMA = T.StructType([
    T.StructField("tower_id", T.LongType()),
    T.StructField("tower_lat", T.DoubleType()),
    T.StructField("tower_lon", T.DoubleType()),
    T.StructField("tower_type", T.StringType()),
    T.StructField("freq_band", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("h3_hex", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

MODEL_VERSION_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("val_rmse", T.DoubleType()),
    T.StructField("val_mae", T.DoubleType()),
    T.StructField("val_r2", T.DoubleType()),
])

INPUT_SCHEMAS = {
    "signal_points": RAW_READING_SCHEMA,
    "tower_sites": SITE_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "model_versions": MODEL_VERSION_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table in a folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_points")


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tower_sites")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def read_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")


def read_table_stream(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Stream an input table with its declared schema.

    A table stored as a folder of Parquet files is streamed as it is; a table
    stored as one file is streamed from its parent folder with a file-name
    filter, since file streams watch folders.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    for key, value in options.items():
        reader = reader.option(key, value)
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table's rows and schema; returns a reader over the new copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def check_unique_key(df: DataFrame, keys: list[str]) -> None:
    """Raise if any key column is NULL or any key repeats."""
    from pyspark.sql import functions as F

    nulls = F.sum(F.when(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1
                         else F.col(keys[0]).isNull(), 1).otherwise(0))
    bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
           .agg(nulls.alias("null_keys"), F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeats"))
           .first())
    if bad is not None and ((bad["null_keys"] or 0) > 0 or (bad["repeats"] or 0) > 0):
        raise ValueError(
            f"key {keys} must be non-NULL and unique: {bad['null_keys'] or 0} NULL, "
            f"{bad['repeats'] or 0} repeated")


def write_feature_table(df: DataFrame, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Write key plus feature columns (no label), rejecting NULL or repeated keys first."""
    out = df.select(*keys, *[c for c in columns if c not in keys])
    check_unique_key(out, keys)
    return overwrite_table(out, path)


# ---------------------------------------------------------------------------
# Versioned tables: write a complete copy, then switch readers to it
# ---------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a side name, then rename over."""
    fs, target = _fs(spark, path)
    jvm = spark._jvm
    side = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(side, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One overwriting rename, so that a reader finds either the old text or the new.
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(target).toUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(side), fs.makeQualified(target), options)


def read_pointer(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    jvm = spark._jvm
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new complete version under ``root`` and switch to it."""
    version = f"v-{uuid.uuid4().hex}"
    df.write.parquet(f"{root.rstrip('/')}/{version}")
    write_pointer(df.sparkSession, f"{root.rstrip('/')}/_CURRENT", version)
    return version


def current_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the version ``root`` currently points at, or None."""
    version = read_pointer(spark, f"{root.rstrip('/')}/_CURRENT")
    return None if version is None else f"{root.rstrip('/')}/{version}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """Reader over the version ``root`` currently points at, or None."""
    folder = current_folder(spark, root)
    return None if folder is None else spark.read.parquet(folder)


# ---------------------------------------------------------------------------
# Workspace for derived tables
# ---------------------------------------------------------------------------

def shared_root(spark: SparkSession) -> str:
    """Shared folder for derived tables, the same in every session: the one named for
    checkpoints, else the SQL warehouse folder."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    # Spark adds a folder of the session's own to the named one.
    own = spark.sparkContext.getCheckpointDir()
    return str(own).rstrip("/").rsplit("/", 1)[0] if own else spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def home(spark: SparkSession) -> str:
    """Folder for tables, models and stream state that are kept: the one that the setting
    ``spark.hexsignal.home`` names, else one below the shared folder."""
    return spark.conf.get("spark.hexsignal.home", f"{shared_root(spark)}/hexsignal").rstrip("/")


def lasting_folder(spark: SparkSession, folder: str) -> str:
    """Folder for what outlives changes of the input tables in ``folder``: its published tables,
    models and stream state."""
    name = os.path.abspath(folder) if "://" not in folder else folder.rstrip("/")
    return f"{home(spark)}/lasting-{hashlib.sha1(name.encode()).hexdigest()[:16]}"


#: Inputs that the stored intermediate tables are made from.
READING_INPUTS = ("signal_points", "tower_sites")


def input_fingerprint(spark: SparkSession, folder: str, names=READING_INPUTS) -> str:
    """Digest of the input files' names, their sizes and the time of the last change, so that
    intermediate tables are rebuilt when readings or towers change and kept when others do."""
    parts = [os.path.abspath(folder) if "://" not in folder else folder]
    for name in names:
        fs, p = _fs(spark, table_path(folder, name))
        if fs.exists(p):
            files = sorted(spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name)).inputFiles())
            parts += [name, *files, str(fs.getContentSummary(p).getLength()),
                      str(fs.getFileStatus(p).getModificationTime())]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def workspace(spark: SparkSession, folder: str) -> str:
    """Folder holding the intermediate tables derived from one input folder."""
    return f"{shared_root(spark)}/hexsignal/{input_fingerprint(spark, folder)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
