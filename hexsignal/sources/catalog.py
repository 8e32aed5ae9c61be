"""Tables under plain names in a catalog and schema, for other users and later sessions.

A table's name never depends on input files, code or session. Saving it again replaces its
rows and its columns in one step for readers.

Catalogs that replace tables atomically do so themselves. The session catalog of plain
Spark does not, so there each copy is written in full to a folder of its own below the
library's home, and the name is then pointed at it. If a later session starts with an empty
catalog, as without a metastore, :func:`named_table` finds the copy there and names it anew.
Copies that were replaced stay until an administrator removes them, as readers may be using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexsignal.sources import tables as T

SESSION_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "signal"


def _quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _root(spark: SparkSession, schema: str, name: str) -> str:
    return f"{T.home(spark)}/named/{schema}/{name}"


def _point(spark: SparkSession, schema: str, name: str, folder: str) -> None:
    """Make the name in the session catalog stand for the copy in ``folder``."""
    full = _quoted(SESSION_CATALOG, schema, name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(SESSION_CATALOG, schema)}")
    columns = spark.read.parquet(folder).schema
    place = folder.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(full):
        if spark.table(full).schema == columns:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{place}'")
            spark.catalog.refreshTable(full)
            return
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{place}'")


def save_named_table(df: DataFrame, name: str, schema: str = DEFAULT_SCHEMA, catalog: str = SESSION_CATALOG) -> DataFrame:
    """Replace the table ``catalog.schema.name`` by the rows and columns of ``df``; returns it as read by name."""
    spark = df.sparkSession
    if catalog == SESSION_CATALOG:
        root = _root(spark, schema, name)
        version = T.publish_version(df, root)
        _point(spark, schema, name, f"{root}/{version}")
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(catalog, schema)}")
        df.writeTo(_quoted(catalog, schema, name)).createOrReplace()
    return spark.table(_quoted(catalog, schema, name))


def named_table(spark: SparkSession, name: str, schema: str = DEFAULT_SCHEMA, catalog: str = SESSION_CATALOG) -> DataFrame:
    """The table ``catalog.schema.name``, in whatever session it was saved."""
    full = _quoted(catalog, schema, name)
    if catalog == SESSION_CATALOG and not spark.catalog.tableExists(full):
        folder = T.current_folder(spark, _root(spark, schema, name))
        if folder is None:
            raise LookupError(f"no table {full}")
        _point(spark, schema, name, folder)
    return spark.table(full)
