"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: the characters that separate words in word counts and shingles.
SPACE = r"\x20\x09-\x0D"


def use_checkpoint_folder(spark: SparkSession) -> None:
    """Make sure that checkpoints have a folder which all executors share.

    A session that names ``spark.checkpoint.dir`` keeps it. Only where nothing is
    set, as in a local session, checkpoints go below the SQL warehouse folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that shuffles of finished steps still hold on the executors.

    Spark deletes a shuffle's files once the driver's garbage collector has found it unused,
    which in a driver with memory to spare can be long after. Steps whose result is stored
    never need theirs again.
    """
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the copy.

    Used for tables much smaller than the texts, which several later steps read.
    A lost executor then costs a reread, not a recomputation.
    """
    use_checkpoint_folder(df.sparkSession)
    release_shuffles(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, as compressed columns: for tables that are a sizeable share of the texts."""
    use_checkpoint_folder(df.sparkSession)
    release_shuffles(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def fold_remainder(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``: a fixed split of documents.

    A null id counts as empty text, whose remainder is 0.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
