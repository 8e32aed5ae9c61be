"""Structured Streaming jobs: ingest readings as uploads arrive, and answer
scoring requests arriving as a stream.

Both read their source with a declared schema, keep a checkpoint, and write
through sinks that make a restart neither lose nor repeat rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsignal.functions.hexgrid import parse_cell_hex
from hexsignal.operators import history as H
from hexsignal.operators import model as M
from hexsignal.operators import readings as R
from hexsignal.sources import tables as T


class CleanReadings:
    """The table of clean readings that a stream keeps, one folder per UTC date of reading.

    A pointer file names the current folder of each date and the last batch that went in.
    A batch writes new folders for the dates it touches and then replaces the pointer in one
    rename, so a crash at any moment leaves the table as it was before or after the batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._pointer = spark, root, f"{root}/_CURRENT"
        #: Date text to folder below the root; as many entries as there are dates.
        self.days: dict[str, str] = {}
        self.last_batch = -1
        state = T.read_pointer(spark, self._pointer)
        if state:
            state = json.loads(state)
            self.days, self.last_batch = state["days"], state["last_batch"]

    def read(self, days=None) -> DataFrame:
        """The readings of some dates, or of all."""
        folders = [f"{self.root}/{folder}" for day, folder in sorted(self.days.items()) if days is None or day in days]
        empty = R.clean_readings(self.spark.createDataFrame([], T.RAW_READING_SCHEMA))
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def merge(self, readings: DataFrame, batch_id: int) -> None:
        """Add clean readings, keeping the survivor per position and time."""
        day = F.coalesce(H.utc_date(F.col("timestamp")).cast("string"), F.lit("none")).alias("day")
        fresh = R.dedupe_readings(readings).checkpoint()
        touched = {r.day for r in fresh.select(day).distinct().collect()}
        if touched:
            # Uploads are at most some days late, so few dates are read and written again.
            merged = R.dedupe_readings(self.read(touched).unionByName(fresh)).select("*", day)
            folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
            merged.write.partitionBy("day").parquet(f"{self.root}/{folder}")
            self.days |= {d: f"{folder}/day={d}" for d in touched}
        self.last_batch = batch_id
        T.write_pointer(self.spark, self._pointer, json.dumps({"days": self.days, "last_batch": batch_id}))


def stream_clean_readings(spark: SparkSession, folder: str, work: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Clean and collapse readings continuously; returns the clean table after
    all available uploads are processed. Dropped rows go to a quarantine table."""
    root = f"{work}/readings_by_date"

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = CleanReadings(batch.sparkSession, root)
        if batch_id > table.last_batch:                       # else replayed after it went in
            R.rejected_readings(batch).write.mode("overwrite").parquet(f"{root}/_dropped/batch={batch_id}")
            table.merge(R.clean_readings(batch), batch_id)

    source = T.read_table_stream(spark, folder, "signal_points", maxFilesPerTrigger=max_files_per_trigger)
    query = (source.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return CleanReadings(spark, root).read()


def score_request_stream(spark: SparkSession, folder: str, work: str, model, lookup: M.FeatureLookup,
                         snapshot: DataFrame) -> DataFrame:
    """Score requested cell ids as they arrive against the published snapshot.

    Requests are answered however late they arrive.  Each micro-batch has its
    own folder, which a replay after a failure overwrites.  A request delivered
    again keeps the answer of its first delivery.
    """
    sink = f"{work}/scored_requests"
    feats = snapshot.select(lookup.key, *lookup.features, F.lit(True).alias("__known"))

    def answer(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.dropDuplicates(["request_id", "position"]).select(
            "request_id", "position", "h3_hex", parse_cell_hex("h3_hex").alias(lookup.key))
        scored = M.predict(model, parsed.join(feats, lookup.key, "left"))
        scored.select("request_id", "position", "h3_hex", lookup.key,
                      F.when(F.col("__known"), F.col("prediction")).alias("prediction"),
                      F.lit(batch_id).cast("long").alias("answered_in")
                      ).write.mode("overwrite").parquet(f"{sink}/batch-{batch_id}")

    query = (T.read_table_stream(spark, folder, "score_requests").writeStream.foreachBatch(answer)
             .option("checkpointLocation", f"{work}/checkpoints/scored_requests")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = (f"request_id long, position long, h3_hex string, {lookup.key} long, prediction double, "
              "answered_in long")
    answers = (spark.read.schema(schema).parquet(f"{sink}/batch-*") if T.path_exists(spark, sink)
               else spark.createDataFrame([], schema))
    first = answers.groupBy("request_id", "position").agg(
        F.min_by(F.struct("h3_hex", lookup.key, "prediction"), "answered_in").alias("a"))
    return first.select("request_id", "position", "a.*").orderBy("request_id", "position")
