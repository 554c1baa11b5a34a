"""Structured Streaming jobs over the run and snapshot tables.

Sources are file streams read under the declared schema. Progress lives in
a checkpoint folder, so a stopped job resumes where it left off: the file
sink commits each micro-batch once through its metadata log, and upserting
sinks write one folder per batch id, which a retried batch rewrites whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.schema import TABLES


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files at ``path``, under its declared schema.

    ``path`` may be a folder, which files are added to, or a pattern. A pattern may also
    match a single file, which a file stream does not take as a plain path.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run_to_end(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_deduplicated(stream: DataFrame, key: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Appends each distinct row of the stream to a Parquet table exactly once.

    A row whose key was already seen (in this run or before a restart) is
    dropped; keys name copies, so this drops rows equal to earlier ones.
    Late rows are kept: no watermark bounds the key state.
    """
    spark = stream.sparkSession
    _run_to_end(stream.dropDuplicates(key).writeStream.format("parquet").option("path", sink)
                .outputMode("append"), checkpoint)
    return spark.read.schema(stream.schema).parquet(sink)


def _versioned_sink(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """The newest version of every key in a batch-versioned sink."""
    stored = spark.read.parquet(sink)
    cols = [c for c in stored.columns if c not in key and c != "batch_id"]
    return (stored.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("__v"))
            .select(*key, *[F.col(f"__v.{c}").alias(c) for c in cols]))


def upsert_aggregate(agg: DataFrame, key: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Runs a streaming aggregate in update mode; each batch's changed rows land
    in their own batch folder, and the latest version per key is the result."""
    spark = agg.sparkSession
    _run_to_end(agg.writeStream.outputMode("update").foreachBatch(_versioned_sink(sink)), checkpoint)
    return latest_per_key(spark, sink, key)


def hourly_run_status(runs: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Distinct runs per hour of start time and status, kept current as runs arrive.

    Each run_id counts once however often or late it arrives, so neither the
    run-id state nor the window state is bounded by a watermark.
    """
    counts = (runs.dropDuplicates(["run_id"])
              .groupBy(F.window("start_time", "1 hour").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("runs"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "status", "runs"))
    return upsert_aggregate(counts, ["window_start", "status"], sink, checkpoint).select(
        "window_start", "window_end", "status", "runs")


def live_best_f1(snapshots: DataFrame, completed_runs: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Best completed F1 per model, maintained as snapshots stream in.

    The stream is joined with the static completed runs; ties go to the lowest
    run_id, then snapshot_id.
    """
    s = snapshots.dropDuplicates(["run_id", "snapshot_id"]).join(
        completed_runs.select("run_id", "model_id"), "run_id")
    best = s.groupBy("model_id").agg(
        F.min_by(F.struct("f1_score", "run_id", "snapshot_id"),
                 F.struct(-F.col("f1_score"), F.col("run_id"), F.col("snapshot_id"))).alias("b"),
        F.count(F.lit(1)).alias("snapshots"))
    out = best.select("model_id", F.col("b.f1_score").alias("best_f1"), F.col("b.run_id").alias("best_run_id"),
                      F.col("b.snapshot_id").alias("best_snapshot_id"), "snapshots")
    return upsert_aggregate(out, ["model_id"], sink, checkpoint).select(
        "model_id", "best_f1", "best_run_id", "best_snapshot_id", "snapshots")


def flag_late_rows(snapshots: DataFrame, delay: str, sink: str, checkpoint: str) -> DataFrame:
    """Marks snapshots that arrive after the event-time watermark has passed them.

    As in Spark's own watermarking, the watermark of a micro-batch is the
    latest recorded_at seen in earlier batches minus ``delay``; a row older
    than it is late. Every row is written with its batch, the watermark in
    force and the flag. The running maximum is carried in a small table of
    one row per batch beside the sink.
    """
    spark = snapshots.sparkSession
    marks = f"{sink}/_event_time"

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            seen = (spark.read.parquet(marks).where(F.col("batch_id") < batch_id)
                    .agg(F.max("max_event_time")).first()[0])
        except Exception as err:  # no earlier batch has written its mark yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            seen = None
        watermark = (F.lit(seen).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")) if seen else F.lit(None)
        rows = batch.select(
            "run_id", "snapshot_id", "recorded_at", F.lit(batch_id).cast("bigint").alias("batch_id"),
            watermark.cast("timestamp_ntz").alias("watermark"),
            F.coalesce(F.col("recorded_at") < watermark, F.lit(False)).alias("is_late"))
        rows.write.mode("overwrite").parquet(f"{sink}/rows/batch_id={batch_id}")
        (batch.agg(F.max("recorded_at").alias("max_event_time"))
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "max_event_time")
         .write.mode("overwrite").parquet(f"{marks}/batch={batch_id}"))

    _run_to_end(snapshots.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(f"{sink}/rows")


RUN_EVENTS = "run_id string, kind string, event_time timestamp_ntz, model_id string, user_id string"
ALERTS = "run_id string, model_id string, user_id string, start_time timestamp_ntz, alert_time timestamp_ntz"


def stuck_run_alerts(events: DataFrame, limit: str, sink: str, checkpoint: str) -> DataFrame:
    """Appends one alert for every run without an end up to ``limit`` after its start, when that moment has passed.

    ``events`` has the columns of RUN_EVENTS, ``kind`` being start or end, roughly in the order of their
    times; an event may come twice. The latest event tells the time. Each micro-batch
    joins the events with the runs still open and writes the alerts that fell due and the runs that stay open, in
    folders named for the batch, so that a repeated batch replaces its own. An end may precede its start;
    it is kept until the start comes. Returns all alerts.
    """
    spark = events.sparkSession
    open_schema = "run_id string, start struct<event_time:timestamp_ntz,model_id:string,user_id:string>, end_time timestamp_ntz"

    def step(batch: DataFrame, batch_id: int) -> None:
        previous = (spark.read.schema(open_schema).parquet(f"{sink}/open/batch_id={batch_id - 1}") if batch_id else
                    spark.createDataFrame([], open_schema))
        is_start = F.col("kind") == "start"
        arrived = batch.select("run_id", F.when(is_start, F.struct("event_time", "model_id", "user_id")).alias("start"),
                               F.when(~is_start, F.col("event_time")).alias("end_time"))
        runs = previous.unionByName(arrived).groupBy("run_id").agg(F.min("start").alias("start"), F.min("end_time").alias("end_time"))
        due = F.col("start.event_time") + F.expr(f"INTERVAL {limit}")
        now = batch.agg(F.max("event_time")).scalar()
        ended = F.coalesce(F.col("end_time") <= due, F.lit(False))
        passed = F.coalesce(due <= now, F.lit(False))
        (runs.where(~ended & passed).select("run_id", "start.model_id", "start.user_id", F.col("start.event_time").alias("start_time"),
                                            due.alias("alert_time"))
         .write.mode("overwrite").parquet(f"{sink}/alerts/batch_id={batch_id}"))
        alerted = spark.read.schema(ALERTS).parquet(f"{sink}/alerts").select("run_id")
        # What is left of a run after its alert is a late end, which nothing waits for.
        (runs.where(~ended & ~passed).join(alerted, "run_id", "left_anti")
         .write.mode("overwrite").parquet(f"{sink}/open/batch_id={batch_id}"))

    _run_to_end(events.dropDuplicates(["run_id", "kind"]).writeStream.foreachBatch(step), checkpoint)
    return spark.read.schema(ALERTS).parquet(f"{sink}/alerts").drop("batch_id")
