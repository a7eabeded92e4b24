"""Structured Streaming jobs over arriving edge lines, edge rows and follow events.

Every job reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder and writes through sinks that make a
replayed micro-batch harmless:

* edge ingest appends to two file sinks (valid edges, quarantined lines),
  whose commit log records each batch exactly once;
* live counts and follow state write one partial result per micro-batch
  into a ``batch_id=N`` partition, replacing it if the batch is replayed,
  and readers finish the merge with an associative aggregate (a sum of
  counts, the earliest copy of each event), so a restart never
  double counts and the result does not depend on how rows were batched.

``trigger="available"`` processes what is there and stops (backfills and
tests); any other value is a processing-time interval for a long-running
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from follownet.operators.events import dedup_events, latest_pair_state, normalized_action
from follownet.session import fs_and_path, new_run_dir
from follownet.sources import lines as L
from follownet.sources.tables import FOLLOW_EDGES, FOLLOW_EVENTS, RAW_LINES, table_path

RAW_LINES_SCHEMA = "file string, line_no long, line string"
EDGES_SCHEMA = "edge_id long, src long, dst long, followed_at timestamp"
EVENTS_SCHEMA = ("event_id long, src long, dst long, action string, "
                 "event_time timestamp, ingest_time timestamp")


def read_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files in ``folder`` (optionally name-filtered)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """A stored table as a file stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, name)
    fs, found = fs_and_path(spark, path)
    if fs.getFileStatus(found).isDirectory():
        return read_stream(spark, path, schema)
    return read_stream(spark, tables_dir, schema, glob=found.getName())


def _trigger(writer, trigger: str):
    if trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _finish(queries: list[StreamingQuery], trigger: str) -> None:
    if trigger == "available":
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------- edge ingest

def start_edge_ingest(lines: DataFrame, out_dir: str, trigger: str = "available") -> list[StreamingQuery]:
    """Append valid edge lines to ``out_dir/edges`` and bad ones to ``out_dir/quarantine``."""
    edge_lines = lines.where(F.col("file").startswith(L.EDGE_PREFIX))
    valid = L.parse_edge_lines(edge_lines)
    bad = L.quarantine_edge_lines(edge_lines)
    queries = []
    for name, df in (("edges", valid), ("quarantine", bad)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir}/{name}")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
        queries.append(_trigger(writer, trigger).start())
    _finish(queries, trigger)
    return queries


def streaming_edge_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored raw lines into an edge table and a quarantine table."""
    out_dir = new_run_dir(spark, "edge-ingest")
    lines = stream_table(spark, tables_dir, RAW_LINES, RAW_LINES_SCHEMA)
    start_edge_ingest(lines, out_dir)
    return spark.read.parquet(f"{out_dir}/edges")


# ---------------------------------------------------------------- live out-degree

def _write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def start_follower_counts(edges: DataFrame, out_dir: str, trigger: str = "available") -> StreamingQuery:
    """Keep per-user out-degree partials under ``out_dir/partials``."""
    target = f"{out_dir}/partials"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.where(F.col("dst").isNotNull())
                  .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n")))
        _write_partial(counts, target, batch_id)

    writer = (edges.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/counts"))
    query = _trigger(writer, trigger).start()
    _finish([query], trigger)
    return query


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int:
    """Batch id covered by the newest finished snapshot, or -1 if none."""
    fs, root = fs_and_path(spark, f"{out_dir}/snapshots")
    if not fs.exists(root):
        return -1
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done, default=-1)


def _current_parts(spark: SparkSession, out_dir: str) -> tuple[DataFrame, int]:
    """The newest snapshot plus the partials written after it, and its batch id."""
    upto = _latest_snapshot(spark, out_dir)
    parts = spark.read.parquet(f"{out_dir}/partials").where(F.col("batch_id") > upto).drop("batch_id")
    if upto >= 0:
        parts = spark.read.parquet(f"{out_dir}/snapshots/upto={upto}").unionByName(parts)
    return parts, upto


def _compact(spark: SparkSession, out_dir: str, merge) -> int:
    """Fold every partial so far into a new snapshot; returns the batch id it covers.

    Readers then scan one snapshot and the few partials after it, however
    long the stream has run.  Nothing is deleted, so a compaction that
    stops half way leaves the previous snapshot in use.
    """
    last = spark.read.parquet(f"{out_dir}/partials").agg(F.max("batch_id")).first()[0]
    if last is None or last <= _latest_snapshot(spark, out_dir):
        return _latest_snapshot(spark, out_dir)
    upto = _latest_snapshot(spark, out_dir)
    parts = spark.read.parquet(f"{out_dir}/partials").where(
        (F.col("batch_id") > upto) & (F.col("batch_id") <= last)).drop("batch_id")
    if upto >= 0:
        parts = spark.read.parquet(f"{out_dir}/snapshots/upto={upto}").unionByName(parts)
    merge(parts).write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={last}")
    return last


def _merge_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id").agg(F.sum("n").cast("long").alias("n"))


def compact_follower_counts(spark: SparkSession, out_dir: str) -> int:
    return _compact(spark, out_dir, _merge_counts)


def read_follower_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``(id, degree)`` from the newest snapshot and later partials."""
    parts, _ = _current_parts(spark, out_dir)
    return _merge_counts(parts).select("id", F.col("n").alias("degree"))


def streaming_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree per user kept up to date from the edge export as a stream."""
    out_dir = new_run_dir(spark, "live-degrees")
    edges = stream_table(spark, tables_dir, FOLLOW_EDGES, EDGES_SCHEMA)
    start_follower_counts(edges, out_dir)
    return read_follower_counts(spark, out_dir)


# ---------------------------------------------------------------- follow state

def start_follow_state(events: DataFrame, out_dir: str, trigger: str = "available") -> StreamingQuery:
    """Keep the earliest-ingested copy of each event under ``out_dir/partials``.

    Copies of one event may differ and arrive in separate batches, so which
    one counts is settled when the partials are merged.  No event is ever
    dropped for being late: the result is the same for any arrival order or
    batching.  The events seen lie in files, not in streaming state.
    """
    target = f"{out_dir}/partials"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_partial(dedup_events(batch), target, batch_id)

    writer = (events.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/state"))
    query = _trigger(writer, trigger).start()
    _finish([query], trigger)
    return query


def compact_follow_state(spark: SparkSession, out_dir: str) -> int:
    return _compact(spark, out_dir, dedup_events)


def read_follow_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``(src, dst, following, updated_at)`` from the newest snapshot and later partials."""
    parts, _ = _current_parts(spark, out_dir)
    return latest_pair_state(parts).select("src", "dst", "following", "updated_at")


def streaming_follow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current follow state of every pair touched by the event stream."""
    out_dir = new_run_dir(spark, "follow-state")
    events = stream_table(spark, tables_dir, FOLLOW_EVENTS, EVENTS_SCHEMA)
    start_follow_state(events, out_dir)
    return read_follow_state(spark, out_dir)


# ---------------------------------------------------------------- hourly follows

def start_hourly_follows(events: DataFrame, out_dir: str, trigger: str = "available",
                         lateness: str = "2 hours") -> StreamingQuery:
    """Hourly follow counts per account, finalised by an event-time watermark.

    A window is written once the watermark passes its end; rows arriving
    more than ``lateness`` behind the latest event time seen are dropped.
    """
    follows = (events.withWatermark("event_time", lateness)
               .dropDuplicatesWithinWatermark(["event_id"])
               .where(normalized_action() == "follow"))
    hourly = (follows.groupBy(F.window("event_time", "1 hour"), "dst")
              .agg(F.count(F.lit(1)).alias("follows"))
              .select("dst", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "follows"))
    writer = (hourly.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/hourly")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/hourly"))
    query = _trigger(writer, trigger).start()
    _finish([query], trigger)
    return query


def hourly_follows_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalised hourly follow counts per account from the event stream."""
    out_dir = new_run_dir(spark, "hourly-follows")
    events = stream_table(spark, tables_dir, FOLLOW_EVENTS, EVENTS_SCHEMA)
    start_hourly_follows(events, out_dir)
    return spark.read.schema("dst long, window_start timestamp, window_end timestamp, follows long") \
        .parquet(f"{out_dir}/hourly")
