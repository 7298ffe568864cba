"""Structured Streaming jobs over the landing log.

The input is a streaming DataFrame of landing lines ``(file_name, line_no,
line)``, for example a file source over a folder the log is delivered to.
Every job writes through ``foreachBatch`` into ``<out>/batch_id=<n>``
folders, overwriting the folder of a replayed batch, so together with the
checkpoint each micro-batch lands exactly once across stops and restarts.
Stateful jobs write the rows their batch changed; readers combine the
batches into the current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlytics.operators import last_watched as lw
from viewlytics.operators import sessions, silver
from viewlytics.schemas import EVENT_COLUMNS
from viewlytics.sources import landing

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def read_lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files of landing lines dropped into ``folder``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df: DataFrame, write_batch, checkpoint: str, mode: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id:010d}"


def stream_load_events(
    lines: DataFrame, bronze_dir: str, quarantine_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append JSON-object lines to bronze and other non-blank lines to quarantine."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = landing.classify_lines(batch).persist()
        classified.where(F.col("kind") == "object").select(
            "file_name", "line_no", *[F.col("record")[c].alias(c) for c in EVENT_COLUMNS]
        ).write.mode("overwrite").parquet(_batch_path(bronze_dir, batch_id))
        classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(_batch_path(quarantine_dir, batch_id))
        classified.unpersist()

    return _start(lines, write_batch, checkpoint, "append", available_now, None)


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """All rows written by a ``foreachBatch`` job, with their ``batch_id``."""
    return spark.read.option("basePath", out).parquet(f"{out}/batch_id=*")


def last_watched_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each user's last watched video current; each batch writes changed users.

    The state is a running ``max`` of (timestamp text, earliest line) per
    user, so a later line with an equal or smaller timestamp never replaces
    the stored video, whatever order lines arrive in.
    """
    engaged = lw.engagement_events(landing.scan_events_tolerant(lines))
    key = lw.latest_key(F.col("timestamp"), F.col("file_name"), F.col("line_no"))
    state = engaged.groupBy("user_id").agg(
        F.max(F.struct(key.alias("k"), F.col("video_id").alias("v"))).alias("best")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(state, write_batch, checkpoint, "update", available_now, None)


def last_watched_current(spark: SparkSession, out: str) -> DataFrame:
    """Current last watched video per user from the rows the stream wrote."""
    best = read_batches(spark, out).groupBy("user_id").agg(F.max("best").alias("best"))
    return best.select("user_id", F.col("best.v").alias("last_watched_video_id"))


def _typed_events(lines: DataFrame) -> DataFrame:
    return silver.fact_events(landing.load_events_json(lines))


def session_totals_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain per-session bounds, watch time and heart flag; each batch writes changed sessions."""
    totals = sessions.session_totals(_typed_events(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(totals, write_batch, checkpoint, "update", available_now, None)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key among update-mode batches (by ``batch_id``)."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__row")
    )
    return newest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def session_totals_current(spark: SparkSession, out: str) -> DataFrame:
    """Current session totals from the rows the stream wrote."""
    return latest_per_key(read_batches(spark, out), ["session_id", "user_id"])


def sessionize_stream(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    gap_minutes: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Gap-based sessions per user; each batch writes the sessions its own events form.

    :func:`sessions_current` joins these parts, however late an event came, so
    nothing waits for a watermark and no event is dropped.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parts = sessions.sessionize_events(batch, gap_minutes).drop("session_number")
        parts.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    return _start(_typed_events(lines), write_batch, checkpoint, "append", available_now, None)


def sessions_current(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of all events so far: ``user_id, session_number, session_start, session_end, event_count``.

    Parts less than the gap apart belong to one session. A session whose end is
    more than the gap ago is closed, until a late event extends it.
    """
    parts = read_batches(spark, out).drop("batch_id")
    before = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    latest = F.max("session_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = latest.isNull() | (F.col("session_start") > latest + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    numbered = parts.withColumn("starts", starts.cast("long")).withColumn(
        "session_number", F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"))
