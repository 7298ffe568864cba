"""Incremental loading of arriving landing files, and the session-fact upsert.

Landing files arrive over time. Each run loads only files that no committed
run has loaded, writing their rows to ``<bronze>/run=<NNNNNNNN>`` and then
the list of files to ``<ledger>/run=<NNNNNNNN>``; the ledger entry is the
commit. Readers only see committed runs. A run stopped before its commit is
redone under the same run number, overwriting its partial output, so no line
is ever loaded twice and a file already committed is never loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.operators import sessions, silver
from viewlytics.schemas import EVENT_COLUMNS
from viewlytics.session import ensure_utc, list_dir, path_exists
from viewlytics.sources import landing


def _committed_runs(spark: SparkSession, ledger_dir: str) -> list[int]:
    runs = []
    for name in list_dir(spark, ledger_dir):
        if name.startswith("run=") and path_exists(spark, f"{ledger_dir}/{name}/_SUCCESS"):
            runs.append(int(name[4:]))
    return sorted(runs)


def loaded_files(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """``(file_name, run)`` of every committed file."""
    runs = _committed_runs(spark, ledger_dir)
    if not runs:
        return spark.createDataFrame([], "file_name string, run int")
    paths = [f"{ledger_dir}/run={r:08d}" for r in runs]
    return spark.read.option("basePath", ledger_dir).parquet(*paths).select("file_name", "run")


def committed_rows(spark: SparkSession, out_dir: str, ledger_dir: str) -> DataFrame | None:
    """The rows of committed runs under ``out_dir`` (``None`` before the first)."""
    runs = _committed_runs(spark, ledger_dir)
    paths = [f"{out_dir}/run={r:08d}" for r in runs if path_exists(spark, f"{out_dir}/run={r:08d}/_SUCCESS")]
    if not paths:
        return None
    return spark.read.option("basePath", out_dir).parquet(*paths)


def stage_new_files(
    spark: SparkSession, landing_lines: DataFrame, bronze_dir: str, quarantine_dir: str, ledger_dir: str
) -> tuple[int, DataFrame]:
    """Write the rows of not-yet-committed files as the next run, uncommitted.

    Returns the run number and the new lines; :func:`commit_run` makes the
    run visible.
    """
    runs = _committed_runs(spark, ledger_dir)
    run = (runs[-1] if runs else 0) + 1
    new = landing_lines.join(loaded_files(spark, ledger_dir).select("file_name"), "file_name", "left_anti")
    classified = landing.classify_lines(new)
    objects = classified.where(F.col("kind") == "object").select(
        "file_name", "line_no", *[F.col("record")[c].alias(c) for c in EVENT_COLUMNS]
    )
    rejects = classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "line")
    objects.write.mode("overwrite").parquet(f"{bronze_dir}/run={run:08d}")
    rejects.write.mode("overwrite").parquet(f"{quarantine_dir}/run={run:08d}")
    return run, new


def commit_run(spark: SparkSession, bronze_dir: str, quarantine_dir: str, ledger_dir: str, run: int) -> None:
    """Record the files of a staged run in the ledger, which commits the run.

    The files are taken from the staged output itself, so files that arrive
    while the run is in progress are not recorded; a file holding only blank
    lines has no rows and is simply looked at again by the next run.
    """
    staged = [f"{bronze_dir}/run={run:08d}", f"{quarantine_dir}/run={run:08d}"]
    files = spark.read.parquet(staged[0]).select("file_name").union(
        spark.read.parquet(staged[1]).select("file_name")
    )
    files.distinct().write.mode("overwrite").parquet(f"{ledger_dir}/run={run:08d}")


def load_new_files(spark: SparkSession, landing_lines: DataFrame, bronze_dir: str, quarantine_dir: str, ledger_dir: str) -> int:
    """Load the landing files not committed before; returns the run number used.

    ``landing_lines`` is everything visible in the landing area now, as
    ``(file_name, line_no, line)``. JSON-object lines go to bronze with their
    position; other non-blank lines go to quarantine.
    """
    run, _ = stage_new_files(spark, landing_lines, bronze_dir, quarantine_dir, ledger_dir)
    commit_run(spark, bronze_dir, quarantine_dir, ledger_dir, run)
    return run


def bronze_events(spark: SparkSession, bronze_dir: str, ledger_dir: str) -> DataFrame:
    """Committed bronze rows: ``file_name, line_no`` and the 13 event strings."""
    rows = committed_rows(spark, bronze_dir, ledger_dir)
    cols = ["file_name", "line_no", *EVENT_COLUMNS]
    if rows is None:
        schema = "file_name string, line_no bigint, " + ", ".join(f"`{c}` string" for c in EVENT_COLUMNS)
        return spark.createDataFrame([], schema)
    return rows.select(*cols)


class SessionFactUpsert:
    """Keeps a stored ``fact_sessions`` current as landing files arrive.

    The stored fact is partitioned by ``user_bucket``, a hash bucket of
    ``user_id``, so all sessions of a user share a bucket. Each run loads
    the new files (see :func:`stage_new_files`), recomputes every session
    that gained events from all of its stored events, renumbers the sessions
    of every user owning a changed session, and rewrites only the buckets of
    those users; other buckets are not touched.

    A run first writes the new content of its buckets to
    ``staging/run=<n>`` and only then overwrites those buckets, and commits
    the run in the ledger last. A run found staged but uncommitted (stopped
    during the overwrite) is replayed from its staging copy before anything
    else, so a stop at any point leaves a table that the next run completes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.bronze_dir = f"{self.root}/bronze_events"
        self.quarantine_dir = f"{self.root}/bronze_rejected"
        self.ledger_dir = f"{self.root}/ledger"
        self.staging_dir = f"{self.root}/staging"
        self.fact_dir = f"{self.root}/fact_sessions"

    def _bucket(self):
        return F.pmod(F.xxhash64(F.col("user_id")), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        # Dynamic partition overwrite leaves no _SUCCESS at the root; the
        # staging copy and the ledger guarantee the buckets are complete.
        if any(n.startswith("user_bucket=") for n in list_dir(self.spark, self.fact_dir)):
            return self.spark.read.parquet(self.fact_dir)
        schema = ", ".join(
            f"{c} {t}" for c, t in (
                ("session_id", "string"), ("user_id", "string"), ("session_start_time", "timestamp"),
                ("session_end_time", "timestamp"), ("total_watch_time", "double"),
                ("has_heart_reaction", "boolean"), ("first_video_id", "string"),
                ("first_device_os", "string"), ("first_app_version", "string"),
                ("session_rank", "bigint"), ("user_bucket", "int"),
            )
        )
        return self.spark.createDataFrame([], schema)

    def _apply(self, run: int) -> None:
        staged = self.spark.read.parquet(f"{self.staging_dir}/run={run:08d}")
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("user_bucket")
            .parquet(self.fact_dir)
        )
        commit_run(self.spark, self.bronze_dir, self.quarantine_dir, self.ledger_dir, run)

    def _replay_unfinished(self) -> None:
        runs = _committed_runs(self.spark, self.ledger_dir)
        pending = (runs[-1] if runs else 0) + 1
        if path_exists(self.spark, f"{self.staging_dir}/run={pending:08d}/_SUCCESS"):
            self._apply(pending)

    def run(self, landing_lines: DataFrame) -> None:
        ensure_utc(self.spark)
        spark = self.spark
        self._replay_unfinished()
        run, _ = stage_new_files(spark, landing_lines, self.bronze_dir, self.quarantine_dir, self.ledger_dir)
        run_dir = f"run={run:08d}"
        committed = committed_rows(spark, self.bronze_dir, self.ledger_dir)
        this_run = spark.read.parquet(f"{self.bronze_dir}/{run_dir}")
        cols = this_run.columns
        all_raw = this_run if committed is None else committed.select(*cols).unionByName(this_run)
        all_events = silver.fact_events(all_raw.drop("file_name", "line_no"))
        new_events = silver.fact_events(this_run.drop("file_name", "line_no"))

        changed = new_events.where(F.col("session_id").isNotNull()).select("session_id").distinct()
        touched_events = all_events.join(changed, "session_id", "left_semi")
        recomputed = sessions.session_totals(touched_events).join(
            sessions.session_first_touch(touched_events), "session_id"
        ).withColumn("user_bucket", self._bucket())
        stored = self._stored()
        buckets = (
            recomputed.select("user_bucket")
            .union(stored.join(changed, "session_id", "left_semi").select("user_bucket"))
            .distinct()
        )
        # Only the affected buckets are read back (the semi-join on the
        # partition column lets Spark prune the others).
        in_buckets = stored.join(buckets, "user_bucket", "left_semi").join(changed, "session_id", "left_anti")
        users = recomputed.select("user_id").union(
            stored.join(changed, "session_id", "left_semi").select("user_id")
        ).distinct()
        user_key = [F.col("user_id").isNull().alias("__un"), F.coalesce("user_id", F.lit("")).alias("__uv")]
        users = users.select(*user_key)
        keyed = in_buckets.select("*", *user_key)
        untouched = keyed.join(users, ["__un", "__uv"], "left_anti").drop("__un", "__uv")
        to_rank = (
            keyed.join(users, ["__un", "__uv"], "left_semi")
            .drop("__un", "__uv", "session_rank")
            .unionByName(recomputed)
        )
        reranked = sessions.rank_sessions(to_rank)
        columns = [*sessions.SESSION_COLUMNS, "user_bucket"]
        content = untouched.select(*columns).unionByName(reranked.select(*columns))
        content.write.mode("overwrite").parquet(f"{self.staging_dir}/{run_dir}")
        self._apply(run)

    def table(self) -> DataFrame:
        return self._stored().select(*sessions.SESSION_COLUMNS)
