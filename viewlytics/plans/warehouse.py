"""End-to-end jobs: landing files to bronze, silver and gold, and the sync.

Each layer is written through a :class:`TableStore`, so every table is
replaced all-or-nothing and a rerun writes the same tables again. Silver
reads the stored bronze tables and gold reads the stored silver tables, so
the typed events and the session fact are computed once and reused by all
three KPIs instead of being recomputed from raw events.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlytics.operators import delivery, keys, kpis, last_watched, sessions, silver
from viewlytics.schemas import BRONZE_SCHEMAS, RAW_EVENTS
from viewlytics.session import ensure_utc
from viewlytics.sources import landing
from viewlytics.sources.tables import Change, TableStore

log = logging.getLogger(__name__)

CsvInput = DataFrame | str | Sequence[str]
QUARANTINE = "raw_events_rejected"


def _csv(spark: SparkSession, source: CsvInput, reader) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return reader(spark, source)


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def create_bronze_tables(store: TableStore) -> None:
    """Create or reset the four bronze tables as empty tables with their fixed schemas."""
    for name, schema in BRONZE_SCHEMAS.items():
        store.reset("bronze", name, schema)


def append_table(store: TableStore, df: DataFrame, layer: str, name: str) -> None:
    """Add loaded rows to a stored table."""
    store.append(df, layer, name)


def replace_table(store: TableStore, df: DataFrame, layer: str, name: str) -> int:
    """Store a result as the new version of a table, all-or-nothing; returns its rows."""
    return store.replace(df, layer, name)


def load_lines(change: Change, lines: DataFrame, add: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Write the bronze events and the rejected lines of a landing log in one pass; returns the new events.

    Events are stored with the hidden column ``file_name``, which ``also`` may ask for.
    """
    record = [F.col("record")[c].alias(c) for c in RAW_EVENTS.fieldNames()]
    rejected = F.col("kind") == "rejected"
    dealt = landing.classify_lines(lines).where(F.col("kind") != "blank").select(
        "kind", *record, "file_name", *[F.when(rejected, F.col(c)).alias(c) for c in ("line_no", "line")])
    schema = StructType([f for f in dealt.schema if f.name in ("file_name", "line_no", "line")])
    new = change.split(dealt, "bronze", {"object": ("raw_events", RAW_EVENTS), "rejected": (QUARANTINE, schema)}, add, also)
    return new["raw_events"]


def load_bronze(
    spark: SparkSession,
    store: TableStore,
    users: CsvInput,
    videos: CsvInput,
    devices: CsvInput,
    event_lines: DataFrame,
) -> DataFrame:
    """Replace the four bronze tables; returns rows loaded and rejected.

    Each table keeps its old content until its new one is complete, so a
    failed load loses nothing and can be run again.

    CSV inputs are file paths (or already-loaded DataFrames); ``event_lines``
    is the landing log as ``(file_name, line_no, line)``. Lines that are not
    JSON objects go to a quarantine table with their position and text.
    """
    loaded = {
        "raw_users": store.replace(_csv(spark, users, landing.read_users_csv), "bronze", "raw_users"),
        "raw_videos": store.replace(_csv(spark, videos, landing.read_videos_csv), "bronze", "raw_videos"),
        "raw_devices": store.replace(_csv(spark, devices, landing.read_devices_csv), "bronze", "raw_devices"),
    }
    change = Change(store)
    load_lines(change, event_lines)
    change.commit()
    loaded["raw_events"] = store.row_count("bronze", "raw_events")
    rejected = store.row_count("bronze", QUARANTINE)
    rows = [(name, n, rejected if name == "raw_events" else 0) for name, n in loaded.items()]
    return _counts(spark, rows, "table_name string, rows_loaded bigint, rows_rejected bigint")


def build_silver(spark: SparkSession, store: TableStore, bronze: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the five silver tables and the declared keys; returns row counts.

    ``bronze`` maps bronze table names to DataFrames; missing ones are read
    from the store. ``fact_sessions`` is computed from the stored events.
    """
    ensure_utc(spark)
    bronze = dict(bronze or {})
    for name in BRONZE_SCHEMAS:
        if name not in bronze:
            bronze[name] = store.read("bronze", name)
    counts = {
        "dim_users": store.replace(silver.dim_users(bronze["raw_users"]), "silver", "dim_users"),
        "dim_videos": store.replace(silver.dim_videos(bronze["raw_videos"]), "silver", "dim_videos"),
        "dim_devices": store.replace(silver.dim_devices(bronze["raw_devices"]), "silver", "dim_devices"),
        "fact_events": store.replace(silver.fact_events(bronze["raw_events"]), "silver", "fact_events"),
    }
    counts["fact_sessions"] = store.replace(
        sessions.fact_sessions(store.read("silver", "fact_events")), "silver", "fact_sessions"
    )
    store.replace(keys.declared_keys(spark), "silver", "declared_keys")
    return _counts(spark, list(counts.items()), "table_name string, row_count bigint")


def build_gold(spark: SparkSession, store: TableStore, silver_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the three gold KPI tables from silver; returns row counts."""
    ensure_utc(spark)
    t = dict(silver_tables or {})
    for name in ("dim_videos", "fact_events", "fact_sessions"):
        if name not in t:
            t[name] = store.read("silver", name)
    s, e, v = t["fact_sessions"], t["fact_events"], t["dim_videos"]
    counts = {
        "kpi_new_user_conversion": store.replace(kpis.kpi_new_user_conversion(s), "gold", "kpi_new_user_conversion"),
        "kpi_retention_by_genre": store.replace(kpis.kpi_retention_by_genre(s, e, v), "gold", "kpi_retention_by_genre"),
        "kpi_device_drop_off": store.replace(kpis.kpi_device_drop_off(s, e, v), "gold", "kpi_device_drop_off"),
    }
    return _counts(spark, list(counts.items()), "table_name string, row_count bigint")


def refresh_warehouse(
    spark: SparkSession,
    store: TableStore,
    users: CsvInput,
    videos: CsvInput,
    devices: CsvInput,
    event_lines: DataFrame,
) -> DataFrame:
    """Full refresh from landing data to gold; one row per table written.

    No cleaning or sessionization is applied; the bronze tables are reset
    first, so a second run gives the same tables and counts.
    """
    bronze = load_bronze(spark, store, users, videos, devices, event_lines)
    silver_counts = build_silver(spark, store)
    gold = build_gold(spark, store)
    rows = [("bronze", r["table_name"], r["rows_loaded"]) for r in bronze.collect()]
    rows += [("silver", r["table_name"], r["row_count"]) for r in silver_counts.collect()]
    rows += [("gold", r["table_name"], r["row_count"]) for r in gold.collect()]
    return _counts(spark, rows, "layer string, table_name string, row_count bigint")


def sync_last_watched(
    spark: SparkSession,
    event_lines: DataFrame,
    out_dir: str,
    endpoint: str | None = None,
    token: str | None = None,
    transport: delivery.Transport | None = None,
    timeout: float = 5.0,
    partitions: int | None = None,
) -> DataFrame:
    """Find each user's last watched video, send one update per user, summarise.

    Malformed lines are written to ``<out_dir>/malformed`` and never stop the
    run. Send outcomes are stored once in ``<out_dir>/outcomes`` and the
    summary is computed from that stored copy, so it counts each send once
    even if Spark re-runs a task. The default is a dry run.
    """
    malformed = landing.malformed_event_lines(event_lines)
    malformed.write.mode("errorifexists").parquet(f"{out_dir}/malformed")
    n_bad = spark.read.parquet(f"{out_dir}/malformed").count()
    if n_bad:
        log.warning("%d malformed landing lines reported in %s/malformed", n_bad, out_dir)
    scanned = landing.scan_events_tolerant(event_lines)
    latest = last_watched.last_watched(last_watched.engagement_events(scanned))
    payloads = last_watched.last_watched_payload(latest)
    outcomes = delivery.post_last_watched(payloads, endpoint, token, transport, timeout, partitions)
    outcomes.write.mode("errorifexists").parquet(f"{out_dir}/outcomes")
    stored = spark.read.schema(delivery.OUTCOME_SCHEMA).parquet(f"{out_dir}/outcomes")
    return delivery.sync_summary(stored).select(
        *[F.col(c).cast("long").alias(c) for c in ("users_processed", "successes", "failures")]
    )
