"""Keeping a stored warehouse current: daily loads of new event files, and erasure of users.

The sessions' totals and first touches are stored as parts that add up, and so
are the videos and devices of each session. A daily run reads the new files
alone and merges what they add; events loaded before are not read again. All
tables of a run become visible together, so a run that stops part-way changes
nothing and is simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import safe_percent
from viewlytics.operators import kpis, sessions, silver
from viewlytics.plans import warehouse
from viewlytics.session import ensure_utc
from viewlytics.sources import landing
from viewlytics.sources.tables import Change, TableStore

#: Tables that parts are added to. Beyond this many parts they are merged into one.
PARTS = ("session_parts", "session_videos", "session_devices")
MOST_PARTS = 20
LOADED = "landing_files"
#: Hidden column of bronze and typed events: the landing file that each came from.
ORIGIN = ("file_name",)


def _parts_of(events: DataFrame) -> dict[str, DataFrame]:
    """What typed events add to the stored parts."""
    known = events.where(F.col("session_id").isNotNull())
    return {
        "session_parts": sessions.session_parts(events),
        "session_videos": known.where(F.col("video_id").isNotNull()).select("session_id", "video_id").distinct(),
        "session_devices": known.select("session_id", "device_os", "app_version").distinct(),
    }


def _merged(name: str, parts: DataFrame) -> DataFrame:
    return sessions.merged_parts(parts) if name == "session_parts" else parts.distinct()


def _refresh_sessions_and_kpis(change: Change, videos: DataFrame) -> None:
    """Rewrite the session fact and the gold tables from the stored parts."""
    fact = change.replace(
        sessions.sessions_of_parts(_merged("session_parts", change.read("silver", "session_parts"))), "silver", "fact_sessions")
    watched, used = change.read("silver", "session_videos"), change.read("silver", "session_devices")
    change.replace(kpis.kpi_new_user_conversion(fact), "gold", "kpi_new_user_conversion")
    change.replace(kpis.conversion_counts(fact), "gold", "conversion_counts")
    change.replace(kpis.kpi_retention_by_genre(fact, watched, videos), "gold", "kpi_retention_by_genre")
    change.replace(kpis.kpi_device_drop_off(fact, used, videos), "gold", "kpi_device_drop_off")


def update_warehouse(store: TableStore, files: Sequence[str], videos: DataFrame) -> int:
    """Load new JSON-lines event files and bring all tables up to date; returns how many files were new.

    ``files`` are paths as the run is given them. Those loaded before are
    skipped, and no other file is read. Rejected lines go to
    ``bronze.raw_events_rejected``. ``videos`` is the typed catalogue. Afterwards the
    tables equal those of a full load of all files so far, late events included.
    """
    spark = store.spark
    ensure_utc(spark)
    change = Change(store)
    given = spark.createDataFrame([(f,) for f in dict.fromkeys(files)], "path string")
    if change.parts("bronze", LOADED):
        given = given.join(change.read("bronze", LOADED), "path", "left_anti")
    new = sorted(r["path"] for r in given.collect())
    if not new:
        return 0
    if change.parts("silver", "fact_events") and not change.parts("silver", "session_parts"):
        for name, part in _parts_of(change.read("silver", "fact_events")).items():
            change.replace(part, "silver", name)
    raw = warehouse.load_lines(change, landing.read_landing_lines(spark, new), add=True, also=ORIGIN)
    change.append(spark.createDataFrame([(f,) for f in new], "path string"), "bronze", LOADED)
    events = change.append(silver.fact_events(raw, keep=ORIGIN), "silver", "fact_events", hide=ORIGIN)
    for name, part in _parts_of(events).items():
        if change.parts("silver", name) < MOST_PARTS:
            change.append(part, "silver", name)
        else:
            change.replace(_merged(name, change.read("silver", name).unionByName(part)), "silver", name)
    _refresh_sessions_and_kpis(change, videos)
    change.commit()
    return len(new)


def reload_corrected_files(store: TableStore, files: Sequence[str], videos: DataFrame) -> DataFrame:
    """Replace all that landing files gave by what their corrected versions under the same paths give.

    Reads these files alone. Their earlier events and rejected lines go, the new
    ones come in, and only the sessions that either touches are built again from
    stored events. A file that was not loaded before is simply loaded. All tables
    change together; a run that stops part-way is run again, and one that brings
    nothing new leaves the same rows.

    Returns every gold row that existed before or exists now, with ``total`` and
    ``hits`` ``_before`` and ``_after``; null where the row is missing.
    """
    spark = store.spark
    ensure_utc(spark)
    before, change, paths = published_kpis(store), Change(store), list(dict.fromkeys(files))
    stored = change.read("bronze", "raw_events", ORIGIN).select("file_name").union(
        change.read("bronze", warehouse.QUARANTINE).select("file_name"))
    names = change.replace(landing.file_names(stored, paths), "bronze", "reloaded_files")
    gone = change.remove("bronze", "raw_events", names)
    change.remove("bronze", warehouse.QUARANTINE, names)
    typed = change.remove("silver", "fact_events", names)
    if typed.count() != gone.count():
        # Events that were typed without their file: type the remaining ones again.
        change.replace(silver.fact_events(change.read("bronze", "raw_events", ORIGIN), keep=ORIGIN), "silver", "fact_events", hide=ORIGIN)
    raw = warehouse.load_lines(change, landing.read_landing_lines(spark, paths), add=True, also=ORIGIN)
    new = change.append(silver.fact_events(raw, keep=ORIGIN), "silver", "fact_events", hide=ORIGIN)
    known = spark.createDataFrame([(p,) for p in paths], "path string")
    if change.parts("bronze", LOADED):
        known = known.join(change.read("bronze", LOADED), "path", "left_anti")
    change.append(known, "bronze", LOADED)

    touched = change.replace(gone.select("session_id").union(new.select("session_id")).where(
        "session_id is not null").distinct(), "silver", "reloaded_sessions")
    events = change.read("silver", "fact_events")
    complete = all(change.parts("silver", name) for name in PARTS)
    for name, part in _parts_of(events.join(touched, "session_id", "left_semi") if complete else events).items():
        if complete:
            part = part.unionByName(change.read("silver", name).join(touched, "session_id", "left_anti"))
        change.replace(part, "silver", name)
    _refresh_sessions_and_kpis(change, videos)
    change.commit()
    return changed_kpis(before, published_kpis(store))


def changed_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of :func:`published_kpis` at two moments side by side."""
    keys = ("table_name", "genre", "device_os", "app_version")
    both = before.select(*keys, F.struct("total", "hits").alias("before"), F.lit(None).alias("after")).union(
        after.select(*keys, F.lit(None), F.struct("total", "hits")))
    return both.groupBy(*keys).agg(*[
        F.max(f"{when}.{c}").alias(f"{c}_{when}") for when in ("before", "after") for c in ("total", "hits")])


def published_kpis(store: TableStore) -> DataFrame:
    """The gold tables in one: ``total`` and ``hits`` are the counts behind each rate."""
    def row(name: str, total: str, hits: str, rate: str, *keys: str):
        found = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("genre", "device_os", "app_version")]
        return store.read("gold", name).select(
            F.lit(name).alias("table_name"), *found, F.col(total).alias("total"), F.col(hits).alias("hits"), F.col(rate).alias("rate_pct"))

    first = store.read("gold", "conversion_counts").select(
        F.lit("kpi_new_user_conversion").alias("table_name"),
        *[F.lit(None).cast("string").alias(k) for k in ("genre", "device_os", "app_version")],
        F.col("first_sessions").alias("total"), F.col("converted").alias("hits"),
        safe_percent("converted", "first_sessions").alias("rate_pct"))
    return first.unionByName(row(
        "kpi_retention_by_genre", "total_first_session_users", "retained_users_in_same_genre", "genre_retention_rate_pct", "genre",
    )).unionByName(row(
        "kpi_device_drop_off", "total_sessions", "drop_off_sessions", "drop_off_rate_pct", "device_os", "app_version"))


#: Tables with a column ``user_id`` that rows are erased from.
USER_TABLES = (("bronze", "raw_users"), ("bronze", "raw_events"), ("silver", "dim_users"), ("silver", "fact_events"))
GOLD_TABLES = ("kpi_new_user_conversion", "kpi_retention_by_genre", "kpi_device_drop_off")


class ErasureIncompleteError(RuntimeError):
    """Erased rows are left somewhere; the message says where."""


def erase_users(store: TableStore, users: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase all data of ``users`` (``user_id``) and bring sessions and KPIs in line with what remains.

    Ids are compared exactly; rows without one stay. Rejected lines that hold a
    listed id anywhere in their text go too. All tables change together; then
    older versions are deleted, so that no stored file holds an erased id.

    Returns one row per table with its rows before and after, and the files of
    earlier runs that still have to be deleted: this library deletes only what
    it wrote itself in the same run. A second erasure of the same users changes
    no table.
    """
    spark = store.spark
    ensure_utc(spark)
    listed = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    change = Change(store)
    tables = [*USER_TABLES, ("silver", "fact_sessions"), *[("gold", t) for t in GOLD_TABLES]]
    before = {t: store.row_count(*t) for t in tables}
    for layer, name in USER_TABLES:
        hidden = ORIGIN if name in ("raw_events", "fact_events") else ()
        rows = change.read(layer, name, hidden)
        change.replace(rows.join(listed, "user_id", "left_anti").select(*rows.columns), layer, name, hide=hidden)
    if change.parts("bronze", "raw_events_rejected"):
        rejected = change.read("bronze", "raw_events_rejected")
        words = rejected.select("line", F.explode(F.regexp_extract_all("line", F.lit(r"[^\s\"',:{}\[\]]+"), F.lit(0))).alias("user_id"))
        naming = words.join(listed, "user_id", "left_semi").select("line").distinct()
        change.replace(rejected.join(naming, "line", "left_anti").select(*rejected.columns), "bronze", "raw_events_rejected")
    for name, part in _parts_of(change.read("silver", "fact_events")).items():
        change.replace(part, "silver", name)
    _refresh_sessions_and_kpis(change, change.read("silver", "dim_videos"))
    for layer, name in [*USER_TABLES, ("silver", "fact_sessions")]:
        if not change.read(layer, name).join(listed, "user_id", "left_semi").isEmpty():
            raise ErasureIncompleteError(f"{layer}.{name} still holds an erased user; nothing was changed")
    change.commit()
    left = store.forget_older()
    rows = [(name, before[layer, name], store.row_count(layer, name)) for layer, name in tables]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint"), left
