"""Answers to data access requests: everything the warehouse holds on a person."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.sources.tables import TableStore

#: Tables with rows that belong to one user.
PERSONAL_TABLES = (("bronze", "raw_users"), ("bronze", "raw_events"), ("silver", "dim_users"), ("silver", "fact_events"),
                   ("silver", "fact_sessions"))


class ForeignRecordError(RuntimeError):
    """An export holds a row of another user."""


def export_user_data(store: TableStore, users: DataFrame, out_dir: str) -> DataFrame:
    """Write all rows of each of ``users`` (``user_id``) to a folder of their own below ``out_dir``.

    Returns what was written: ``user_id``, ``table_name`` and ``record``, the row as a
    JSON object with nulls. Ids are compared exactly; one that is listed twice is
    exported once. The written folders are read again to make sure that each holds
    one user's rows only.
    """
    listed = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().persist()
    # Once the ids are stored, Spark knows how few they are, and searches the large tables without a shuffle.
    listed.count()
    found = None
    for layer, name in PERSONAL_TABLES:
        rows = store.read(layer, name).join(listed, "user_id", "left_semi")
        record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
        part = rows.select("user_id", F.lit(name).alias("table_name"), record.alias("record"))
        found = part if found is None else found.unionByName(part)
    # Ranges of about as many records each: most users get a single file, and one with very many is written by several tasks.
    found = found.withColumn("owner", F.col("user_id")).persist(StorageLevel.DISK_ONLY)
    ranges = 4 * store.spark.sparkContext.defaultParallelism
    found.repartitionByRange(ranges, "owner", F.xxhash64("record")).write.partitionBy("owner").parquet(out_dir)
    found.unpersist()
    listed.unpersist()
    written = store.spark.read.schema("user_id string, table_name string, record string, owner string").parquet(out_dir)
    named = F.get_json_object("record", "$.user_id")
    if not written.where((F.col("owner") != F.col("user_id")) | ~named.eqNullSafe(F.col("user_id"))).isEmpty():
        raise ForeignRecordError(f"an export below {out_dir} holds a row of another user")
    return written.select("user_id", "table_name", "record")
