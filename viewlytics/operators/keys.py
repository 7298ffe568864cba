"""Declared keys of the star schema and audits that count violations.

The keys are informational: nothing is rejected. The audits turn them into
Spark jobs that report NULL and repeated primary keys and orphaned foreign
keys, so the dirt the keys would hide is visible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared primary keys: (table, key column).
PRIMARY_KEYS = (
    ("dim_users", "user_id"),
    ("dim_videos", "video_id"),
    ("dim_devices", "device_pk"),
    ("fact_events", "event_id"),
    ("fact_sessions", "session_id"),
)

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("fact_events", "user_id", "dim_users", "user_id"),
    ("fact_events", "video_id", "dim_videos", "video_id"),
    ("fact_events", "session_id", "fact_sessions", "session_id"),
    ("fact_sessions", "user_id", "dim_users", "user_id"),
    ("fact_sessions", "first_video_id", "dim_videos", "video_id"),
)

KEYS_SCHEMA = "kind string, table_name string, column_name string, parent_table string, parent_column string"


def declared_keys(spark: SparkSession) -> DataFrame:
    """The declared primary and foreign keys as a small table."""
    rows = [("primary", t, c, None, None) for t, c in PRIMARY_KEYS]
    rows += [("foreign", t, c, pt, pc) for t, c, pt, pc in FOREIGN_KEYS]
    return spark.createDataFrame(rows, KEYS_SCHEMA)


def audit_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: total rows, NULL keys, repeated key values and rows holding them."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keyed = per_key.agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias(
            "rows_in_duplicates"
        ),
    )
    return keyed.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("total_rows", "null_keys", "duplicate_keys", "rows_in_duplicates")],
    )


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key audit of every declared key whose table is given."""
    parts = [audit_primary_key(tables[t], t, k) for t, k in PRIMARY_KEYS if t in tables]
    return reduce(DataFrame.unionByName, parts)


def audit_foreign_key(child: DataFrame, parent: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """One row: non-NULL child keys checked, rows and distinct values with no parent.

    Child values are counted per value before the lookup, so each distinct
    value is looked up once and a hot value moves as one row per task.
    """
    child_table, child_col, parent_table, parent_col = names
    values = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = (
        parent.where(F.col(parent_col).isNotNull())
        .select(F.col(parent_col).alias("v"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    orphan = F.col("found").isNull()
    looked_up = values.join(parents, "v", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    )
    return looked_up.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_col).alias("parent_column"),
        "checked_rows",
        "orphan_rows",
        "orphan_values",
    )


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key audit of every declared relationship whose tables are given."""
    parts = [
        audit_foreign_key(tables[c], tables[p], (c, cc, p, pc))
        for c, cc, p, pc in FOREIGN_KEYS
        if c in tables and p in tables
    ]
    return reduce(DataFrame.unionByName, parts)
