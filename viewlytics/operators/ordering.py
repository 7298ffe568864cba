"""Per-key numbering that stays balanced when one key holds most rows.

A plain ``row_number()`` over ``Window.partitionBy(key)`` sends every row of
a key to one task, so a single hot key (a shared kiosk account, the NULL
user) becomes one huge sort. Here rows are numbered inside ``(key,
bucket)`` groups, where ``bucket`` is a coarse, order-compatible slice of
the ordering (an hour or a day), and a small per-``(key, bucket)`` count
table supplies the offset of each group. The hot key is spread over its
buckets and the count table has one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_parts(c: Column, name: str) -> list[Column]:
    # (is-null flag, value) is injective, so it can be joined with plain
    # equality and keeps the hash partitioning of the window exchange.
    return [
        c.isNull().alias(f"{name}__null"),
        F.coalesce(c.cast("string"), F.lit("")).alias(f"{name}__val"),
    ]


def number_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    bucket: Column,
    name: str,
    *,
    peers_share: bool = False,
) -> DataFrame:
    """Add ``name``: 1, 2, ... per ``key`` following ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key, with NULL
    first. With ``peers_share`` the number is a running count of rows (a RANGE
    frame over ``order``) instead of a row number.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    local_win = Window.partitionBy(key, b).orderBy(*order)
    if peers_share:
        local = F.count(F.lit(1)).over(local_win)
    else:
        local = F.row_number().over(local_win)
    numbered = with_bucket.withColumn("__local", local.cast("long"))

    counts = with_bucket.groupBy(key, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy(F.col(b).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *_null_safe_parts(F.col(key), "k"),
        *_null_safe_parts(F.col(b), "b"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__offset"),
    )
    keyed = numbered.select(
        "*", *_null_safe_parts(F.col(key), "k"), *_null_safe_parts(F.col(b), "b")
    )
    joined = keyed.join(offsets, ["k__null", "k__val", "b__null", "b__val"])
    return joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "k__null", "k__val", "b__null", "b__val", "__offset", "__local", b
    )


def running_sum_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per ``key`` along ``order``.

    Peers in ``order`` share one total (RANGE frame). Balanced in the same
    way as :func:`number_within`.
    """
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket).withColumn("__v", value.cast("long"))
    local_win = Window.partitionBy(key, b).orderBy(*order)
    numbered = with_bucket.withColumn("__local", F.sum("__v").over(local_win))
    sums = with_bucket.groupBy(key, b).agg(F.sum("__v").alias("__n"))
    before = Window.partitionBy(key).orderBy(F.col(b).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sums.select(
        *_null_safe_parts(F.col(key), "k"),
        *_null_safe_parts(F.col(b), "b"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__offset"),
    )
    keyed = numbered.select(
        "*", *_null_safe_parts(F.col(key), "k"), *_null_safe_parts(F.col(b), "b")
    )
    joined = keyed.join(offsets, ["k__null", "k__val", "b__null", "b__val"])
    return joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "k__null", "k__val", "b__null", "b__val", "__offset", "__local", "__v", b
    )
