"""Users who share accounts, directly or through others, grouped into households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.session import shared_root


def households(raw_events: DataFrame) -> DataFrame:
    """``user_id, household_id, members`` for every user of the events.

    Users of one account belong together; a blank account links nobody. The
    household's id is its smallest user id. Users take the smallest id known to
    any of their accounts, and then that user's own, so long chains close in few
    rounds. Only minima move between tasks, never pairs of users.
    """
    shared_root(raw_events.sparkSession)
    used = raw_events.where(F.col("user_id").isNotNull())
    pairs = used.where(F.col("account_id").rlike(r"\S")).select("user_id", "account_id").distinct().checkpoint()
    known = pairs.select("user_id").distinct().withColumn("household_id", F.col("user_id"))
    while True:
        low = pairs.join(known, "user_id").groupBy("account_id").agg(F.min("household_id").alias("low"))
        found = pairs.join(low, "account_id").groupBy("user_id").agg(F.min("low").alias("near"))
        ahead = found.select(F.col("user_id").alias("near"), F.col("near").alias("far"))
        moved = found.join(ahead, "near").join(known, "user_id").select(
            "user_id", F.col("far").alias("household_id"), (F.col("far") != F.col("household_id")).alias("moved")).checkpoint()
        known = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    every = used.select("user_id").distinct().join(known, "user_id", "left").withColumn(
        "household_id", F.coalesce("household_id", "user_id"))
    members = every.groupBy("household_id").agg(F.count(F.lit(1)).alias("members"))
    return every.join(members, "household_id").select("user_id", "household_id", "members")
