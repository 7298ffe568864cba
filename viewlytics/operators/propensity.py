"""Retention propensity: how likely a user is to come back for session 2 in time.

Features describe each user's first session (watch time, length, event mix,
videos and genres touched, device, start hour and weekday) and profile
(subscription tier, age group). The label is whether the user's second
session starts within ``hours`` whole hours of the first. A Spark MLlib
logistic regression is trained on a deterministic hash split of users and
scores every user; the held-out part measures it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import elapsed_hours
from viewlytics.operators.sessions import nth_sessions
from viewlytics.session import shared_root

NUMERIC_FEATURES = (
    "watch_seconds", "session_seconds", "events", "watch_events", "likes", "hearts", "pauses",
    "seeks", "buffering", "errors", "shares", "videos", "genres", "start_hour", "start_weekday",
)
CATEGORICAL_FEATURES = ("device_os", "subscription_tier", "age_group")


def _count(name: str):
    return F.count_if(F.col("event_name") == F.lit(name))


def first_session_features(
    sessions: DataFrame, events: DataFrame, videos: DataFrame, users: DataFrame, hours: int = 72
) -> DataFrame:
    """One row per user with a first session: features and the ``returned`` label.

    The label is NULL while nobody can know it: no second session yet, and the
    time to return runs beyond the last event.
    """
    latest = sessions.agg(F.max("session_end_time")).first()[0]
    first = nth_sessions(sessions, 1).where(F.col("user_id").isNotNull())
    second = nth_sessions(sessions, 2).where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("session_start_time").alias("second_start")
    )
    genres = videos.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.min("genre").alias("genre"))
    in_first = events.join(first.select("session_id", "user_id"), ["session_id", "user_id"], "left_semi")
    mix = in_first.join(genres, "video_id", "left").groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        _count("watch_time").alias("watch_events"),
        _count("like").alias("likes"),
        _count("heart").alias("hearts"),
        _count("pause").alias("pauses"),
        _count("seek").alias("seeks"),
        _count("buffering").alias("buffering"),
        _count("error").alias("errors"),
        _count("share").alias("shares"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("genre").alias("genres"),
    )
    profile = users.groupBy("user_id").agg(
        F.min(F.lower(F.trim("subscription_tier"))).alias("subscription_tier"),
        F.min("age_group").alias("age_group"),
    )
    start = F.col("session_start_time")
    feats = (
        first.join(mix, ["session_id", "user_id"], "left")
        .join(second, "user_id", "left")
        .join(profile, "user_id", "left")
        .select(
            "user_id",
            F.coalesce(F.col("total_watch_time"), F.lit(0.0)).alias("watch_seconds"),
            F.coalesce(
                (F.unix_micros("session_end_time") - F.unix_micros("session_start_time")) / F.lit(1e6),
                F.lit(0.0),
            ).alias("session_seconds"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
              ("events", "watch_events", "likes", "hearts", "pauses", "seeks", "buffering",
               "errors", "shares", "videos", "genres")],
            F.coalesce(F.hour(start), F.lit(-1)).cast("double").alias("start_hour"),
            F.coalesce(F.dayofweek(start), F.lit(0)).cast("double").alias("start_weekday"),
            F.coalesce(F.col("first_device_os"), F.lit("unknown")).alias("device_os"),
            F.coalesce(F.col("subscription_tier"), F.lit("unknown")).alias("subscription_tier"),
            F.coalesce(F.col("age_group"), F.lit("unknown")).alias("age_group"),
            # Known only once the time to return is over, for those who came back early as well.
            F.when(elapsed_hours(start, F.lit(latest).cast("timestamp")) > F.lit(hours),
                   F.coalesce(elapsed_hours(start, F.col("second_start")) <= F.lit(hours), F.lit(False)))
            .cast("double").alias("returned"),
        )
    )
    return feats


def hash_split(user: str = "user_id", holdout_pct: int = 20):
    """Deterministic train/test assignment of a user by hash."""
    return F.when(F.pmod(F.xxhash64(F.col(user)), F.lit(100)) < holdout_pct, F.lit("test")).otherwise(
        F.lit("train")
    )


def retention_propensity_model(features: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Train on the ``train`` users whose label is known and score everyone.

    Output: user_id, split, returned (the observed label) and
    propensity (predicted probability of returning in time).
    """
    # The features feed several fitting passes; a reliable checkpoint in the
    # shared checkpoint folder computes them once and cuts the lineage.
    shared_root(features.sparkSession)
    data = features.withColumn("split", hash_split()).checkpoint()
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_vec" for c in CATEGORICAL_FEATURES]], outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(labelCol="returned", featuresCol="features", regParam=reg_param, maxIter=max_iter)
    model = Pipeline(stages=[*indexers, encoder, assembler, scaler, lr]).fit(
        data.where((F.col("split") == "train") & F.col("returned").isNotNull()))
    scored = model.transform(data)
    return scored.select(
        "user_id",
        "split",
        F.col("returned").cast("boolean").alias("returned"),
        vector_to_array("probability")[1].alias("propensity"),
    )
