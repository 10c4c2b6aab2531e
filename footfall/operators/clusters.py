"""Grouping sites by the shape of their activity profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.storage import reliable_checkpoint


def cluster_profiles(features: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """K-means over per-signal profile shares (Spark ML, distributed).

    ``features`` holds ``signal_id`` and numeric share columns (see
    :func:`footfall.operators.network.profile_features`).  Returns
    ``signal_id``, ``cluster``, the hour of day with the largest share
    (``peak_hour``) and the weekend's share of the weekday profile.
    """
    cols = [c for c in features.columns if c != "signal_id"]
    # K-means passes over its input once per iteration; a reliable checkpoint
    # of the per-signal features (one short row per signal) keeps those
    # passes from re-reading the feed.
    assembled = reliable_checkpoint(VectorAssembler(inputCols=cols, outputCol="features").transform(features))
    n = assembled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(assembled)
    hours = [c for c in cols if c.startswith("h")]
    peak = F.array_position(F.array(*[F.col(h) for h in hours]), F.array_max(F.array(*[F.col(h) for h in hours]))) - 1
    weekend = F.col("d5") + F.col("d6") if {"d5", "d6"} <= set(cols) else F.lit(None).cast("double")
    return model.transform(assembled).select(
        "signal_id",
        F.col("cluster").cast("int").alias("cluster"),
        peak.cast("int").alias("peak_hour"),
        weekend.alias("weekend_share"),
    )
