"""Customer journey segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import DAY, seconds_between
from touchledger.operators.groups import before
from touchledger.operators.history import History
from touchledger.sources.inputs import read_history
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

_SHARES = {
    "impression_share": "impression_interaction",
    "holder_share": "holder_engagement",
    "closer_share": "closer_engagement",
}
FEATURES = ("ln(sessions)", "log1p(days)", *_SHARES)


def build_journey_profiles(history: History) -> DataFrame:
    """Return the session count, days to conversion and flag shares of each non-empty journey."""
    flag_counts = {
        share: before.count(f"{flag} > 0") for share, flag in _SHARES.items()
    }
    return (
        history.timeline("event_at", *_SHARES.values())
        .add(
            sessions=before.count("is_session"),
            first_at=before.min("event_at"),
            **flag_counts,
        )
        .rows.where("NOT is_session AND sessions > 0")
        .withColumn("days", seconds_between("first_at", "moment") / DAY)
        .selectExpr(
            "row_id AS conv_id",
            "sessions",
            "days",
            *[f"{s} / sessions AS {s}" for s in _SHARES],
        )
    )


def journey_segments(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = 7
) -> DataFrame:
    """Assign each journey profile a ``segment`` using k-means on the standardized ``FEATURES``.

    If there are at most ``segments`` distinct feature vectors, each becomes its own segment.
    """
    profiles = checkpoint(build_journey_profiles(read_history(spark, source)))
    vector = F.array(*map(F.expr, FEATURES))
    # MLlib cannot initialize more centroids than there are points, but that case is trivial.
    distinct_vectors = (
        profiles.select(vector.alias("kind")).distinct().limit(segments + 1)
    )
    if distinct_vectors.count() <= segments:
        centroids = distinct_vectors.agg(F.sort_array(F.collect_list("kind"))).scalar()
        return profiles.withColumn(
            "segment", (F.array_position(centroids, vector) - 1).cast("int")
        )

    stat_exprs = [
        f"(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))" for x in FEATURES
    ]
    stats = profiles.agg(*map(F.expr, stat_exprs)).first()
    standardized = [
        (F.expr(x) - mean) / std for x, (mean, std) in zip(FEATURES, stats) if std
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*standardized)))
    # MLlib fails if initialization finds fewer than k centroids; extra init steps prevent that.
    kmeans = KMeans(k=segments, initSteps=segments, seed=seed, maxIter=50, tol=0.01)
    return (
        kmeans.setPredictionCol("segment")
        .fit(points)
        .transform(points)
        .drop("features")
    )
