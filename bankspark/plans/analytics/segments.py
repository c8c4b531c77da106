"""Clustering cards by usage with k-means."""

from decimal import Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    var_pop,
)

from bankspark.functions.columns import alias_columns
from bankspark.model.constraints import CREDIT_KINDS, DEBIT_KINDS
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

KINDS = DEBIT_KINDS + CREDIT_KINDS
SHARE_COLUMNS = [f"{kind}_share" for kind in KINDS]

# k-means can converge to a poor local optimum, so try up to this many initializations.
STARTS = 8

# With fewer cards, explained variance is not meaningful, so the quality check is skipped.
MIN_CARDS_FOR_QUALITY_CHECK = 500

Centers = list[list[float]]


class SegmentationQualityError(Exception):
    """Raised when no k-means run reaches the required explained variance."""


def card_usage_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 4,
    max_unexplained: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Return each card's shares of purchases, withdrawals, refunds and repayments, and its k-means segment.

    No segment is empty if there are enough distinct points. The fraction of unexplained variance must
    not exceed ``max_unexplained``; otherwise the job fails and reports the lowest fraction reached.
    Segments are numbered by descending purchase share, so that labels are comparable across runs.
    """
    kind = col("kind")
    shares = [
        (count_if(kind == name) / count("*")).alias(share)
        for name, share in zip(KINDS, SHARE_COLUMNS)
    ]
    movements = Bank.open(spark, source).movements(
        "card_id", "kind", where=kind.isin(*KINDS)
    )
    cards = materialize(
        movements.groupBy("card_id").agg(count("*").alias("movement_count"), *shares)
    )

    # Many cards have identical shares, so train on distinct points weighted by card count.
    points = cards.groupBy(SHARE_COLUMNS).agg(count("*").alias("cards"))
    card_count, point_count, total_ss = cards.agg(
        count("*"), count_distinct(*SHARE_COLUMNS), _total_sum_of_squares()
    ).first()
    if min(segments, point_count) < 2:
        return cards.withColumn("segment", lit(0))

    unexplained_ratios = []
    for seed in range(STARTS):
        centers = _fit_kmeans(points, min(segments, point_count), seed)
        segmented = cards.withColumn("segment", _nearest_center(centers)["segment"])
        within_cluster_ss = (
            segmented.groupBy("segment")
            .agg(_total_sum_of_squares().alias("spread"))
            .agg(F.sum("spread"))
            .first()[0]
        )
        unexplained_ratios.append(within_cluster_ss / total_ss)
        if (
            unexplained_ratios[-1] <= max_unexplained
            or card_count < MIN_CARDS_FOR_QUALITY_CHECK
        ):
            return segmented
    raise SegmentationQualityError(
        f"{segments} segments leave {min(unexplained_ratios):.3f} of the spread, more than {max_unexplained}"
    )


def _total_sum_of_squares() -> Column:
    """Return an aggregate expression for the sum of squared distances from the points to their mean."""
    return count("*") * sum(var_pop(share) for share in SHARE_COLUMNS)


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> Centers:
    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        points
    )
    model = KMeans(k=segments, seed=seed, tol=1e-3, weightCol="cards").fit(features)
    return reseed_empty_clusters(
        points, [center.tolist() for center in model.clusterCenters()], segments
    )


def reseed_empty_clusters(
    points: DataFrame, centers: Centers, segments: int
) -> Centers:
    """Reseed each missing or empty cluster at the point farthest from its nearest center, so it stays non-empty."""
    while True:
        centers = sorted(centers, reverse=True)
        assignments = points.select(
            _nearest_center(centers).alias("nearest"),
            array(*SHARE_COLUMNS).alias("point"),
        )
        farthest_expr = F.max(struct("nearest.distance", "point"))
        nonempty_segments, farthest = assignments.agg(
            collect_set("nearest.segment"), farthest_expr
        ).first()
        if len(nonempty_segments) == segments:
            return centers
        centers = [*(centers[segment] for segment in nonempty_segments), farthest.point]


def _nearest_center(centers: Centers) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and that center's index as ``segment``."""
    distances = (
        sum((col(share) - value) ** 2 for share, value in zip(SHARE_COLUMNS, center))
        for center in centers
    )
    candidates = (
        struct(*alias_columns(distance=distance, segment=lit(index)))
        for index, distance in enumerate(distances)
    )
    return array_min(array(*candidates))
