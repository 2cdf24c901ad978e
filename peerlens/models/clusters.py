"""Data-driven peer groups from k-means clustering of vehicles.

Spark ML's KMeans depends on the input partitioning, runs a single initialization, and cannot warm-start
from stored centroids. Here each iteration of Lloyd's algorithm is one aggregation. Initializations run
on a bounded histogram, so only one or two iterations over the distinct points are needed.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    expr,
    get,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from peerlens.functions.literals import literal
from peerlens.models.seeding import init_centroids
from peerlens.storage.files import SharedPath, write_json_atomically
from peerlens.storage.scratch import materialize, scoped_scratch

NUM_CLUSTERS = 6
SEED = 42
PEER_FEATURES = ("size", "age")
USAGE_FEATURES = ("size", "age", "km")
REFIT_ITERATIONS = 10

# Convergence thresholds on the largest centroid shift, in tonnes and years or in standard deviations.
TOLERANCE = 0.1
STANDARDIZED_TOLERANCE = 0.02

_MAX_PASSES = 300
_HISTOGRAM_CELLS = 20_000

# Round fitted values so that floating-point summation order does not affect the model.
_SIGNIFICANT_DIGITS = 9

Point = Sequence[float]


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model with indexed centroids in the original feature units. Null features are treated as zero.

    Attributes:
        scales: Per-feature multipliers applied to differences when computing distances.
    """

    features: Sequence[str]
    centres: Sequence[Point]
    scales: Sequence[float]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centroid. Ties go to the lowest index."""
        return self.add_distances(df).drop("squared_distance")

    def centre_columns(self) -> list[Column]:
        """Return the centroid of each row's ``cluster`` as ``centre_<feature>`` columns."""
        centroid = get(literal(self.centres, "array<array<double>>"), "cluster")
        return [
            get(centroid, axis).alias(f"centre_{name}")
            for axis, name in enumerate(self.features)
        ]

    def describe(self, points: DataFrame) -> DataFrame:
        """Summarize every cluster's centroid, ``members`` count and ``cost`` over the weighted points."""
        cluster_ids = points.sparkSession.range(len(self.centres), numPartitions=1)
        return (
            self.add_distances(points)
            .select("cluster", "weight", "squared_distance")
            .union(cluster_ids.selectExpr("int(id)", "0L", "0D"))
            .groupBy("cluster")
            .agg(
                F.sum("weight").alias("members"),
                expr("sum(weight * squared_distance) AS cost"),
            )
            .select("cluster", *self.centre_columns(), "members", "cost")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json_atomically(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        return cls(**SharedPath(spark, path).read_json())

    def add_distances(self, df: DataFrame) -> DataFrame:
        """Add ``cluster`` and the ``squared_distance`` to its centroid."""
        distance_cols = [f"_to{index}" for index in range(len(self.centres))]
        when_clauses = " ".join(
            f"WHEN {name} THEN {index}" for index, name in enumerate(distance_cols)
        )
        return df.selectExpr(
            "*",
            *[
                f"{self._squared_distance(centroid)} AS {name}"
                for centroid, name in zip(self.centres, distance_cols)
            ],
            f"least({', '.join(distance_cols)}, NULL) AS squared_distance",
            f"CASE squared_distance {when_clauses} ELSE 0 END AS cluster",
        ).drop(*distance_cols)

    def _squared_distance(self, centroid: Point) -> str:
        axes = zip(self.features, centroid, self.scales)
        return " + ".join(
            f"pow(({_feature_sql(name)} - {coord!r}D) * {scale!r}D, 2)"
            for name, coord, scale in axes
        )


# The production peer model. Centroids are (size in tonnes, age in years).
DEFAULT_CLUSTER_MODEL = ClusterModel(
    features=PEER_FEATURES,
    centres=(
        (16.29, 4.1),
        (17.25, 12.79),
        (27.81, 4.33),
        (28.66, 13.29),
        (39.65, 4.16),
        (41.37, 11.89),
    ),
    scales=(1.0, 1.0),
)


def fit_clusters(
    normalized: DataFrame,
    features: Sequence[str] = PEER_FEATURES,
    clusters: int = NUM_CLUSTERS,
    seed: int = SEED,
    standardize: bool = False,
) -> ClusterModel:
    """Fit k-means on all records. The result is deterministic for a given seed, regardless of partitioning.

    The model has fewer than ``clusters`` centroids only if there are fewer distinct points. The input is scanned once.

    Args:
        standardize: Scale each feature to unit variance, for features with different units.

    Raises:
        ArithmeticError: If the centroids do not converge.
    """
    if clusters < 1:
        raise ValueError("At least one cluster is needed")
    with scoped_scratch(normalized.sparkSession):
        points = build_weighted_points(normalized, features)
        origin, scales, ranges = _compute_feature_scaling(points, features, standardize)
        histogram = _build_histogram(points, features, origin, scales, ranges)
        if not len(histogram):
            return ClusterModel(features, [origin], scales)
        initial_centroids = init_centroids(
            histogram[:, :-1], histogram[:, -1], np.array(scales), clusters, seed
        )
        model = ClusterModel(
            features, sorted(map(_round_significant, initial_centroids)), scales
        )
        return _converge(
            model,
            points,
            clusters,
            STANDARDIZED_TOLERANCE if standardize else TOLERANCE,
        )


def build_weighted_points(
    normalized: DataFrame, features: Sequence[str] = PEER_FEATURES
) -> DataFrame:
    """Materialize the distinct points with their record count as ``weight``, for reuse across iterations."""
    points = normalized.selectExpr(
        *[f"{_feature_sql(name)} AS {name}" for name in features]
    )
    return materialize(
        points.groupBy(*features).agg(count("*").alias("weight")), "points"
    )


def refit_clusters(
    model: ClusterModel, points: DataFrame, max_iterations: int = REFIT_ITERATIONS
) -> ClusterModel:
    """Refit the centroids to the current fleet, preserving cluster ids. Empty clusters keep their centroid."""
    for _ in range(max_iterations):
        means = {
            row.cluster: tuple(row.mean) for row in _aggregate_clusters(model, points)
        }
        centroids = [
            means.get(index, tuple(centroid))
            for index, centroid in enumerate(model.centres)
        ]
        if centroids == model.centres:
            break
        model = replace(model, centres=centroids)
    return model


def _converge(
    model: ClusterModel, points: DataFrame, clusters: int, tolerance: float
) -> ClusterModel:
    for _ in range(_MAX_PASSES):
        num_missing = clusters - len(model.centres)
        stats = _aggregate_clusters(model, points, with_farthest=num_missing > 0)
        centroids = [_round_significant(row.mean) for row in stats]
        # Use the farthest points to reseed clusters that were never initialized or became empty.
        outliers = sorted(
            (row.farthest for row in stats if num_missing and row.farthest[0]),
            reverse=True,
        )
        centroids += [outlier[1:] for outlier in outliers[:num_missing]]
        if (
            len(stats) == len(centroids) == len(model.centres)
            and _max_centroid_shift(model, centroids) <= tolerance
        ):
            return model
        model = replace(model, centres=centroids)
    raise ArithmeticError(
        f"Cluster centres were still moving after {_MAX_PASSES} passes"
    )


def _aggregate_clusters(
    model: ClusterModel, points: DataFrame, with_farthest: bool = False
) -> list[Row]:
    """Collect each non-empty cluster's ``mean`` and optionally ``farthest``, as ``[squared_distance, *point]``."""
    agg_exprs = [array(*map(_weighted_mean, model.features)).alias("mean")]
    if with_farthest:
        point_sql = ", ".join(model.features)
        has_spread = f"min(array({point_sql})) < max(array({point_sql}))"
        agg_exprs.append(
            expr(
                f"if({has_spread}, max(array(squared_distance, {point_sql})), array(0D)) AS farthest"
            )
        )
    return sorted(
        model.add_distances(points).groupBy("cluster").agg(*agg_exprs).collect()
    )


def _max_centroid_shift(model: ClusterModel, centroids: Sequence[Point]) -> float:
    return np.linalg.norm(
        (np.array(centroids) - model.centres) * model.scales, axis=1
    ).max()


def _weighted_mean(sql_expr: str) -> Column:
    return expr(f"sum(weight * {sql_expr}) / sum(weight)")


def _feature_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"


def _compute_feature_scaling(
    points: DataFrame, features: Sequence[str], standardize: bool
) -> tuple[Point, Point, Sequence[Point]]:
    """Return each feature's origin, scale and range. With ``standardize``, origin is the mean and scale is 1/stddev."""
    bounds = [
        array(zeroifnull(F.min(name)), zeroifnull(F.max(name))) for name in features
    ]
    means, ranges = points.agg(
        array([zeroifnull(_weighted_mean(name)) for name in features]), array(bounds)
    ).first()
    if not standardize:
        return [0.0] * len(features), [1.0] * len(features), ranges
    stddevs = [
        when(
            F.min(name) < F.max(name),
            sqrt(_weighted_mean(f"pow({name} - {mean!r}D, 2)")),
        )
        for name, mean in zip(features, means)
    ]
    return (
        _round_significant(means),
        _round_significant(
            [1 / (std or math.inf) for std in points.agg(*stddevs).first()]
        ),
        ranges,
    )


def _build_histogram(
    points: DataFrame,
    features: Sequence[str],
    origin: Point,
    scales: Point,
    ranges: Sequence[Point],
) -> np.ndarray:
    """Bin the points on a fixed-size grid and return each non-empty cell's mean point followed by its weight.

    Cells widen with distance from the origin, so an extreme outlier barely reduces the resolution elsewhere.
    """
    steps = math.floor(_HISTOGRAM_CELLS ** (1 / len(features))) - 1
    bin_cols = []
    for name, offset, scale, bounds in zip(features, origin, scales, ranges):
        low, high = (math.asinh((bound - offset) * scale) for bound in bounds)
        bin_cols.append(
            rint(
                (asinh((col(name) - offset) * scale) - low)
                * (steps / (high - low or 1))
            )
        )
    summary = array(*map(_weighted_mean, features), F.sum("weight")).alias("summary")
    return np.array(
        sorted(
            _round_significant(cell.summary)
            for cell in points.groupBy(bin_cols).agg(summary)[["summary"]].collect()
        )
    )


def _round_significant(values: Point) -> Point:
    return [float(f"{value:.{_SIGNIFICANT_DIGITS}g}") for value in values]
