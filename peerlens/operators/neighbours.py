"""Exact k-nearest-neighbour search by size and age, among vehicles of the same type and year.

Records with equal type, year, size and age share a *point* and a neighbourhood, so the search runs over
points. A sparse point stores its few values in an array. A *dense* point, one with enough records to fill
a neighbourhood, is only referenced by key: records are ranked against its values by ``add_rank_stats``,
which scales to any number of them. Record pairs are never materialized.

Large groups are range-partitioned by size into *strips*. Ages are integers, so for an exact result a
strip only needs to overlap its neighbours by the next few points of each age.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    sequence,
    when,
)

from peerlens.frames import get_parallelism, union_all
from peerlens.operators.metrics import METRIC, filter_complete
from peerlens.operators.skew import salted_join
from peerlens.operators.slices import add_interval_index, estimate_range_splits
from peerlens.operators.standing import RankSpec, add_rank_stats
from peerlens.storage.scratch import materialize

NUM_NEIGHBOURS = 20
DISTANCE_DECIMALS = 6
POINTS_PER_STRIP = 20_000

_GROUP_KEY = ["year", "type"]
_POINT_KEY = [*_GROUP_KEY, "age", "size"]
_NEIGHBOURHOOD_SCHEMA = """
    year int, type string, age int, size double,
    max_distance double, sparse_values array<double>, crowds array<struct<age:int,size:double>>
"""

# Sizes closer than this may be equidistant from a third once distances are rounded.
_SIZE_TIE_TOLERANCE = 2 * 10 ** (-DISTANCE_DECIMALS / 2)


def score_against_neighbours(
    normalized_df: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    points_per_strip: int = POINTS_PER_STRIP,
) -> DataFrame:
    """Compare each record with its ``num_neighbours`` nearest neighbours, including ties with the farthest.

    Distance is the squared size difference plus the squared age difference. Returns the number of
    ``neighbours``, their ``max_distance`` and ``neighbour_mean``, and the record's ``percentile_co2``.
    """
    records_df = filter_complete(normalized_df).select("entity_id", *_POINT_KEY, METRIC)
    # A neighbourhood includes the record itself.
    neighbourhoods_df = _compute_neighbourhoods(
        records_df, num_neighbours + 1, points_per_strip
    ).selectExpr(
        "*",
        "size(sparse_values) AS sparse_count",
        "aggregate(sparse_values, 0D, (a, b) -> a + b) AS sparse_sum",
    )
    exploded_df = salted_join(
        records_df, neighbourhoods_df, _POINT_KEY, spread_by="entity_id"
    ).selectExpr(
        "* EXCEPT (sparse_values, crowds)",
        f"aggregate(sparse_values, 0D, (n, value) -> n + (1 + signum({METRIC} - value)) / 2) AS sparse_beaten",
        "inline_outer(crowds) AS (crowd_age, crowd_size)",
    )
    return (
        _add_dense_point_stats(materialize(exploded_df, "crowd-visits"))
        .groupBy("entity_id", "year", METRIC, "max_distance")
        .agg(
            expr("max(sparse_count) + coalesce(sum(crowd_count), 0) - 1 AS neighbours"),
            expr(
                "max(sparse_sum) + coalesce(sum(crowd_count * crowd_mean), 0) AS total"
            ),
            expr(
                "max(sparse_beaten) + coalesce(sum(midrank - 0.5), 0) + 0.5 AS midrank"
            ),
        )
        .selectExpr(
            "entity_id",
            "year",
            "neighbours",
            "if(neighbours > 0, max_distance, NULL) AS max_distance",
            f"try_divide(total - {METRIC}, neighbours) AS neighbour_mean",
            "midrank / (neighbours + 1) AS percentile_co2",
        )
    )


def _add_dense_point_stats(df: DataFrame) -> DataFrame:
    """Add the count and mean of each row's dense point, if any, and the record's ``midrank`` within it."""
    spec = RankSpec(
        [*_GROUP_KEY, "crowd_age", "crowd_size"],
        count="crowd_count",
        mean="crowd_mean",
        midrank="midrank",
    )
    is_own_point = expr("age = crowd_age AND size = crowd_size")
    ranked_df = add_rank_stats(
        df.filter("crowd_age IS NOT NULL"), METRIC, spec, counted=is_own_point
    )
    return union_all([ranked_df, df.filter("crowd_age IS NULL")])


def _compute_neighbourhoods(
    records_df: DataFrame, k: int, points_per_strip: int
) -> DataFrame:
    # Keep at most ``k`` records per point, which is enough for the search to identify a dense point.
    row_number = F.row_number().over(Window.partitionBy(_POINT_KEY).orderBy(METRIC))
    points = materialize(
        records_df.withColumn("place", row_number)
        .filter(col("place") <= k)
        .groupBy(_POINT_KEY)
        .agg(collect_list(METRIC).alias("values")),
        "points",
    )
    return (
        _replicate_to_strips(points, k, points_per_strip)
        .repartition(get_parallelism(records_df.sparkSession), *_GROUP_KEY, "strip")
        .groupBy(*_GROUP_KEY, "strip")
        .applyInArrow(lambda strip: _search_strip(strip, k), _NEIGHBOURHOOD_SCHEMA)
    )


def _replicate_to_strips(points: DataFrame, k: int, points_per_strip: int) -> DataFrame:
    """Assign each point to its ``home`` strip and replicate it to every other ``strip`` that may need it."""
    max_group_size = (
        points.groupBy(_GROUP_KEY).count().agg(F.max("count")).first()[0] or 0
    )
    if max_group_size <= points_per_strip:
        return points.selectExpr("*", "0 AS home", "0 AS strip")
    bounds = sorted(
        set(
            estimate_range_splits(
                points, "size", math.ceil(max_group_size / points_per_strip)
            ).cuts
        )
    )
    ranges_df = add_interval_index(points, "size", bounds, "home").selectExpr(
        "*", "0 AS first", f"{len(bounds)} AS last"
    )
    # The first pass runs within each strip and rules out replication for all but the boundary points of each age.
    # The second pass compares only those boundary points across strips.
    for partition_key in (col("home"), when(col("first") == col("last"), col("home"))):
        ranges_df = _narrow_strip_range(ranges_df, partition_key, k, len(bounds))
    return ranges_df.withColumn("strip", explode(sequence("first", "last"))).drop(
        "first", "last"
    )


def _narrow_strip_range(
    points: DataFrame, partition_key: Column, k: int, last_strip: int
) -> DataFrame:
    """Limit each point to the strips spanned by the ``k`` same-age points on either side, allowing for ties."""
    size_window = Window.partitionBy(*_GROUP_KEY, "age", "stretch").orderBy("steps")
    tie_window = size_window.rangeBetween(-1, 1)
    return (
        points.withColumns(
            {"stretch": partition_key, "steps": col("size") / _SIZE_TIE_TOLERANCE}
        )
        .withColumn("behind", lag("home", k, 0).over(size_window))
        .withColumn("ahead", lead("home", k, last_strip).over(size_window))
        .withColumn("first", greatest("first", F.min("behind").over(tie_window)))
        .withColumn("last", least("last", F.max("ahead").over(tie_window)))
        .select(points.columns)
    )


def _search_strip(points: pa.Table, k: int) -> pa.Table:
    """Return the neighbourhood of each point whose ``home`` is this strip."""
    points = points.sort_by(
        [("age", "ascending"), ("size", "ascending")]
    ).combine_chunks()
    queries = points.filter(pc.equal(points["home"], points["strip"]))
    values = points["values"].chunk(0)
    weights = pc.list_value_length(values).to_numpy()
    index = _PointIndex(points, queries)
    radii = index.radii(weights, k)
    query_idx, point_idx = index.within(radii)

    is_dense = weights[point_idx] >= k
    coordinates = points.select(["age", "size"]).to_struct_array().chunk(0)
    sparse_counts = np.bincount(
        query_idx[~is_dense], weights[point_idx[~is_dense]], len(radii)
    )
    dense_counts = np.bincount(query_idx[is_dense], minlength=len(radii))
    return (
        queries.select(_POINT_KEY)
        .append_column("max_distance", pa.array(radii))
        .append_column(
            "sparse_values",
            _to_list_array(sparse_counts, values.take(point_idx[~is_dense]).flatten()),
        )
        .append_column(
            "crowds",
            _to_list_array(dense_counts, coordinates.take(point_idx[is_dense])),
        )
    )


class _PointIndex:
    """Index of points sorted by age and size. Searches loop over ages and are vectorized over query points."""

    def __init__(self, points: pa.Table, queries: pa.Table):
        ages, starts, lengths = np.unique(
            points["age"].to_numpy(), return_index=True, return_counts=True
        )
        self._lines = {
            age: slice(start, start + length)
            for age, start, length in zip(ages, starts, lengths)
        }
        self._sizes = points["size"].to_numpy()
        self._seeker_ages = queries["age"].to_numpy().astype(float)
        self._seeker_sizes = queries["size"].to_numpy()

    def radii(self, weights: np.ndarray, k: int) -> np.ndarray:
        """Return each query point's distance to its ``k``-th nearest record, or to the farthest if fewer exist."""
        nearest = np.full((len(self._seeker_ages), k), np.inf)
        padding = np.full(k, np.inf)
        # Search each query point's own age first, as that prunes most other ages.
        for same_age in (True, False):
            for age, span in self._lines.items():
                age_dist = (self._seeker_ages - age) ** 2
                active = np.flatnonzero(
                    ((age_dist == 0) == same_age) & (age_dist < nearest[:, -1])
                )
                sizes = np.concatenate(
                    [-padding, np.repeat(self._sizes[span], weights[span]), padding]
                )
                candidate_idx = np.searchsorted(sizes, self._seeker_sizes[active])[
                    :, None
                ] + np.arange(-k, k)
                distances = (
                    sizes[candidate_idx] - self._seeker_sizes[active, None]
                ) ** 2 + age_dist[active, None]
                nearest[active] = np.sort(np.hstack([nearest[active], distances]))[
                    :, :k
                ]
        return _round_distances(
            nearest.max(axis=1, where=np.isfinite(nearest), initial=0.0)
        )

    def within(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and point indices for all points within each query's radius, ordered by query."""
        pairs = []
        for age, span in self._lines.items():
            age_dist = (self._seeker_ages - age) ** 2
            active = np.flatnonzero(age_dist <= radii)
            size_radius = (
                np.sqrt(radii[active] - age_dist[active]) + _SIZE_TIE_TOLERANCE
            )
            starts = np.searchsorted(
                self._sizes[span], self._seeker_sizes[active] - size_radius, "left"
            )
            counts = (
                np.searchsorted(
                    self._sizes[span], self._seeker_sizes[active] + size_radius, "right"
                )
                - starts
            )
            query_idx = np.repeat(active, counts)
            point_idx = (
                span.start
                + np.repeat(starts + counts - np.cumsum(counts), counts)
                + np.arange(len(query_idx))
            )
            distances = (
                self._sizes[point_idx] - self._seeker_sizes[query_idx]
            ) ** 2 + age_dist[query_idx]
            pairs.append(
                np.stack([query_idx, point_idx])[
                    :, _round_distances(distances) <= radii[query_idx]
                ]
            )
        query_idx, point_idx = np.hstack(pairs)
        order = np.argsort(query_idx, kind="stable")
        return query_idx[order], point_idx[order]


def _round_distances(distances: np.ndarray) -> np.ndarray:
    scale = 10**DISTANCE_DECIMALS
    return np.floor(distances * scale + 0.5) / scale


def _to_list_array(lengths: np.ndarray, elements: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), elements
    )
