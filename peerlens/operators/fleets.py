"""Aggregate vehicle results to the operator level.

Every roll-up uses partial aggregation before the shuffle, so large operators do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
)

from peerlens.operators.benchmark import add_peer_scores, filter_comparable
from peerlens.operators.buckets import PEER_KEYS
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.operators.ranking import TOP_N, TYPE_KEYS, get_top_and_bottom
from peerlens.operators.standing import RankSpec, add_rank_stats
from peerlens.schemas import FLEET_KEY
from peerlens.storage.scratch import materialize

TOP_QUARTILE_THRESHOLD = 0.25
MIN_RANKING_VEHICLES = 3
SHARE_BANDS = 4

# Round efficiencies before comparing them, so that floating-point summation order never breaks a tie.
EFFICIENCY_DECIMALS = 12
_ROUNDED_EFFICIENCY = "_compared_efficiency"


def filter_known_operators(records: DataFrame) -> DataFrame:
    """Return the records with a non-null ``operator_id``."""
    return records.filter(col("operator_id").isNotNull())


def weighted_efficiency() -> Column:
    """Return an aggregate expression for total CO2 over total distance, weighting each vehicle by its usage."""
    return try_divide(F.sum("co2"), F.sum("km")).alias("weighted_efficiency")


def aggregate_by_type(normalized: DataFrame) -> DataFrame:
    """Aggregate measured records into ``vehicles``, ``co2`` and ``km`` totals per operator, year and type."""
    return (
        filter_known_operators(filter_measured(normalized))
        .filter(col("type").isNotNull())
        .groupBy(*FLEET_KEY, "type")
        .agg(
            count("*").alias("vehicles"),
            F.sum("co2").alias("co2"),
            F.sum("km").alias("km"),
        )
    )


def summarize_fleets(normalized: DataFrame) -> DataFrame:
    """Compute fleet size, mean and weighted CO2 per km, and the share of each type per operator and year."""
    has_metric = col(METRIC).isNotNull()
    has_type = col("type").isNotNull()
    by_type = (
        filter_known_operators(normalized)
        .groupBy(*FLEET_KEY, "type")
        .agg(
            count("*").alias("vehicles"),
            count(METRIC).alias("metrics"),
            F.sum(METRIC).alias("metric_sum"),
            F.sum(when(has_metric, col("co2"))).alias("co2"),
            F.sum(when(has_metric, col("km"))).alias("km"),
        )
    )
    counts = map_from_entries(
        sort_array(collect_list(when(has_type, struct("type", "vehicles"))))
    )
    total_with_type = F.sum(when(has_type, col("vehicles")))
    return by_type.groupBy(*FLEET_KEY).agg(
        F.sum("vehicles").alias("fleet_size"),
        try_divide(F.sum("metric_sum"), F.sum("metrics")).alias("avg_co2_per_km"),
        weighted_efficiency(),
        transform_values(counts, lambda _, vehicles: vehicles / total_with_type).alias(
            "composition_vector"
        ),
    )


def compute_fleet_composition(bucketed: DataFrame) -> DataFrame:
    """Break down each fleet by type and size bucket, with each group's share of vehicles and distance."""
    fleet_window = Window.partitionBy(*FLEET_KEY)
    return (
        filter_known_operators(bucketed)
        .groupBy(*FLEET_KEY, "type", "size_bucket")
        .agg(count("*").alias("vehicles"), F.sum("km").alias("km"))
        .withColumns(
            {
                "vehicle_share": col("vehicles") / F.sum("vehicles").over(fleet_window),
                "km_share": col("km") / F.sum("km").over(fleet_window),
            }
        )
        .drop("km")
    )


def compare_with_whole_fleet(bucketed: DataFrame) -> DataFrame:
    """Aggregate peer percentiles per operator and year, and compare actual CO2 with that expected at peer rates."""
    operator_totals = (
        add_peer_scores(filter_comparable(bucketed))
        .groupBy("operator_id", *PEER_KEYS)
        .agg(
            count("*").alias("vehicles"),
            F.sum("percentile_co2").alias("percentile_sum"),
            count_if(col("percentile_co2") <= TOP_QUARTILE_THRESHOLD).alias("best"),
            F.sum("co2").alias("co2"),
            F.sum("km").alias("km"),
        )
    )
    peer_rates = materialize(
        filter_comparable(bucketed).groupBy(*PEER_KEYS).agg(weighted_efficiency()),
        "peer-rates",
    )
    return (
        filter_known_operators(operator_totals)
        .join(peer_rates, list(PEER_KEYS))
        .groupBy(*FLEET_KEY)
        .agg(
            F.sum("vehicles").alias("vehicles"),
            (F.sum("percentile_sum") / F.sum("vehicles")).alias("mean_percentile"),
            (F.sum("best") / F.sum("vehicles")).alias("best_quarter_share"),
            F.sum("co2").alias("actual_co2"),
            F.sum(col("km") * col("weighted_efficiency")).alias("expected_co2"),
        )
        .withColumn("co2_ratio", try_divide("actual_co2", "expected_co2"))
    )


def compare_with_similar_fleets(normalized: DataFrame) -> DataFrame:
    """Compute each operator's efficiency percentile among those with the same year, main type and share band."""
    scaled_main_share = F.max("vehicles") * SHARE_BANDS / F.sum("vehicles")
    fleets = (
        aggregate_by_type(normalized)
        .groupBy(*FLEET_KEY)
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.min(struct(-col("vehicles"), "type"))["type"].alias("main_type"),
            ceil(scaled_main_share).cast("int").alias("share_band"),
            weighted_efficiency(),
        )
    )
    rank_spec = RankSpec(
        ("year", "main_type", "share_band"),
        count="similar_operators",
        percentile="percentile",
    )
    return _add_efficiency_rank_stats(fleets, rank_spec)


def get_top_and_bottom_operators(
    normalized: DataFrame, top_n: int = TOP_N, min_vehicles: int = MIN_RANKING_VEHICLES
) -> DataFrame:
    """Return the top and bottom operators per type and year, among those with at least ``min_vehicles`` of that type."""
    eligible = (
        aggregate_by_type(normalized)
        .filter(col("vehicles") >= min_vehicles)
        .withColumn("weighted_efficiency", col("co2") / col("km"))
    )
    ranked = get_top_and_bottom(
        _materialize_rounded_efficiency(eligible), TYPE_KEYS, _ROUNDED_EFFICIENCY, top_n
    )
    return ranked.select(
        "type", "year", "side", "operator_id", "rank", "vehicles", "weighted_efficiency"
    )


def rank_fleets(normalized: DataFrame) -> DataFrame:
    """Compute totals, efficiency rank and the previous year's rank per operator and year."""
    totals = (
        filter_known_operators(filter_measured(normalized))
        .groupBy(*FLEET_KEY)
        .agg(
            count("*").alias("vehicles"),
            *[
                F.sum(measure).alias(f"total_{measure}")
                for measure in ("km", "fuel", "co2")
            ],
            weighted_efficiency(),
        )
    )
    ranked = _add_efficiency_rank_stats(
        totals, RankSpec(("year",), rank="rank_in_year")
    )
    previous_year_window = (
        Window.partitionBy("operator_id").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank", F.max("rank_in_year").over(previous_year_window)
    )


def _materialize_rounded_efficiency(fleets: DataFrame) -> DataFrame:
    return materialize(
        fleets.withColumn(
            _ROUNDED_EFFICIENCY, F.round("weighted_efficiency", EFFICIENCY_DECIMALS)
        ),
        "fleets",
    )


def _add_efficiency_rank_stats(fleets: DataFrame, rank_spec: RankSpec) -> DataFrame:
    return add_rank_stats(
        _materialize_rounded_efficiency(fleets),
        _ROUNDED_EFFICIENCY,
        rank_spec,
        spread_by="operator_id",
    ).drop(_ROUNDED_EFFICIENCY)
