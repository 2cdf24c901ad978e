"""Generate an annual spreadsheet report for every operator.

Each report has a fleet summary and one row per vehicle with its percentile, ranks, anomaly
flags and projections. Projections use only data up to the report year. Large fleets are
split by rank into parts, so that no task or report consumer has to load an entire fleet.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from peerlens.frames import (
    estimate_core_aligned_partitions,
    repartition_by_row_count,
    get_parallelism,
)
from peerlens.functions.trend import fit_line, evaluate_line
from peerlens.operators.anomaly import flag_anomalies
from peerlens.operators.benchmark import peer_scores
from peerlens.operators.buckets import add_peer_groups
from peerlens.operators.fleets import filter_known_operators, rank_fleets
from peerlens.operators.history import history_window
from peerlens.operators.limits import add_limits, first_crossing, effective_limit
from peerlens.operators.metrics import METRIC, filter_measured
from peerlens.operators.projection import HORIZONS
from peerlens.operators.ranking import RANKINGS
from peerlens.operators.skew import salted_join
from peerlens.operators.standing import RankSpec, add_rank_stats
from peerlens.schemas import FLEET_KEY
from peerlens.storage.files import SharedPath
from peerlens.storage.scratch import materialize, scoped_scratch
from peerlens.storage.spreadsheet import (
    boolean_cell,
    label_cell,
    number_cell,
    sheet_row,
    text_cell,
    build_workbook,
)
from peerlens.storage.table import Table
from peerlens.storage.task_files import ExecutorFileSystem

VEHICLES_PER_PART = 10_000

_PART_KEY = [*FLEET_KEY, "part"]

# Years of an operator's reports built per task. Co-locating a vehicle's rows improves shuffle compression.
_YEARS_PER_GROUP = 5

# Columns needed to render a vehicle's row. Other columns are pruned before the shuffle.
_VEHICLE_REPORT_COLUMNS = (
    "entity_id",
    "type",
    "peer_group",
    METRIC,
    "percentile_co2",
    "rank_in_type",
    "rank_global",
    "self_flag",
    "peer_flag",
    "anomaly",
    "crossing_year",
    "limit",
    "line",
)

_SUMMARY_METRICS = {
    "Year": "year",
    "Vehicles": "fleet.vehicles",
    "Distance (km)": "fleet.total_km",
    "Fuel (kL)": "fleet.total_fuel",
    "CO2 (t)": "fleet.total_co2",
    "CO2 per km (t)": "fleet.weighted_efficiency",
    "Rank among operators": "fleet.rank_in_year",
    "Rank the year before": "fleet.previous_rank",
    "Part": "part",
    "Parts": "parts",
    "Best overall rank in this part": "first_rank",
    "Worst overall rank in this part": "last_rank",
}


def publish_operator_reports(
    normalized: DataFrame,
    limits: DataFrame,
    folder: str,
    vehicles_per_part: int = VEHICLES_PER_PART,
) -> DataFrame:
    """Overwrite the reports table under ``folder``: one row per workbook, with its bytes in ``content``.

    Reports are stored in a table to avoid creating millions of small files. Use
    ``save_as_files`` to export the ones that need to be delivered.
    """
    with scoped_scratch(normalized.sparkSession):
        documents = _build_documents(normalized, limits, vehicles_per_part)
        table = Table(
            normalized.sparkSession,
            folder,
            documents.schema,
            options={"compression": "zstd"},
        )
        return table.replace(documents)


def save_as_files(documents: DataFrame, folder: str) -> int:
    """Write each document to its ``filepath`` under a folder shared by all executors, and return the file count."""
    folder_uri = SharedPath(documents.sparkSession, folder).uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = ExecutorFileSystem()
        for batch in batches:
            for filepath, content in zip(*batch.to_pydict().values()):
                fs.write(f"{folder_uri}/{filepath}", content)
            yield batch.select(["filepath"])

    return (
        documents.select("filepath", "content")
        .mapInArrow(write_batches, "filepath string")
        .count()
    )


def _build_documents(
    normalized: DataFrame, limits: DataFrame, vehicles_per_part: int
) -> DataFrame:
    """Build one workbook per part. Its summary is shuffled as one extra row to avoid copying it to every vehicle."""
    spark = normalized.sparkSession
    row_count = normalized.count()
    num_parts = ceil(col("fleet.vehicles") / vehicles_per_part).cast("int")
    fleets = materialize(
        rank_fleets(normalized).select(*FLEET_KEY, struct("*").alias("fleet")),
        "report-fleets",
    )
    summaries = fleets.withColumn("part", explode(sequence(lit(1), num_parts)))
    positions = repartition_by_row_count(
        _rank_within_fleets(normalized, fleets.filter(num_parts > 1)),
        row_count,
        "entity_id",
    )
    vehicles = _assign_report_parts(
        filter_known_operators(_score_vehicles(normalized, limits, row_count)),
        positions,
        vehicles_per_part,
    )
    aggregations = {
        "vehicles": count_if(isnull("fleet")),
        "anomalies": count_if("anomaly"),
        "crossing_vehicles": count("crossing_year"),
        "first_rank": F.min("rank_global"),
        "last_rank": F.max("rank_global"),
    }
    columns = _build_vehicle_cells()
    vehicle_rows = concat_ws(
        "",
        sheet_row([label_cell(title) for title in columns]),
        sort_array("lines")["text"],
    )
    return (
        vehicles.select(*_PART_KEY, *_VEHICLE_REPORT_COLUMNS)
        .unionByName(summaries, allowMissingColumns=True)
        .withColumn("period", floor(col("year") / _YEARS_PER_GROUP))
        .repartition(
            max(
                get_parallelism(spark),
                estimate_core_aligned_partitions(spark, row_count),
            ),
            "operator_id",
            "period",
            "part",
        )
        .withColumn("text", sheet_row(list(columns.values())))
        .groupBy(*_PART_KEY, "period")
        .agg(
            *[expr.alias(name) for name, expr in aggregations.items()],
            first("fleet", ignorenulls=True).alias("fleet"),
            collect_list(
                when(isnull("fleet"), struct("rank_global", "entity_id", "text"))
            ).alias("lines"),
        )
        .filter(isnotnull("first_rank"))
        .withColumn("parts", num_parts)
        .withColumns(
            {
                "filepath": _build_filepath(),
                "content": build_workbook(
                    {"Summary": _build_summary_rows(), "Vehicles": vehicle_rows}
                ),
            }
        )
        .select(*_PART_KEY, "parts", *aggregations, "filepath", "content")
    )


def _score_vehicles(
    normalized: DataFrame, limits: DataFrame, row_count: int
) -> DataFrame:
    scored = add_rank_stats(
        filter_measured(add_peer_groups(normalized)), METRIC, peer_scores(), *RANKINGS
    )
    histories = repartition_by_row_count(scored, row_count, "entity_id")
    with_trends = flag_anomalies(histories).withColumn(
        "line", fit_line(METRIC, history_window())
    )
    year = col("year")
    limit_columns = {
        "limit": effective_limit(year),
        "crossing_year": first_crossing(col("line"), year)["crossing_year"],
    }
    return add_limits(with_trends, limits).withColumns(limit_columns)


def _rank_within_fleets(normalized: DataFrame, fleets: DataFrame) -> DataFrame:
    """Rank vehicles within the given fleets as ``place``, lowest CO2 per km first. A hash breaks ties of any size."""
    sizes = fleets.select(*FLEET_KEY, col("fleet.vehicles").alias("count"))
    sizes = materialize(sizes.hint("rebalance"), "large-fleets")
    vehicles = filter_measured(normalized).select("entity_id", *FLEET_KEY, METRIC)
    if sizes.isEmpty():
        return vehicles.limit(0).withColumn("place", lit(1))
    fleet_vehicles = salted_join(
        vehicles, sizes.select(FLEET_KEY), FLEET_KEY, spread_by="entity_id", sizes=sizes
    )
    ranked = add_rank_stats(
        materialize(fleet_vehicles, "large-fleet-vehicles"),
        METRIC,
        RankSpec(FLEET_KEY, rank="rank"),
    )
    sort_key = col("rank") + pmod(xxhash64("entity_id"), lit(2**40)) / 2**41
    with_sort_key = materialize(
        ranked.select(*vehicles.columns, sort_key.alias("turn")), "large-fleet-turns"
    )
    return add_rank_stats(with_sort_key, "turn", RankSpec(FLEET_KEY, rank="place"))


def _assign_report_parts(
    vehicles: DataFrame, positions: DataFrame, vehicles_per_part: int
) -> DataFrame:
    """Add each record's report ``part``. The join key is ``entity_id`` alone, to reuse the existing partitioning."""
    record = struct(*FLEET_KEY, METRIC)
    part = ceil(col("place") / vehicles_per_part).cast("int")
    assignments = collect_list(
        struct(record.alias("record"), part.alias("part"))
    ).alias("listings")
    overflow_parts = (
        positions.filter(part > 1)
        .groupBy(col("entity_id").alias("listed_id"))
        .agg(assignments)
    )
    assigned_part = get(
        F.filter("listings", lambda assignment: assignment["record"] == record), 0
    )["part"]
    joined = vehicles.join(overflow_parts, col("entity_id") == col("listed_id"), "left")
    return joined.withColumn("part", coalesce(assigned_part, lit(1)))


def _build_vehicle_cells() -> dict[str, Column]:
    forecasts = {
        horizon: evaluate_line(col("line"), col("year") + horizon)
        for horizon in HORIZONS
    }
    return {
        "Vehicle": text_cell(col("entity_id")),
        "Type": text_cell(col("type")),
        "Peer group": text_cell(col("peer_group")),
        "CO2 per km (t)": number_cell(col(METRIC)),
        "Peer percentile": number_cell(col("percentile_co2")),
        "Rank in type": number_cell(col("rank_in_type")),
        "Rank overall": number_cell(col("rank_global")),
        "Breaks from own history": boolean_cell(col("self_flag")),
        "Extreme among peers": boolean_cell(col("peer_flag")),
        "Anomaly": boolean_cell(col("anomaly")),
        **{
            f"CO2 per km in {horizon} years": number_cell(value)
            for horizon, value in forecasts.items()
        },
        "Limit in force": number_cell(col("limit")),
        "Over the limit from": number_cell(col("crossing_year")),
    }


def _build_summary_rows() -> Column:
    metric_cells = {
        label: number_cell(col(name)) for label, name in _SUMMARY_METRICS.items()
    }
    entries = {"Operator": text_cell(col("operator_id")), **metric_cells}
    return concat(
        *[sheet_row([label_cell(label), cell]) for label, cell in entries.items()]
    )


def _build_filepath() -> Column:
    """Build a sanitized path. The hash prevents collisions between ids differing only in case or unsafe characters."""
    sanitized_id = "left(regexp_replace(operator_id, '[^A-Za-z0-9-]', '_'), 60)"
    return F.expr(
        f"concat(year, '/report-', {sanitized_id}, '-', left(md5(operator_id), 12), '-part', part, '.xlsx')"
    )
