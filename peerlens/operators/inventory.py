"""Summary statistics for stored records and ingestion outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from peerlens.functions.numbers import finite_or_null
from peerlens.operators.admission import SKIPPED, SUCCESS, VALIDATION_FAILED
from peerlens.operators.metrics import has_usage

TOP_OPERATORS = 10


def list_entities(records: DataFrame) -> DataFrame:
    """Return the distinct vehicle ids."""
    return records.select("entity_id").distinct()


def list_years(records: DataFrame) -> DataFrame:
    """Return the distinct years in ascending order."""
    return records.select("year").distinct().orderBy("year")


def count_by(records: DataFrame, column: str) -> DataFrame:
    """Count the records for each non-null value of a column, most frequent first."""
    return (
        records.filter(col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(desc("count"), column)
    )


def summarize_store(
    records: DataFrame, upload_log: DataFrame, top_n: int = TOP_OPERATORS
) -> DataFrame:
    """Return a single row with totals, the years covered, the largest operators and the type distribution."""
    subqueries = {
        "total_entities": list_entities(records).agg(count("*")),
        "years_available": list_years(records).agg(sort_array(collect_list("year"))),
        "total_records": records.agg(count("*")),
        "uploads_log_count": upload_log.agg(count("*")),
        "top_operators": count_by(records, "operator_id")
        .limit(top_n)
        .agg(_collect_by_frequency("operator_id")),
        "type_distribution": count_by(records, "type").agg(
            _collect_by_frequency("type")
        ),
    }
    one_row = records.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        [subquery.scalar().alias(name) for name, subquery in subqueries.items()]
    )


def describe_types(records: DataFrame) -> DataFrame:
    """Compute the record count, average CO2 and average distance per vehicle type."""
    return (
        records.filter(col("type").isNotNull())
        .groupBy("type")
        .agg(
            count("*").alias("records"),
            avg(finite_or_null(col("co2"))).alias("avg_co2"),
            avg(finite_or_null(col("km"))).alias("avg_km"),
        )
    )


def describe_coverage(records: DataFrame) -> DataFrame:
    """Summarize each vehicle's reported, missing and usable years, and its operators."""
    year_span = F.max("year").cast("bigint") - F.min("year") + 1
    return records.groupBy("entity_id").agg(
        count("*").alias("years_reported"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (year_span - size(collect_set("year"))).alias("missing_years"),
        count_if(has_usage() & finite_or_null(col("co2")).isNotNull()).alias(
            "usable_years"
        ),
        size(collect_set("operator_id")).cast("bigint").alias("operators"),
        F.max(struct("year", "operator_id"))["operator_id"].alias("last_operator_id"),
    )


def count_outcomes(attempts: DataFrame, *group_cols: Column) -> DataFrame:
    """Count upload attempts by outcome. Any attempt that is neither successful nor skipped counts as failed."""
    status = col("status")
    successful = count_if(status == SUCCESS)
    skipped = count_if(status == SKIPPED)
    rows_ingested = F.sum(when(status == SUCCESS, col("rows_ingested")))
    return attempts.groupBy(*group_cols).agg(
        count("*").alias("attempts"),
        successful.alias("successful"),
        skipped.alias("skipped"),
        (count("*") - successful - skipped).alias("failed"),
        count_if(status == VALIDATION_FAILED).alias("validation_failed"),
        coalesce(rows_ingested, lit(0)).alias("rows_ingested"),
    )


def count_monthly_outcomes(upload_log: DataFrame) -> DataFrame:
    """Count logged upload attempts by calendar month and outcome."""
    return count_outcomes(
        upload_log, trunc(col("uploaded_at").cast("date"), "month").alias("month")
    )


def _collect_by_frequency(column: str) -> Column:
    entries = collect_list(
        struct(-col("count"), struct(column, "count").alias("entry"))
    )
    return sort_array(entries)["entry"]
