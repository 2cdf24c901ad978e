"""Schemas for the store's tables, the exports and the input datasets. All timestamps are UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# One record per vehicle per year. Units: size and co2 in tonnes, age in years, fuel in kilolitres.
RECORD_FIELDS = {
    "entity_id": STRING,
    "year": INT,
    "operator_id": STRING,
    "type": STRING,
    "size": DOUBLE,
    "age": INT,
    "fuel": DOUBLE,
    "co2": DOUBLE,
    "km": DOUBLE,
}
RECORD_COLUMNS = list(RECORD_FIELDS)
RECORD_KEY = ["entity_id", "year"]

# A fleet is the set of vehicles run by one operator in one year.
FLEET_KEY = ["operator_id", "year"]

ENTITY_YEAR = struct(**RECORD_FIELDS, created_at=TIMESTAMP, updated_at=TIMESTAMP)

# Stored records also carry lineage columns: the source file or submitted row, and whether merging
# that row ``inserted`` or ``updated`` the record.
STORED_ENTITY_YEAR = struct(
    **RECORD_FIELDS,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    file_id=BIGINT,
    file_hash=STRING,
    received_at=TIMESTAMP,
    submission_id=BIGINT,
    row_no=INT,
    merge_action=STRING,
)

FEATURES_ENTITY_YEAR = struct(
    entity_id=STRING,
    year=INT,
    co2_per_km=DOUBLE,
    fuel_per_km=DOUBLE,
    zscore_co2_peer=DOUBLE,
    percentile_co2_peer=DOUBLE,
    age_bucket=STRING,
    size_bucket=STRING,
    co2_prev_1y=DOUBLE,
    trend_co2_3y=DOUBLE,
    peer_group=STRING,
    cluster_id=INT,
    created_at=TIMESTAMP,
)

OPERATOR_YEAR = struct(
    operator_id=STRING,
    year=INT,
    fleet_size=BIGINT,
    avg_co2_per_km=DOUBLE,
    weighted_efficiency=DOUBLE,
    composition_vector=STRING,
    created_at=TIMESTAMP,
)

UPLOAD_LOG = struct(
    filepath=STRING,
    filename=STRING,
    file_hash=STRING,
    rows_ingested=INT,
    status=STRING,
    error_message=STRING,
    uploaded_at=TIMESTAMP,
)

PUBLISHED_SCORES = struct(
    entity_id=STRING,
    year=INT,
    co2_per_km=DOUBLE,
    percentile_co2=DOUBLE,
    rank_in_type=BIGINT,
    rank_global=BIGINT,
    from_reports=BOOLEAN,
)

PUBLISHED_ANOMALIES = struct(
    entity_id=STRING, year=INT, self_flag=BOOLEAN, peer_flag=BOOLEAN, anomaly=BOOLEAN
)

PUBLISHED_PROJECTIONS = struct(
    entity_id=STRING, horizon=INT, target_year=INT, forecast=DOUBLE, margin=DOUBLE
)

VESSEL_YEAR = struct(
    imo_number=STRING,
    year=INT,
    company=STRING,
    ship_class=STRING,
    deadweight=DOUBLE,
    fuel=DOUBLE,
    co2=DOUBLE,
    miles=DOUBLE,
    sheet_id=BIGINT,
    row_no=INT,
    listings=BIGINT,
)

VEHICLE_RECORD = struct(
    entity_id=STRING,
    year=INT,
    percentile=DOUBLE,
    peer_group=STRING,
    anomaly_flag=BOOLEAN,
    forecast=ArrayType(DOUBLE),
)

OPERATOR_RECORD = struct(
    operator_id=STRING,
    year=INT,
    vehicles=BIGINT,
    weighted_efficiency=DOUBLE,
    mean_percentile=DOUBLE,
    anomalies=BIGINT,
    crossing_vehicles=BIGINT,
    first_crossing_year=INT,
)

ANNUAL_REPORT = struct(
    year=INT,
    operator_id=STRING,
    vehicles=BIGINT,
    total_km=DOUBLE,
    total_fuel=DOUBLE,
    total_co2=DOUBLE,
    weighted_efficiency=DOUBLE,
    rank_in_year=BIGINT,
    previous_rank=BIGINT,
)

REPORT_FILES = struct(
    file_id=BIGINT, filepath=STRING, uploaded_at=TIMESTAMP, content=BINARY
)

REPORT_WORKBOOKS = struct(
    workbook_id=BIGINT, filepath=STRING, uploaded_at=TIMESTAMP, content=BINARY
)

REPORT_ROWS = struct(
    submission_id=BIGINT,
    row_no=INT,
    received_at=TIMESTAMP,
    entity_name=STRING,
    operator_id=STRING,
    type=STRING,
    size=STRING,
    age=STRING,
    year=STRING,
    fuel=STRING,
    co2=STRING,
    km=STRING,
    metric_a=STRING,
    metric_b=STRING,
    remarks=STRING,
)

PUBLICATION_ROWS = struct(sheet_id=BIGINT, row_no=INT, cells=ArrayType(STRING))

PUBLICATION_WORKBOOKS = struct(
    workbook_id=BIGINT,
    filepath=STRING,
    header_rows=ArrayType(INT),
    data_start_row=INT,
    content=BINARY,
)

HEADER_ALIASES = struct(header_text=STRING, column_name=STRING)

EMISSION_LIMITS = struct(type=STRING, from_year=INT, max_co2_per_km=DOUBLE)
