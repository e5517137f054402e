"""Schema definitions for the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READING = DecimalType(10, 4)
READING_SUM = DecimalType(38, 4)
READINGS_PER_MESSAGE = 60
MAX_NAME_LENGTH = 16

SENSOR = ("sensor_id", "sensor_name")
MESSAGE_KEY = (*SENSOR, "sensed_time")
MESSAGE_HEADER = (*MESSAGE_KEY, "ingest_time")
SECOND_COLUMNS = tuple(f"sec_{second:02d}" for second in range(READINGS_PER_MESSAGE))
LINE_KEY = ("file_name", "line_no")
LOADED_AT_COLUMN = "loaded_at"
ROLLUP_VALUES = ("avg_value", "min_value", "max_value")


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MASTER = make_schema(sensor_id=LongType(), sensor_name=StringType())

HEADER = make_schema(MASTER, sensed_time=TimestampType(), ingest_time=TimestampType())

RAW = make_schema(HEADER, **dict.fromkeys(SECOND_COLUMNS, READING))

RAW_ARRAYS = make_schema(
    sensor_id=LongType(),
    sensed_time=TimestampType(),
    ingest_time=TimestampType(),
    readings=ArrayType(READING),
)

ROLLUP = make_schema(
    MASTER, sensed_time=TimestampType(), **dict.fromkeys(ROLLUP_VALUES, READING)
)

PROGRESS = make_schema(grain=StringType(), rolled_at=TimestampType())

LANDED_LINES = make_schema(
    file_name=StringType(),
    line_no=LongType(),
    file_time=TimestampType(),
    raw_line=StringType(),
)

CHANGE_FEED = make_schema(
    change_id=LongType(),
    sensor_id=LongType(),
    write_region=StringType(),
    written_at=TimestampType(),
    body=StringType(),
)

CHART_SERIES = make_schema(
    series_id=LongType(),
    sensor_id=LongType(),
    threshold=IntegerType(),
    points=ArrayType(make_schema(x=DoubleType(), y=DoubleType())),
)

DASHBOARD_REQUESTS = make_schema(
    request_id=LongType(),
    sensor_name=StringType(),
    range_start=TimestampType(),
    range_end=TimestampType(),
    bounds=StringType(),
    chart_points=IntegerType(),
)

# Lineage columns record a message's load time and its source file line or change feed record, if any.
LINEAGE = make_schema(
    file_name=StringType(),
    line_no=LongType(),
    change_id=LongType(),
    **{LOADED_AT_COLUMN: TimestampType()},
)
STORED_RAW = make_schema(RAW, LINEAGE)

REJECTED_LINES = make_schema(LANDED_LINES, reason=StringType())
REJECTED_CHANGES = make_schema(CHANGE_FEED, reason=StringType())
REJECTED_ARRAYS = make_schema(RAW_ARRAYS, reason=StringType())

FILE_LOADS = make_schema(
    file_name=StringType(),
    file_time=TimestampType(),
    loaded_lines=LongType(),
    rejected_lines=LongType(),
    reading_count=LongType(),
    reading_sum=READING_SUM,
)

LATEST_MESSAGES = make_schema(
    MASTER,
    sensed_time=TimestampType(),
    change_id=LongType(),
    write_region=StringType(),
    written_at=TimestampType(),
    readings=ArrayType(READING),
)

HOUR_TOTALS = make_schema(
    ROLLUP, reading_count=LongType(), reading_sum=READING_SUM, batches=IntegerType()
)

FAMILY_LOAD = make_schema(
    family=StringType(),
    hour_start=TimestampType(),
    messages=LongType(),
    reading_count=LongType(),
    min_value=READING,
    max_value=READING,
)

CHART_POINTS = make_schema(
    MASTER, hour_start=TimestampType(), reading_time=TimestampType(), reading=READING
)
REJECTED_SERIES = make_schema(
    series_id=LongType(),
    point_count=IntegerType(),
    threshold=IntegerType(),
    reason=StringType(),
)

LAST_SEEN = make_schema(MASTER, last_heard=TimestampType())
SILENCE_ALERTS = make_schema(LAST_SEEN, resumed_at=TimestampType())

RANGE_ALERTS = make_schema(
    HEADER,
    low_limit=READING,
    high_limit=READING,
    outside_count=IntegerType(),
    first_second=IntegerType(),
)
