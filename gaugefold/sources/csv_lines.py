"""Strict parsing and lossless export of raw messages as headerless CSV.

Spark's CSV reader pads short lines, accepts ``1,000`` as a number and interprets timestamps without an
offset in the session time zone. Invalid lines must be rejected with a reason, so this module splits
lines and validates them against the raw schema using built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugefold.functions.columns import with_columns_evaluated_once
from gaugefold.functions.readings import pack_readings
from gaugefold.functions.text import (
    are_numbers,
    is_full_match,
    parse_timestamp,
    parse_readings,
)
from gaugefold.functions.times import DAY
from gaugefold.schemas import MAX_NAME_LENGTH, MESSAGE_HEADER, RAW, SECOND_COLUMNS

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d(?::\d\d)?"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSx"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & is_full_match(field, f'"{_QUOTED_TEXT}"')
    return F.when(is_quoted, unquoted).otherwise(field)


def _fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into message columns and add a rejection ``reason``, null for valid lines.

    The message columns are the four header columns and ``readings``. The reason is the first failed
    check among ``field_count``, ``missing_key``, ``bad_id``, ``long_name``, ``bad_time``,
    ``bad_number`` and ``overflow``.
    """
    header = {name: F.get("fields", RAW.names.index(name)) for name in MESSAGE_HEADER}
    header_fields = F.slice("fields", 1, len(MESSAGE_HEADER))
    reading_fields = F.slice("fields", len(MESSAGE_HEADER) + 1, len(SECOND_COLUMNS))
    non_empty_readings = F.array_remove(reading_fields, "")
    is_integer = is_full_match(header["sensor_id"], r"[+-]?\d++")
    message_columns = {
        "sensor_id": F.when(is_integer, header["sensor_id"].try_cast("long")),
        "sensor_name": header["sensor_name"],
        "sensed_time": parse_timestamp(header["sensed_time"], _TIME),
        "ingest_time": parse_timestamp(header["ingest_time"], _TIME),
        "readings": parse_readings(reading_fields, F.col("raw_line")),
    }
    reason = (
        F.when(~F.array_size("fields").eqNullSafe(len(RAW)), "field_count")
        .when(F.array_contains(header_fields, ""), "missing_key")
        .when(F.col("sensor_id").isNull(), "bad_id")
        .when(F.length("sensor_name") > MAX_NAME_LENGTH, "long_name")
        .when(F.col("sensed_time").isNull() | F.col("ingest_time").isNull(), "bad_time")
        .when(~are_numbers(reading_fields, len(SECOND_COLUMNS)), "bad_number")
        .when(
            F.size(F.array_compact("readings")) < F.size(non_empty_readings), "overflow"
        )
    )
    tokenized = with_columns_evaluated_once(lines, fields=_fields(F.col("raw_line")))
    return with_columns_evaluated_once(
        tokenized.withColumns(message_columns), reason=reason
    ).drop("fields")


def read_lines_with_file_metadata(df: DataFrame) -> DataFrame:
    """Select the lines of a batch or streaming text source with their file metadata and split offset."""
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_line"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to the output of `read_lines_with_file_metadata`.

    A large file is read in many splits. Lines are numbered within each split and offset by the line
    count of the preceding splits, so no task has to process a whole file.
    """
    split_key = ("file_name", "split_start")
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("count").over(cumulative_window) - F.col("count")
    offsets = (
        lines.groupBy(*split_key)
        .count()
        .select(*split_key, lines_before.alias("lines_before"))
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(*split_key).orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", F.monotonically_increasing_id())
        .join(offsets, list(split_key))
        .select(
            "file_name",
            (F.col("lines_before") + split_line_no).alias("line_no"),
            "file_time",
            "raw_line",
        )
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files in a directory as numbered lines."""
    return add_line_numbers(
        read_lines_with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def _format_csv_record() -> Column:
    name = F.col("sensor_name")
    quoted_name = F.concat(
        F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"')
    )
    time_options = {"timestampFormat": _TIME_FORMAT, "timeZone": "UTC"}
    return F.concat_ws(
        ",",
        F.col("sensor_id"),
        F.when((name == "") | name.rlike(r'[,"\r\n]'), quoted_name).otherwise(name),
        F.to_csv(F.struct("sensed_time", "ingest_time"), time_options),
        F.array_join(F.col("readings").cast("array<string>"), ",", ""),
    )


def format_csv_lines(messages: DataFrame) -> DataFrame:
    """Return each message's ``sensed_date`` and ``csv_line``, with UTC timestamps at microsecond precision."""
    return pack_readings(messages).select(
        DAY.date("sensed_time").alias("sensed_date"),
        _format_csv_record().alias("csv_line"),
    )


def write_export(messages: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write raw messages as headerless UTF-8 CSV files, partitioned by UTC date."""
    format_csv_lines(messages).write.partitionBy("sensed_date").option(
        "maxRecordsPerFile", rows_per_file
    ).text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files with the raw schema, failing on any malformed record."""
    messages = spark.read.csv(
        path,
        schema=RAW,
        escape='"',
        multiLine=True,
        lineSep="\n",
        timestampFormat=_TIME_FORMAT,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    # The reader parses a quoted empty name as null. Names are never null, so restore the empty string.
    return messages.withColumn("sensor_name", F.coalesce("sensor_name", F.lit("")))
