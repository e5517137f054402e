"""Parse and validate raw JSON messages from the multi-region document store's change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.columns import with_columns_evaluated_once
from gaugefold.functions.text import (
    is_storable_name,
    is_full_match,
    parse_timestamp,
    parse_readings,
)
from gaugefold.schemas import READINGS_PER_MESSAGE

# Fields are read as variants to preserve their JSON types: 12 is not a valid name, nor "1.5" a valid reading.
_ENVELOPE = "array<struct<sensor_name: variant, sensed_time: variant, readings: variant, seal: string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIME_WITHOUT_SECONDS = r"(T\d\d:\d\d)(?=[Z+-])"
_NUMBERS_AND_NULLS = r"\[[-+.,0-9eEnul]*+\]"

# Variants store numbers with an exponent or very many digits as doubles, which can lose precision.
_INEXACT_NUMBER = r"[0-9][eE][-+0-9]|[0-9]{19}"
# From the end of the previous match, capture the text up to the next unquoted number, then that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'


def _parse_body(body: Column) -> Column:
    """Parse the body into a struct, or return null unless it is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the closing brace, so the body is parsed as the first
    of two array elements. The second is a sentinel holding the body's hash, which the body cannot forge.
    """
    body_hash = F.sha2(body, 256)
    envelope = F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"seal":"'), body_hash, F.lit('"}]')),
        _ENVELOPE,
        _STRICT_JSON,
    )

    def unwrap_envelope(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & (F.get(elements, 1)["seal"] == body_hash),
            F.get(elements, 0),
        )

    return F.transform(F.array(envelope), unwrap_envelope)[0]


def _extract_reading_strings(body: Column) -> Column:
    """Extract the readings as strings, empty for null. If a variant might round any, take all from the raw JSON."""
    reading_strings = F.from_json(
        F.regexp_replace(body, _NEXT_NUMBER, '$1"$2"'), "readings array<string>"
    )["readings"]
    exact_text = F.when(
        body.rlike(_INEXACT_NUMBER), F.array_join(reading_strings, ",", "")
    )
    return F.split(
        F.coalesce(
            exact_text, F.replace(F.btrim("list_text", F.lit("[]")), F.lit("null"))
        ),
        ",",
    )


def _get_string_field(name: str) -> Column:
    field = F.col(f"json.{name}")
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse each ``body`` into message columns and add a rejection ``reason``, null for valid records.

    The message columns are ``sensor_name``, ``sensed_time`` and ``readings``. The reason is the first
    failed check among ``bad_json``, ``bad_name``, ``bad_time``, ``bad_number``, ``reading_count`` and
    ``overflow``.
    """
    time_text = F.regexp_replace(
        _get_string_field("sensed_time"), _TIME_WITHOUT_SECONDS, "$1:00"
    )
    text_columns = {"time_text": time_text, "list_text": F.to_json("json.readings")}
    message_columns = {
        "sensor_name": _get_string_field("sensor_name"),
        "sensed_time": parse_timestamp(F.col("time_text"), _ISO_TIME),
        "readings": parse_readings(F.col("reading_texts"), F.col("body")),
    }
    validation_rules = {
        "bad_json": F.col("json").isNotNull(),
        "bad_name": is_storable_name("sensor_name"),
        "bad_time": F.col("sensed_time").isNotNull(),
        "bad_number": is_full_match(F.col("list_text"), _NUMBERS_AND_NULLS),
        "reading_count": F.size("readings") == READINGS_PER_MESSAGE,
        "overflow": F.size(F.array_compact("readings"))
        == F.size(F.array_remove("reading_texts", "")),
    }
    reason = F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), name)
            for name, is_valid in validation_rules.items()
        )
    )
    with_json = changes.withColumn("json", _parse_body(F.col("body"))).withColumns(
        text_columns
    )
    parsed = with_json.withColumn(
        "reading_texts", _extract_reading_strings(F.col("body"))
    ).withColumns(message_columns)
    return with_columns_evaluated_once(parsed, reason=reason).drop(
        "json", "reading_texts", *text_columns
    )
