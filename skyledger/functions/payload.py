"""Parsing of the weather service's JSON payloads.

A payload is a single JSON object whose ``hourly`` field holds parallel arrays: the timestamps and one
numeric array per variable. A valid payload is parsed exactly once. Only bodies that do not match the schema
are parsed again, to distinguish malformed JSON from a well-formed object with a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from skyledger.schemas import DOUBLE, STRING, build_schema

# Maps the service's variable names to column names.
VARIABLES = {
    "temperature_2m": "temperature_c",
    "apparent_temperature": "feels_like_c",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "relative_humidity_2m": "humidity_pct",
    "pressure_msl": "pressure_hpa",
    "cloud_cover": "cloud_cover_pct",
    "weather_code": "weather_code",
}

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "rejected"}
_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?\z"


def _payload_schema(value_type: DataType) -> StructType:
    array_fields = {variable: ArrayType(value_type) for variable in VARIABLES}
    return build_schema(
        latitude=value_type,
        longitude=value_type,
        hourly_units=STRING,
        hourly=build_schema(time=ArrayType(STRING), **array_fields),
        _metadata=build_schema(city=STRING),
    )


PAYLOAD_SCHEMA = _payload_schema(DOUBLE)


def _parse_json_strict(body: Column, schema: StructType) -> Column:
    """Parse ``body`` if it is exactly one JSON object matching ``schema``; otherwise return null.

    ``from_json`` stops after the first value and would accept trailing text. Wrapping the body in an
    array forces the parser to consume all of it. The sentinel elements on either side hold the body's
    hash, which the body cannot itself contain, so a body that closes the array early is detected.
    """
    checksum = F.xxhash64(body).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), checksum, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    wrapper_schema = build_schema(
        values=ArrayType(build_schema(schema, _seal=STRING)), rejected=STRING
    )

    def unwrap_value(parsed: Column) -> Column:
        opening, value, closing = (F.get(parsed["values"], index) for index in range(3))
        sentinels_match = (opening["_seal"] == checksum) & (
            closing["_seal"] == opening["_seal"]
        )
        is_valid = (
            sentinels_match
            & parsed["rejected"].isNull()
            & (F.array_size(parsed["values"]) == 3)
        )
        return F.when(is_valid, value.dropFields("_seal") if schema.names else value)

    return F.transform(
        F.array(F.from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS)), unwrap_value
    )[0]


def is_json_object(body: Column) -> Column:
    """Check whether ``body`` is a single well-formed JSON object. Unquoted ``NaN`` values are allowed."""
    return _parse_json_strict(body, build_schema()).isNotNull()


def parse_payload(body: Column) -> Column:
    """Parse ``body`` as :data:`PAYLOAD_SCHEMA`, or return null if not a JSON object. Mistyped values become null."""
    as_strings = F.from_json(body, _payload_schema(STRING), _JSON_OPTIONS)
    return F.coalesce(
        _parse_json_strict(body, PAYLOAD_SCHEMA),
        F.when(is_json_object(body), as_strings.try_cast(PAYLOAD_SCHEMA)),
    )


def parse_json_map(body: Column) -> Column:
    """Parse a JSON object into a map from key to JSON text, keeping keys with null values."""
    return F.from_json(body, MapType(STRING, STRING), _JSON_OPTIONS)


def parse_local_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM[:SS]`` as a ``TIMESTAMP_NTZ``; return null for anything else."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def length(values: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def append_metadata(body: Column, metadata: Column) -> Column:
    """Append the ``metadata`` struct to the JSON object ``body`` as its ``_metadata`` field.

    Uses string concatenation instead of parsing and reserialising, so the original content is preserved.
    """
    unclosed_body = F.regexp_replace(body, r"\}\s*\z", "")
    separator = F.when(unclosed_body.rlike(r"^\s*\{\s*\z"), "").otherwise(", ")
    return F.concat(
        unclosed_body,
        separator,
        F.lit('"_metadata": '),
        F.to_json(metadata),
        F.lit("}"),
    )
