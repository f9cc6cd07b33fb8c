"""Strict parsing of JSON objects.

On its own, ``from_json`` ignores trailing content after the first value and coerces any value to
text for a string field. These helpers detect both cases, so malformed documents are caught.
"""

from secrets import randbits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from fareloom.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_UNQUOTED_NAN_PATTERN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse text into a struct; null unless it is one complete JSON object matching the schema.

    The text is parsed as the first element of an array whose second element is a sentinel. Both
    the array and the sentinel use a random key that the input cannot predict, so finding the
    sentinel in that position proves that the object was closed and had no trailing content. The
    result includes an extra field named after that key, which is always null.
    """
    sentinel = f"seal{randbits(64):x}"
    envelope = concat(lit(f'{{"{sentinel}":['), text, lit(f',{{"{sentinel}":true}}]}}'))
    array_type = ArrayType(StructType([*schema]).add(sentinel, "boolean"))
    envelope_schema = StructType().add(sentinel, array_type).add("damage", "string")

    def is_valid(parsed: Column) -> Column:
        return get(parsed[sentinel], 1)[sentinel] & parsed["damage"].isNull()

    valid = F.filter(
        array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return get(get(valid, 0)[sentinel], 0)


def is_object(text: ColumnOrName) -> Column:
    """Check whether text is exactly one complete JSON object, regardless of its fields."""
    return parse_json_object(text, StructType()).isNotNull()


def nan_as_null(text: ColumnOrName) -> Column:
    """Replace each unquoted ``NaN`` in JSON text with ``null``."""
    text = as_column(text)
    sanitized = regexp_replace(text, _UNQUOTED_NAN_PATTERN, "$1null")
    return when(text.contains("NaN"), sanitized).otherwise(text)


def is_string_or_null(value: Column) -> Column:
    """Check whether a variant field is a JSON string, a JSON null or missing."""
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is a JSON boolean; otherwise return null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    is_number = schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))
