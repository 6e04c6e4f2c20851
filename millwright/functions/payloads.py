"""Serialization and strict parsing of JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from millwright.functions.columns import ColumnOrName, as_column
from millwright.functions.numbers import finite_or_null
from millwright.schemas import DOUBLE, wire_name

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_payload"


def to_payload(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as a JSON object, including null fields.

    NaN and infinite values are written as null because JSON cannot represent them.
    """
    fields = (_as_json_value(F.col(f.name), f).alias(wire_name(f.name)) for f in schema)
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a payload into one struct per row, or null unless it is exactly one complete JSON object.

    ``from_json`` ignores trailing content and cannot distinguish ``{}`` from malformed input.
    To detect both, the text is wrapped in an array and followed by a sentinel element, which
    the parser reaches only if the text is exactly one value. The result is a generator expression,
    so it is evaluated once regardless of how many filters and columns reference it.
    """
    fields = [StructField(wire_name(f.name), f.dataType) for f in schema]
    element_schema = StructType([*fields, StructField(_END_MARKER, BooleanType())])
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))
    parsed = F.from_json(wrapped, ArrayType(element_schema), _STRICT_JSON_OPTIONS)

    def extract_single_object(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_END_MARKER], F.get(values, 0)
        )

    return F.explode(F.transform(F.array(parsed), extract_single_object))


def payload_field(payload: ColumnOrName, field: StructField) -> Column:
    """Extract a raw column's value from a parsed payload."""
    return _as_json_value(as_column(payload)[wire_name(field.name)], field)


def _as_json_value(value: Column, field: StructField) -> Column:
    return finite_or_null(value) if field.dataType == DOUBLE else value
