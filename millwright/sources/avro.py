"""Avro schema generation, validation and encoding for the feeds.

Spark's ``to_avro`` requires an optional package. Feed rows are flat, so this module encodes
them column by column with Arrow instead, which works on any cluster.
"""

import json
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import all_of, any_of, first_true_name
from millwright.schemas import DOUBLE, INT, LONG, STRING, Feed, wire_name
from millwright.sources.topics import record_header_columns

# Pickle the encoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AVRO_TYPES = {STRING: "string", INT: "int", LONG: "long", DOUBLE: "double"}
# Encoded branch indexes of a ["null", type] union.
_ABSENT, _PRESENT = b"\x00", b"\x02"


def avro_schema(feed: Feed) -> str:
    """Return the feed's Avro record schema as JSON."""
    fields = []
    for field in feed.schema:
        avro_field = {
            "name": wire_name(field.name),
            "type": _AVRO_TYPES[field.dataType],
        }
        if field.name in feed.optional:
            avro_field |= {"type": ["null", avro_field["type"]], "default": None}
        fields.append(avro_field)
    schema = {
        "type": "record",
        "name": feed.table,
        "namespace": "millwright",
        "fields": fields,
    }
    return json.dumps(schema, indent=2)


def encode_avro_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Encode each raw row that conforms to the schema as a keyed record with an unframed Avro ``payload``."""
    valid_df = raw_df.filter(
        all_of(F.col(name).isNotNull() for name in _required_fields(feed))
    )
    return valid_df.select(
        *record_header_columns(feed), _payload(feed).alias("payload")
    )


def find_schema_violations(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return raw rows that violate the schema, with the first null required field in ``failed_field``."""
    null_checks = {
        wire_name(name): F.col(name).isNull() for name in _required_fields(feed)
    }
    return raw_df.filter(any_of(null_checks.values())).withColumn(
        "failed_field", first_true_name(null_checks)
    )


def _required_fields(feed: Feed) -> list[str]:
    return [name for name in feed.schema.names if name not in feed.optional]


def _payload(feed: Feed) -> Column:
    optional_flags = [name in feed.optional for name in feed.schema.names]

    def encode(batch: pa.Array) -> pa.Array:
        fields = []
        for column, is_optional in zip(batch.flatten(), optional_flags):
            field = pc.if_else(column.is_valid(), _encode_values(column), None)
            fields.append(
                _concat_binary(_PRESENT, field).fill_null(_ABSENT)
                if is_optional
                else field
            )
        return _concat_binary(*fields)

    return F.arrow_udf(encode, "binary")(F.struct(*feed.schema.names))


def _encode_values(column: pa.Array) -> pa.Array:
    """Encode each value as Avro binary. The output for null values is unspecified."""
    if pa.types.is_integer(column.type):
        return _encode_varints(column)
    if pa.types.is_floating(column.type):
        doubles = column.fill_null(0).to_numpy().astype("<f8")
        return _cut(doubles.view(np.uint8), np.full(len(column), doubles.itemsize))
    return _concat_binary(
        _encode_varints(pc.binary_length(column)), column.cast(pa.binary())
    )


def _encode_varints(column: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints, with seven data bits and a continuation bit per byte."""
    signed = column.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    is_used = shifted > 0
    is_used[:, 0] = True
    varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    return _cut(varint_bytes[is_used], is_used.sum(axis=1))


def _cut(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate binary values row-wise, returning null where any part is null."""
    return pc.binary_join_element_wise(*parts, b"")
