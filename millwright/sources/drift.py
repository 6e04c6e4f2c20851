"""Detect schema drift between producer payloads and the declared topic schemas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.clock import utc_date
from millwright.functions.columns import evaluate_once, first_true_name, map_lookup
from millwright.schemas import FEEDS, RECORD_KEY, STRING, Feed, wire_name
from millwright.sources.topics import decode_records

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a value's first character to its JSON type. Assumes every string has been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count parseable records by topic, ingest date, top-level field and observed JSON type.

    Declared fields absent from a record have the type "missing". Duplicate JSON keys use the last
    value. The verdict is "undeclared", "lacking" (required, but missing or null), "wrong_type" or "ok".
    """
    declared_fields = map_lookup(
        "topic", {feed.topic: _declared_fields(feed) for feed in FEEDS}
    )
    prefixed_payload = F.from_json(
        F.regexp_replace("payload", _JSON_STRING_PATTERN, '"s$1"'),
        "map<string, string>",
    )
    field_names = F.transform("_sent.key", lambda key: F.substr(key, F.lit(2)))
    position = F.array_position("_names", F.col("field_name")).cast("int")
    value = F.get("_sent", position - 1)["value"]
    json_type = F.coalesce(
        first_true_name({"missing": position == 0, "null": value.isNull()}),
        map_lookup(
            F.left(value, F.lit(1)),
            {prefix: F.lit(type_name) for prefix, type_name in _JSON_TYPES.items()},
        ),
        F.lit("number"),
    )

    field_spec = F.try_element_at(declared_fields, "field_name")
    observed_type = F.col("json_type")
    is_missing_or_null = observed_type.isin("missing", "null")
    verdict_conditions = {
        "undeclared": field_spec.isNull(),
        "lacking": field_spec["required"] & is_missing_or_null,
        "wrong_type": ~is_missing_or_null & (observed_type != field_spec["json_type"]),
        "ok": F.lit(True),
    }
    # Each record yields exactly one row per declared field, so the machine_id counts sum to the record total.
    record_count = F.when(F.col("field_name") == "machine_id", F.col("records"))
    daily_total = F.sum(record_count).over(Window.partitionBy("topic", "ingest_date"))
    return (
        decode_records(records.dropDuplicates(RECORD_KEY))
        .filter(~F.col("is_corrupt"))
        .select(
            "topic",
            "broker_ts",
            evaluate_once(F.reverse(F.map_entries(prefixed_payload))).alias("_sent"),
        )
        .withColumn("_names", field_names)
        .withColumn(
            "field_name",
            F.explode(F.array_union("_names", F.map_keys(declared_fields))),
        )
        .withColumns({"ingest_date": utc_date("broker_ts"), "json_type": json_type})
        .groupBy("topic", "ingest_date", "field_name", "json_type")
        .agg(F.count("*").alias("records"), F.min("broker_ts").alias("first_seen"))
        .select(
            "topic",
            "ingest_date",
            "field_name",
            "json_type",
            "records",
            (F.col("records") / daily_total).alias("share"),
            "first_seen",
            first_true_name(verdict_conditions).alias("verdict"),
        )
    )


def _declared_fields(feed: Feed) -> Column:
    field_specs = (
        F.struct(
            F.lit("string" if field.dataType == STRING else "number").alias(
                "json_type"
            ),
            F.lit(field.name not in feed.optional).alias("required"),
        )
        for field in feed.schema
    )
    return F.map_from_arrays(
        F.lit([wire_name(name) for name in feed.schema.names]), F.array(*field_specs)
    )
