"""Read machine registries from YAML files that list their entries under the ``machines`` key."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millwright.schemas import DOUBLE, REGISTRY_SCHEMA, STRING, record

# Same fields and order as REGISTRY_SCHEMA, but some have shorter names in the YAML file.
_FILE_ENTRY_SCHEMA = record(
    id=STRING,
    name=STRING,
    type=STRING,
    location=STRING,
    specs=REGISTRY_SCHEMA["specs"].dataType,
    reliability=REGISTRY_SCHEMA["reliability"].dataType,
    degradation=REGISTRY_SCHEMA["degradation"].dataType,
    shift_schedule=ArrayType(record(start=STRING, end=STRING, efficiency=DOUBLE)),
)


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a YAML file, or a directory of YAML files, into a registry DataFrame. Requires PyYAML."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a YAML registry needs the PyYAML package") from error

    def convert_entries_to_json(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["value"]:
                entries = (yaml.safe_load(text) or {}).get("machines") or []
                yield pd.DataFrame(
                    {"entry": [json.dumps(e, default=str) for e in entries]}, dtype=str
                )

    return (
        spark.read.text(path, wholetext=True)
        .mapInPandas(convert_entries_to_json, "entry string")
        .select(
            F.inline(
                F.array(F.from_json("entry", _FILE_ENTRY_SCHEMA).cast(REGISTRY_SCHEMA))
            )
        )
    )
