"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null), avoiding name collisions with other columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def extract_words(text: Column, pattern: str = WORD) -> Column:
    """Return all matches of the pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def single_bit(position: Column) -> Column:
    """Return a long bitmask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    An expression referenced directly inside a higher-order function is re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing any columns with the same names.

    The struct is evaluated once, even if downstream steps filter on its fields.
    """
    expanded = F.inline_outer(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    other_columns = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    )
    return df.select(*(f"`{name}`" for name in other_columns), expanded)


def constant_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small table with a schema like ``name: string, size: int`` without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
