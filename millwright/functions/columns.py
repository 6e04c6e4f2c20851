"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Spark does not inline it into each filter."""
    return F.explode(F.array(expression))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, preserving their order."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_compact(F.array(*names))


def map_lookup(key: ColumnOrName, mapping: Mapping[str, Column]) -> Column:
    """Look up ``key`` in a static mapping, returning null if it is missing."""
    entries = [part for name, value in mapping.items() for part in (F.lit(name), value)]
    return F.try_element_at(F.create_map(*entries), key)


def message(template: str, *values: ColumnOrName) -> Column:
    """Replace each ``{}`` in ``template`` with a column value, rendering nulls as ``None``."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [
            F.coalesce(as_column(value).cast("string"), F.lit("None")),
            F.lit(suffix),
        ]
    return F.concat(*parts)


def grouping_level(names: Mapping[int, str]) -> Column:
    """Map the grouping ID of a cube or rollup to the name of its aggregation level."""
    return first_true_name(
        {name: F.grouping_id() == grouping_id for grouping_id, name in names.items()}
    )
