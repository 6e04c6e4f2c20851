"""Arithmetic helpers that propagate nulls and avoid division-by-zero errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import ColumnOrName, as_column

_MANTISSA_BITS = 53


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, empty: float | None = None
) -> Column:
    """Divide two columns, returning ``empty`` if the denominator is zero or either operand is null."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if empty is None else F.coalesce(quotient, F.lit(float(empty)))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinite values and NaN (which Spark orders above infinity) with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def round_down(value: ColumnOrName, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer floor division."""
    return F.call_function("div", round_down(value, divisor), F.lit(divisor))


def deterministic_uniform(seed: int, *key_columns: ColumnOrName) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is stable across retries."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _MANTISSA_BITS
    )
    return bits / float(1 << _MANTISSA_BITS)
