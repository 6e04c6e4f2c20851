"""Apply Python functions to a DataFrame in small Arrow batches to limit worker memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 1 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterable[tuple], schema: pa.Schema) -> list[Sequence]:
    """Transpose rows into one sequence per schema field."""
    return list(zip(*rows)) or [()] * len(schema)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncating or zero-padding each to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply ``func`` to batch slices of about 1 MiB. It must return columns matching the ``ddl`` schema."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * _SLICE_BYTES // max(1, batch.nbytes)
            )
            for offset in range(0, batch.num_rows, rows_per_slice):
                yield pa.record_batch(
                    list(func(batch.slice(offset, rows_per_slice))), schema=schema
                )

    return df.mapInArrow(process_partition, ddl)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each row's values. It must yield zero or more rows matching the ``ddl`` schema."""
    schema = arrow_schema(ddl)

    def process_slice(batch: pa.RecordBatch) -> list[Sequence]:
        return rows_to_columns(
            (output_row for row in iter_rows(batch) for output_row in func(*row)),
            schema,
        )

    return map_slices(df, process_slice, ddl)
