"""Helpers for running Python on Arrow batches in slices of a few megabytes, which bounds memory use per task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 * 1024 * 1024

# Pass text to Python as UTF-8 bytes, so that split, strip and lower only act on ASCII whitespace and letters.
TEXT_BYTES = "binary(coalesce(string(text), ''))"

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batch(batch: Batch) -> Iterator[Batch]:
    """Split a batch into consecutive slices of about :data:`SLICE_BYTES`, each with at least one row."""
    rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def apply_text_batch_udf(
    func: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply an Arrow UDF to the ``text`` column. ``func`` maps a list of texts to one value or tuple per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(batch_slice.to_pylist()), arrow_type)
            for batch_slice in slice_batch(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser doesn't duplicate it in every filter that uses its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.expr(TEXT_BYTES)
    )


def apply_text_udf(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column one value at a time. See :func:`apply_text_batch_udf`."""
    return apply_text_batch_udf(
        lambda texts: [func(text) for text in texts], return_type
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It takes the partition's batch slices and yields lists of columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice for batch in batches for batch_slice in slice_batch(batch)
        ):
            if columns:
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows. ``func`` takes the row's values as Arrow scalars and yields tuples."""

    def process_slices(batch_slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch_slice in batch_slices:
            yield list(
                zip(
                    *(
                        result
                        for row in zip(*batch_slice.columns)
                        for result in func(*row)
                    )
                )
            )

    return map_slices(df, process_slices, schema)
