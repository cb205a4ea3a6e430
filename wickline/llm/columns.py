"""Helpers for running vectorized functions on a text column and adding the results without name collisions."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def sanitized_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def content_key(*extra_columns: Column) -> Column:
    """Return a 128-bit hash of the text and any extra columns, used as the join key for separately computed results."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), sanitized_text(), *extra_columns).alias(half)
            for half in ("high", "low")
        )
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def iter_text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts or lists into slices under ``budget`` bytes or elements, not counting their last row."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    sizes = np.asarray(lengths, np.int64) + 1
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // budget, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def batch_udf(
    func: Callable[..., Mapping[str, Any]], schema_ddl: str, budget: int = SLICE_BYTES
) -> Callable:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl``. ``func`` must return one array per field.

    ``func`` receives slices of about ``budget`` bytes of its first argument, which must not contain nulls. Its peak
    memory therefore depends on the longest text, not on how many long texts Spark puts in one batch.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_text_slices(columns[0], budget):
            result = func(*(column[row_slice] for column in columns))
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, schema)


def map_slices(
    df: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    schema_ddl: str,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``batch_udf`` over all columns of ``df``, but ``func`` may return any number of rows, e.g. partial sums."""
    schema = pa.schema(to_arrow_type(StructType.fromDDL(schema_ddl)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.column(0), budget):
                result = func(*batch[row_slice].columns)
                yield pa.record_batch(
                    [pa.array(result[field.name], field.type) for field in schema],
                    schema=schema,
                )

    return df.mapInArrow(apply, schema_ddl)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns. It is evaluated only once, however its fields are used downstream."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, F.explode(F.array(struct)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
