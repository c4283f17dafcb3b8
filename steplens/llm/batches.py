"""Apply vectorised Arrow UDFs to a DataFrame's text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steplens.llm.arrays import chunk_slices
from steplens.llm.documents import unique_column_name, with_column_no_pushdown

SLICE_BYTES = 2**20


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries. A slice exceeds :data:`SLICE_BYTES` by at most the size of its first text."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    func: Callable[..., Sequence],
    text_col: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns of ``schema`` to ``df``, replacing any with the same name.

    ``func`` receives Arrow arrays for ``text_col``, which must not be null, and for ``extra_cols``, and returns one
    array or list per column of ``schema``. All other columns stay in the JVM, and nothing is shuffled.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in slice_batch(arrays[0]):
            columns = func(*(array[batch_slice] for array in arrays))
            typed_arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(typed_arrays, fields=fields))
        return pa.concat_arrays(chunks)

    temp_col = unique_column_name(df, *output_schema.names)
    result_df = with_column_no_pushdown(
        df, temp_col, F.arrow_udf(process_batch, output_schema)(text_col, *extra_cols)
    )
    return result_df.withColumns(
        {field.name: F.col(temp_col)[field.name] for field in fields}
    ).drop(temp_col)
