"""Run NumPy code over a text column in size-bounded batches, without splitting any text.

Task memory scales with ``BATCH_BYTES`` or the longest text, whichever is larger, and never with
partition size. This package is pickled by value and shipped with the tasks, so executors need only
NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.llm.arrays import slice_by_size

BATCH_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# One list, NumPy array or Arrow array per output field.
Columns = Sequence

cloudpickle.register_pickle_by_value(sys.modules[__package__])


def with_computed_columns(
    docs: DataFrame, compute: Callable[[list[str]], Columns], fields: str
) -> DataFrame:
    """Add the ``fields`` that ``compute`` derives from ``text``, passing nulls as empty strings.

    Existing columns with the same names are replaced. The fields are produced by a generator
    expression, so a downstream filter on them does not make Spark evaluate the UDF twice.
    """
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(column: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(compute(texts), arrow_schema)
            for _, texts in iter_text_batches(column)
        )
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    _limit_batch_size(docs)
    results = F.arrow_udf(evaluate, spark_schema)("text")
    return docs.drop(*spark_schema.names).select("*", F.inline(F.array(results)))


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: str,
) -> DataFrame:
    """Run ``mapInArrow`` on size-bounded batches with a function that yields plain columns."""
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)
    _limit_batch_size(df)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in compute(batches)),
        spark_schema,
    )


def iter_text_batches(column: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` in batches of ``BATCH_BYTES``. Invalid UTF-8 becomes U+FFFD."""
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    for row_slice in slice_by_size(pc.binary_length(encoded).to_numpy(), BATCH_BYTES):
        yield row_slice, [
            text.decode(errors="replace") for text in encoded[row_slice].to_pylist()
        ]


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterator[tuple], size_fn: Callable[[tuple], int]
) -> Iterator[Columns]:
    """Buffer rows into columnar batches, flushing when their total size reaches ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row)
        if buffered_bytes >= BATCH_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def _limit_batch_size(df: DataFrame) -> None:
    """Cap the size of the Arrow batches Spark sends, unless the session already configures it."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(2 * BATCH_BYTES))
