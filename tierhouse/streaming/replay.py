"""Replay stored rows as a stream, to reprocess an archive or test a change."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.sources import scratch
from tierhouse.sources.files import HadoopFileSystem, build_file_stream_reader
from tierhouse.sources.schemas import to_ddl

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 16 * 2**30


@contextmanager
def replayed(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    batch_count: int = DEFAULT_BATCHES,
) -> Iterator[DataFrame]:
    """Yield a stream of all Parquet rows at ``path`` in about ``batch_count`` micro-batches.

    A batch consists of whole files. Data with enough files per batch is streamed in place;
    otherwise it is first partitioned into temporary files, which are deleted when the ``with``
    block exits. More batches are used if the batch size would exceed ``MAX_BATCH_BYTES``.
    """
    schema = to_ddl(columns)

    def count_files(folder: str) -> int:
        return len(spark.read.schema(schema).parquet(folder).inputFiles())

    def read_stream(folder: str) -> DataFrame:
        if HadoopFileSystem(spark, folder).size(folder) > batch_count * MAX_BATCH_BYTES:
            reader = build_file_stream_reader(spark, max_bytes=MAX_BATCH_BYTES)
        else:
            reader = build_file_stream_reader(
                spark, max(ceil(count_files(folder) / batch_count), 1)
            )
        return reader.schema(schema).parquet(folder)

    if count_files(path) >= batch_count**2:
        yield read_stream(path)
        return
    with scratch.temporary_folder(spark, "replay") as folder:
        partition_key = F.pmod(F.monotonically_increasing_id(), F.lit(batch_count))
        keyed_df = (
            spark.read.schema(schema).parquet(path).withColumn("portion", partition_key)
        )
        keyed_df.write.partitionBy("portion").parquet(f"{folder}/rows")
        yield read_stream(f"{folder}/rows")
