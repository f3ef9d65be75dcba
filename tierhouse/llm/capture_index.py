"""A two-level index from URLs to archive locations, laid out like a ZipNum cluster.

Lines of key, page ID, file, offset and length are sorted by SURT (reversed-host) key and split into
shards. A shard is a series of gzip blocks, followed by a sparse index of each block's first key,
last key and byte range. A lookup binary-searches the block index, fetches only the matching blocks
with range reads, and binary-searches each of them.

Lookups are routed by a shard table with one row per sorted partition; nothing else is collected to
the driver. The captures of a hot URL span many blocks and shards, and are read by many tasks.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import Columns, rows_to_batches, map_partitions, records
from tierhouse.llm.task_files import new_file, open_random_access
from tierhouse.llm.urls import reverse_host, to_surt_key
from tierhouse.sources.files import HadoopFileSystem, without_wildcards

CAPTURE_FIELDS = "key string, page_id bigint, file string, offset bigint, length bigint"
BLOCK_LINES = 1_000

_CAPTURE_COLUMNS = ("key", "page_id", "file", "offset", "length")
_SHARD_FIELDS = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)
_REQUEST_FIELDS = "shard int, low string, high string"


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of a materialized ``CAPTURE_FIELDS`` table to a new folder.

    The index becomes visible once Spark commits the shard table.
    """
    folder = HadoopFileSystem(captures.sparkSession, folder).qualified(folder)
    partitioned_df = captures.select(*_CAPTURE_COLUMNS).repartitionByRange(
        *_CAPTURE_COLUMNS
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_CAPTURE_COLUMNS)
    shards = map_partitions(
        sorted_df, partial(_write_shard, folder, block_lines), _SHARD_FIELDS
    )
    shards.write.parquet(f"{folder}/shards")


def find_captures_by_url(urls: DataFrame, folder: str) -> DataFrame:
    """Return the captures that match the :func:`to_surt_key` of any ``url``.

    Each capture is returned once. Unknown URLs produce no rows.
    """
    key = to_surt_key(F.col("url"))
    return _find_captures_in_ranges(
        urls.select(key.alias("low"), key.alias("high")), folder
    )


def find_captures_by_domain(domains: DataFrame, folder: str) -> DataFrame:
    """Return the captures of each distinct ``domain`` and its subdomains via two range scans."""
    reversed_host = reverse_host(F.lower("domain"))
    prefixes = F.explode(
        F.array(
            F.concat(reversed_host, F.lit(")")), F.concat(reversed_host, F.lit(","))
        )
    )
    lower_bounds = domains.select(prefixes.alias("low")).dropna()
    return _find_captures_in_ranges(
        lower_bounds.withColumn("high", F.concat("low", F.lit("\U0010ffff"))), folder
    )


def capture_size(capture: tuple) -> int:
    """Estimate the in-memory size of a ``CAPTURE_FIELDS`` row, in bytes."""
    return len(capture[0]) + 256


def _find_captures_in_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    spark = key_ranges.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    shards_df = spark.read.schema(_SHARD_FIELDS).parquet(
        without_wildcards(f"{folder}/shards")
    )
    shards = sorted(map(tuple, shards_df.collect()))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        requests = (
            (shard, low, high)
            for low, high in records(batches)
            for shard in _find_overlapping_spans(shards, low, high)
        )
        return rows_to_batches(requests, lambda request: 2 * len(request[1]) + 128)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, requests in groupby(records(batches), itemgetter(0)):
            yield from rows_to_batches(
                _search_shard(folder, shards[shard], requests), capture_size
            )

    requests = map_partitions(key_ranges.distinct(), route_to_shards, _REQUEST_FIELDS)
    sorted_df = requests.repartitionByRange("shard", "low").sortWithinPartitions(
        "shard", "low"
    )
    return map_partitions(sorted_df, search_shards, CAPTURE_FIELDS)


def _find_overlapping_spans(spans: list, low: str, high: str) -> range:
    """Return indices of the sorted ``(first_key, last_key, ...)`` spans overlapping a key range."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return range(start, bisect_right(spans, high, key=itemgetter(0)))


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    captures = records(batches)
    blocks = iter(lambda: list(islice(captures, block_lines)), [])
    first_block = next(blocks, None)
    if first_block is None:
        return
    with new_file(folder, ".cdx.gz") as (file_name, stream):
        block_index = [
            (block[0][0], block[-1][0], *_append_block(stream, block))
            for block in chain([first_block], blocks)
        ]
        offset, length = _append_block(stream, block_index)
    yield [block_index[0][0]], [block_index[-1][1]], [file_name], [offset], [length]


def _append_block(stream: pa.NativeFile, lines: Iterable[tuple]) -> tuple[int, int]:
    text = "".join(
        "\t".join("" if v is None else str(v) for v in line) + "\n" for line in lines
    )
    return stream.tell(), stream.write(gzip.compress(text.encode(), 6, mtime=0))


def _search_shard(
    folder: str, shard: tuple, requests: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield matching captures. Requests arrive in key order, so each block is read about once."""
    with open_random_access(f"{folder}/{shard[2]}") as stream:

        @lru_cache(maxsize=2)
        def read_block(offset: str | int, length: str | int) -> list[list[str]]:
            text = gzip.decompress(stream.read_at(int(length), int(offset))).decode()
            return [line.split("\t") for line in text.split("\n")[:-1]]

        block_index = read_block(*shard[3:])
        for _, low, high in requests:
            for block_id in _find_overlapping_spans(block_index, low, high):
                lines = read_block(*block_index[block_id][2:])
                start = bisect_left(lines, low, key=itemgetter(0))
                end = bisect_right(lines, high, key=itemgetter(0))
                for key, page_id, file, offset, length in lines[start:end]:
                    yield key, int(page_id) if page_id else None, file, int(
                        offset
                    ), int(length)
