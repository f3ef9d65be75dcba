"""Write pages to collections of WARC archives, index them and fetch them by URL.

A collection is a folder with the archives in ``warc/``, a Parquet manifest of their records in
``captures/`` and the index in ``index/``. Tasks read and write the files directly, so the folder
must be on storage shared by all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.batches import Columns, rows_to_batches, map_partitions, records
from tierhouse.llm.capture_index import (
    BLOCK_LINES,
    CAPTURE_FIELDS,
    capture_size,
    find_captures_by_url,
    find_captures_by_domain,
    write_index,
)
from tierhouse.llm.task_files import new_file, open_random_access
from tierhouse.llm.urls import to_surt_key
from tierhouse.llm.warc_records import (
    RECORD_SCHEMA,
    WarcRecord,
    compress_record,
    iter_gzip_members,
    parsed_record,
    decompress_member,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.files import HadoopFileSystem, without_wildcards
from tierhouse.sources.scratch import materialize

# Record reads are assigned to tasks by file splits of this many bytes.
_SPLIT_BYTES = 4 * 2**20


class WarcCollection:
    """A folder of WARC archives and their index."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = HadoopFileSystem(spark, folder).qualified(folder)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1_000,
        file_bytes: int = 2**30,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write and index a record for each row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes``
        are deduplicated: the page with the highest id becomes a response and the rest become
        revisits. Null ids sort lowest, and rows tied for the highest id are all responses.
        Other columns are ignored. Archives roll over on reaching ``file_bytes``. Empty input
        produces an empty collection, and writing to an existing collection is an error.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_archives, f"{self.folder}/warc", date, file_bytes
        )
        captures = map_partitions(
            _to_warc_records(pages, min_revisit_bytes), write_partition, CAPTURE_FIELDS
        )
        captures.write.parquet(f"{self.folder}/captures")
        write_index(self._captures(), f"{self.folder}/index", block_lines)

    def archives(self) -> DataFrame:
        """Return the ``path`` of every archive, excluding orphan files from failed tasks."""
        path = F.concat(F.lit(f"{self.folder}/warc/"), "file")
        return self._captures().select(path.alias("path")).distinct()

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Look up each ``url`` in the index and return its captures as ``RECORD_SCHEMA`` rows."""
        return self._read(find_captures_by_url(urls, f"{self.folder}/index"))

    def fetch_domains(self, domains: DataFrame) -> DataFrame:
        """Return all captures of each ``domain`` and its subdomains as ``RECORD_SCHEMA`` rows."""
        return self._read(find_captures_by_domain(domains, f"{self.folder}/index"))

    def revisited(self, fetched: DataFrame) -> DataFrame:
        """Fetch the responses referenced by revisits in the materialized ``fetched`` records."""
        targets = fetched.filter("record_type = 'revisit'").select(
            F.col("refers_to").alias("page_id"), F.col("refers_to_url").alias("url")
        )
        distinct_targets = materialize(targets.distinct())
        captures = find_captures_by_url(distinct_targets, f"{self.folder}/index").join(
            distinct_targets, "page_id", "semi"
        )
        return self._read(captures).filter("record_type = 'response'")

    def _captures(self) -> DataFrame:
        path = without_wildcards(f"{self.folder}/captures")
        return self._spark.read.schema(CAPTURE_FIELDS).parquet(path)

    def _read(self, captures: DataFrame) -> DataFrame:
        # Set the partition count explicitly, or Spark would coalesce partitions of such narrow rows.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        byte_ranges = (
            captures.select("file", "offset", "length")
            .repartition(
                num_partitions, "file", F.floor(F.col("offset") / _SPLIT_BYTES)
            )
            .sortWithinPartitions("file", "offset")
        )
        return map_partitions(
            byte_ranges, partial(_read_ranges, f"{self.folder}/warc"), RECORD_SCHEMA
        )


def scan_archives(archives: DataFrame) -> DataFrame:
    """Scan ``.warc.gz`` files from any writer, given a ``path`` column of fully qualified paths.

    Returns the ``RECORD_SCHEMA`` columns plus each record's ``path``, ``offset`` and ``length``.
    Each file is streamed by a single task, and a corrupt file fails the job.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (path,) in records(batches):
            with open_random_access(path) as stream:
                rows = (
                    (*parsed_record(data), path, *byte_range)
                    for *byte_range, data in iter_gzip_members(stream)
                )
                yield from rows_to_batches(rows, _record_size)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = archives.select("path").dropna().repartition(num_partitions, "path")
    schema = f"{RECORD_SCHEMA}, path string, offset bigint, length bigint"
    return map_partitions(paths, scan_partition, schema)


def build_payload_report(collection: WarcCollection, urls: DataFrame) -> DataFrame:
    """Fetch the captures of the given URLs and compute each payload's size and digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex), ``record_type`` and
    ``refers_to``. A revisit takes the metrics of the response it references, which is also fetched
    through the index; they are null if no such response matches its declared digest.
    """
    metrics = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    fetched = materialize(collection.fetch(urls).withColumns(metrics).drop("payload"))
    originals = collection.revisited(fetched).withColumns(metrics)
    metrics_by_digest = originals.select(
        F.col("payload_digest").alias("stated_digest"), *metrics
    )
    revisits = fetched.filter("record_type = 'revisit'").drop(*metrics)
    resolved_revisits = lookup_join(
        revisits,
        materialize(metrics_by_digest.distinct()),
        ["stated_digest"],
        "page_id",
        "left",
    )
    all_records = fetched.filter("record_type != 'revisit'").unionByName(
        resolved_revisits
    )
    return all_records.select("page_id", *metrics, "record_type", "refers_to")


def _to_warc_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the index key and ``RECORD_SCHEMA`` columns, shuffling only digests to find duplicates."""
    hashed = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    duplicate_digests = materialize(
        hashed.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "digest", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    is_revisit = F.isnotnull("original_id") & ~F.equal_null("original_id", "page_id")
    return lookup_join(hashed, duplicate_digests, ["digest"], "page_id", "left").select(
        to_surt_key(F.col("url")).alias("key"),
        "page_id",
        "url",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.col("digest").alias("stated_digest"),
        F.when(is_revisit, F.col("original_id")).alias("refers_to"),
        F.when(is_revisit, F.col("original_url")).alias("refers_to_url"),
    )


def _write_archives(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def write_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            with new_file(folder, ".warc.gz") as (file_name, stream):
                for key, *fields in chain([first_row], rows):
                    record, offset = WarcRecord(*fields), stream.tell()
                    length = stream.write(compress_record(record, date))
                    yield key, record.page_id, file_name, offset, length
                    if offset + length >= file_bytes:
                        break

    return rows_to_batches(write_records(records(batches)), capture_size)


def _read_ranges(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for file_name, byte_ranges in groupby(records(batches), itemgetter(0)):
        with open_random_access(f"{folder}/{file_name}") as stream:
            raw_records = (
                decompress_member(stream.read_at(length, offset))
                for _, offset, length in byte_ranges
            )
            yield from rows_to_batches(map(parsed_record, raw_records), _record_size)


def _record_size(record: tuple) -> int:
    return 256 + sum(len(value) for value in record if isinstance(value, str | bytes))
