"""Validate customer and order CSV deliveries in full, then read their columns by header name.

Spark binds CSV columns by position and applies one header to all files in a scan, which can
silently swap columns. This module reads fields by position and maps them using each file's header.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.functions.text import count_occurrences, strip
from tierhouse.operators.frames import (
    create_empty_df,
    alias_columns,
    create_local_df,
    union_all,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources import schemas
from tierhouse.sources.files import (
    FileEntry,
    HadoopFileSystem,
    source_file_key,
    without_wildcards,
)
from tierhouse.sources.large_files import (
    FileSplit,
    split_files,
    get_large_file_threshold,
)
from tierhouse.sources.schemas import LINEAGE_COLUMNS, to_ddl

FIELDS = {"customers": schemas.CUSTOMER_FIELDS, "orders": schemas.ORDER_FIELDS}
LANDING_TABLE = {"customers": schemas.CUSTOMERS_RAW, "orders": schemas.ORDERS_RAW}

# The parser preallocates space for this many fields. A longer record makes its file unreadable.
MAX_FIELDS = 2**20
HEADER_READER_THREADS = 16

# Maps each field count to the number of records in a file with that many fields.
FieldCountHistogram = Mapping[int, int]

_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'
_PARSER_ERROR_PATTERN = "MALFORMED_CSV_RECORD|TextParsingException"


@dataclass(frozen=True)
class Delivery:
    """An expected CSV delivery for the 'customers' or 'orders' dataset.

    ``path`` is a UTF-8 file, possibly compressed, or a folder of part files that each start with a
    header. ``name`` sets the ``file_name`` lineage column and defaults to the path's basename.
    """

    dataset: str
    path: str
    delivered_at: datetime = field(default_factory=utc.now)
    name: str | None = None

    def __post_init__(self) -> None:
        if self.dataset not in FIELDS:
            raise ValueError(
                f"Unknown dataset {self.dataset!r}; expected one of {list(FIELDS)}."
            )

    @property
    def file_name(self) -> str:
        return (
            self.path.rstrip("/").rsplit("/", 1)[-1] if self.name is None else self.name
        )


class Header(NamedTuple):
    """A file's column names and the positions of the required fields (None if any is missing)."""

    names: tuple[str, ...]
    positions: tuple[int, ...] | None

    @classmethod
    def of(cls, dataset: str, lines: Iterable[str]) -> Header:
        """Parse the first record of ``lines``. Duplicate names resolve to the last occurrence."""
        try:
            names = next(csv.reader(lines), [])
        except csv.Error:
            names = []
        index_by_name = {name: index for index, name in enumerate(names)}
        positions = tuple(index_by_name.get(name) for name in FIELDS[dataset])
        return cls(tuple(names), None if None in positions else positions)

    @property
    def width(self) -> int:
        return max(len(self.names), 1)

    @property
    def scan_names(self) -> tuple[str, ...]:
        """Read schema column names, taken from the header if valid to avoid mismatch warnings."""
        valid_names = {
            name.lower() for name in self.names if re.fullmatch(r"[A-Za-z]\w*", name)
        }
        if self.positions and len(valid_names) == self.width:
            return self.names
        return tuple(f"field_{index}" for index in range(self.width))


class ValidationResult(NamedTuple):
    """Record counts and status: 'ok', 'missing', 'unreadable', 'missing_column' or 'short_record'."""

    status: str
    records: int
    short_records: int | None = None
    surplus_records: int | None = None

    @classmethod
    def of(
        cls, files: Sequence[tuple[Header | None, FieldCountHistogram]]
    ) -> ValidationResult:
        """Validate a delivery from each file's header, if any, and field count histogram."""
        buckets = [
            (header, *entry)
            for header, histogram in files
            for entry in histogram.items()
        ]
        record_count = sum(count for _, _, count in buckets)
        if not any(header for header, _ in files):
            return cls("missing", record_count)
        if not all(header.positions for header, _ in files):
            return cls("missing_column", record_count)
        short_count = sum(
            count
            for header, field_count, count in buckets
            if field_count <= max(header.positions)
        )
        surplus_count = sum(
            count
            for header, field_count, count in buckets
            if field_count > header.width
        )
        return cls(
            "short_record" if short_count else "ok",
            record_count,
            short_count,
            surplus_count,
        )

    @property
    def is_loadable(self) -> bool:
        return self.status == "ok"


class PartFile(NamedTuple):
    """A single data file within a delivery."""

    piece: FileSplit
    header: Header
    line_end: str
    is_large: bool


class Load(NamedTuple):
    """A delivery with its validation result and the load ID assigned to its rows."""

    load_id: str
    delivery: Delivery
    parts: Sequence[PartFile]
    verdict: ValidationResult


def check(spark: SparkSession, deliveries: Sequence[Delivery]) -> list[Load]:
    """Validate every delivery in a single pass over all files."""
    with ThreadPoolExecutor(
        HEADER_READER_THREADS
    ) as reader_pool, ThreadPoolExecutor() as listing_pool:
        listings = list(
            listing_pool.map(
                lambda delivery: _list_parts(spark, delivery, reader_pool), deliveries
            )
        )
    splits_by_file = {}
    for line_end in "\n\r":
        large_files = {
            part.piece
            for part in chain(*listings)
            if part.is_large and part.line_end == line_end
        }
        splits_by_file |= split_files(spark, large_files, line_end)
    delivery_parts = [
        [
            part._replace(piece=split)
            for part in parts
            for split in splits_by_file.get(part.piece, [part.piece])
        ]
        for parts in listings
    ]
    results = zip(deliveries, delivery_parts, _validate_parts(spark, delivery_parts))
    return [Load(str(uuid4()), *result) for result in results]


def read(spark: SparkSession, loads: Sequence[Load], dataset: str) -> DataFrame:
    """Read a dataset's valid deliveries as trimmed string columns plus lineage columns."""
    loads = [
        load
        for load in loads
        if load.delivery.dataset == dataset and load.verdict.is_loadable
    ]
    if not loads:
        return create_empty_df(spark, LANDING_TABLE[dataset].columns)
    file_metadata = [
        (
            part.piece.key,
            load_id,
            delivery.file_name,
            delivery.delivered_at,
            *part.header.positions,
        )
        for load_id, delivery, parts, _ in loads
        for part in parts
    ]
    columns = {
        "file": "string",
        **LINEAGE_COLUMNS,
        **dict.fromkeys(FIELDS[dataset], "int"),
    }
    value_columns = (
        strip(F.coalesce(F.get("values", name), F.lit(""))).alias(name)
        for name in FIELDS[dataset]
    )
    records_df = _read_records(spark, chain(*(load.parts for load in loads)))
    joined_df = lookup_join(
        records_df, create_local_df(spark, file_metadata, columns), ["file"], "values"
    )
    return joined_df.select(*LINEAGE_COLUMNS, *value_columns)


def is_record(line: Column) -> Column:
    """Return whether a line is non-empty, ignoring the CR of a CRLF line ending."""
    return ~line.isin("", "\r")


def count_fields(record: Column) -> Column:
    """Count the fields in a CSV record as the number of unquoted commas plus one."""
    unquoted = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    )
    return count_occurrences(unquoted.otherwise(record), ",") + 1


def _validate_parts(
    spark: SparkSession, deliveries: Sequence[Sequence[PartFile]]
) -> list[ValidationResult]:
    """Validate each delivery's parts, bisecting on parser errors to isolate unreadable deliveries."""
    try:
        histograms = _build_field_count_histograms(spark, list(chain(*deliveries)))
    except (Py4JJavaError, PySparkException) as error:
        if not re.search(_PARSER_ERROR_PATTERN, str(error)):
            raise
        if len(deliveries) == 1:
            return [ValidationResult("unreadable", 0)]
        middle = len(deliveries) // 2
        return _validate_parts(spark, deliveries[:middle]) + _validate_parts(
            spark, deliveries[middle:]
        )
    return [
        ValidationResult.of([(p.header, histograms[p.piece.key]) for p in parts])
        for parts in deliveries
    ]


def _build_field_count_histograms(
    spark: SparkSession, parts: Sequence[PartFile]
) -> dict[str, FieldCountHistogram]:
    histograms = {part.piece.key: {} for part in parts}
    counts = (
        _read_records(spark, parts).groupBy("file", "fields").count().collect()
        if parts
        else ()
    )
    for file_key, field_count, record_count in counts:
        if file_key not in histograms:
            raise RuntimeError(
                f"Cannot tell which delivery the records of {file_key} belong to."
            )
        histograms[file_key][field_count] = record_count
    return histograms


def _list_parts(
    spark: SparkSession, delivery: Delivery, reader_pool: ThreadPoolExecutor
) -> list[PartFile]:
    fs = HadoopFileSystem(spark, delivery.path)
    size_threshold = get_large_file_threshold(spark)

    def inspect_file(file: FileEntry) -> PartFile:
        with fs.lines(file.path) as lines:
            first_line = next(lines, "")
            header = Header.of(delivery.dataset, chain([first_line], lines))
        # With CRLF line endings, the CR is read as trailing whitespace in the record.
        line_end = "\r" if first_line.endswith("\r") else "\n"
        is_large = file.size > size_threshold and not fs.is_compressed(file.path)
        return PartFile(
            FileSplit(file.path, fs.key(file.path)), header, line_end, is_large
        )

    return (
        list(reader_pool.map(inspect_file, fs.walk(delivery.path)))
        if fs.exists(delivery.path)
        else []
    )


def _read_records(spark: SparkSession, parts: Iterable[PartFile]) -> DataFrame:
    """Read each record's ``file``, ``values`` and ``fields`` count, with one scan per CSV layout."""
    paths_by_layout = defaultdict(set)
    for split, header, line_end, _ in parts:
        paths_by_layout[
            header.scan_names, line_end, split.has_header, split.multi_line
        ].add(split.path)
    return union_all(
        _scan(
            spark,
            paths,
            names,
            lineSep=line_end,
            header=has_header,
            multiLine=multi_line,
        )
        for (names, line_end, has_header, multi_line), paths in paths_by_layout.items()
    )


def _scan(
    spark: SparkSession, paths: set[str], columns: Sequence[str], **options: Any
) -> DataFrame:
    """Read CSV records into the given columns, capping the field count at ``len(columns) + 1``.

    Spark reads both empty and missing fields as null. The corrupt record column keeps the raw text
    of any record with the wrong field count, which distinguishes the two cases.
    """
    width = len(columns)
    corrupt_record = F.col("_uneven")
    field_count = (
        F.when(corrupt_record.isNull(), width)
        .when(F.col(columns[-1]).isNotNull(), width + 1)
        .otherwise(F.least(count_fields(corrupt_record), F.lit(width + 1)))
    )
    # The last condition is redundant, but Spark rejects scans of only the corrupt record column.
    is_data_row = (
        corrupt_record.isNull() | is_record(corrupt_record) | (F.length(columns[0]) > 1)
    )
    options |= {"columnPruning": False, "maxColumns": MAX_FIELDS}
    return (
        spark.read.schema(to_ddl(dict.fromkeys([*columns, "_uneven"], "string")))
        .options(escape='"', columnNameOfCorruptRecord="_uneven", **options)
        .csv(sorted(map(without_wildcards, paths)))
        .filter(is_data_row)
        .select(
            alias_columns(
                {
                    "file": source_file_key(),
                    "values": F.array(*columns),
                    "fields": field_count,
                }
            )
        )
    )
