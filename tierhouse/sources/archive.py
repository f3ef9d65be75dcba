"""Validate and restore CSV deliveries that were archived as two tables instead of as files.

The files table has one row per expected delivery: ``file_id``, ``dataset``, ``file_name``,
``delivered_at`` and ``header_line``, which is null if the file never arrived. The lines table has
one row per record after the header: ``file_id``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.frames import union_all
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.deliveries import FIELDS, Delivery, count_fields, is_record
from tierhouse.sources.large_files import FIELD_PATTERN

FILE_COLUMNS = {
    "file_id": "bigint",
    "dataset": "string",
    "file_name": "string",
    "delivered_at": "timestamp",
    "header_line": "string",
}
LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}

# Target records per restored part file. Parts are larger if this would produce too many files.
RECORDS_PER_PART = 200_000
MAX_PARTS = 200_000


def validate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per delivery, flagging missing files, missing columns and short records."""
    field_counts_df = (
        lines.filter(is_record(F.col("line_text")))
        .groupBy("file_id", count_fields(F.col("line_text")).alias("fields"))
        .count()
    )
    parsed_df = _filter_known_datasets(files).withColumn(
        "names", _parse_header_names(F.col("header_line"))
    )
    headers_df = parsed_df.select(
        "file_id",
        "dataset",
        "file_name",
        F.array_size("names").alias("width"),
        _required_field_count(F.col("dataset"), F.col("names")).alias("needed"),
    )
    field_count = F.col("fields")
    header_width = F.col("width")
    required_count = F.col("needed")

    def count_records(condition: Column) -> Column:
        return F.when(
            required_count.isNotNull(),
            F.zeroifnull(F.sum(F.when(condition, F.col("count")))),
        )

    status = (
        F.when(header_width.isNull(), "missing")
        .when(required_count.isNull(), "missing_column")
        .when(count_records(field_count < required_count) > 0, "short_record")
        .otherwise("ok")
    )
    return (
        headers_df.join(field_counts_df, "file_id", "left")
        .groupBy(*headers_df.columns)
        .agg(
            status.alias("status"),
            F.zeroifnull(F.sum("count")).alias("records"),
            count_records(field_count < required_count).alias("short_records"),
            count_records(field_count > header_width).alias("surplus_records"),
        )
        .drop("width", "needed")
    )


def restore_deliveries(
    files: DataFrame, lines: DataFrame, folder: str
) -> list[Delivery]:
    """Write the archived deliveries as CSV files under ``folder``, which must not exist.

    Each delivery is split by size into part files that each include the header, so that large
    deliveries are also written and read in parallel. Missing deliveries produce no files.
    """
    expected_df = _filter_known_datasets(files)
    file_stats = expected_df.join(
        lines.groupBy("file_id").count(), "file_id", "left"
    ).toArrow()
    file_rows = file_stats.to_pylist()
    part_size = max(
        RECORDS_PER_PART, sum(file["count"] or 0 for file in file_rows) / MAX_PARTS
    )
    received_df = (
        files.sparkSession.createDataFrame(file_stats)
        .filter(F.col("header_line").isNotNull())
        .withColumn(
            "parts", F.ceil(F.coalesce("count", F.lit(1)) / part_size).cast("int")
        )
    )
    part_index = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    headers_df = received_df.select(
        "file_id", part_index, F.col("header_line").alias("line_text")
    )
    records_df = lookup_join(
        lines, received_df.select("file_id", "parts"), ["file_id"], "line_no"
    )
    records_df = records_df.withColumn("part", F.pmod(F.hash("line_no"), "parts"))
    (
        union_all([records_df, headers_df])
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", F.asc_nulls_first("line_no"))
        .select("file_id", "part", "line_text")
        .write.partitionBy("file_id", "part")
        .text(folder)
    )
    return [
        Delivery(
            file["dataset"],
            f"{folder}/file_id={file['file_id']}",
            file["delivered_at"],
            file["file_name"],
        )
        for file in file_rows
    ]


def _filter_known_datasets(files: DataFrame) -> DataFrame:
    return files.filter(F.col("dataset").isin(*FIELDS))


def _parse_header_names(header: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = F.regexp_replace(
            field.substr(F.lit(2), F.length(field)), '"("?)', "$1"
        )
        return F.when(field.startswith('"'), content).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(header, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return F.transform(fields, unquote)


def _required_field_count(dataset: Column, header_names: Column) -> Column:
    """Return the minimum field count covering all required columns, or null if one is missing."""
    required = F.coalesce(
        *(F.when(dataset == name, F.lit([*fields])) for name, fields in FIELDS.items())
    )
    position_from_end = F.array_min(
        F.transform(
            required, lambda name: F.array_position(F.reverse(header_names), name)
        )
    )
    return F.when(position_from_end > 0, F.size(header_names) + 1 - position_from_end)
