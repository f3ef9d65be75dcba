"""Parallel reads of large CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot know
whether it is inside quotes. Here, one parallel pass computes each block's final quote state for
both possible initial states, following the parser's rule that an opening quote must be at the
start of a field. Propagating the state across blocks then resolves each one. Files with only
single-line records are read in place, line by line. Other files are rewritten as splits aligned
to record boundaries.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.functions.text import matches
from tierhouse.operators.frames import create_local_df
from tierhouse.operators.joins import lookup_join
from tierhouse.sources import scratch
from tierhouse.sources.files import HadoopFileSystem, source_file_key, without_wildcards

LARGE_FILE_BYTES_SETTING = "spark.tierhouse.largeCsvBytes"
DEFAULT_LARGE_FILE_BYTES = 2**30

# Matches a complete field. Quotes are literal in an unquoted field or after the closing quote.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


class FileSplit(NamedTuple):
    """A file to scan and its CSV read options."""

    path: str
    key: str
    has_header: bool = True
    multi_line: bool = True


def get_large_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a file should be split."""
    return int(spark.conf.get(LARGE_FILE_BYTES_SETTING, str(DEFAULT_LARGE_FILE_BYTES)))


def split_files(
    spark: SparkSession, source_files: Collection[FileSplit], line_sep: str
) -> dict[FileSplit, list[FileSplit]]:
    """Map each file to the splits to scan. Files must be uncompressed and share a line separator."""
    if not source_files:
        return {}
    paths = [without_wildcards(file.path) for file in source_files]
    lines_df = spark.read.text(paths, lineSep=line_sep).select(
        source_file_key().alias("key"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    blocks_df = scratch.materialize(_summarize_blocks(lines_df))
    multiline_keys = {
        key
        for (key,) in blocks_df.filter("is_awkward").select("key").distinct().collect()
    }
    to_rewrite = [file for file in source_files if file.key in multiline_keys]
    in_place = {file: [file._replace(multi_line=False)] for file in source_files}
    return in_place | (
        _write_splits(lines_df, blocks_df, to_rewrite, line_sep) if to_rewrite else {}
    )


def _ends_inside_quotes(line: Column) -> Column:
    return ~matches(line, f"(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}")


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Summarize quote state transitions, with one row per file block in Spark's scan.

    A line resets the quote state if it ends in the same state regardless of how it starts; other
    lines preserve or toggle it. ``settled`` is the state after the block's last reset, and
    ``flips`` counts the toggles after that. ``closing_line`` is the line on which a quoted field
    that is open at the start of the block would end.
    """
    text, line_id = F.col("value"), F.col("line")
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    # In single-line mode, Spark would drop a whitespace-only record instead of reporting it as short.
    is_blank = matches(text, r"(?!\r\z)[\x00-\x20]+")
    last_reset = F.col("last_settling")
    toggles_after_reset = F.filter(
        "flipping", lambda x: last_reset.isNull() | (x > last_reset["line"])
    )
    return (
        lines_df.withColumn(
            "from_outside", text.contains('"') & _ends_inside_quotes(text)
        )
        .withColumn(
            "from_inside",
            ~text.contains('"') | _ends_inside_quotes(F.concat(F.lit('"'), text)),
        )
        .groupBy("key", "start")
        .agg(
            F.max(F.when(from_outside == from_inside, F.struct(line_id, from_outside))),
            F.collect_list(F.when(from_outside & ~from_inside, line_id)),
            F.min(F.when(~from_inside, line_id)),
            F.bool_or(from_outside | is_blank),
        )
        .toDF("key", "start", "last_settling", "flipping", "closing_line", "is_awkward")
        .withColumns(
            {
                "settled": last_reset["from_outside"].cast("int"),
                "flips": F.size(toggles_after_reset),
            }
        )
        .drop("last_settling", "flipping")
    )


def _propagate_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes and, if so, which split it continues."""
    file_window = Window.partitionBy("key").orderBy("start")
    reset_window = Window.partitionBy("key", "stretch").orderBy("start")
    ends_inside = (
        F.sum(F.zeroifnull("settled") + F.col("flips")).over(reset_window) % 2 == 1
    )
    split_id = F.when(
        ~F.col("starts_inside") | F.isnotnull("closing_line"), F.col("start")
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks_df.withColumn("stretch", F.count("settled").over(file_window))
        .withColumn("ends_inside", ends_inside)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("earlier_piece", F.max(split_id).over(preceding_window))
        .select("key", "start", "starts_inside", "closing_line", "earlier_piece")
    )


def _write_splits(
    lines_df: DataFrame,
    blocks_df: DataFrame,
    source_files: Sequence[FileSplit],
    line_sep: str,
) -> dict[FileSplit, list[FileSplit]]:
    spark = lines_df.sparkSession
    file_ids = ((file.key, i) for i, file in enumerate(source_files))
    file_ids_df = create_local_df(spark, file_ids, {"key": "string", "file": "int"})
    block_states_df = scratch.materialize(
        _propagate_quote_state(blocks_df).join(file_ids_df, "key")
    )
    is_continuation = F.col("starts_inside") & (
        F.col("line") <= F.coalesce("closing_line", "line")
    )
    split_id = F.when(is_continuation, F.col("earlier_piece")).otherwise(F.col("start"))
    output_path = f"{scratch.create_session_folder(spark, 'csv')}/pieces"
    (
        lookup_join(lines_df, block_states_df, ["key", "start"], "line")
        .select("file", split_id.alias("piece"), "start", "line", "value")
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "start", "line")
        .select("file", "piece", "value")
        .write.partitionBy("file", "piece")
        .text(output_path, lineSep=line_sep)
    )
    fs = HadoopFileSystem(spark, output_path)
    return {
        file: [
            FileSplit(
                entry.path, fs.key(entry.path), has_header="/piece=0/" in entry.path
            )
            for entry in fs.walk(f"{output_path}/file={file_id}")
        ]
        for file_id, file in enumerate(source_files)
    }
