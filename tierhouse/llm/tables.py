"""Input tables for the named queries, stored as Parquet in one folder.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality and toxic (0 or 1) for a subset of the documents
- ``benchmark``: item_id and text of test items that must be excluded from training data
- ``pages``: page_id, url and html of raw web pages
- ``conversations``: conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.joins import lookup_join
from tierhouse.sources.files import HadoopFileSystem

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table. Repartition a single small file across all cores, as text is slow to process."""
    path = f"{folder}/{table_name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) > 1:
        return df
    n_cores = spark.sparkContext.defaultParallelism
    is_small_file = (
        HadoopFileSystem(spark, path).size(path) < n_cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small_file else df


def with_label(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join the label ``label_col`` on ``doc_id``. Conflicting labels for a document are ignored."""
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.when(F.min(label_col) == F.max(label_col), F.min(label_col)).alias(
                label_col
            )
        )
        .dropna()
    )
    return lookup_join(df.drop(label_col), consistent_labels, ["doc_id"], "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, assigned deterministically by CRC-32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
