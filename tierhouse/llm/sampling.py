"""Size-bounded stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 8


def collect_stratified_sample(
    df: DataFrame, label_column: str, max_rows: int, max_bytes: int
) -> list[tuple]:
    """Collect sorted, distinct ``(text, label)`` pairs within ``max_rows`` and ``max_bytes``.

    Each label gets an equal share of both limits, so rare labels are included in full. Texts are
    never truncated, and rows with a null text or label are dropped. The sample depends only on the
    texts, not on the partitioning.

    Texts are hashed into a few hundred buckets of geometrically increasing size, each split by
    text length so that a very large text does not exclude others. Bucket sizes are computed first
    and only buckets that fit are collected, so the limits are never exceeded.
    """
    text_hash = F.xxhash64("text")
    n_bytes = F.octet_length("text")
    hash_bucket = F.floor(
        F.log2(F.shiftrightunsigned(text_hash, 1) + 1.0) * _BUCKETS_PER_DOUBLING
    )
    bucket = F.array(hash_bucket, F.floor(F.log10(n_bytes + 1)))
    pairs = df.select("text", F.col(label_column).alias("label")).dropna()
    bucketed = pairs.withColumns(
        {"lot": bucket, "lot_key": F.xxhash64("label", bucket)}
    )
    bucket_stats = (
        bucketed.select("label", "lot", "lot_key", text_hash, n_bytes.alias("size"))
        .distinct()
        .groupBy("label", "lot", "lot_key")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    buckets_by_label = [
        list(group) for _, group in groupby(sorted(bucket_stats), itemgetter(0))
    ]
    selected_keys = []
    for label_buckets in buckets_by_label:
        row_budget = max_rows // len(buckets_by_label)
        byte_budget = max_bytes // len(buckets_by_label)
        for _, _, key, n_rows, n_bytes in label_buckets:
            if n_rows <= row_budget and n_bytes <= byte_budget:
                selected_keys.append(str(key))
                row_budget = row_budget - n_rows
                byte_budget = byte_budget - n_bytes
    if not selected_keys:
        return []
    selected_rows = bucketed.filter(f"lot_key IN ({', '.join(selected_keys)})")
    sample = selected_rows.select(F.make_valid_utf8("text"), "label").distinct()
    return sorted(zip(*(column.to_pylist() for column in sample.toArrow().columns)))
