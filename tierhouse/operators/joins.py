"""Joins for inputs that are skewed or of unknown size.

Every DataFrame broadcast here is either measured first or has a fixed maximum size.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.frames import union_all, with_pushdown_barrier
from tierhouse.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    get_hot_key_threshold,
    find_hot_keys,
)

BROADCAST_BYTES_SETTING = "spark.tierhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
MIN_SALTS, MAX_SALTS = 4, 4_096
# Each grid join cell compares up to this many rows from each side.
GRID_CELL_ROWS = 2_000
# With 2**21 64-bit words, ten million keys give a false positive rate of about 1%.
KEY_FILTER_BITS = 21
KEY_FILTER_CAPACITY = 10_000_000
# Broadcast overhead is per row, so pack 2**4 Bloom filter words into each row.
_SLOT_BITS = 4


def is_broadcastable(rows: DataFrame, copies: int = 1) -> bool:
    """Check if ``copies`` of a DataFrame fit the broadcast limit, sizing nested values as JSON."""
    variable_width_cols = [
        F.col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    json_cols = [F.to_json(name) for name, dtype in rows.dtypes if dtype.endswith(">")]
    fixed_bytes = F.lit(16 * (len(rows.columns) + 1))
    row_bytes = sum(
        (
            F.zeroifnull(F.octet_length(column))
            for column in variable_width_cols + json_cols
        ),
        fixed_bytes,
    )
    max_bytes = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) * copies <= int(max_bytes)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join ``lookup`` if it :func:`is_broadcastable`, else use :func:`salted_join`."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_by, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left``.

    Each hot key gets a salt count based on its size. Its ``left`` rows are salted by the hash of
    column ``salt_by``, and its ``right`` rows are replicated per salt. Other keys get one salt.
    """
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, list(keys), how)
    rows_per_salt = min(
        get_hot_key_threshold(left.sparkSession), ceil(min(hot.values()) / MIN_SALTS)
    )
    sql_values = (
        f"({key}L, {min(ceil(count / rows_per_salt), MAX_SALTS)})"
        for key, count in hot.items()
    )
    salt_counts = left.sparkSession.sql(
        f"VALUES {', '.join(sql_values)} AS salts(_hash, _salts)"
    )
    salted_left = _with_salt_counts(left, keys, salt_counts).select(
        *left.columns, _assign_salt("_salts", [salt_by])
    )
    replicated_right = _with_salt_counts(right, keys, salt_counts).select(
        *right.columns, _explode_salts("_salts")
    )
    return salted_left.join(replicated_right, [*keys, "_salts"], how).drop("_salts")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_rows: int = GRID_CELL_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner join where either or both sides may have hot keys.

    A hot key's matches are partitioned into a grid whose cells go to different tasks. Each left row
    is replicated across one grid row, and each right row across one grid column.
    Set ``tasks`` when the output is far larger than the inputs, which Spark sizes partitions by.
    """
    sides = {"_rows": left, "_columns": right}
    hashes = union_all(
        rows.select(F.xxhash64(*keys).alias("_hash"), F.lit(True).alias(side))
        for side, rows in sides.items()
    )
    dimensions = (
        F.least(F.floor(F.count(side) / cell_rows) + 1, F.lit(MAX_SALTS)).alias(side)
        for side in sides
    )
    num_cells = F.col("_rows") * F.col("_columns")
    grids = hashes.groupBy("_hash").agg(*dimensions).filter(num_cells > 1)
    largest_grids = grids.orderBy(num_cells.desc(), "_hash").limit(MAX_HOT_KEYS)

    def assign_cells(this_side: str, other_side: str) -> DataFrame:
        columns = sides[this_side].columns
        with_dimensions = _with_salt_counts(sides[this_side], keys, largest_grids)
        salted = with_dimensions.select(
            *columns, _assign_salt(this_side, columns), _explode_salts(other_side)
        )
        return salted.repartition(tasks, *keys, *sides) if tasks else salted

    joined = assign_cells("_rows", "_columns").join(
        assign_cells("_columns", "_rows"), [*keys, *sides]
    )
    return joined.drop(*sides)


def bloom_filter_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``rows`` with keys in ``lookup``, plus false positives, without shuffling ``rows``.

    Use this to prefilter a huge table before joining or merging it with a batch. Each key in
    ``lookup`` sets three bits in one word of a Bloom filter, which is broadcast as at most
    ``2 ** KEY_FILTER_BITS`` words. Beyond the filter's capacity the false positive rate keeps
    rising, so an exact semi-join is added, which shuffles the rows that passed the filter.
    """
    filtered = _apply_bloom_filter(rows, keys, _hashes(lookup, keys))
    # Stop Spark from pushing a later semi or anti join below the filter and shuffling all rows.
    candidates = with_pushdown_barrier(filtered, keys[0], F.col(keys[0]))
    if lookup.count() > KEY_FILTER_CAPACITY:
        lookup_keys = lookup.select(F.struct(*keys).alias("_wanted"))
        return candidates.join(lookup_keys, F.struct(*keys) == F.col("_wanted"), "semi")
    return candidates


def filter_possible_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return all ``rows`` with a duplicate key, plus false positives. Null is a regular key.

    Only 64-bit key hashes are shuffled. The duplicate hashes populate a Bloom filter, as in
    :func:`bloom_filter_matches`, and false positives increase as it fills. ``rows`` is read twice.
    """
    return _apply_bloom_filter(rows, [key], _find_duplicate_hashes(rows, key))


def filter_definitely_unique(rows: DataFrame, key: str) -> DataFrame:
    """Return the exact complement of :func:`filter_possible_duplicates`; every key is unique."""
    probed = _probe_bloom_filter(rows, [key], _find_duplicate_hashes(rows, key), "left")
    return probed.filter("_passes IS NOT TRUE").select(*rows.columns)


def _hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*keys).alias("_hash"))


def _find_duplicate_hashes(rows: DataFrame, key: str) -> DataFrame:
    return _hashes(rows, [key]).groupBy("_hash").count().filter("count > 1")


def _apply_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> DataFrame:
    return (
        _probe_bloom_filter(rows, keys, hashes, "inner")
        .filter("_passes")
        .select(*rows.columns)
    )


def _probe_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str
) -> DataFrame:
    """Build a Bloom filter from ``hashes``, join each row to its block and add ``_passes``."""
    word_index = f"shiftrightunsigned(_hash, {64 - KEY_FILTER_BITS})"
    block = f"shiftright({word_index}, {_SLOT_BITS})"
    slot = f"int({word_index} & {2**_SLOT_BITS - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
    )
    words = ", ".join(
        f"bit_or(if(_slot = {n}, _bits, 0L))" for n in range(2**_SLOT_BITS)
    )
    bloom_filter = (
        hashes.selectExpr(
            f"{block} AS _block", f"{slot} AS _slot", f"{bitmask} AS _bits"
        )
        .groupBy("_block")
        .agg(F.expr(f"array({words}) AS _words"))
    )
    return (
        rows.withColumn("_hash", F.xxhash64(*keys))
        .withColumn("_block", F.expr(block))
        .join(F.broadcast(bloom_filter), "_block", how)
        .withColumn("_passes", F.expr(f"(({bitmask}) & ~_words[{slot}]) = 0"))
    )


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    return hashed.join(F.broadcast(salt_counts), "_hash", "left")


def _assign_salt(salt_count_col: str, salt_by: Sequence[str]) -> Column:
    return F.pmod(F.hash(*salt_by), F.coalesce(salt_count_col, F.lit(1))).alias(
        salt_count_col
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1)
    ).alias(salt_count_col)
