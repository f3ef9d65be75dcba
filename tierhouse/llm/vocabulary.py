"""Exact corpus word counts, and a size-bounded vocabulary that is shipped to tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import lengths_to_offsets
from tierhouse.llm.batches import Columns, map_partitions, iter_text_batches
from tierhouse.llm.tokens import Tokens, tokenize
from tierhouse.llm.window_network import SYMBOLS
from tierhouse.sources.scratch import materialize

# The most frequent words get dedicated symbols; the rest are bucketed into shared ones by suffix.
SHARED_SYMBOLS = 512
DEDICATED_SYMBOLS = SYMBOLS - SHARED_SYMBOLS
# Additive smoothing: every word gets a pseudocount, including a fixed number of unseen words.
PRIOR_COUNT = 0.01
UNSEEN_WORDS = 2**20
UNSEEN_PER_SYMBOL = (UNSEEN_WORDS - DEDICATED_SYMBOLS) // SHARED_SYMBOLS
# A task aggregates and flushes its partial counts once it has buffered this many rows.
_HELD_COUNTS = 2**20
_MIN_BUCKET_BITS = 15


@dataclass(frozen=True)
class Vocabulary:
    """Symbol and word count lookup tables available to each task.

    ``own`` holds the sorted hashes of words with a dedicated symbol, and ``head`` those of words
    whose counts are held in memory. ``frequencies`` holds the total smoothed count per symbol.
    """

    own: np.ndarray
    own_symbols: np.ndarray
    head: np.ndarray
    head_counts: np.ndarray
    frequencies: np.ndarray

    def symbols(self, tokens: Tokens) -> np.ndarray:
        """Return the symbol for each token."""
        return lookup_values(
            tokens.hashes, self.own, self.own_symbols, _shared_symbols(tokens)
        )

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count for each word hash, or 0 if it is not in ``head``."""
        return lookup_values(
            hashes, self.head, self.head_counts, np.zeros(len(hashes), np.int64)
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Materialize one row per word: 64-bit hash ``word``, ``shared`` symbol, ``tokens`` count."""
    partial_counts = map_partitions(
        texts, _count_partition_words, "word bigint, shared smallint, tokens bigint"
    )
    # Tasks have already pre-aggregated their rows, so map-side aggregation would save nothing.
    by_word = partial_counts.repartition("word").groupBy("word", "shared")
    return materialize(by_word.agg(F.sum("tokens").alias("tokens")))


def build_vocabulary(counts: DataFrame, max_head_words: int) -> Vocabulary:
    """Assign symbols and collect counts for up to ``max_head_words`` most frequent words."""
    top_words = (
        counts.orderBy(F.desc("tokens"), "word").limit(DEDICATED_SYMBOLS).collect()
    )
    top_hashes, shared_symbols, top_counts = (
        np.array(top_words, np.int64).reshape(-1, 3).T
    )
    symbol_totals = (
        counts.groupBy("shared").agg(F.sum("tokens"), F.count("*")).collect()
    )
    frequencies = np.full(SYMBOLS, PRIOR_COUNT)
    frequencies[DEDICATED_SYMBOLS:] *= UNSEEN_PER_SYMBOL
    for symbol, token_count, distinct_words in symbol_totals:
        frequencies[symbol] += token_count + distinct_words * PRIOR_COUNT
    np.subtract.at(frequencies, shared_symbols, top_counts + PRIOR_COUNT)
    frequencies[: len(top_hashes)] += top_counts
    ranks = np.argsort(top_hashes)
    return Vocabulary(
        top_hashes[ranks],
        ranks,
        *collect_word_counts(_select_head_words(counts, max_head_words)),
        frequencies,
    )


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """Tokenize a partition's ``text`` column one batch at a time."""
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"]):
            yield tokenize(texts)


def collect_word_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect word hashes and their token counts to the driver, sorted by hash."""
    table = counts.select("word", "tokens").toArrow().sort_by("word")
    return table["word"].to_numpy(), table["tokens"].to_numpy()


def lookup_values(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    """Look up the values for ``queries`` in sorted ``keys``, using ``defaults`` for misses."""
    if not len(keys):
        return defaults
    indices = _find_key_indices(queries, keys)
    candidates = values.astype(defaults.dtype, copy=False)[indices]
    return defaults + (candidates - defaults) * (keys[indices] == queries)


def _find_key_indices(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each query hash's index in sorted ``keys``; callers must check for misses.

    Most match the first or second key in their prefix bucket. Only the rest need a binary search.
    """
    bucket_bits = max(len(keys).bit_length(), _MIN_BUCKET_BITS)
    shift = 64 - bucket_bits
    bias = 2 ** (bucket_bits - 1)
    last_index = len(keys) - 1
    bucket_starts = lengths_to_offsets(
        np.bincount((keys >> shift) + bias, minlength=2**bucket_bits)
    )
    indices = np.minimum(bucket_starts, last_index, out=bucket_starts)[
        (queries >> shift) + bias
    ]
    unresolved = np.flatnonzero(keys[indices] < queries)
    indices[unresolved] = np.minimum(indices[unresolved] + 1, last_index)
    unresolved = unresolved[keys[indices[unresolved]] < queries[unresolved]]
    indices[unresolved] = np.minimum(
        np.searchsorted(keys, queries[unresolved]), last_index
    )
    return indices


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a partition's partial word counts, with at most one row per word per buffer flush."""
    buffer = []
    for tokens in read_tokens(batches):
        buffer.append(_sum_word_counts(tokens.hashes, _shared_symbols(tokens)))
        if sum(len(words) for words, *_ in buffer) >= _HELD_COUNTS:
            yield _sum_word_counts(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield _sum_word_counts(*map(np.concatenate, zip(*buffer)))


def _sum_word_counts(
    words: np.ndarray, shared_symbols: np.ndarray, counts: np.ndarray | None = None
) -> Columns:
    """Return distinct words, their shared symbols and summed ``counts`` (1 each by default)."""
    encoded = pa.array(words).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    symbols = np.empty(len(encoded.dictionary), shared_symbols.dtype)
    symbols[codes] = shared_symbols
    return (
        encoded.dictionary.to_numpy(),
        symbols,
        np.bincount(codes, counts).astype(np.int64),
    )


def _select_head_words(counts: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two count threshold that keeps at most ``limit`` words."""
    log_count = F.floor(F.log2("tokens"))
    for bucket, bucket_size in sorted(
        counts.groupBy(log_count).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            return counts.filter(log_count > bucket)
    return counts


def _shared_symbols(tokens: Tokens) -> np.ndarray:
    """Map tokens to shared symbols by suffix, a proxy for language, word class and inflection."""
    return (DEDICATED_SYMBOLS + tokens.endings % SHARED_SYMBOLS).astype(np.int16)
