"""Detect benchmark items in training documents using BM25 retrieval and n-gram verification.

Every document is split into overlapping passages, and each passage queries an index of the test
items. Hits above the score threshold are verified by measuring how much of the item's question
and answer is covered by matching n-grams of ``NGRAM_WORDS`` words. Case, punctuation and whitespace
are ignored. The index is sent to the executors, so the documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tierhouse.llm.batches import (
    Columns,
    map_partitions,
    records,
    with_computed_columns,
)
from tierhouse.llm.bm25 import NOT_INDEXED, CollectionStatistics, build_index
from tierhouse.llm.filtering import filter_preserving_schema
from tierhouse.llm.words import alphanumeric, split_words
from tierhouse.operators.frames import union_all
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import materialize

# Passages use this stride and twice this length, so any index entry fits entirely within one.
MAX_ENTRY_WORDS = 64
NGRAM_WORDS = 4
# Shorter matches can occur by chance, so they only count if they cover a whole item.
MIN_DISTINCTIVE_WORDS = 8

_LEAK_FIELDS = (
    "leaks array<struct<item_id: bigint, bm25_share: double, "
    "question_overlap: double, answer_overlap: double>>"
)
_ROW_KEY = ["id_key", "text_key"]
_BYTES_PER_ITEM = 64
_TERM_COUNT_FIELDS = "term bigint, holders bigint, words bigint, openings bigint"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and the index size limit.

    ``min_score`` is the fraction of an entry's BM25 weight a passage must match to be verified,
    and ``min_overlap`` the fraction of a question or answer that must then match. A verbatim
    run of ``long_run`` words also counts, regardless of the item's length. Benchmarks larger than
    ``index_bytes`` are sharded into several indexes, each requiring a pass over the documents.
    All shards use statistics from the whole benchmark, so sharding does not affect scores.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    index_bytes: int = 32 * 2**20
    long_run: int = 13


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer; the last of multiple sentences is the answer."""
    pattern = r"(?s)\A(.*[.?!:])\s+(\S.*)\z"
    question, answer = (F.regexp_extract("text", pattern, group) for group in (1, 2))
    question = F.coalesce(F.nullif(question, F.lit("")), "text")
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def detect_contamination(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``leaks`` for every row of ``docs``.

    ``items`` has ``item_id``, ``question`` and ``answer``. An item has leaked if its question, its
    answer or both match, covering at least ``MIN_DISTINCTIVE_WORDS`` words or the whole item.
    It has also leaked if a retrieved passage quotes ``config.long_run`` consecutive words from it.
    ``leaks`` lists, by item id, the best ``bm25_share``, ``question_overlap`` and
    ``answer_overlap``; the overlap of an empty question or answer is null.

    Null texts are treated as empty and uncontaminated. Items shorter than ``NGRAM_WORDS`` words
    never match. Each row is evaluated on its own text, even if its id is null or duplicated.
    Items are deduplicated. Other columns are ignored.
    """
    keyed = _with_row_key(docs.select("doc_id", "text")).drop("text")
    joined = lookup_join(
        keyed, _find_leaks(docs, items, config), _ROW_KEY, "doc_id", "left"
    )
    leaks = F.coalesce("leaks", F.array())
    return joined.select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        leaks.item_id.alias("item_ids"),
        leaks.alias("leaks"),
    )


def keep_uncontaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows not flagged by :func:`detect_contamination`, preserving the schema."""
    contaminated_keys = _find_leaks(docs, items, config).select(*_ROW_KEY)

    def drop_contaminated(df: DataFrame) -> DataFrame:
        return lookup_join(
            _with_row_key(df).drop("text"),
            contaminated_keys,
            _ROW_KEY,
            "doc_id",
            "anti",
        )

    return filter_preserving_schema(docs, ["doc_id", "text"], drop_contaminated)


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict(zip(_ROW_KEY, map(F.xxhash64, ("doc_id", "text")))))


def _find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the row key and ``leaks`` of each contaminated row."""
    keyed = _with_row_key(docs.select("doc_id", "text"))
    matches = union_all(
        with_computed_columns(keyed, detector.leak_columns, _LEAK_FIELDS).select(
            *_ROW_KEY, F.explode("leaks").alias("leak")
        )
        for detector in _build_detectors(items, config)
    )
    leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
    return materialize(matches.groupBy(*_ROW_KEY).agg(leaks))


def _build_detectors(
    items: DataFrame, config: LeakSearchConfig
) -> Iterator[_LeakDetector]:
    """Yield one detector per shard of items, collecting counts only for that shard's terms."""
    column_names = "question", "answer"
    text_columns = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in column_names
    )
    items = items.select(F.col("item_id").cast("bigint"), *text_columns).distinct()
    shards = list(_split_into_shards(items, config.index_bytes))
    term_counts = materialize(_count_terms(items)) if len(shards) > 1 else None
    for shard in shards:
        rows = sorted(map(tuple, shard.collect()), key=lambda item: item[1:])
        yield _LeakDetector(
            rows,
            config,
            (
                None
                if term_counts is None
                else _collect_shard_statistics(term_counts, shard)
            ),
        )


def _count_terms(items: DataFrame) -> DataFrame:
    """Count, per term, the entries containing it, its occurrences and entries starting with it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(
                [part for item in records([batch]) for part in item], alphanumeric
            )
            parts = np.split(words.codes, words.offsets[1:-1])
            entries = [
                entry
                for item_entries in map(_iter_index_entries, parts[::2], parts[1::2])
                for entry in item_entries
            ]
            if entries:
                code_groups = (
                    list(map(distinct, entries)),
                    entries,
                    [entry[:1] for entry in entries],
                )
                vocab_size = words.vocabulary_size
                counts = (
                    np.bincount(np.concatenate(codes), minlength=vocab_size)
                    for codes in code_groups
                )
                yield words.hashes().view(np.int64), *counts

    partial_counts = map_partitions(
        items.select("question", "answer"), count_partition, _TERM_COUNT_FIELDS
    )
    sums = (F.sum(name).alias(name) for name in ("holders", "words", "openings"))
    return partial_counts.groupBy("term").agg(*sums).filter("holders > 0")


def _collect_shard_statistics(
    term_counts: DataFrame, shard: DataFrame
) -> CollectionStatistics:
    num_entries = F.sum("openings")
    totals = term_counts.agg(
        num_entries, F.try_divide(F.sum("words"), num_entries)
    ).first()
    shard_counts = (
        term_counts.join(_count_terms(shard), "term", "semi")
        .select("term", "holders")
        .toArrow()
    )
    order = np.argsort(shard_counts["term"].to_numpy().view(np.uint64))
    return CollectionStatistics(*totals, shard_counts["holders"].to_numpy()[order])


def _split_into_shards(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Split recursively on a hash bit until each shard fits ``max_bytes`` or has a single item."""
    item_bytes = F.octet_length("question") + F.octet_length("answer") + _BYTES_PER_ITEM
    count, total_bytes = items.agg(F.count("*"), F.sum(item_bytes)).first()
    if count <= 1 or total_bytes <= max_bytes:
        yield items
        return
    hash_bit = F.getbit(F.xxhash64(F.to_json(F.struct("*"))), F.lit(depth))
    for bit_value in (0, 1):
        yield from _split_into_shards(
            items.filter(hash_bit == bit_value), max_bytes, depth + 1
        )


class _LeakDetector:
    """A BM25 index over one shard of items, with their word hashes for verification."""

    def __init__(
        self,
        items: Sequence[tuple],
        config: LeakSearchConfig,
        statistics: CollectionStatistics | None,
    ):
        words = split_words(
            [part for _, *parts in items for part in parts], alphanumeric
        )
        self._search = config
        self._ids = [item[0] for item in items]
        self._hashes = words.hashes()[words.codes]
        self._offsets = words.offsets
        entries, self._item_of_entry = [], []
        for item_idx in range(len(items)):
            for entry in _iter_index_entries(*self._parts(item_idx)):
                entries.append(entry)
                self._item_of_entry.append(item_idx)
        index_options = {"common_share": config.min_score / 2, "statistics": statistics}
        self._index = build_index(entries, **index_options) if entries else None

    def leak_columns(self, texts: list[str]) -> Columns:
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item_idx, score, context in (
            self._retrieve(texts) if self._index else ()
        ):
            num_leaked, overlaps = self._verify(item_idx, context)
            if (
                num_leaked
                and (num_leaked, score)
                > best_matches[text_idx].get(item_idx, (0, 0))[:2]
            ):
                best_matches[text_idx][item_idx] = num_leaked, score, overlaps
        leaks = (
            [
                (self._ids[item_idx], score, *overlaps)
                for item_idx, (_, score, overlaps) in matches.items()
            ]
            for matches in best_matches
        )
        return [list(leaks)]

    def _parts(self, item_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start, answer_start, end = self._offsets[2 * item_idx : 2 * item_idx + 3]
        return self._hashes[start:answer_start], self._hashes[answer_start:end]

    def _retrieve(
        self, texts: list[str]
    ) -> Iterator[tuple[int, int, float, list[int]]]:
        """Yield each hit's text index, item index, score and word hashes in and near its passage."""
        words = split_words(texts, alphanumeric)
        hashes = words.hashes()
        term_count = len(self._index.terms)
        passage_counts = np.maximum((np.diff(words.offsets) - 1) // MAX_ENTRY_WORDS, 1)
        passage_to_text = offsets_to_segment_ids(lengths_to_offsets(passage_counts))
        starts = (
            words.offsets[passage_to_text]
            + concat_ranges(0, passage_counts) * MAX_ENTRY_WORDS
        )
        ends = np.minimum(
            starts + 2 * MAX_ENTRY_WORDS, words.offsets[passage_to_text + 1]
        )

        terms = self._index.term_numbers(hashes)[words.codes]
        indexed_positions = np.flatnonzero(terms != NOT_INDEXED)
        term_starts = np.searchsorted(indexed_positions, starts)
        term_ends = np.searchsorted(indexed_positions, ends)
        key_bases = np.arange(len(starts) + 1) * term_count
        passage_terms = terms[indexed_positions][
            concat_ranges(term_starts, term_ends - term_starts)
        ]
        keys = distinct(
            np.repeat(key_bases[:-1], term_ends - term_starts) + passage_terms
        )
        queries = keys % term_count, np.searchsorted(keys, key_bases)
        for passage_idx, entry_idx, score in self._index.search(
            *queries, self._search.min_score
        ):
            text_idx = passage_to_text[passage_idx]
            item_idx = self._item_of_entry[entry_idx]
            margin = sum(map(len, self._parts(item_idx)))
            start = max(starts[passage_idx] - margin, words.offsets[text_idx])
            end = min(ends[passage_idx] + margin, words.offsets[text_idx + 1])
            yield text_idx, item_idx, score, hashes[words.codes[start:end]].tolist()

    def _verify(
        self, item_idx: int, context: list[int]
    ) -> tuple[int, list[float | None]]:
        """Return the leaked word count (0 if below threshold) and the question/answer overlaps."""
        parts = [part.tolist() for part in self._parts(item_idx)]
        covered = [_count_covered_words(part, context) for part in parts]
        overlaps = [
            count / len(part) if part else None for count, part in zip(covered, parts)
        ]
        min_overlap = self._search.min_overlap
        num_leaked = sum(
            count
            for count, overlap in zip(covered, overlaps)
            if count and overlap >= min_overlap
        )
        item_words = parts[0] + parts[1]
        long_run = self._search.long_run
        num_verbatim = (
            _count_covered_words(item_words, context, long_run)
            if len(item_words) >= long_run
            else 0
        )
        return (
            max(
                num_verbatim,
                (
                    num_leaked
                    if num_leaked >= min(MIN_DISTINCTIVE_WORDS, len(item_words))
                    else 0
                ),
            ),
            overlaps,
        )


def _iter_index_entries(
    question: np.ndarray, answer: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield evenly sized chunks of at most ``MAX_ENTRY_WORDS`` words.

    The question and answer are indexed separately if each is long enough to be distinctive.
    """
    index_separately = min(len(question), len(answer)) >= MIN_DISTINCTIVE_WORDS
    for part in (
        (question, answer) if index_separately else (np.append(question, answer),)
    ):
        if len(part) >= NGRAM_WORDS:
            yield from np.array_split(part, ceil(len(part) / MAX_ENTRY_WORDS))


def _count_covered_words(
    part: list[int], context: list[int], ngram_words: int = NGRAM_WORDS
) -> int:
    """Count words of ``part`` in n-grams shared with ``context``; short parts must match fully."""
    length = min(ngram_words, len(part))
    part_ngrams, context_ngrams = (
        zip(*(words[i:] for i in range(length))) for words in (part, context)
    )
    context_ngrams = set(context_ngrams)
    starts = (
        start for start, ngram in enumerate(part_ngrams) if ngram in context_ngrams
    )
    return len(
        {position for start in starts for position in range(start, start + length)}
    )
