"""Derive sentence-level toxicity labels from document-level labels.

Every sentence in a clean document is clean, but so are most sentences in a toxic document. Words
are therefore counted across all labelled documents first, and a sentence in a toxic document is
labelled toxic if it contains a word that occurs almost exclusively in toxic documents. The
document's other sentences are left unlabelled, as are sentences that contain such a word in a clean
document, since that document is probably mislabelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    to_list_array,
    mix_hash,
    offsets_to_segment_ids,
    sum_segments,
)
from tierhouse.llm.batches import Columns, map_partitions, iter_text_batches
from tierhouse.llm.sentences import split_sentences, deduplicate_words
from tierhouse.llm.words import Words
from tierhouse.sources.scratch import materialize

# Assumed factor by which a discriminative word multiplies the odds that its document is toxic.
_ODDS_RATIO = 200
_CONTEXT_BITS = 64
_WORD_COUNTS_SCHEMA = "word bigint, toxic bigint, clean bigint, contexts bigint"


def derive_sentence_labels(docs: DataFrame) -> DataFrame:
    """Convert document-level ``(text, toxic)`` rows to sentence-level rows.

    Any nonzero label is toxic. Rows with a null label or text are dropped. If no discriminative
    words are found, e.g. with very few documents, no sentences are labelled toxic.
    """
    docs = docs.select(
        "text", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    discriminative_words = _find_discriminative_words(docs)

    def label_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for sentences, offsets, is_toxic in _read(batches):
            is_discriminative = np.isin(
                sentences.hashes().astype(np.int64), discriminative_words
            )[sentences.codes]
            in_toxic_doc = is_toxic[offsets_to_segment_ids(offsets)]
            has_label = in_toxic_doc == (
                sum_segments(is_discriminative.astype(int), sentences.offsets) > 0
            )
            words = pa.array(sentences.spellings(), pa.string()).take(sentences.codes)
            texts = pc.binary_join(to_list_array(words, sentences.offsets), " ")
            yield texts.filter(has_label), in_toxic_doc[has_label]

    return map_partitions(docs, label_sentences, "text string, toxic boolean")


def _read(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            yield *split_sentences(texts), batch["toxic"][rows].to_numpy(
                zero_copy_only=False
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's toxic and clean document counts and toxic-context bitmap, per batch."""
    for sentences, offsets, is_toxic in _read(batches):
        words = replace(sentences, offsets=sentences.offsets[offsets])
        hashes, word_sets = words.hashes(), deduplicate_words(words)
        toxic_counts, total_counts = (
            np.bincount(codes, minlength=len(hashes))
            for codes in (
                word_sets.codes[is_toxic[offsets_to_segment_ids(word_sets.offsets)]],
                word_sets.codes,
            )
        )
        prev_hashes, next_hashes = (
            np.roll(hashes[words.codes], shift) for shift in (1, -1)
        )
        prev_hashes[sentences.offsets[:-1]] = next_hashes[sentences.offsets[1:] - 1] = 0
        toxic_indices = np.flatnonzero(is_toxic[offsets_to_segment_ids(words.offsets)])
        bits = mix_hash(
            mix_hash(prev_hashes[toxic_indices]) + next_hashes[toxic_indices]
        ) % np.uint64(_CONTEXT_BITS)
        context_bitmaps = np.zeros(len(hashes), np.uint64)
        np.bitwise_or.at(
            context_bitmaps, words.codes[toxic_indices], np.uint64(1) << bits
        )
        yield hashes.astype(
            np.int64
        ), toxic_counts, total_counts - toxic_counts, context_bitmaps.astype(np.int64)


def _find_discriminative_words(docs: DataFrame) -> np.ndarray:
    """Return the hashes of words whose likelihood ratio exceeds the number of words tested."""
    counts = materialize(
        map_partitions(docs, _count_words, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.bit_count(F.bit_or("contexts")).alias("contexts"),
        )
    )
    is_tested = F.col("contexts") > 1
    n_toxic, n_clean, n_tested = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count_if(is_tested)
    ).first()
    if not (n_toxic and n_clean and n_tested):
        return np.zeros(0, np.int64)
    base_rate = n_toxic / (n_toxic + n_clean)
    elevated_rate = _ODDS_RATIO * n_toxic / (_ODDS_RATIO * n_toxic + n_clean)
    # Cap a word's toxic count at its estimated number of distinct contexts, so duplicates of one
    # toxic document do not make all its words look toxic. A saturated bitmap yields null (no cap).
    distinct_contexts = -_CONTEXT_BITS * F.ln(1 - F.col("contexts") / _CONTEXT_BITS)
    toxic_term = F.least("toxic", distinct_contexts) * log(elevated_rate / base_rate)
    log_likelihood_ratio = toxic_term + F.col("clean") * log(
        (1 - elevated_rate) / (1 - base_rate)
    )
    discriminative_words = counts.filter(
        is_tested & (log_likelihood_ratio > log(n_tested))
    )
    return discriminative_words.select("word").toArrow()["word"].to_numpy()
