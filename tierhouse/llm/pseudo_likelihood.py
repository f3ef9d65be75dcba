"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context; the document's score is
the sum of these log-probabilities. Tokens are lowercased runs of letters and digits.

The model is trained on the whole corpus. After tokens are counted, each partition trains a replica
of the network on its own documents. The replicas are averaged by a shuffle-based tree aggregation a
few times per epoch. Memory use is fixed for each task and for the driver.

Per-word counts are stored in a table that stays in Spark. Counts of the most frequent (head) words
are shipped with the tasks, while counts of the remaining (tail) words are joined to the documents
that contain them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    to_list_array,
    distinct,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from tierhouse.llm.batches import Columns, map_partitions, with_computed_columns
from tierhouse.llm.tokens import Tokens, tokenize
from tierhouse.llm.vocabulary import (
    PRIOR_COUNT,
    Vocabulary,
    count_words,
    collect_word_counts,
    lookup_values,
    read_tokens,
    build_vocabulary,
)
from tierhouse.llm.window_network import (
    BOUNDARY,
    NUM_PARAMETERS,
    CONTEXT_RADIUS,
    WindowNetwork,
)
from tierhouse.operators.joins import salted_join
from tierhouse.operators.skew import find_hot_keys
from tierhouse.sources.scratch import IterationCheckpointer, materialize

_TRAINING_BATCH_SIZE = 2_048
_FAN_IN = 16
# Parameters are serialized as float32 bytes so Spark can store them without per-element processing.
_REPLICA_SCHEMA = "number bigint, tokens bigint, parameters binary"
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, known double, word array<bigint>, times array<bigint>"
)
_TEXT_KEY = "_text_digest"


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Model P(token | context) as the network's P(symbol | context) times P(token | symbol).

    P(token | symbol) is derived from ``counts``, a materialized table that is valid for the
    lifetime of its Spark session.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    network: WindowNetwork

    def token_log_probabilities(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log-probability given its surrounding context, and the text offsets.

        This may query ``counts``, so it cannot run inside a task.
        """
        tokens = tokenize(texts)
        hashes = tokens.hashes
        counts = self.vocabulary.counts(hashes)
        if not counts.all():
            lookup_keys = self.counts.sparkSession.createDataFrame(
                pa.table({"word": distinct(hashes)})
            )
            counts = lookup_values(
                hashes,
                *collect_word_counts(self.counts.join(lookup_keys, "word", "semi")),
                counts,
            )
        log_probs_per_count = _log_probabilities_per_count(
            self.vocabulary, self.network, tokens
        )
        return log_probs_per_count + np.log(counts + PRIOR_COUNT), tokens.offsets


def fit_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    merges: int = 4,
    rate: float = 0.1,
    seed: int = 0,
    head_words: int = 2**19,
) -> MaskedLanguageModel:
    """Fit a masked language model on all tokens in ``text``, ignoring null and empty texts.

    Each epoch splits the documents into ``merges`` shards by text hash and averages the replicas
    after each shard. As with any data-parallel training, the result depends slightly on the
    partitioning. A corpus with no tokens yields a uniform distribution. ``head_words`` caps the
    number of word counts shipped with tasks and does not affect scores.
    """
    texts = docs.select("text")
    checkpointer = IterationCheckpointer()
    counts = count_words(texts)
    vocabulary = build_vocabulary(counts, head_words)
    training_vocabulary = replace(vocabulary, head=np.zeros(0), head_counts=np.zeros(0))
    network = WindowNetwork.untrained(vocabulary.frequencies, seed)
    for step in range(epochs * merges):
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(merges)) == step % merges)
        decayed_rate = rate / (1 + step) ** 0.5
        train = partial(
            _train_replica, training_vocabulary, network, decayed_rate, seed + step
        )
        parameters = _average_replicas(
            map_partitions(shard, train, _REPLICA_SCHEMA), checkpointer
        )
        if parameters is not None:
            network = WindowNetwork(parameters)
    return MaskedLanguageModel(counts, vocabulary, network)


def with_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add document-level ``n_tokens``, ``log_likelihood`` and ``perplexity`` columns.

    ``log_likelihood`` is the sum of the tokens' natural log-probabilities, and ``perplexity`` is
    ``exp(-log_likelihood / n_tokens)``. Texts that are null or have no tokens get 0, 0.0 and null.
    Duplicate rows get identical scores, and existing columns with these names are overwritten.
    Scores are materialized and joined back, salting heavily duplicated texts by ``doc_id`` if
    that column exists.
    """
    keyed_docs = docs.drop("n_tokens", "log_likelihood").withColumn(
        _TEXT_KEY, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    score_batch = partial(_compute_partial_scores, model.vocabulary, model.network)
    partial_scores = with_computed_columns(
        keyed_docs.select(_TEXT_KEY, "text"), score_batch, _PARTIAL_SCORES_SCHEMA
    ).drop("text")
    partial_scores = materialize(
        partial_scores.withColumn("number", F.monotonically_increasing_id())
    )
    scores = _aggregate_scores(partial_scores, model)
    hot_keys = find_hot_keys(partial_scores, [_TEXT_KEY])
    salt_column = "doc_id" if "doc_id" in docs.columns else _TEXT_KEY
    scored_docs = salted_join(
        keyed_docs, scores, [_TEXT_KEY], salt_column, "left", hot_keys
    ).drop(_TEXT_KEY)
    return scored_docs.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _aggregate_scores(
    partial_scores: DataFrame, model: MaskedLanguageModel
) -> DataFrame:
    """Aggregate partial scores into the key, ``n_tokens`` and ``log_likelihood`` per distinct text."""
    tail_words = partial_scores.select(
        "number", F.inline(F.arrays_zip("word", "times"))
    )
    tail_counts = salted_join(
        tail_words, model.counts.select("word", "tokens"), ["word"], "number", "left"
    )
    log_counts = F.col("times") * F.ln(F.zeroifnull("tokens") + PRIOR_COUNT)
    tail_scores = tail_counts.groupBy("number").agg(F.sum(log_counts).alias("rest"))
    total_score = F.col("known") + F.zeroifnull("rest")
    return (
        partial_scores.join(tail_scores, "number", "left")
        .groupBy(_TEXT_KEY)
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.max(total_score).alias("log_likelihood"),
        )
    )


def _compute_partial_scores(
    vocabulary: Vocabulary, network: WindowNetwork, texts: list[str]
) -> Columns:
    """Compute each text's score excluding tail-word log counts, and its tail-word frequencies."""
    tokens = tokenize(texts)
    counts = vocabulary.counts(tokens.hashes)
    token_scores = _log_probabilities_per_count(vocabulary, network, tokens)
    token_scores += np.where(counts > 0, np.log(counts + PRIOR_COUNT), 0)
    tail_indices = np.flatnonzero(counts == 0)
    tail_words, codes = np.unique(tokens.hashes[tail_indices], return_inverse=True)
    pair_keys = (
        offsets_to_segment_ids(np.searchsorted(tail_indices, tokens.offsets))
        * len(tail_words)
        + codes
    )
    pair_keys, pair_counts = np.unique(pair_keys, return_counts=True)
    offsets = np.searchsorted(pair_keys, np.arange(len(texts) + 1) * len(tail_words))
    list_columns = (
        to_list_array(column, offsets)
        for column in (tail_words[pair_keys % len(tail_words)], pair_counts)
    )
    return (
        np.diff(tokens.offsets),
        sum_segments(token_scores, tokens.offsets),
        *list_columns,
    )


def _log_probabilities_per_count(
    vocabulary: Vocabulary, network: WindowNetwork, tokens: Tokens
) -> np.ndarray:
    """Return each token's log-probability minus the log of its smoothed word count."""
    targets = vocabulary.symbols(tokens)
    symbol_log_probs = network.log_probabilities(
        _build_context_windows(targets, tokens.offsets), targets
    )
    return symbol_log_probs - np.log(vocabulary.frequencies).take(targets)


def _build_context_windows(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each token's left and right context symbols, padded at text boundaries."""
    shifts = [shift for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if shift]
    contexts = np.stack([np.roll(symbols, -shift) for shift in shifts], axis=1)
    for column, shift in zip(contexts.T, shifts):
        pad_lengths = np.minimum(np.diff(offsets), abs(shift))
        column[
            concat_ranges(
                offsets[:-1] if shift < 0 else offsets[1:] - pad_lengths, pad_lengths
            )
        ] = BOUNDARY
    return contexts


def _train_replica(
    vocabulary: Vocabulary,
    original: WindowNetwork,
    rate: float,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Run one AdaGrad pass over a partition's tokens, shuffled within each batch of texts."""
    network = WindowNetwork(original.parameters.copy())
    squared_grad_sum, buffer = np.ones((2, NUM_PARAMETERS), np.float32)
    rng, n_tokens = np.random.default_rng(seed), 0
    for token_batch in read_tokens(batches):
        targets = vocabulary.symbols(token_batch)
        contexts = _build_context_windows(targets, token_batch.offsets)
        order = rng.permutation(len(targets))
        n_tokens += len(targets)
        for start in range(0, len(targets), _TRAINING_BATCH_SIZE):
            batch_indices = order[start : start + _TRAINING_BATCH_SIZE]
            gradient = network.gradient(
                contexts.take(batch_indices, axis=0), targets[batch_indices]
            )
            squared_grad_sum += np.square(gradient, out=buffer)
            gradient /= np.sqrt(squared_grad_sum, out=buffer)
            network.parameters -= np.multiply(gradient, rate, out=gradient)
    if n_tokens:
        yield [0], [n_tokens], [network.parameters.tobytes()]


def _average_replicas(
    replicas: DataFrame, checkpointer: IterationCheckpointer
) -> np.ndarray | None:
    """Average the replicas' parameters, weighted by token count, merging ``_FAN_IN`` at a time."""
    replicas = checkpointer.advance(
        replicas.withColumn("number", F.spark_partition_id().cast("bigint"))
    )
    while replicas.count() > _FAN_IN:
        grouped = replicas.withColumn("number", F.floor(F.col("number") / _FAN_IN))
        replicas = checkpointer.advance(
            grouped.groupBy("number").applyInArrow(_merge_replicas, _REPLICA_SCHEMA)
        )
    final_replicas = replicas.toArrow().sort_by("number")
    return _weighted_mean(final_replicas) if len(final_replicas) else None


def _merge_replicas(replicas: pa.Table) -> pa.Table:
    total_tokens = replicas["tokens"].to_numpy().sum()
    columns = [
        replicas["number"][:1],
        [total_tokens],
        [_weighted_mean(replicas).tobytes()],
    ]
    return pa.table(columns, schema=replicas.schema)


def _weighted_mean(replicas: pa.Table) -> np.ndarray:
    token_counts = replicas["tokens"].to_numpy()
    vectors = (
        np.frombuffer(blob.as_buffer(), np.float32) for blob in replicas["parameters"]
    )
    mean = sum(
        weight * vector
        for weight, vector in zip(token_counts / token_counts.sum(), vectors)
    )
    return mean.astype(np.float32)
