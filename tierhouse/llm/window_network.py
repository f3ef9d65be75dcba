"""A small neural network that predicts a symbol from a symmetric context window.

The context embeddings are concatenated and passed through one tanh layer. The output is a two-level
hierarchical softmax, first over ``GROUPS`` groups and then over the ``GROUP_SIZE`` symbols of one
group (Goodman, 2001), which is exactly normalised and needs only 128 logits instead of 4,096.
Activations have one column per example. For CPU cache locality they are updated in place,
and the two softmaxes reuse the same buffer.
"""

from __future__ import annotations

from itertools import pairwise
from math import prod

import numpy as np

from tierhouse.llm.arrays import lengths_to_offsets

GROUPS = GROUP_SIZE = 64
SYMBOLS = GROUPS * GROUP_SIZE
# Padding symbol for context positions beyond either end of a text.
BOUNDARY = SYMBOLS
CONTEXT_RADIUS = 2
EMBEDDING_DIM = 16
HIDDEN_DIM = 32

# Each layer has an extra constant input of 1, whose weights are the layer's biases.
_LAYER_SHAPES = (
    (SYMBOLS + 1, EMBEDDING_DIM),
    (HIDDEN_DIM, 2 * CONTEXT_RADIUS * EMBEDDING_DIM + 1),
    (GROUPS, HIDDEN_DIM + 1),
    (GROUPS, GROUP_SIZE, HIDDEN_DIM + 1),
)
_LAYER_OFFSETS = lengths_to_offsets([prod(shape) for shape in _LAYER_SHAPES])
NUM_PARAMETERS = int(_LAYER_OFFSETS[-1])
# If every softmax's max logit is within this magnitude, its sum fits a float32 without shifting.
_MAX_SAFE_LOGIT = 30
_SCORING_BATCH_SIZE = 1_024
_GROUP_STARTS = np.arange(0, SYMBOLS + 1, GROUP_SIZE, np.int16)
_EMBEDDING_PAIR_INDICES = np.arange((SYMBOLS + 1) * EMBEDDING_DIM // 2).reshape(
    SYMBOLS + 1, -1
)


class WindowNetwork:
    """A network whose layer weights are views into one flat vector of length ``NUM_PARAMETERS``."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        layers = (
            parameters[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(_LAYER_OFFSETS), _LAYER_SHAPES)
        )
        self.embeddings, self.to_hidden, self.to_group, self.to_member = layers

    def __reduce__(self) -> tuple:
        return type(self), (self.parameters,)

    @classmethod
    def untrained(cls, frequencies: np.ndarray, seed: int) -> WindowNetwork:
        """Create a network that ignores context and predicts the given positive frequencies."""
        network = cls(np.zeros(NUM_PARAMETERS, np.float32))
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        fan_in = network.to_hidden.shape[1]
        network.to_hidden[:, :-1] = rng.normal(
            0, fan_in**-0.5, (HIDDEN_DIM, fan_in - 1)
        )
        priors = frequencies.reshape(GROUPS, GROUP_SIZE) / frequencies.sum()
        network.to_group[:, -1] = np.log(priors.sum(axis=1))
        network.to_member[:, :, -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability given its ``2 * CONTEXT_RADIUS`` context symbols.

        Examples are sorted by target, so each batch touches only a few groups.
        """
        order = np.argsort(targets, kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        log_probs = np.empty(len(targets), self.parameters.dtype)
        result = np.empty(len(targets))
        for start in range(0, len(order), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            _, hidden = self._hidden_layer(contexts[batch])
            logits = self.to_group @ hidden
            log_probs[batch] = _log_softmax_at(logits, targets[batch] // GROUP_SIZE)
            for group, columns in _columns_by_group(targets[batch]).items():
                np.matmul(
                    self.to_member[group], hidden[:, columns], out=logits[:, columns]
                )
            log_probs[batch] += _log_softmax_at(logits, targets[batch] % GROUP_SIZE)
        result[order] = log_probs
        return result

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood by backpropagation."""
        order = np.argsort(targets, kind="stable")
        contexts, targets = contexts.take(order, axis=0), targets[order]
        grads = WindowNetwork(np.zeros_like(self.parameters))
        inputs, hidden = self._hidden_layer(contexts)
        logit_grad = self.to_group @ hidden
        activations = hidden[:-1]
        _softmax_gradient_inplace(logit_grad, targets // GROUP_SIZE)
        np.matmul(logit_grad, hidden.T, out=grads.to_group)
        hidden_grad = self.to_group[:, :-1].T @ logit_grad

        member_hidden_grad = np.empty_like(activations)
        member_weights_t = self.to_member[:, :, :-1].swapaxes(1, 2)
        blocks = [
            (
                group,
                hidden[:, columns],
                logit_grad[:, columns],
                member_hidden_grad[:, columns],
            )
            for group, columns in _columns_by_group(targets).items()
        ]
        for group, block_hidden, logits, _ in blocks:
            np.matmul(self.to_member[group], block_hidden, out=logits)
        _softmax_gradient_inplace(logit_grad, targets % GROUP_SIZE)
        for group, block_hidden, block_logit_grad, block_hidden_grad in blocks:
            np.matmul(block_logit_grad, block_hidden.T, out=grads.to_member[group])
            np.matmul(member_weights_t[group], block_logit_grad, out=block_hidden_grad)

        hidden_grad += member_hidden_grad
        hidden_grad *= np.subtract(
            1, np.square(activations, out=activations), out=activations
        )
        np.matmul(hidden_grad, inputs, out=grads.to_hidden[:, :-1])
        grads.to_hidden[:, -1] = hidden_grad.sum(axis=1)
        input_grad = np.matmul(hidden_grad.T, self.to_hidden[:, :-1], out=inputs)
        _scatter_add_rows(grads.embeddings, contexts, input_grad)
        return grads.parameters

    def _hidden_layer(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs (a row per example) and hidden activations (a column per example)."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.empty((HIDDEN_DIM + 1, len(contexts)), inputs.dtype)
        activations = np.matmul(self.to_hidden[:, :-1], inputs.T, out=hidden[:-1])
        np.tanh(
            np.add(activations, self.to_hidden[:, -1:], out=activations),
            out=activations,
        )
        hidden[-1] = 1
        return inputs, hidden


def _columns_by_group(targets: np.ndarray) -> dict[int, slice]:
    """Map each non-empty group to its slice of the sorted targets."""
    bounds = pairwise(targets.searchsorted(_GROUP_STARTS).tolist())
    return {
        group: slice(start, end)
        for group, (start, end) in enumerate(bounds)
        if start < end
    }


def _log_softmax_at(logits: np.ndarray, target_rows: np.ndarray) -> np.ndarray:
    """Return the log-softmax at each column's target row. Overwrites ``logits``."""
    _stabilize_logits(logits)
    target_logits = logits.take(_flat_indices(target_rows))
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _softmax_gradient_inplace(logits: np.ndarray, target_rows: np.ndarray) -> None:
    """Replace each column of logits with its softmax minus the one-hot target."""
    _stabilize_logits(logits)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    logits.reshape(-1)[_flat_indices(target_rows)] -= 1


def _stabilize_logits(logits: np.ndarray) -> None:
    max_logits = logits.max(axis=0)
    if np.abs(max_logits).max() > _MAX_SAFE_LOGIT:
        logits -= max_logits


def _flat_indices(target_rows: np.ndarray) -> np.ndarray:
    """Return the index of each column's target row in the flattened logits."""
    return target_rows.astype(np.intp) * len(target_rows) + np.arange(len(target_rows))


def _scatter_add_rows(
    embeddings: np.ndarray, symbols: np.ndarray, values: np.ndarray
) -> None:
    """Apply ``np.add.at`` to whole rows, using a complex view to add two values per step."""
    complex_dtype = np.result_type(values, np.complex64)
    indices = _EMBEDDING_PAIR_INDICES.take(symbols, axis=0).ravel()
    np.add.at(
        embeddings.view(complex_dtype).reshape(-1),
        indices,
        values.view(complex_dtype).reshape(-1),
    )
