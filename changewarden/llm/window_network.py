"""A small neural network that predicts a masked token's class from its left and right context."""

import numpy as np

from changewarden.llm.arrays import lengths_to_offsets, softmax
from changewarden.llm.training import Adam

CONTEXT_RADIUS = 2
INPUTS, CLASSES = 1 << 13, 48

_EMBEDDING, _HIDDEN = 8, 24
_OFFSETS = [
    offset for offset in range(2 * CONTEXT_RADIUS + 1) if offset != CONTEXT_RADIUS
]
_SHAPES = (
    (_EMBEDDING, INPUTS),
    (_HIDDEN, len(_OFFSETS) * _EMBEDDING),
    (_HIDDEN, 1),
    (CLASSES, _HIDDEN),
    (CLASSES, 1),
)
_PARAMETER_OFFSETS = lengths_to_offsets([rows * columns for rows, columns in _SHAPES])
_BATCH_SIZE = 4096


def _layers(vector: np.ndarray) -> list[np.ndarray]:
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(vector, _PARAMETER_OFFSETS[1:-1]), _SHAPES)
    ]


def initial_parameters(class_priors: np.ndarray) -> np.ndarray:
    """Initialize parameters so that the network ignores context and predicts the class priors."""
    parameters = np.zeros(_PARAMETER_OFFSETS[-1], np.float32)
    embeddings, hidden_weights, _, _, output_bias = _layers(parameters)
    rng = np.random.default_rng(0)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden_weights[:] = rng.normal(
        0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
    )
    output_bias[:, 0] = np.log(class_priors)
    return parameters


class WindowNetwork:
    """Embedding, ReLU and softmax layers whose weights are views of one flat parameter vector.

    ``token_ids`` is the input sequence, with ``CONTEXT_RADIUS`` padding tokens at each end.
    ``targets`` holds the class at each non-padding position, or -1 for positions to ignore.
    """

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)
        self._layers = _layers(self.parameters)
        self._optimizer = Adam(self.parameters)

    def _batches(self, token_ids: np.ndarray, targets: np.ndarray):
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        for start in range(0, len(targets), _BATCH_SIZE):
            labels = targets[start : start + _BATCH_SIZE]
            inputs = token_ids[start : start + len(labels) + 2 * CONTEXT_RADIUS]
            embedded = embeddings.take(inputs, axis=1)
            context = np.vstack(
                [embedded[:, offset : offset + len(labels)] for offset in _OFFSETS]
            )
            hidden = np.maximum(hidden_weights @ context + hidden_bias, 0)
            yield inputs, labels, context, hidden, softmax(
                output_weights @ hidden + output_bias
            )

    def log_probabilities(
        self, token_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target given its context."""
        target_probs = [np.empty(0)]
        for _, labels, _, _, probs in self._batches(token_ids, targets):
            positions = np.flatnonzero(labels >= 0)
            target_probs.append(probs[labels[positions], positions])
        return np.log(np.maximum(np.concatenate(target_probs), 1e-30))

    def learn(
        self, token_ids: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Run one epoch of mini-batch gradient descent on the cross-entropy loss."""
        _, hidden_weights, _, output_weights, _ = self._layers
        for inputs, labels, context, hidden, grad_logits in self._batches(
            token_ids, targets
        ):
            grad_logits[labels, np.arange(len(labels))] -= 1
            grad_logits[:, labels < 0] = 0
            grad_hidden = output_weights.T @ grad_logits * (hidden > 0)
            grad_embedded = np.zeros((_EMBEDDING, len(inputs)), np.float32)
            for offset, grad_slice in zip(
                _OFFSETS, np.split(hidden_weights.T @ grad_hidden, len(_OFFSETS))
            ):
                grad_embedded[:, offset : offset + len(labels)] += grad_slice
            gradients = [
                *(np.bincount(inputs, row, INPUTS) for row in grad_embedded),
                (grad_hidden @ context.T).ravel(),
                grad_hidden.sum(axis=1),
                (grad_logits @ hidden.T).ravel(),
                grad_logits.sum(axis=1),
            ]
            self._optimizer.step(
                np.concatenate(gradients, dtype=np.float32), learning_rate
            )
