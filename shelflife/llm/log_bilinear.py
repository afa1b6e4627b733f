"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

The context token embeddings are multiplied by position-specific matrices and summed into a
prediction vector. A token's score is the dot product of its output embedding with that vector. The
softmax is factored into a class and a token within it (Baltescu and Blunsom, 2015), so exact
normalisation takes two small matrix products. Scores are offsets from the unigram distribution,
which is also the noise distribution, so an untrained model approximates the unigram model.
"""

from math import ceil, log, sqrt

import numpy as np

from shelflife.llm.batches import sizes_to_offsets

CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
NOISE_SAMPLES = 2
NOISE_TABLE_SIZE = 1 << 19
BATCH_TOKENS = 8192
LEARNING_RATE = 0.15
# Initial Adagrad sum of squared gradients. Limits the update from one occurrence of a rare token.
INITIAL_ACCUMULATOR = 1.0
COLUMN_BATCH_SIZE = 512
MAX_EXPONENT = 70


def _scatter_add_columns(table: np.ndarray, columns: np.ndarray, values) -> None:
    """Add ``values[i]`` to row ``i`` of ``table`` at ``columns``, which may repeat."""
    for row, addends in zip(table, values):
        np.add.at(row, columns.ravel(), addends.ravel())


def _log_softmax_at(
    vectors: np.ndarray, predictions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each prediction's log-softmax over ``vectors``, at its index in ``targets``."""
    log_probs = np.zeros(len(targets), np.float32)
    rows = np.ascontiguousarray(vectors.T)
    if len(rows) == 1:
        return log_probs
    for start in range(0, len(targets), COLUMN_BATCH_SIZE):
        chunk = slice(start, start + COLUMN_BATCH_SIZE)
        logits = rows @ predictions[:, chunk]
        log_probs[chunk] = logits[targets[chunk], np.arange(logits.shape[1])]
        # Training keeps logits nearly normalised; only extreme weights need the slow, stable sum.
        if logits.max() < MAX_EXPONENT and log_probs[chunk].min() > -MAX_EXPONENT:
            log_probs[chunk] -= np.log(
                np.ones(len(rows), np.float32) @ np.exp(logits, out=logits)
            )
        else:
            log_probs[chunk] -= np.logaddexp.reduce(logits)
    return np.minimum(log_probs, 0)


class LogBilinearModel:
    """A language model over zero-based token ids with the given positive ``frequencies``.

    All ``weights`` are stored in one flat array. ``contexts`` have one column per target token.
    """

    def __init__(self, frequencies: np.ndarray):
        self.size = len(frequencies)
        self._class_size = ceil(sqrt(len(frequencies)))
        self._class_starts = np.arange(0, self.size, self._class_size)
        unigram_probs = frequencies / frequencies.sum()
        class_probs = np.add.reduceat(unigram_probs, self._class_starts)
        self._log_priors = np.log(np.append(unigram_probs, class_probs)).astype(
            np.float32
        )

        slot_counts = np.maximum(np.rint(unigram_probs * NOISE_TABLE_SIZE), 1).astype(
            np.int64
        )
        self._noise = np.repeat(np.arange(self.size, dtype=np.int32), slot_counts)
        self._class_slots = sizes_to_offsets(
            np.add.reduceat(slot_counts, self._class_starts)
        )

        self._shapes = [
            (EMBEDDING_DIM, self.size),
            (EMBEDDING_DIM, EMBEDDING_DIM * CONTEXT_SIZE),
            (EMBEDDING_DIM + 1, len(self._log_priors)),
        ]
        self._ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        self.weights = np.zeros(self._ends[-1], np.float32)
        inputs, positions, outputs = self._tables(self.weights)
        inputs[:] = np.random.default_rng(0).normal(0, 0.05, inputs.shape)
        outputs[:-1, : self.size] = inputs
        positions[:] = np.eye(EMBEDDING_DIM).repeat(CONTEXT_SIZE, axis=1)

    def _tables(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split into input embeddings, position matrices and outputs (tokens, then classes)."""
        # An unpickled array has its own copy of the dtype, which makes ``add.at`` much slower.
        parts = np.split(np.frombuffer(flat, np.float32), self._ends)
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stacked context embeddings, and predictions with a final bias row of ones."""
        inputs, positions, _ = self._tables(self.weights)
        stacked = inputs.take(contexts, axis=1, mode="clip").reshape(
            EMBEDDING_DIM * CONTEXT_SIZE, -1
        )
        predictions = np.ones((EMBEDDING_DIM + 1, contexts.shape[1]), np.float32)
        np.matmul(positions, stacked, out=predictions[:-1])
        return stacked, predictions

    def _contrasts(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return output indices for each token, its class, in-class noise and noise classes."""
        classes = tokens // self._class_size
        slot_starts = self._class_slots[classes]
        slot_counts = np.diff(self._class_slots)[classes]
        draws = rng.integers(0, 1 << 32, (2, NOISE_SAMPLES, len(tokens)))
        noise_tokens = self._noise.take(slot_starts + (draws[0] * slot_counts >> 32))
        noise_classes = (
            self._noise.take(draws[1] * len(self._noise) >> 32) // self._class_size
        )
        return np.vstack(
            [tokens, self.size + classes, noise_tokens, self.size + noise_classes]
        )

    def _gradient(self, contexts: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Return the NCE log-likelihood gradient. The first two ``samples`` rows are positives."""
        _, positions, outputs = self._tables(self.weights)
        stacked, predictions = self._predict(contexts)
        vectors = outputs.take(samples, axis=1, mode="clip")
        logits = np.einsum("dcb,db->cb", vectors, predictions) - log(NOISE_SAMPLES)
        errors = -0.5 - 0.5 * np.tanh(logits / 2)
        errors[:2] += 1
        grad_predictions = np.einsum("dcb,cb->db", vectors[:-1], errors)

        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_positions, grad_outputs = self._tables(gradient)
        _scatter_add_columns(
            grad_outputs, samples, (errors * row for row in predictions)
        )
        _scatter_add_columns(
            grad_inputs,
            contexts,
            (positions.T @ grad_predictions).reshape(EMBEDDING_DIM, -1),
        )
        grad_positions[:] = grad_predictions @ stacked.T
        return gradient

    def learn(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        accumulator: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one Adagrad pass, adding the squared gradients to ``accumulator`` in place."""
        steps = ceil(len(tokens) / BATCH_TOKENS)
        for step in range(steps):
            batch_contexts = np.ascontiguousarray(contexts[:, step::steps])
            gradient = self._gradient(
                batch_contexts, self._contrasts(tokens[step::steps], rng)
            )
            scale = np.square(gradient)
            accumulator += scale
            gradient /= np.sqrt(accumulator, out=scale)
            gradient *= LEARNING_RATE
            self.weights += gradient

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's normalised probability given its context."""
        outputs = self._tables(self.weights)[2].copy()
        outputs[-1] += self._log_priors
        token_vectors, class_vectors = np.split(outputs, [self.size], axis=1)
        chunks = np.array_split(
            contexts, ceil(len(tokens) / (4 * COLUMN_BATCH_SIZE)), axis=1
        )
        predictions = np.hstack([self._predict(chunk)[1] for chunk in chunks])
        class_ids, index_in_class = np.divmod(tokens, self._class_size)
        log_probs = _log_softmax_at(class_vectors, predictions, class_ids)
        class_order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        groups = np.split(class_order, np.cumsum(np.bincount(class_ids)))
        for start, group in zip(self._class_starts, groups):
            vectors = token_vectors[:, start : start + self._class_size]
            log_probs[group] += _log_softmax_at(
                vectors, predictions.take(group, axis=1), index_in_class[group]
            )
        return log_probs
