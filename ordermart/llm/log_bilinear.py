"""NumPy implementation of a class-factored log-bilinear language model.

Context word embeddings are multiplied by per-position matrices and summed into a predicted vector
(Mnih and Hinton, 2007). Its dot products with the output embeddings score the next word's class and
then the word within that class. Both factors are trained with noise-contrastive estimation (Mnih
and Teh, 2012). Scoring uses an exact softmax for both, which the class factorization makes cheap.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

_LOGITS_PER_BATCH = 2**17


@dataclass(frozen=True)
class LogBilinear:
    """A model over word ids 0 to V - 1. In contexts, id V is beginning-of-text padding."""

    frequencies: np.ndarray
    class_bounds: np.ndarray
    """Class boundaries. Each class is a contiguous range of word ids."""
    context: int
    dimensions: int
    parameters: np.ndarray
    """Stacked rows: input embeddings, word then class output embeddings, and position matrices."""

    @classmethod
    def untrained(
        cls, counts: np.ndarray, classes: int, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize to the unigram distribution. ``counts`` should be roughly descending."""
        frequencies = counts / counts.sum()
        # Binning by equal sums of sqrt(frequency) minimizes the expected class size per token.
        sqrt_freqs = np.sqrt(frequencies)
        class_ids = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * classes
        ).astype(int)
        bounds = np.append(np.flatnonzero(np.diff(class_ids, prepend=-1)), len(counts))
        n_rows = 2 * len(counts) + len(bounds) + context * dimensions
        model = cls(
            frequencies,
            bounds,
            context,
            dimensions,
            np.zeros((n_rows, dimensions), "f4"),
        )
        inputs, _, positions = model.tables()
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.tile(np.eye(dimensions), (context, 1))
        return model

    def with_parameters(self, parameters: np.ndarray) -> LogBilinear:
        """Return a model with the same architecture and a copy of ``parameters``."""
        return replace(self, parameters=parameters.astype(np.float32))

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its row of ``contexts``."""
        inputs, outputs, positions = self.tables()
        word_class, noise_probs = self.noise()
        # Component 0 of a prediction is fixed at 1, so that of an output embedding acts as a bias.
        outputs = outputs.copy()
        outputs[:, 0] += np.log(noise_probs)
        order = np.argsort(word_class[targets], kind="stable")
        contexts = contexts[order]
        targets = targets[order]
        class_offsets = np.searchsorted(
            word_class[targets], np.arange(len(self.class_bounds))
        )
        class_outputs = outputs[len(word_class) :]
        result = np.empty(len(targets))
        for class_id, (low, high) in enumerate(pairwise(self.class_bounds)):
            batch_size = max(1, _LOGITS_PER_BATCH // (len(class_outputs) + high - low))
            for start in range(
                class_offsets[class_id], class_offsets[class_id + 1], batch_size
            ):
                batch = slice(
                    start, min(start + batch_size, class_offsets[class_id + 1])
                )
                _, predicted = _predict(inputs, positions, contexts[batch])
                result[order[batch]] = _log_softmax(
                    class_outputs, predicted, class_id
                ) + _log_softmax(outputs[low:high], predicted, targets[batch] - low)
        return result

    def tables(self) -> list[np.ndarray]:
        """Return views of the input embeddings, output embeddings and stacked position matrices."""
        split_indices = [len(self.frequencies) + 1, -self.context * self.dimensions]
        return np.split(self.parameters, split_indices)

    def noise(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and the noise probabilities: P(word | class), then P(class)."""
        sizes = np.diff(self.class_bounds)
        word_class = np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)
        class_probs = np.add.reduceat(self.frequencies, self.class_bounds[:-1])
        return word_class, np.concatenate(
            [self.frequencies / class_probs[word_class], class_probs]
        )


class ContrastiveTrainer:
    """Trains a copy of a model with noise-contrastive estimation (NCE) over words and classes.

    Negatives are sampled by frequency, across classes and within the target word's class. Scores
    are offsets from the log noise probabilities, so those cancel out of the NCE log-odds.
    """

    def __init__(
        self,
        model: LogBilinear,
        noise_samples: int,
        batch_size: int,
        lr: float,
        seed: list[int],
    ) -> None:
        self.model = model.with_parameters(model.parameters)
        self._samples = noise_samples
        self._batch_size = batch_size
        self._random = np.random.default_rng(seed)
        word_class, noise_probs = model.noise()
        vocab_size = len(word_class)
        self._class_row = word_class.astype(np.intp) + vocab_size
        bounds = np.append(model.class_bounds, len(noise_probs))
        self._first_rival = np.repeat(bounds[:-1], np.diff(bounds))
        self._rivals = np.repeat(np.diff(bounds), np.diff(bounds))
        self._keep, self._alias = _build_alias_tables(noise_probs, bounds)
        # Scale down the learning rate of embeddings expected to occur many times per batch.
        output_counts = batch_size * np.concatenate(
            [model.frequencies, noise_probs[vocab_size:]]
        )
        self._output_rates = (lr / (1 + output_counts / 2)).astype(np.float32)
        input_counts = model.context * np.append(
            output_counts[:vocab_size], output_counts[:vocab_size].max()
        )
        self._input_rates = (lr / (1 + input_counts / 2)).astype(np.float32)
        self._position_rate = lr / batch_size / 4

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one pass of stochastic gradient ascent over the examples, in shuffled order."""
        order = self._random.permutation(len(targets))
        for start in range(0, len(targets), self._batch_size):
            batch = order[start : start + self._batch_size]
            self._step(contexts.take(batch, axis=0), targets[batch])

    def _step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        inputs, outputs, positions = self.model.tables()
        context_vectors, predicted = _predict(inputs, positions, contexts)
        positives = np.stack([targets, self._class_row[targets]], axis=1)
        rows = np.concatenate(
            [positives, self._draw(np.tile(positives, self._samples))], axis=1
        )
        vectors = outputs.take(rows, axis=0)
        logits = np.einsum("brd,bd->br", vectors, predicted) - np.float32(
            np.log(self._samples)
        )
        grad_logits = -0.5 - 0.5 * np.tanh(logits / 2)
        grad_logits[:, :2] += 1

        grad_predicted = np.einsum("br,brd->bd", grad_logits, vectors).clip(-1, 1)
        grad_predicted[:, 0] = 0
        scaled_grads = grad_logits * self._output_rates[rows]
        _scatter_add(outputs, rows, np.einsum("br,bd->brd", scaled_grads, predicted))
        grad_inputs = (grad_predicted @ positions.T).reshape(*contexts.shape, -1)
        _scatter_add(
            inputs,
            contexts,
            np.einsum("bc,bcd->bcd", self._input_rates[contexts], grad_inputs),
        )
        positions += self._position_rate * (context_vectors.T @ grad_predicted)

    def _draw(self, rows: np.ndarray) -> np.ndarray:
        """Sample one negative per output row from its noise distribution by the alias method."""
        uniform = self._random.random(rows.shape) * self._rivals[rows]
        buckets = uniform.astype(np.intp)
        sampled = self._first_rival[rows] + buckets
        return np.where(
            uniform - buckets < self._keep[sampled], sampled, self._alias[sampled]
        )


def _predict(
    inputs: np.ndarray, positions: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated embeddings and the predicted vector for each context."""
    context_vectors = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
    predicted = context_vectors @ positions
    predicted[:, 0] = 1
    return context_vectors, predicted


def _log_softmax(
    outputs: np.ndarray, predicted: np.ndarray, targets: np.ndarray | int
) -> np.ndarray:
    logits = outputs @ predicted.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(predicted))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add updates to rows that may repeat. Float pairs are viewed as complex numbers for speed."""
    width = table.shape[1] // 2
    indices = np.repeat(rows.astype(np.intp) * width, width) + np.tile(
        np.arange(width), rows.size
    )
    np.add.at(
        table.view(np.complex64).ravel(), indices, updates.ravel().view(np.complex64)
    )


def _build_alias_tables(
    probs: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build Walker alias tables for O(1) sampling. Each segment of ``probs`` must sum to 1."""
    accept_probs = (probs * np.repeat(np.diff(bounds), np.diff(bounds))).tolist()
    alias = list(range(len(accept_probs)))
    for low, high in pairwise(bounds.tolist()):
        small = [row for row in range(low, high) if accept_probs[row] < 1]
        large = [row for row in range(low, high) if accept_probs[row] >= 1]
        while small and large:
            small_row, large_row = small.pop(), large.pop()
            alias[small_row] = large_row
            accept_probs[large_row] -= 1 - accept_probs[small_row]
            (small if accept_probs[large_row] < 1 else large).append(large_row)
    return np.array(accept_probs), np.array(alias)
