"""A hashed maximum-entropy model of symbol sequences with a class-factored softmax, trained on Spark.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models" (2011), for the hashing. There are `classes` classes of `classes` symbols, and

    P(symbol | history) = P(class | history) * P(symbol | class, history).

Each factor is a softmax of fixed unigram log weights plus one row of learned weights per feature, so a token costs
a few row lookups. Sequences are represented as a flat array of symbols and an array of sequence lengths.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from loanloom.llm.arrays import combine_hashes, matrix_to_list_array, positions_in_row

# Tokens per NumPy step, sized so that their softmax rows fit in the CPU cache.
TOKENS_PER_STEP = 1 << 13

_ROW_SCHEMA = "row int, totals array<float>"


@dataclass(frozen=True)
class Architecture:
    """Model dimensions and training hyperparameters.

    Attributes:
        templates: Lookback offsets for each feature. (1, 2) is a trigram and (3,) skips two symbols.
        rows: Number of hashed weight rows per template.
        classes: Number of classes, and of symbols per class.
        updates: Number of batches to split the training texts into, with one gradient update per batch.
        rate: Learning rate, as a fraction of a diagonal Newton step. It is below 1 because features overlap.
        prior: Precision of the Gaussian prior, which keeps weights with few observations near zero.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    rows: int = 1 << 14
    classes: int = 32
    updates: int = 4
    rate: float = 0.5
    prior: float = 4.0

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.templates) * self.rows, self.classes


class MaximumEntropy:
    """A maximum-entropy model with the given `weights` and unigram frequencies proportional to `masses`."""

    def __init__(
        self, architecture: Architecture, masses: np.ndarray, weights: np.ndarray
    ):
        self._architecture = architecture
        self._weights = weights
        by_class = masses.reshape(architecture.classes, architecture.classes)
        class_masses = by_class.sum(axis=1)
        # Row 0 is for the softmax over classes, and row 1 + c for the softmax within class c.
        self._biases = np.log(
            [class_masses / masses.sum(), *by_class / class_masses[:, None]]
        ).astype(np.float32)

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given the preceding symbols."""
        log_probs = np.zeros(len(symbols))
        for chunk, _, outcomes, exp_logits in self._choices(symbols, lengths):
            log_probs[chunk] += np.log(
                exp_logits[np.arange(len(exp_logits)), outcomes]
                / np.einsum("ij->i", exp_logits)
            )
        return log_probs

    def add_feature_totals(
        self, totals: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Accumulate observed and expected counts per feature and outcome. The gradient is their difference.

        `totals` has shape (2, outcomes, weight rows) and is updated in place.
        """
        observed, expected = totals
        for _, rows, outcomes, exp_logits in self._choices(symbols, lengths):
            probs = np.ascontiguousarray(exp_logits.T)
            probs /= probs.sum(axis=0)
            for row in rows:
                np.add.at(
                    observed.reshape(-1),
                    outcomes * observed.shape[1] + row,
                    np.float32(1),
                )
                for outcome, outcome_probs in enumerate(probs):
                    np.add.at(expected[outcome], row, outcome_probs)

    def _choices(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, active weight rows, outcomes, unnormalised probabilities) per token chunk and factor."""
        architecture = self._architecture
        positions = positions_in_row(lengths)
        lags = {lag for template in architecture.templates for lag in template}
        history = {
            lag: np.where(positions >= lag, np.roll(symbols, lag), -2) for lag in lags
        }
        for start in range(0, len(symbols), TOKENS_PER_STEP):
            chunk = slice(start, start + TOKENS_PER_STEP)
            hashes = (
                combine_hashes(*(history[lag][chunk] for lag in template))
                for template in architecture.templates
            )
            contexts = [
                (context >> np.uint64(32)).astype(np.uint32) for context in hashes
            ]
            classes, members = np.divmod(symbols[chunk], architecture.classes)
            for node, outcomes in (
                (np.zeros_like(classes), classes),
                (classes + 1, members),
            ):
                rows = [
                    self._rows(template, context, node)
                    for template, context in enumerate(contexts)
                ]
                logits = self._biases.take(node, axis=0)
                for row in rows:
                    logits += self._weights.take(row, axis=0)
                yield chunk, rows, outcomes, np.exp(
                    logits.clip(-80, 80, out=logits), out=logits
                )

    def _rows(self, template: int, context: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return weight row indices. A context's softmax nodes map to adjacent rows in its template's block."""
        n_rows = self._architecture.rows
        return ((context + node.astype(np.uint32)) % np.uint32(n_rows)).astype(
            np.int64
        ) + template * n_rows


def train(
    texts: DataFrame, encode: Callable, architecture: Architecture, masses: np.ndarray
) -> np.ndarray:
    """Train for one epoch and return the weights. `texts` needs `text` and a `doc_key` that assigns the batch.

    `encode` converts Arrow batches to (symbols, lengths) pairs. For each update, tasks compute the exact gradient of
    their partition and a shuffle sums these by weight row. The weights are therefore independent of partitioning, up
    to rounding error, and only tables of the model's fixed size are collected or broadcast.
    """
    # Each task reads the batch's rows from several input splits, amortising the cost of sending its gradient.
    n_tasks = max(-(-texts.rdd.getNumPartitions() // architecture.updates), 1)
    weights, curvature = np.zeros((2, *architecture.shape), np.float32)
    for update in range(architecture.updates):
        model_broadcast = texts.sparkSession.sparkContext.broadcast((masses, weights))
        batch = (
            texts.filter(pmod("doc_key", lit(architecture.updates)) == update)
            .select("text")
            .coalesce(n_tasks)
        )
        totals_fn = partial(
            _compute_partition_totals,
            encode=encode,
            architecture=architecture,
            model=model_broadcast,
        )
        totals = (
            batch.mapInArrow(totals_fn, _ROW_SCHEMA)
            .repartition("row")
            .mapInArrow(
                lambda batches: _to_sparse_batches(
                    _to_dense_array(batches, architecture)
                ),
                _ROW_SCHEMA,
            )
        )
        observed, expected = np.hsplit(
            _to_dense_array(totals.toArrow().to_batches(), architecture), 2
        )
        model_broadcast.destroy()
        # Decay the curvature from earlier batches, since it was measured at stale weights.
        curvature = (curvature + observed + expected) / 2
        weights = weights + (observed - expected) / (
            curvature / architecture.rate + architecture.prior
        )
    return weights


def _compute_partition_totals(
    batches: Iterator[pa.RecordBatch],
    encode: Callable,
    architecture: Architecture,
    model: Broadcast,
) -> Iterator[pa.RecordBatch]:
    local_model = MaximumEntropy(architecture, *model.value)
    n_rows, n_outcomes = architecture.shape
    totals = np.zeros((2, n_outcomes, n_rows), np.float32)
    for symbols, lengths in encode(batches):
        local_model.add_feature_totals(totals, symbols, lengths)
    yield from _to_sparse_batches(totals.reshape(-1, n_rows).T)


def _to_sparse_batches(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonzero_rows = np.flatnonzero(totals.any(axis=1))
    yield pa.record_batch(
        {
            "row": nonzero_rows.astype(np.int32),
            "totals": matrix_to_list_array(totals[nonzero_rows]),
        }
    )


def _to_dense_array(
    batches: Iterable[pa.RecordBatch], architecture: Architecture
) -> np.ndarray:
    n_rows, n_outcomes = architecture.shape
    totals = np.zeros((n_rows, 2 * n_outcomes))
    for batch in batches:
        flat_indices = batch["row"].to_numpy().astype(np.int64)[
            :, None
        ] * 2 * n_outcomes + np.arange(2 * n_outcomes)
        np.add.at(
            totals.reshape(-1),
            flat_indices.ravel(),
            batch["totals"].flatten().to_numpy().astype(np.float64),
        )
    return totals.astype(np.float32)
