"""An ordinal quality classifier that trains on hashed text features and selects documents by tail probability."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from loanloom.llm.arrays import (
    to_list_array,
    combine_hashes,
    distinct,
    matrix_to_list_array,
    positions_in_row,
    parent_row_indices,
    row_starts,
    row_sums,
)
from loanloom.llm.documents import doc_id, doc_key_exprs, with_derived_columns
from loanloom.llm.ordinal_regression import OrdinalModel, fit_ordinal
from loanloom.llm.texts import (
    Words,
    byte_lengths,
    hash_strings,
    apply_text_udf,
    utf8_bytes,
)

# Sentence punctuation to strip from both ends of a word.
PUNCTUATION = ".,;:!?\"'()"
STEM_BYTES = (4, 6)
REPETITION_STEPS = 10

_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, weights array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality grader.

    Attributes:
        max_examples: Maximum number of ratings, sampled in hash order.
        max_text_bytes: Sampling also stops once the texts reach this total size. A single task fits the model on
            the sample's feature indices, which use about as much memory as the texts.
        dimensions: Size of the hashed feature space.
        penalty: L1 regularization strength, relative to the summed log-likelihood.
        iterations: Number of passes over the examples.
    """

    max_examples: int = 10_000
    max_text_bytes: int = 64 << 20
    dimensions: int = 1 << 20
    penalty: float = 0.1
    iterations: int = 60


def fit_grader(
    docs: DataFrame, ratings: DataFrame, training: TrainingConfig = TrainingConfig()
) -> OrdinalModel | None:
    """Fit a grader on `ratings`, which has a `doc_id` and a numeric `grade` (higher is better).

    Ratings with a null id or grade, or with no matching document, are skipped. Identical ratings are deduplicated,
    but every distinct grade for a document is used. Returns None if no document is rated.
    """
    grades = (
        ratings.select(doc_id().alias("doc_id"), col("grade").cast("double"))
        .dropna()
        .distinct()
    )
    sort_key = xxhash64("doc_key", "grade")
    sample = (
        docs.select(
            *doc_key_exprs(), coalesce(octet_length("text"), lit(0)).alias("bytes")
        )
        .join(grades, "doc_id")
        .distinct()
        .orderBy(sort_key)
        .limit(training.max_examples)
        .withColumn(
            "bytes_before", F.sum("bytes").over(Window.orderBy(sort_key)) - col("bytes")
        )
        .filter(col("bytes_before") < training.max_text_bytes)
        .groupBy("doc_id", "doc_key")
        .agg(collect_list("grade").alias("grades"))
    )
    rated_docs = docs.select(*doc_key_exprs(), "text").join(
        broadcast(sample), ["doc_id", "doc_key"]
    )
    hashed_features = apply_text_udf(
        partial(_feature_lists, dimensions=training.dimensions), "numbers array<int>"
    )
    model_table = (
        rated_docs.select(
            "doc_key", "grades", hashed_features.numbers.alias("features")
        )
        .distinct()
        .select("doc_key", explode("grades").alias("grade"), "features")
        .repartition(1)
        .sortWithinPartitions("doc_key", "grade")
        .mapInArrow(partial(_fit_batches, training=training), _MODEL_SCHEMA)
        .toArrow()
    )
    return (
        OrdinalModel(*(column[0].values.to_numpy() for column in model_table.columns))
        if len(model_table)
        else None
    )


def with_grades(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (the probability of `min_grade` or higher) and `selected`.

    A row is selected if `tail_probability >= min_probability`. Each row is scored independently on its full text,
    with null treated as empty. Existing columns with these names are replaced and the rest pass through. If `model`
    is None there is no basis for rejecting a row, so both scores are null and all rows are selected.
    """
    schema = "expected_grade double, tail_probability double"
    if model is None:
        predictions = lit(None).cast(f"struct<{schema}>")
    else:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
        predictions = apply_text_udf(
            partial(_predict_grades, model=broadcast_model, min_grade=min_grade), schema
        )

    def build_columns(prediction: Column) -> dict[str, Column]:
        return {
            "expected_grade": prediction.expected_grade,
            "tail_probability": prediction.tail_probability,
            "selected": coalesce(
                prediction.tail_probability >= min_probability, lit(True)
            ),
        }

    return with_derived_columns(docs, predictions, build_columns)


def extract_text_features(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the feature count per text.

    Each word contributes its normalized form (lowercased, with punctuation trimmed), that form's stems, and its last
    three raw bytes. A text also gets one feature for each 10% of its words that repeat the preceding word.
    """
    words = Words.of(texts)
    text_ids = parent_row_indices(words.counts)
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, PUNCTUATION))
    kinds = [
        hash_strings(normalized),
        *(_pack_affix_bytes(normalized, size) for size in STEM_BYTES),
        _pack_affix_bytes(words.vocabulary, -3),
    ]
    word_features = np.stack(
        [_hash_feature(kind, values, dimensions) for kind, values in enumerate(kinds)],
        axis=1,
    )
    row_ids, word_ids = np.divmod(
        distinct(text_ids * len(word_features) + words.ids), max(len(word_features), 1)
    )

    is_repeat = (words.ids == np.roll(words.ids, 1)) & (
        positions_in_row(words.counts) > 0
    )
    repeat_steps = (
        REPETITION_STEPS
        * row_sums(is_repeat, words.counts)
        // np.maximum(words.counts, 1)
    )
    repeat_pairs = parent_row_indices(repeat_steps) * dimensions + _hash_feature(
        len(kinds), positions_in_row(repeat_steps), dimensions
    )

    pairs = distinct(
        np.append(row_ids[:, None] * dimensions + word_features[word_ids], repeat_pairs)
    )
    return (pairs % dimensions).astype(np.int32), np.bincount(
        pairs // dimensions, minlength=len(texts)
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        examples = pa.Table.from_batches(batches)
        features = pc.list_flatten(examples["features"]).to_numpy()
        counts = pc.list_value_length(examples["features"]).to_numpy().astype(np.int64)
        hyperparams = training.dimensions, training.penalty, training.iterations
        model = fit_ordinal(
            features, counts, examples["grade"].to_numpy(), *hyperparams
        )
        yield pa.record_batch(
            {
                name: matrix_to_list_array(values[None])
                for name, values in vars(model).items()
            }
        )


def _feature_lists(texts: pa.Array, dimensions: int) -> dict[str, pa.Array]:
    return {"numbers": to_list_array(*extract_text_features(texts, dimensions))}


def _pack_affix_bytes(strings: pa.Array, size: int) -> np.ndarray:
    """Pack each string's first `size` bytes into an integer, or its last `-size` bytes if `size` is negative."""
    lengths = byte_lengths(strings)
    affix_lengths = np.minimum(lengths, abs(size))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(utf8_bytes(strings), (0, 8)), 8
    )
    packed = windows[row_starts(lengths) + (lengths - affix_lengths) * (size < 0)].view(
        "<i8"
    )[:, 0]
    return packed & ((1 << 8 * affix_lengths) - 1)


def _hash_feature(kind: int, values: np.ndarray, dimensions: int) -> np.ndarray:
    return (combine_hashes(values, kind) % np.uint64(dimensions)).astype(np.int64)


def _predict_grades(
    texts: pa.Array, model: Broadcast, min_grade: float
) -> dict[str, np.ndarray]:
    grader = OrdinalModel(**model.value)
    probs = grader.grade_probabilities(
        *extract_text_features(texts, len(grader.weights))
    )
    return {
        "expected_grade": probs @ grader.grades,
        "tail_probability": probs @ (grader.grades >= min_grade),
    }
