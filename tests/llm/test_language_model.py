import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanloom.llm.corpus import language_model_scores
from loanloom.llm.language_model import fit_language_model, score_texts
from loanloom.llm.maximum_entropy import Architecture, MaximumEntropy
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, sample_folder

SMALL_ARCHITECTURE = Architecture(rows=512, classes=4)


def reference_tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def reference_unigram_scores(rows: list[tuple], training: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in training for token in reference_tokenize(text)
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1

    def score_document(doc_id: int, text: str | None) -> tuple:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )

    return [score_document(*row) for row in rows]


def random_parameters() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    return rng.uniform(1, 9, 16), rng.normal(0, 0.4, SMALL_ARCHITECTURE.shape).astype(
        np.float32
    )


def make_long_range_sentences(rng: random.Random, count: int) -> list[str]:
    """Generate sentences whose last word depends only on the word three positions earlier."""
    pairs = [("either", "or"), ("neither", "nor"), ("both", "and")]
    return [
        f" {' '.join(rng.choices('xyz', k=2))} ".join(rng.choice(pairs))
        for _ in range(count)
    ]


def test_next_token_probabilities_sum_to_one():
    sequences = np.array([[3, 14, 15, next_token] for next_token in range(16)])
    log_probs = MaximumEntropy(
        SMALL_ARCHITECTURE, *random_parameters()
    ).log_probabilities(sequences.ravel(), np.full(16, 4))
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[::4]) == 0


def test_feature_totals_match_finite_difference_gradient():
    masses, weights = random_parameters()
    rng = np.random.default_rng(2)
    token_ids = rng.integers(16, size=60)
    lengths = np.array([1, 40, 19])
    totals = np.zeros((2, *SMALL_ARCHITECTURE.shape[::-1]), np.float32)
    MaximumEntropy(SMALL_ARCHITECTURE, masses, weights).add_feature_totals(
        totals, token_ids, lengths
    )
    step = rng.normal(0, 0.01, weights.shape).astype(np.float32)
    models = MaximumEntropy(SMALL_ARCHITECTURE, masses, weights + step), MaximumEntropy(
        SMALL_ARCHITECTURE, masses, weights - step
    )
    log_probs_plus, log_probs_minus = (
        model.log_probabilities(token_ids, lengths) for model in models
    )
    assert (log_probs_plus - log_probs_minus).sum() / 2 == pytest.approx(
        ((totals[0] - totals[1]).T * step).sum(), rel=0.01
    )


def test_skip_gram_features_learn_agreement_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, list(enumerate(make_long_range_sentences(random.Random(3), 3000)))
    )
    eval_df = documents(spark, [(1, "neither x y nor"), (2, "neither x y or")])
    single_partition_model, multi_partition_model = (
        fit_language_model(df, SMALL_ARCHITECTURE)
        for df in (docs_df.coalesce(1), docs_df.repartition(12))
    )
    np.testing.assert_allclose(
        single_partition_model.weights, multi_partition_model.weights, atol=1e-3
    )
    correct, incorrect = sorted(score_texts(eval_df, multi_partition_model).collect())
    assert correct.score == pytest.approx(math.log10(1 / 27), abs=0.3)
    assert incorrect.score < correct.score - 1


def test_counts_are_exact_for_frequent_rare_and_unseen_tokens(spread_out):
    rows = [
        *make_edge_case_documents(),
        *enumerate(make_long_range_sentences(random.Random(4), 200)),
    ]
    training = rows[:7] + rows[10:]
    extra_columns = ["row", "score", "scores", "token", "doc_key"]
    model = fit_language_model(
        with_conflicting_columns(documents(spread_out, training), extra_columns),
        SMALL_ARCHITECTURE,
        max_frequent=9000,
    )
    assert 12 < len(model.lexicon.value["hashes"]) < model.rare_tokens.count()
    scores = score_texts(
        with_conflicting_columns(documents(spread_out, rows), extra_columns), model
    ).collect()
    assert_same_rows(
        [row[:5] for row in scores], reference_unigram_scores(rows, training)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    sample_dir = sample_folder("sf0.01")
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores = language_model_scores(spark, sample_dir).collect()
    expected = reference_unigram_scores(
        rows, [row for row in rows if row[0] not in held_out_ids]
    )
    assert_same_rows(
        [row[:6] for row in scores],
        [(row[0], row[0] in held_out_ids, *row[1:]) for row in expected],
    )
    held_out_scores = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_scores) > 0.2 * sum(
        row.n_tokens for row in held_out_scores
    )


def test_no_documents(spark):
    empty_model = fit_language_model(documents(spark, []), SMALL_ARCHITECTURE)
    assert score_texts(documents(spark, []), empty_model).collect() == []
    scored_row = score_texts(documents(spark, [(1, "two words")]), empty_model).first()
    assert scored_row[:5] == (
        1,
        3,
        0,
        0,
        0.0,
    ) and scored_row.perplexity == pytest.approx(4)
