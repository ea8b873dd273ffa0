"""Language-model scoring with a hashed maximum-entropy model and an add-one-smoothed unigram baseline.

Text is tokenised into ASCII-lower-cased words followed by an end token. Tokens are identified by a 64-bit hash.

The maximum-entropy model predicts symbols. The most frequent tokens each get a dedicated symbol. The rest are
bucketed by suffix into shared symbols, whose probability is split among their tokens in proportion to count plus
one. Each shared symbol reserves one extra count for unseen tokens. This keeps the weights at a fixed size while the
vocabulary, which is stored as a table, is unbounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from loanloom.llm.arrays import to_list_array, combine_hashes, row_sums
from loanloom.llm.documents import doc_id, doc_key
from loanloom.llm.maximum_entropy import Architecture, MaximumEntropy, train
from loanloom.llm.texts import (
    Words,
    byte_lengths,
    hash_strings,
    apply_text_udf,
    to_valid_utf8,
    split_batches,
    utf8_bytes,
)
from loanloom.runtime import materialize

MAX_FREQUENT_TOKENS = 1 << 22

# Each task buffers this many rows of token counts before pre-aggregating and flushing them.
_COUNT_BUFFER_ROWS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        train_tokens: Total number of training tokens.
        vocabulary_size: Number of distinct training tokens.
        lexicon: Sorted `hashes` of the frequent tokens with their `counts` and `symbols`, plus `by_ending`, which
            maps suffix buckets to symbols for all other tokens.
        rare_tokens: The `count` of each `token` that is not in the lexicon.
        masses: Unigram weight of each symbol.
    """

    architecture: Architecture
    train_tokens: int
    vocabulary_size: int
    lexicon: Broadcast
    rare_tokens: DataFrame
    masses: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    max_frequent: int = MAX_FREQUENT_TOKENS,
) -> LanguageModel:
    """Train a language model on all tokens in `docs`, including duplicate rows.

    Null text is treated as empty, and an empty DataFrame produces an untrained model.

    Tokens that make up more than 1 / `max_frequent` of the total are broadcast. This bounds the broadcast size and
    keeps hot keys out of the join that looks up the remaining counts. The threshold does not affect scores as long
    as it leaves enough frequent tokens to fill the dedicated symbols.
    """
    texts = docs.select(doc_key().alias("doc_key"), to_valid_utf8("text").alias("text"))
    n_buckets = architecture.classes**2 // 4
    counts = texts.mapInArrow(
        partial(_count_tokens, endings=n_buckets),
        "token long, ending int, count_sum long",
    )
    counts = materialize(
        counts.groupBy("token", "ending").agg(F.sum("count_sum").alias("count"))
    )

    bucket_totals = np.zeros((n_buckets, 2), np.int64)
    for bucket, *sums in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        bucket_totals[bucket] = sums
    train_tokens, vocabulary_size = bucket_totals.sum(axis=0).tolist()

    is_frequent = col("count") > train_tokens // max_frequent
    frequent_tokens = counts.filter(is_frequent).toArrow().sort_by("token")
    lexicon, masses = _assign_symbols(
        frequent_tokens, bucket_totals.sum(axis=1) + 1.0, architecture.classes**2
    )
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)
    weights = train(
        texts,
        partial(_encode_sequences, lexicon=lexicon_broadcast),
        architecture,
        masses,
    )
    rare_tokens = counts.filter(~is_frequent).drop("ending")
    return LanguageModel(
        architecture,
        train_tokens,
        vocabulary_size,
        lexicon_broadcast,
        rare_tokens,
        masses,
        weights,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row. Null or empty text is scored as a single end token.

    Returns `doc_id` (which may be null or duplicated), `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (unigram log10 probability), `score` (maximum-entropy log10 probability) and
    `perplexity` (per token, derived from `score`). Other input columns are ignored.
    """
    parameters = docs.sparkSession.sparkContext.broadcast((model.masses, model.weights))
    partial_scores = apply_text_udf(
        partial(
            _score_batch,
            architecture=model.architecture,
            lexicon=model.lexicon,
            parameters=parameters,
        ),
        "n_tokens long, n_known long, log_counts double, context double, others array<long>",
    )
    scored = docs.select(
        doc_id().alias("doc_id"), partial_scores.alias("scores")
    ).select("doc_id", "scores.*")
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    # Rare tokens cause no skew on corpora similar to the training data. On any other, AQE splits the skewed join.
    rare_token_stats = (
        scored.select("row", explode("others").alias("token"))
        .join(model.rare_tokens, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = math.log10(model.train_tokens + model.vocabulary_size + 1)
    score = log_counts + col("context")
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. False for a null id."""
    return coalesce(
        crc32(doc_id().cast("string").cast("binary")) % folds == fold, lit(False)
    )


def _tokenise(texts: pa.Array, endings: int) -> tuple[np.ndarray, ...]:
    """Return the vocabulary's hashes and suffix buckets, each token's vocabulary index, and each text's token count."""
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([" "], words.vocabulary.type)]
    )
    token_ids = np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary))
    data = utf8_bytes(vocabulary)
    sizes = byte_lengths(vocabulary)
    last_byte_idx = np.cumsum(sizes) - 1
    buckets = combine_hashes(
        data[last_byte_idx - (sizes > 1)], data[last_byte_idx]
    ) % np.uint64(endings)
    return (
        hash_strings(vocabulary).view(np.int64),
        buckets.astype(np.int32),
        token_ids,
        words.counts + 1,
    )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], endings: int
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            ["token", "ending"], use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .select(["token", "ending", "count_sum"])
            .to_batches()
        )

    buffer = []
    for batch in split_batches(batches):
        if sum(map(len, buffer)) >= _COUNT_BUFFER_ROWS:
            yield from aggregate_counts(buffer)
            buffer = []
        hashes, buckets, token_ids, _ = _tokenise(batch["text"], endings)
        buffer.append(
            pa.record_batch(
                {"token": hashes, "ending": buckets, "count": np.bincount(token_ids)}
            )
        )
    if buffer:
        yield from aggregate_counts(buffer)


def _assign_symbols(
    frequent_tokens: pa.Table, bucket_masses: np.ndarray, n_symbols: int
) -> tuple[dict, np.ndarray]:
    """Build the lexicon and symbol masses. Symbols are numbered by descending mass, so classes are frequency bands."""
    hashes, buckets, counts = (
        frequent_tokens[name].to_numpy() for name in ("token", "ending", "count")
    )
    top_idx = np.argsort(-counts, kind="stable")[: n_symbols - len(bucket_masses)]
    shared_masses = bucket_masses - np.bincount(
        buckets[top_idx], counts[top_idx] + 1, len(bucket_masses)
    )
    unused_masses = np.full(
        n_symbols - len(bucket_masses) - len(top_idx), np.finfo(np.float32).tiny
    )
    masses = np.concatenate([shared_masses, counts[top_idx] + 1, unused_masses])
    order = np.argsort(-masses, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    symbols = ranks[buckets]
    symbols[top_idx] = ranks[len(bucket_masses) + np.arange(len(top_idx))]
    lexicon = {
        "hashes": hashes,
        "counts": counts,
        "symbols": symbols,
        "by_ending": ranks[: len(bucket_masses)],
    }
    return lexicon, masses[order]


def _look_up_tokens(texts: pa.Array, lexicon: dict) -> tuple[np.ndarray, ...]:
    """Return each token's symbol, hash and training count (0 if not in the lexicon), and each text's token count."""
    hashes, buckets, token_ids, lengths = _tokenise(texts, len(lexicon["by_ending"]))
    symbols = lexicon["by_ending"][buckets]
    counts = np.zeros(len(hashes), np.int64)
    order = np.argsort(hashes)
    indices = np.searchsorted(lexicon["hashes"], hashes[order])
    found = indices < len(lexicon["hashes"])
    found[found] = lexicon["hashes"][indices[found]] == hashes[order[found]]
    symbols[order[found]], counts[order[found]] = (
        lexicon["symbols"][indices[found]],
        lexicon["counts"][indices[found]],
    )
    return symbols[token_ids], hashes[token_ids], counts[token_ids], lengths


def _encode_sequences(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches(batches):
        symbols, _, _, lengths = _look_up_tokens(batch["text"], lexicon.value)
        yield symbols, lengths


def _score_batch(
    texts: pa.Array,
    architecture: Architecture,
    lexicon: Broadcast,
    parameters: Broadcast,
) -> dict:
    """Compute partial scores. Tokens not in the lexicon are returned in `others` so their counts can be joined in."""
    masses, weights = parameters.value
    symbols, hashes, counts, lengths = _look_up_tokens(texts, lexicon.value)
    model = MaximumEntropy(architecture, masses, weights)
    log_prob_per_count = (
        model.log_probabilities(symbols, lengths) - np.log(masses)[symbols]
    )
    n_known = row_sums(counts > 0, lengths)
    return {
        "n_tokens": lengths,
        "n_known": n_known,
        "log_counts": row_sums(np.log10(counts + 1), lengths, np.float64),
        "context": row_sums(log_prob_per_count, lengths, np.float64) / math.log(10),
        "others": to_list_array(hashes[counts == 0], lengths - n_known),
    }
