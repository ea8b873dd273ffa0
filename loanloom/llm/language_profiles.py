"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams, trained on labelled texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from loanloom.llm.arrays import matrix_to_list_array, row_sums
from loanloom.llm.texts import (
    byte_lengths,
    apply_text_udf,
    to_valid_utf8,
    split_batches,
    utf8_bytes,
)

BUCKET_BITS = 16
MAX_LANGUAGES = 256
SMOOTHING = 0.5

# Each byte appears in three trigrams, which naive Bayes would otherwise count as independent evidence.
TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted `languages` and each language's `log_frequencies` over all trigram buckets."""

    languages: list[str]
    log_frequencies: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array column of the text's log-likelihood per language, all zeros if it has no trigrams."""
        table = spark.sparkContext.broadcast(self.log_frequencies)
        return apply_text_udf(
            partial(_log_likelihoods, table=table), "logs array<double>", text
        ).logs


def fit_profiles(labelled_docs: DataFrame) -> LanguageProfiles:
    """Fit profiles by counting the trigrams of each full `text` per lowercased `lang` code, skipping null labels.

    Raises ValueError for more than `MAX_LANGUAGES` distinct labels, because the profiles are broadcast.
    """
    texts = labelled_docs.select(
        lower("lang").alias("lang"), to_valid_utf8("text").alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in texts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} distinct values.")
    partition_counts = texts.mapInArrow(
        partial(_count_trigrams, languages=languages), "cell int, count long"
    )
    totals = (
        partition_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    counts.reshape(-1)[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_frequencies = np.log(counts / counts.sum(axis=1, keepdims=True))
    # Zero out trigrams unseen in every language, or smoothing would favour the language with the smallest sample.
    return LanguageProfiles(
        languages,
        (log_frequencies * (counts > SMOOTHING).any(axis=0)).astype(np.float32),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every trigram in the lowercased texts, and the trigram count per text."""
    lowercased = pc.utf8_lower(texts)
    lengths = byte_lengths(lowercased)
    data = np.pad(utf8_bytes(lowercased), (0, 2)).astype(np.uint32)
    is_trigram_start = np.ones(len(data) - 2, bool)
    for offset in (1, 2):
        is_trigram_start[(np.cumsum(lengths) - offset)[lengths >= offset]] = False
    hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[
        is_trigram_start
    ] * np.uint32(0x9E3779B1)
    return (hashes >> (32 - BUCKET_BITS)).astype(np.intp), np.maximum(lengths - 2, 0)


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) << BUCKET_BITS, np.int64)
    for batch in split_batches(batches):
        buckets, lengths = _hash_trigrams(batch["text"])
        lang_ids = (
            pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
            .to_numpy()
            .astype(np.intp)
        )
        np.add.at(counts, np.repeat(lang_ids << BUCKET_BITS, lengths) | buckets, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_cells.astype(np.int32), "count": counts[nonzero_cells]}
    )


def _log_likelihoods(texts: pa.Array, table: Broadcast) -> dict[str, pa.Array]:
    buckets, lengths = _hash_trigrams(texts)
    scores = [
        row_sums(log_frequencies.take(buckets), lengths, np.float64)
        for log_frequencies in table.value
    ]
    return {"logs": matrix_to_list_array(np.stack(scores, axis=1) / TRIGRAM_OVERLAP)}
