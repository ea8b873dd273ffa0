"""Per-document text statistics used by the quality rules."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from loanloom.llm.arrays import combine_hashes, distinct, parent_row_indices, row_sums
from loanloom.llm.documents import with_derived_columns
from loanloom.llm.texts import (
    Words,
    byte_lengths,
    apply_text_udf,
    split_lines,
    utf8_bytes,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are rare in prose, and common in markup and spam.
SYMBOLS = b"#*$%&|<>"


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add or replace the following columns, computed on the full text with null treated as empty.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once in the text.
    - `base_failed`: true if there are fewer than `min_words` words, or over `max_repeat_percent` percent are repeated.
    """

    def build_columns(stats: Column) -> dict[str, Column]:
        is_repetitive = 100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
        return {
            **{name: stats[name] for name in STATISTICS},
            "base_failed": (stats.n_words < min_words) | is_repetitive,
        }

    return with_derived_columns(
        docs,
        apply_text_udf(
            _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
        ),
        build_columns,
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    symbol_counts = row_sums(
        is_symbol[utf8_bytes(words.vocabulary)], byte_lengths(words.vocabulary)
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.counts
        ),
        "n_symbols": row_sums(symbol_counts[words.ids], words.counts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, counts = split_lines(texts)
    non_blank = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    line_keys = (
        parent_row_indices(counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    return row_sums(non_blank, counts) - np.bincount(
        distinct(line_keys[non_blank]) // len(lines), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = parent_row_indices(words.counts)
    word_ids = words.ids
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = combine_hashes(
        text_ids[:-2] << 32 | word_ids[:-2], word_ids[1:-1] << 32 | word_ids[2:]
    )[starts]
    repeat_starts = starts[pd.Series(trigram_hashes).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return row_sums(is_repeated, words.counts)
