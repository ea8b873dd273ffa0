"""Helpers for running NumPy code over full texts in size-bounded batches, and splitting texts into lines and words."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from loanloom.llm.arrays import to_struct_array, chunk_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times larger than the input text. A text over this limit is still processed whole.
SLICE_BYTES = 1 << 20


def to_valid_utf8(text: str | Column) -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    batch_fn: Callable[[pa.Array], Mapping],
    schema: str | StructType,
    text: str | Column = "text",
    filters_pass: bool = False,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF and return a struct column.

    `batch_fn` takes a batch of non-null, valid UTF-8 texts and returns one array per field of `schema`.

    Pushing down a filter on the result would evaluate the UDF twice, so it is marked nondeterministic to block
    predicate pushdown. Set `filters_pass` to allow pushdown.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(**batch_fn(texts[chunk]))
                for chunk in _slice_by_bytes(texts)
            ]
        )

    udf = arrow_udf(apply, schema)
    return (udf if filters_pass else udf.asNondeterministic())(to_valid_utf8(text))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        for chunk in _slice_by_bytes(batch["text"]):
            yield batch[chunk]


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def utf8_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    if not len(strings):
        return np.zeros(0, np.uint8)
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all lines, including blank ones, and the line count per text."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), _list_lengths(lines)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), _list_lengths(words)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded so that expensive operations run once per distinct word.

    Attributes:
        vocabulary: The distinct words.
        ids: Each word's index in `vocabulary`, flattened in text order.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), counts
        )


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    return chunk_by_size(byte_lengths(texts), SLICE_BYTES)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
