"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lower,
    lpad,
    row_number,
    struct,
    to_json,
)

from loanloom.functions.fragments import quoted
from loanloom.llm.arrays import (
    to_list_array,
    positions_in_row,
    parent_row_indices,
    row_starts,
)
from loanloom.llm.documents import DOC_KEY_COLUMNS, doc_key_exprs, join_doc_results
from loanloom.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from loanloom.llm.texts import byte_lengths, apply_text_udf, split_words, utf8_bytes
from loanloom.operators.components import find_connected_components
from loanloom.operators.joins import hottest, salted_left_join
from loanloom.runtime import materialize


@dataclass(frozen=True)
class SimHash:
    """Settings for fingerprinting and comparing documents.

    Attributes:
        shingle_words: Words per shingle. A shorter text is a single shingle; a text with no words has fingerprint zero.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        seed: XXH64 seed for hashing shingles. A shingle is its ASCII-lowercased words joined by spaces.
        page_size: Fingerprints per index page. Does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.page_size < 1
            or not 0 <= self.max_distance < 32
        ):
            raise ValueError(f"Settings out of range: {self}")

    def fingerprints(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Fingerprint each text by a strict bitwise majority vote over its shingle hashes, including duplicates."""
        hashes, counts = self._shingle_hashes(texts)
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(np.float64)
        bin_offsets = parent_row_indices(counts) * 256
        votes = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return {
            "fingerprint": np.packbits(2 * np.hstack(votes) > counts[:, None]).view(
                np.int64
            )
        }

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, lengths = split_words(pc.ascii_lower(texts))
        joined = pc.binary_join(
            to_list_array(words, np.array([len(words)])), pa.scalar(" ", words.type)
        )
        buffer = utf8_bytes(joined).tobytes()
        offsets = np.append(0, np.cumsum(byte_lengths(words) + 1))
        widths = np.minimum(lengths, self.shingle_words)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        starts = np.repeat(row_starts(lengths), counts) + positions_in_row(counts)
        spans = zip(
            memoryview(offsets[starts]),
            memoryview(offsets[starts + np.repeat(widths, counts)] - 1),
            strict=True,
        )
        digest, seed = xxhash.xxh64_intdigest, self.seed
        return (
            np.fromiter(
                (digest(buffer[start:stop], seed) for start, stop in spans),
                np.uint64,
                len(starts),
            ),
            counts,
        )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (the smallest id in its connected component).

    All rows are returned, including duplicates, and other columns are ignored. Texts are not truncated; null and
    empty texts have fingerprint zero and are matched normally. Rows with the same id share their edges. A row with a
    null id adds no edges: it takes the component of an identical fingerprint, or else has a null `component_id`.
    """
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return _assign_components(docs, simhash).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Among rows with the same text and the same (possibly null) id, the one that sorts first as JSON is kept.
    """
    duplicates = (
        _assign_components(docs, simhash)
        .groupBy(*DOC_KEY_COLUMNS, expr("doc_id <=> component_id AS stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    duplicates = materialize(duplicates)
    joined, result_col = join_doc_results(docs, duplicates)
    unique_docs = joined.filter(col(result_col).isNull()).drop(result_col)
    if duplicates.filter("stays").isEmpty():
        return unique_docs
    rank = row_number().over(
        Window.partitionBy(result_col).orderBy(
            to_json(struct(*map(quoted, docs.columns)))
        )
    )
    ranked = joined.filter(col(result_col).stays).withColumn(result_col, rank)
    return unique_docs.union(ranked.filter(col(result_col) == 1).drop(result_col))


def _assign_components(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprint = apply_text_udf(simhash.fingerprints, "fingerprint long").fingerprint
    hashed_docs = materialize(
        docs.select(*doc_key_exprs(), fingerprint.alias("fingerprint"))
    )
    # Index each distinct fingerprint once, under the smallest id that has it.
    entries = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("*").alias("count")
    )
    entries = materialize(entries)
    roots = find_connected_components(
        find_near_duplicate_edges(
            entries.filter("node IS NOT NULL"), simhash.max_distance, simhash.page_size
        )
    )
    groups = entries.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return salted_left_join(
        hashed_docs,
        groups,
        ["fingerprint"],
        hottest(entries, "fingerprint"),
        spread_by="doc_key",
    )
