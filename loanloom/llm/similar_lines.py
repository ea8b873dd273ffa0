"""Similarity join that links each line to the earliest line in its leaf with enough words matching by position.

Uses prefix filtering: two lines that differ in at most d fields must share one of the d + 1 rarest fields of each, so
probing only those misses no matches. See Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning" (2006).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, struct

from loanloom.llm.arrays import (
    chunk_by_size,
    combine_hashes,
    distinct,
    positions_in_row,
    parent_row_indices,
    row_starts,
    row_sums,
)
from loanloom.runtime import materialize

# Leaves with more than PAGE_LINES lines are searched one pair of pages at a time. Neither limit affects results.
PAGE_LINES = 1024
MAX_BUFFERED_FIELDS = 1 << 19


def find_earliest_similar(lines: DataFrame) -> DataFrame:
    """Return each `wording` that is similar to an earlier one, with the earliest match as its `parent`.

    `lines` must have `doc_id`, `leaf`, `fields`, `wording` (the hash of the fields) and `needed` (the minimum number
    of matching fields). Wordings are ordered by their smallest id, nulls first, and then by hash.
    """
    lines = lines.select("leaf", "wording", "needed", "fields", "doc_id")
    large_leaves = _page_counts(lines)
    wordings = lines.join(large_leaves, "leaf", "semi").groupBy(
        "leaf", "wording", "needed", "fields"
    )
    wordings = materialize(wordings.agg(F.min(struct("doc_id")).doc_id.alias("doc_id")))
    paged_lines = (
        wordings.join(_page_counts(wordings), "leaf", "left")
        .fillna({"pages": 1})
        .selectExpr(
            "*",
            "pmod(wording, pages) AS own",
            "explode(sequence(0, pages - 1)) AS other",
        )
        .selectExpr(
            *lines.columns,
            "xxhash64(leaf, least(own, other), greatest(own, other)) AS search",
        )
    )
    keyed_lines = (
        lines.join(large_leaves, "leaf", "anti")
        .withColumn("search", col("leaf"))
        .unionByName(paged_lines)
    )
    return (
        keyed_lines.repartition("search")
        .sortWithinPartitions("search", "doc_id", "wording")
        .mapInArrow(_search_batches, "wording long, doc_id long, parent long")
        .groupBy("wording")
        .agg(F.min(struct("doc_id", "parent")).parent.alias("parent"))
    )


def _page_counts(lines: DataFrame) -> DataFrame:
    pages = ceil(count("*") / PAGE_LINES).alias("pages")
    return materialize(lines.groupBy("leaf").agg(pages).filter("pages > 1"))


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lines in _rebatch_by_search(batches):
        wordings = lines["wording"].to_numpy()
        fields = lines["fields"]
        lengths = pc.list_value_length(fields).to_numpy().astype(np.int64)
        parents = _find_parents(
            lines["search"].to_numpy(),
            fields.flatten().to_numpy(),
            lengths,
            lines["needed"].to_numpy(),
        )
        has_parent = wordings != wordings[parents]
        parent_idx = parents[has_parent]
        yield pa.record_batch(
            {
                "wording": wordings[has_parent],
                "doc_id": lines["doc_id"].take(parent_idx),
                "parent": wordings[parent_idx],
            }
        )


def _rebatch_by_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into size-bounded batches without splitting a `search` key across batches."""
    pending = []
    for batch in batches:
        lines = pa.concat_batches([*pending, batch])
        _, starts, sizes = np.unique(
            lines["search"].to_numpy(), return_index=True, return_counts=True
        )
        field_counts = row_sums(pc.list_value_length(lines["fields"]).to_numpy(), sizes)
        for chunk in chunk_by_size(field_counts[:-1], MAX_BUFFERED_FIELDS):
            yield lines[starts[chunk.start] : starts[chunk.stop]]
        pending = [lines[starts[-1] :]]
    yield from pending


def _find_parents(
    search_keys: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    min_matches: np.ndarray,
) -> np.ndarray:
    """For each line, return the index of the first line with its search key and at least `min_matches` equal fields.

    A line with no earlier match is its own parent.
    """
    line_ids = parent_row_indices(lengths)
    positions = positions_in_row(lengths)
    starts = row_starts(lengths)
    hashes = combine_hashes(search_keys[line_ids], positions, values)
    _, field_ids, support = np.unique(hashes, return_inverse=True, return_counts=True)
    prefix = np.argsort(
        line_ids * (len(lengths) + 1) + support[field_ids], kind="stable"
    )[positions <= (lengths - min_matches)[line_ids]]
    prefix = prefix[support[field_ids[prefix]] > 1]
    field_ids, postings = np.divmod(
        distinct(field_ids[prefix] * len(lengths) + line_ids[prefix]), len(lengths)
    )

    # Scan each posting list in order, stopping at the line's best match so far, so large duplicate groups exit early.
    parents = np.where(
        min_matches > 0,
        np.arange(len(lengths)),
        np.searchsorted(search_keys, search_keys),
    )
    probes = postings
    cursors = np.searchsorted(field_ids, field_ids)
    while (is_earlier := postings[cursors] < parents[probes]).any():
        probes = probes[is_earlier]
        cursors = cursors[is_earlier]
        left_ids, right_ids = np.divmod(
            distinct(probes * len(lengths) + postings[cursors]), len(lengths)
        )
        for chunk in chunk_by_size(lengths[left_ids], MAX_BUFFERED_FIELDS):
            left, right = left_ids[chunk], right_ids[chunk]
            pair_ids = parent_row_indices(lengths[left])
            offsets = positions_in_row(lengths[left])
            is_equal = (
                values[starts[left][pair_ids] + offsets]
                == values[starts[right][pair_ids] + offsets]
            )
            is_similar = row_sums(is_equal, lengths[left]) >= min_matches[left]
            np.minimum.at(parents, left[is_similar], right[is_similar])
        cursors += 1
    return parents
