"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

The index is from Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Fingerprints that are adjacent in Gray order share most of their bits. Each node stores the
masked bit pattern common to its subtree, excluding bits already covered by its ancestors. A search accumulates
the distance as it descends and prunes a subtree as soon as the limit is exceeded.

To distribute the index, each fingerprint is replicated under several blocking keys. Each key is a combination of
bit blocks, chosen so that near-duplicate fingerprints share at least one key. The sorted entries are split into
pages of bounded size, regardless of key skew. Levels above the pages are traversed with Spark joins, and levels
within a page are traversed in a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from loanloom.llm.arrays import to_list_array
from loanloom.runtime import materialize

BITS = 64
FANOUT = 4
PAGE_SIZE = 4096
MAX_FRONTIER = 1 << 16

_PAGE_SCHEMA = (
    "key_mask long, first_key long, last_key long, in_all long, in_any long,"
    " fingerprints array<long>, nodes array<long>"
)


class GrayIndex:
    """Search tree over one page of unsigned fingerprints. Pruning works best when they are in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        self._levels = []
        patterns, masks = fingerprints, np.full(len(fingerprints), ~np.uint64(0))
        while len(patterns) > 1:
            size = len(patterns)
            patterns, masks = (
                np.pad(x, (0, -size % FANOUT), "edge").reshape(-1, FANOUT)
                for x in (patterns, masks)
            )
            shared_bits = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self._levels.insert(0, (patterns, masks & ~shared_bits[:, None], size))
            patterns, masks = patterns[:, 0], shared_bits
        self._levels.insert(0, (patterns[:, None], masks[:, None], 1))

    def search(
        self, queries: np.ndarray, max_distance: int, key_mask: int = 0
    ) -> Iterator[tuple]:
        """Yield matches in bounded batches of (query indices, fingerprint indices).

        A match is within `max_distance` bits of its query and agrees with it on every bit in `key_mask`.
        """
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros(len(queries), np.int64),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            depth, query_idx, node_idx, parent_distances = stack.pop()
            if depth == len(self._levels):
                yield query_idx, node_idx
                continue
            patterns, masks, size = self._levels[depth]
            diff_bits = (patterns[node_idx] ^ queries[query_idx, None]) & masks[
                node_idx
            ]
            distances = parent_distances[:, None] + np.bitwise_count(diff_bits)
            children = node_idx[:, None] * FANOUT + np.arange(patterns.shape[1])
            is_candidate = (
                (distances <= max_distance)
                & (diff_bits & np.uint64(key_mask) == 0)
                & (children < size)
            )
            frontier = (
                query_idx[np.nonzero(is_candidate)[0]],
                children[is_candidate],
                distances[is_candidate],
            )
            for start in range(0, len(frontier[0]), MAX_FRONTIER):
                stack.append(
                    (
                        depth + 1,
                        *(column[start : start + MAX_FRONTIER] for column in frontier),
                    )
                )


def find_near_duplicate_edges(
    entries: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `entries` must be materialized, with one row per distinct `fingerprint` and its `node`. Each page pair emits
    only a spanning forest of its matches, so a large near-duplicate cluster does not produce an edge for every pair.
    """
    pages = materialize(
        _build_pages(
            entries,
            choose_key_masks(entries.count(), max_distance, page_size),
            page_size,
        )
    )
    page_pairs = _candidate_page_pairs(pages, max_distance)
    query_exprs = ["fingerprints AS queries", "nodes AS query_nodes"]
    page_cols = ["key_mask", "fingerprints", "nodes"]
    cross_page = page_pairs.join(
        pages.selectExpr("page AS asking", *query_exprs), "asking"
    ).join(pages, "page")
    searches = pages.selectExpr(*page_cols, *query_exprs).union(
        cross_page.select(*page_cols, "queries", "query_nodes")
    )
    return searches.mapInArrow(
        partial(_search_pages, max_distance=max_distance), "one long, other long"
    )


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in the reflected Gray code, minus 2**63 so that it sorts as a signed long."""
    shifts = lit([1, 2, 4, 8, 16, 32])
    rank = aggregate(
        shifts,
        fingerprint,
        lambda x, n: x.bitwiseXOR(call_function("shiftrightunsigned", x, n)),
    )
    return rank.bitwiseXOR(lit(-(1 << 63)))


def choose_key_masks(n_entries: int, max_distance: int, page_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` bits agree on at least one.

    By the pigeonhole principle, at least `n` of `max_distance + n` blocks are identical. A larger `n` replicates
    each fingerprint more often but gives longer keys. It is increased, up to 3, until the average key fills at most
    a quarter of a page. The choice does not affect which nodes are connected.
    """
    key_blocks = next(
        (
            n
            for n in (1, 2)
            if n_entries <= page_size / 4 * 2 ** (BITS * n / (max_distance + n))
        ),
        3,
    )
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(np.arange(BITS), max_distance + key_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_pages(entries: DataFrame, key_masks: list[int], page_size: int) -> DataFrame:
    sort_cols = ["key_mask", "key", "rank"]
    return (
        entries.select(
            "fingerprint", "node", gray_rank(col("fingerprint")).alias("rank")
        )
        .withColumn("key_mask", explode(lit(key_masks).cast("array<long>")))
        .withColumn("key", expr("fingerprint & key_mask"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA)
        .withColumn("page", monotonically_increasing_id())
    )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs (`asking`, `page`) that share a key and cannot be pruned by their bit patterns.

    Entries are sorted, so a page can only share its first and last key with other pages. A separate tree is built
    over each key's pages, and a pair of subtrees is expanded only if the bits fixed in both differ in at most
    `max_distance` positions.
    """
    position = row_number().over(Window.partitionBy("bucket").orderBy("page")) - 1
    boundary_keys = pages.withColumn(
        "key", explode(array_distinct(array("first_key", "last_key")))
    )
    leaves = boundary_keys.select(
        xxhash64("key_mask", "key").alias("bucket"), "page", "in_all", "in_any"
    )
    leaves = leaves.withColumn("place", position)
    max_position = leaves.agg(F.max("place")).first()[0] or 0
    spans = [1]
    while spans[0] * FANOUT <= max_position:
        spans.insert(0, spans[0] * FANOUT)

    pairs = leaves.filter("place = 1").selectExpr("bucket", "0 AS one", "0 AS other")
    for span in spans:
        fixed_bits = expr(
            "struct(bit_and(in_all) AS ones, ~bit_or(in_any) AS zeros, min(page) AS page) AS fixed"
        )
        groups = leaves.groupBy("bucket", expr(f"place DIV {span} AS number")).agg(
            fixed_bits
        )
        for side in ("one", "other"):
            children = groups.selectExpr(
                "bucket",
                f"number DIV {FANOUT} AS {side}",
                "struct(number, fixed.*) AS child",
            )
            pairs = (
                pairs.join(children, ["bucket", side])
                .withColumn(side, col("child"))
                .drop("child")
            )
        min_distance = expr(
            "bit_count(one.ones & other.zeros | one.zeros & other.ones)"
        )
        pairs = pairs.filter(
            expr("one.number <= other.number") & (min_distance <= max_distance)
        ).selectExpr(
            "bucket",
            "one.page AS asking",
            "other.page",
            "one.number AS one",
            "other.number AS other",
        )
    return pairs.filter("one < other").select("asking", "page")


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_mask, key, fingerprint = (
            batch[name].to_numpy() for name in ("key_mask", "key", "fingerprint")
        )
        starts = np.union1d(
            np.arange(0, len(batch), page_size),
            np.flatnonzero(key_mask[1:] != key_mask[:-1]) + 1,
        )
        sizes = np.diff(starts, append=len(batch))
        yield pa.record_batch(
            {
                "key_mask": key_mask[starts],
                "first_key": key[starts],
                "last_key": key[starts + sizes - 1],
                "in_all": np.bitwise_and.reduceat(fingerprint, starts),
                "in_any": np.bitwise_or.reduceat(fingerprint, starts),
                "fingerprints": to_list_array(fingerprint, sizes),
                "nodes": to_list_array(batch["node"], sizes),
            }
        )


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, key_mask in enumerate(batch["key_mask"].to_numpy().view(np.uint64)):
            fingerprints, nodes, queries, query_nodes = (
                batch[name][row].values.to_numpy()
                for name in ("fingerprints", "nodes", "queries", "query_nodes")
            )
            node_ids, node_indices = np.unique(
                np.concatenate([query_nodes, nodes]), return_inverse=True
            )
            roots = np.arange(len(node_ids))
            index = GrayIndex(fingerprints.view(np.uint64))
            for query_idx, match_idx in index.search(
                queries.view(np.uint64), max_distance, key_mask
            ):
                _union_sets(
                    roots,
                    node_indices[query_idx],
                    node_indices[len(queries) + match_idx],
                )
            has_parent = roots != np.arange(len(node_ids))
            yield pa.record_batch(
                {"one": node_ids[has_parent], "other": node_ids[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every member points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
