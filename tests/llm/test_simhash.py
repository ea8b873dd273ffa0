import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from loanloom.llm.gray_index import (
    GrayIndex,
    gray_rank,
    choose_key_masks,
    find_near_duplicate_edges,
)
from loanloom.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from loanloom.runtime import create_small_df
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_fingerprint_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(list(fingerprints), edges)


def flip_random_bits(rng: random.Random, value: int, n_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a chain with some steps just over the Hamming threshold, and unrelated fingerprints."""
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([4, 4, 4, 5])))
    cluster = [flip_random_bits(rng, centre, rng.randint(0, 5)) for _ in range(400)]
    return sorted(
        {0, 15, 2**64 - 1, *cluster, *chain, *(rng.getrandbits(64) for _ in range(200))}
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÄé🙂 \n\t\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5)
)
def test_fingerprints_match_brute_force(texts):
    actual = SimHash().fingerprints(pa.array(texts))["fingerprint"].view(np.uint64)
    assert actual.tolist() == [fingerprint(text) for text in texts]


def test_index_finds_exactly_the_pairs_within_hamming_threshold():
    fingerprints = np.array(make_clustered_fingerprints(), np.uint64)
    pairs = np.concatenate(
        [
            np.stack(batch, axis=1)
            for batch in GrayIndex(fingerprints).search(fingerprints, 4)
        ]
    )
    assert (
        sorted(pairs.tolist())
        == np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
        ).tolist()
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = spark.range(64).select(expr("shiftleft(id DIV 8, 61) | id % 8 AS code"))
    ordered = [
        row.code % 2**64 for row in codes.orderBy(gray_rank(col("code"))).collect()
    ]
    assert ordered[0] == 0
    assert {
        (a ^ b).bit_count() for a, b in zip(ordered, ordered[1:], strict=False)
    } == {1}


@pytest.mark.parametrize(("entries", "keys"), [(10, 5), (10**8, 15), (10**11, 35)])
def test_near_duplicate_fingerprints_share_a_key_at_any_index_size(entries, keys):
    rng = random.Random(4)
    masks = choose_key_masks(entries, 4, 4096)
    assert len(masks) == keys
    assert all(
        any(not mask & diff for mask in masks)
        for diff in (flip_random_bits(rng, 0, 4) for _ in range(3000))
    )


def test_edges_across_small_pages_yield_correct_connected_components(spread_out):
    fingerprints = dict(enumerate(make_clustered_fingerprints()))
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in fingerprints.items()
    ]
    edges = find_near_duplicate_edges(
        create_small_df(spread_out, signed_rows, "fingerprint long, node long"),
        4,
        page_size=16,
    ).collect()
    assert reference_connected_components(
        list(fingerprints), edges
    ) == reference_fingerprint_clusters(fingerprints)


def test_groups_match_brute_force(salted):
    rng = random.Random(5)
    base_words = random_text(rng, 500).split()
    texts = [
        " ".join([*base_words[:i], "CHANGED", *base_words[i + 1 :]])
        for i in range(0, 500, 12)
    ]
    texts += (
        [random_text(rng, 20)] * 30
        + [random_text(rng, size) for size in range(1, 20)]
        + [None, "", " \n"]
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    groups = reference_fingerprint_clusters(fingerprints)
    assert (
        len(
            {
                fingerprints[doc_id]
                for doc_id in range(42)
                if groups[doc_id] == groups[20]
            }
        )
        > 10
    )
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        near_duplicate_groups(documents(salted, list(enumerate(texts)))), expected
    )


def test_deduplication_keeps_one_row_per_group_with_edge_cases(spark):
    rows = make_edge_case_documents()
    extra_columns = ["finding", "fingerprint", "count", "stays", "a.b"]
    duplicates = [(7, rows[5][1].upper()), (None, rows[7][1])]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows + duplicates), extra_columns)
    )
    assert_same_rows(
        deduplicated,
        [(*row, *extra_columns) for row in set(rows) if row[0] not in (-1, -2)],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
