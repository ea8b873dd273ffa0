import random

import numpy as np
import pytest

from loanloom.llm import qgram_filter
from loanloom.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    drop_contaminated,
    with_contamination,
)
from loanloom.llm.qgram_filter import PassageIndex
from loanloom.runtime import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def encode_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([ord(char) for char in "".join(texts)], np.uint32), np.array(
        [len(text) for text in texts]
    )


def reference_edit_distance(passage: str, text: str, anywhere: bool = True) -> int:
    """Compute the edit distance using the full dynamic programming table.

    Compare `passage` with the closest substring of `text` if `anywhere` is true, otherwise with the whole text.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    edit_ops = rng.choice([[(0, 1)], [(1, 0)], [(0, 1), (1, 0), (1, 1)]])
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
            edit_ops
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    ("alphabet", "max_hits"),
    [("ab", 500), ("abcd", 1 << 20), ("abcdefghijklmnop🙂", 50)],
)
def test_qgram_filter_finds_all_matches_within_edit_budget(
    monkeypatch, alphabet, max_hits
):
    monkeypatch.setattr(qgram_filter, "MAX_HITS", max_hits)
    rng = random.Random(alphabet)

    def random_string(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    passages = [random_string(length) for length in (12, 25, 40, 60)]
    edit_budgets = [len(passage) // 4 - 1 for passage in passages]
    texts = ["", "a"] + [
        random_string(rng.choice([0, 0, 9]))
        + apply_random_edits(rng, passage, budget + delta, alphabet)
        + random_string(rng.choice([0, 0, 9]))
        for passage, budget in zip(passages, edit_budgets, strict=True)
        for delta in (-2, -1, 0, 0, 0, 0, 1, 2, 3, 5)
    ]
    matches = PassageIndex.build(
        *encode_code_points(passages), np.array(edit_budgets), q=4
    ).search(*encode_code_points(texts))

    min_edits = {}
    for text_idx, passage_idx, edits, start, end in sorted(
        zip(*matches.values(), strict=True), reverse=True
    ):
        assert (
            reference_edit_distance(
                passages[passage_idx], "".join(texts)[start:end], anywhere=False
            )
            <= edits
        )
        min_edits[text_idx, passage_idx] = edits
    distances = {
        (t, p): reference_edit_distance(passages[p], texts[t])
        for t, p in np.ndindex(len(texts), len(passages))
    }
    assert min_edits == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= edit_budgets[pair[1]]
    }


def test_qgram_filter_returns_no_candidates_for_unrelated_text():
    rng = random.Random(1)
    index = PassageIndex.build(
        *encode_code_points([random_text(rng, 30)[:150] for _ in range(200)]),
        np.full(200, 15),
        q=8,
    )
    assert not len(
        index.candidates(
            *encode_code_points([random_text(rng, 2000) for _ in range(10)])
        )[0]
    )


@pytest.mark.parametrize("block_chars", [400, 10**6])
def test_finds_benchmark_matches_with_offsets(spark, block_chars):
    rng = random.Random(2)
    short_item = "Où est " + random_text(rng, 14)
    long_item = random_text(rng, 90)
    null_id_item = random_text(rng, 20)
    long_text = make_edge_case_documents()[3][1]
    rows = [
        (1, f"🙂 said: {short_item}."),
        (2, short_item.upper().replace(" ", ",\n ")),
        (3, short_item[:40] + "qq" + short_item[41:]),
        (4, f"{random_text(rng, 9)} {long_item[150:450]} {random_text(rng, 9)}"),
        (5, f"{long_text} {null_id_item}"),
        (6, short_item[:50]),
        (7, short_item[50:] + " yes"),
        (None, f"{null_id_item} {null_id_item}"),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (10, short_item),
            (10, short_item),
            (11, long_item),
            (None, null_id_item),
            (13, "Yes."),
            (14, None),
            (15, ""),
        ],
    )
    docs_df = documents(spark, [*rows, rows[0], *make_edge_case_documents()])
    matches = find_benchmark_matches(
        docs_df, benchmark_df, MatchConfig(block_chars=block_chars)
    ).collect()
    excerpt = next(match for match in matches if match.doc_id == 4)
    assert (
        rows[3][1][excerpt.start : excerpt.end] in long_item
        and excerpt.end - excerpt.start >= 100
    )
    expected = [
        (1, 10, 0, 8, 8 + len(short_item)),
        (2, 10, 0, 0, len(rows[1][1])),
        (3, 10, 2, 0, len(short_item) + 1),
        (4, 11, 0, excerpt.start, excerpt.end),
        (5, None, 0, len(long_text) + 1, len(rows[4][1])),
        (None, None, 0, 0, len(null_id_item)),
    ]
    assert_same_rows(matches, expected)


def test_finds_excerpts_at_any_start_offset(spark):
    rng = random.Random(4)
    items = [
        (length, random_text(rng, 99).replace(" ", "")[:length])
        for length in (199, 200, 299)
    ]
    excerpts = [
        (length, item[start : start + 100])
        for length, item in items
        for start in range(length - 99)
    ]
    docs_df = documents(
        spark, [(doc_id, f"0 {text} 0") for doc_id, (_, text) in enumerate(excerpts)]
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, items)
    ).select("doc_id", "item_id")
    assert_same_rows(
        matches_df, [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(excerpts)]
    )


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_qgram_filter_finds_all_windows_within_edit_budget(alphabet):
    rng = random.Random(alphabet)
    passages = ["".join(rng.choices(alphabet, k=length)) for length in (24, 31, 47)]
    windows = [
        [passage[start : start + 24] for start in range(len(passage) - 23)]
        for passage in passages
    ]
    texts = [
        "",
        *(
            apply_random_edits(rng, window, rng.randint(2, 7), alphabet)
            for passage_windows in windows
            for window in passage_windows
        ),
    ]
    matches = PassageIndex.build(
        *encode_code_points(passages), np.full(3, 4), q=4, window=24
    ).search(*encode_code_points(texts))

    min_edits = {
        (text_idx, passage_idx): edits
        for text_idx, passage_idx, edits, *_ in sorted(
            zip(*matches.values(), strict=True), reverse=True
        )
    }
    distances = {
        (t, p): min(reference_edit_distance(w, texts[t]) for w in windows[p])
        for t, p in np.ndindex(len(texts), 3)
    }
    assert min_edits == {pair: edits for pair, edits in distances.items() if edits <= 4}


def test_drops_and_flags_only_contaminated_rows(salted):
    item = random_text(random.Random(3), 20)
    extra_columns = ["finding", "item_id", "doc_key", "edits"]
    rows = [*make_edge_case_documents(), (-7, item), (None, item), (8, item), (8, item)]
    docs_df = with_conflicting_columns(documents(salted, rows), extra_columns)
    benchmark_df = make_benchmark_df(salted, [(1, item)])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *extra_columns) for row in make_edge_case_documents()],
    )
    flagged_df = with_contamination(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "n_items", "edits"
    )
    assert_same_rows(
        flagged_df,
        [
            (row[0], *((True, 1, 0) if row[1] == item else (False, 0, None)))
            for row in rows
        ],
    )


def test_empty_tables(spark):
    assert (
        find_benchmark_matches(
            documents(spark, []),
            make_benchmark_df(spark, [(1, "long enough to look for")]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "kept")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
