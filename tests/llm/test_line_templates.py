import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Container
from itertools import pairwise

import pyarrow as pa
import pytest

from loanloom.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from loanloom.llm.simhash import SimHash
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_remove_boilerplate(rows: list[tuple], tree: TemplateTree) -> list[tuple]:
    def extract_fields(line: str) -> list[tuple]:
        words = split_words(line)
        masked = ["" if re.search("[0-9@]|://", word) else word for word in words]
        words = masked if any(masked) else words
        return [
            (len(words), *words[: tree.depth], *field)
            for field in enumerate(["", *words[tree.depth :]])
        ]

    lines = [
        (row, line)
        for row in rows
        for line in (row[1] or "").split("\n")
        if split_words(line)
    ]
    support = Counter(field for _, line in lines for field in extract_fields(line))

    def sort_key(row: tuple, line: str) -> tuple:
        return (
            row[0] is not None,
            row[0],
            tree.parse(pa.array([line]))["lines"][0][0]["wording"].as_py(),
        )

    sorted_lines = [
        (line, set(extract_fields(line)))
        for _, line in sorted(lines, key=lambda entry: sort_key(*entry))
    ]

    def get_template(line: str) -> tuple:
        fields = extract_fields(line)
        length = len(split_words(line))
        min_matches = max(math.ceil(round(tree.similarity * length, 9)) - tree.depth, 0)
        if length > tree.passage_words:
            parent = next(
                other
                for other, other_fields in sorted_lines
                if len(other_fields.intersection(fields)) > min_matches
            )
            return tuple(fields) if parent == line else get_template(parent)
        min_support = sorted((support[field] for field in fields), reverse=True)[
            min_matches
        ]
        return tuple(field for field in fields if support[field] >= min_support)

    docs_by_template = defaultdict(set)
    for row, line in lines:
        docs_by_template[get_template(line)].add(row)

    def is_recurring(line: str, doc_id: int) -> bool:
        ids = [other_id for other_id, _ in docs_by_template[get_template(line)]]
        is_shared_passage = len(split_words(line)) > tree.passage_words and len(ids) > 1
        return len(ids) >= tree.min_documents or (
            is_shared_passage and doc_id != min(ids)
        )

    def get_adjacent_pairs(text: str | None) -> list[tuple]:
        templates = [
            (i, get_template(line))
            for i, line in enumerate((text or "").split("\n"))
            if split_words(line)
        ]
        return [
            ((i, j), (first, second)) for (i, first), (j, second) in pairwise(templates)
        ]

    doc_ids_by_pair = defaultdict(list)
    for doc_id, text in rows:
        for _, pair in get_adjacent_pairs(text):
            doc_ids_by_pair[pair].append(doc_id)

    def clean_document(doc_id: int, text: str | None) -> tuple:
        doc_lines = (text or "").split("\n")
        runs = {i: [i] for i in range(len(doc_lines))}
        for (i, j), pair in get_adjacent_pairs(text):
            if doc_id != min(doc_ids_by_pair[pair]):
                runs[j] += runs.pop(i)
        long_runs = [
            run
            for run in runs.values()
            if sum(len(split_words(doc_lines[i])) for i in run) > tree.passage_words
        ]
        drop_indices = {i for run in long_runs if len(run) > 1 for i in run}
        retained = [
            line
            for i, line in enumerate(doc_lines)
            if not split_words(line)
            or not (i in drop_indices or is_recurring(line, doc_id))
        ]
        return doc_id, text and "\n".join(retained), len(doc_lines) - len(retained)

    return [clean_document(*row) for row in rows]


def make_boilerplate_corpus() -> tuple[list[tuple], list[str]]:
    rng = random.Random(1)
    bodies = [random_text(rng, 25) for _ in range(8)]
    passage = random_text(rng, 60)
    texts = [
        f"Posted by {random_text(rng, 1)} on day {doc_id} under {random_text(rng, 1)}\n{body}\n\n{passage}\n{doc_id} 7 {doc_id}"
        for doc_id, body in enumerate(bodies)
    ]
    return list(enumerate(texts)), [
        f"{body}\n\n{doc_id} 7 {doc_id}" for doc_id, body in enumerate(bodies)
    ]


def replace_words(rng: random.Random, line: str, positions: Container[int]) -> str:
    return " ".join(
        random_text(rng, 1) if i in positions else word
        for i, word in enumerate(line.split())
    )


def test_templates_generalise_names_and_numbers(spark):
    rows, _ = make_boilerplate_corpus()
    passage = rows[0][1].split("\n")[3]
    expected = [("Posted by <*> on day <*> under <*>", 8), (passage, 8)]
    assert_same_rows(recurring_templates(documents(spark, [*rows, rows[0]])), expected)


def test_keep_first_preserves_lines_in_first_document(spark):
    rows, cleaned_texts = make_boilerplate_corpus()
    expected = [
        (0, rows[0][1], 0),
        *((doc_id, cleaned_texts[doc_id], 2) for doc_id in range(1, 8)),
    ]
    assert_same_rows(
        drop_recurring_lines(documents(spark, rows), keep_first=True), expected
    )


def test_passage_shared_by_two_documents_is_kept_only_in_first(spark):
    rng = random.Random(3)
    passage = random_text(rng, 51)
    short_line = random_text(rng, 50)
    unique_text = random_text(rng, 80)
    edited = f"{passage.rpartition(' ')[0]} changed"
    rows = [
        (1, f"{passage}\n{short_line}"),
        (2, f"{short_line}\n{unique_text}\n{unique_text}\n{edited}"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        drop_recurring_lines(docs),
        [(*rows[0], 0), (2, f"{short_line}\n{unique_text}\n{unique_text}", 1)],
    )
    assert_same_rows(
        drop_recurring_lines(docs, TemplateTree(passage_words=None)),
        [(*row, 0) for row in rows],
    )


def test_detects_passage_spanning_multiple_short_lines(spark):
    rng = random.Random(10)
    line_a = random_text(rng, 25)
    line_b = random_text(rng, 25)
    line_c = random_text(rng, 1)
    unique_text = random_text(rng, 9)
    retained = [
        line_b,
        f"{line_a}\n{line_b}\n{line_c}",
        f"{line_c}\n{line_a}\n{line_b}",
    ]
    rows = [
        *enumerate(retained),
        *[(3, f"{unique_text}\n{line_a}\n\n{line_b}\n{line_c}")] * 2,
    ]
    expected = [
        *((*row, 0) for row in enumerate(retained)),
        *[(3, f"{unique_text}\n", 3)] * 2,
    ]
    assert_same_rows(drop_recurring_lines(documents(spark, rows)), expected)


def test_only_variable_positions_become_wildcards(spark):
    rng = random.Random(6)
    lines = [random_text(rng, 38), random_text(rng, 60)]
    positions = range(3, 60, 5)
    rows = [
        (doc_id, "\n".join(replace_words(rng, line, positions) for line in lines))
        for doc_id in range(5)
    ]
    templates = [
        " ".join(
            "<*>" if i in positions else word for i, word in enumerate(line.split())
        )
        for line in lines
    ]
    assert_same_rows(
        recurring_templates(documents(spark, rows)),
        [(template, 5) for template in templates],
    )


@pytest.mark.parametrize("page_lines", [7, 1000])
def test_passages_in_large_leaf_match_down_to_similarity_threshold(
    spark, monkeypatch, page_lines
):
    monkeypatch.setattr("loanloom.llm.similar_lines.PAGE_LINES", page_lines)
    rng = random.Random(7)
    passage = random_text(rng, 60)
    positions = range(2, 60)
    retained = [
        passage,
        *(
            replace_words(rng, passage, rng.sample(positions, n_edits))
            for n_edits in [25, *[50] * 25]
        ),
    ]
    dropped = [
        replace_words(rng, passage, rng.sample(positions, n_edits))
        for n_edits in (1, 6, 24)
    ]
    expected = [
        (doc_id, text, 0) if text in retained else (doc_id, "", 1)
        for doc_id, text in enumerate(retained + dropped)
    ]
    assert_same_rows(
        drop_recurring_lines(documents(spark, list(enumerate(retained + dropped)))),
        expected,
    )


def test_shared_passages_are_kept_in_duplicates_and_dropped_from_other_documents(
    salted,
):
    rng = random.Random(4)
    passage_a = random_text(rng, 60)
    passage_b = random_text(rng, 70)
    passage_c = random_text(rng, 55)
    footer = random_text(rng, 6)
    short_lines = [random_text(rng, 10) for _ in range(16)]
    original = [passage_a, passage_b, *short_lines[:7]]
    cases_by_doc_id = {
        1: (original, []),
        2: (original, []),
        3: ([*original[:6], *short_lines[7:10]], original[:6]),
        4: ([*original[:5], *short_lines[10:14]], original[:5]),
        5: ([passage_c, *short_lines[14:]], []),
        6: ([passage_c], [passage_c]),
    }
    rows = make_edge_case_documents()
    expected = [(*row, 0) for row in make_edge_case_documents()]
    for doc_id in (*cases_by_doc_id, 3, 4):
        lines, dropped_lines = cases_by_doc_id[doc_id]
        rows.append((doc_id, "\n".join([*lines, footer])))
        expected.append(
            (
                doc_id,
                "\n".join(line for line in lines if line not in dropped_lines),
                len(dropped_lines) + 1,
            )
        )

    extra_columns = ["source", "numbers", "trial", "fingerprint"]
    cleaned = drop_recurring_lines(
        with_conflicting_columns(documents(salted, rows), extra_columns),
        copies=SimHash(),
    )
    assert_same_rows(cleaned, [(*row[:2], *extra_columns, row[2]) for row in expected])


def test_near_duplicate_is_compared_with_each_source_after_line_removal(spark):
    rng = random.Random(8)
    shared_text = f"{random_text(rng, 60)}\n{random_text(rng, 70)}"
    body = random_text(rng, 80)
    ending = random_text(rng, 5)
    rows = [
        (1, shared_text),
        (2, f"{shared_text}\n{body}\n{ending}"),
        (3, f"{shared_text}\n{body}\n{ending.upper()}"),
    ]
    expected = [
        (1, shared_text, 0),
        (2, f"{body}\n{ending}", 2),
        (3, f"{body}\n{ending.upper()}", 2),
    ]
    assert_same_rows(
        drop_recurring_lines(documents(spark, rows), copies=SimHash()), expected
    )


def test_exact_duplicates_remain_identical(salted):
    rng = random.Random(9)
    shared_text = random_text(rng, 60)
    body = random_text(rng, 20)
    footer = random_text(rng, 9)
    rows = [
        (0, shared_text),
        *(
            (doc_id, f"{shared_text}\n{body}\n{footer}")
            for doc_id in (1, *range(1, 13))
        ),
    ]
    expected = [
        (0, shared_text, 0),
        *((doc_id, f"{body}\n{footer}", 1) for doc_id, _ in rows[1:]),
    ]
    assert_same_rows(
        drop_recurring_lines(
            documents(salted, rows), keep_first=True, copies=SimHash()
        ),
        expected,
    )


@pytest.mark.parametrize("passage_words", [50, 8])
def test_matches_brute_force_with_skewed_leaf_and_edge_cases(salted, passage_words):
    rng = random.Random(2)
    tree = TemplateTree(min_documents=3, passage_words=passage_words)

    def make_line() -> str:
        small_vocab_line = " ".join(
            rng.choices(
                ["a", "b", "c", "7", "x@y"], [8, 3, 1, 1, 1], k=rng.randint(0, 11)
            )
        )
        return rng.choice(
            [
                small_vocab_line,
                f"It is {random_text(rng, 6)}",
                f"It is {random_text(rng, 1)} who wrote this page too",
            ]
        )

    rows = [
        (doc_id, "\n".join(make_line() for _ in range(6))) for doc_id in range(120)
    ] + make_edge_case_documents()
    rows.append((500, "said again and again\n" * 9))
    expected = reference_remove_boilerplate(rows, tree)
    assert 200 < sum(n_dropped for *_, n_dropped in expected) < 480

    extra_columns = ["finding", "computed", "doc_key", "line", "a.b"]
    docs = with_conflicting_columns(
        documents(salted, rows), [*extra_columns, "n_lines_dropped"]
    )
    assert_same_rows(
        drop_recurring_lines(docs, tree),
        [(*row[:2], *extra_columns, row[2]) for row in expected],
    )


def test_output_can_be_filtered_for_document_with_many_lines(spark):
    rows, _ = make_boilerplate_corpus()
    padding = "\n" * 300_000 + "end"
    cleaned = drop_recurring_lines(documents(spark, [*rows, (9, rows[0][1] + padding)]))
    assert [
        row.n_lines_dropped
        for row in cleaned.filter(cleaned.text.endswith(padding)).collect()
    ] == [4]


def test_duplicates_with_many_lines_are_compared_in_full(spark):
    rng = random.Random(5)
    text = "\n".join(
        [*(random_text(rng, 2) for _ in range(60_000)), random_text(rng, 60)]
    )
    cleaned = drop_recurring_lines(
        documents(spark, [(1, text), (2, text)]), copies=SimHash()
    )
    assert [row.text == text for row in cleaned.collect()] == [True, True]


def test_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
