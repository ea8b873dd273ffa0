import random
import re
from collections import Counter

from loanloom.llm.line_frequency import LineLimits, strip_frequent_lines
from loanloom.llm.text_statistics import with_text_statistics
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "A", "é🙂", "<b>", "#", " ", " ", " ", "\n", "\r\n", "\xa0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 400))))
        for doc_id in range(200)
    ]
    phrase = random_text(rng, 15)
    rows += [
        (200 + offset, f"{phrase} {random_text(rng, 29 + offset)} {phrase}")
        for offset in (0, 1)
    ] + make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows), ["computed", "n_words"])
    assert_same_rows(
        with_text_statistics(docs),
        [(*row, "computed", *reference_text_stats(row[1])) for row in rows],
    )


def test_lines_are_counted_per_host_and_distinct_document(salted):
    rng = random.Random(2)
    limits = LineLimits(
        max_documents=5,
        max_share=0.3,
        always_allowed=2,
        min_words=4,
        min_share_left=0.5,
    )
    rows, expected = [], []

    def add_document(
        host: str | None,
        n_words: int,
        line: str = "",
        removed: bool = False,
        n_copies: int = 1,
    ) -> None:
        body = random_text(rng, n_words)
        row = len(rows), f"{line}\n\n{body}", host
        n_remaining = n_words + (0 if removed else len(line.split()))
        expected_stats = (
            int(removed),
            n_remaining,
            n_remaining < 4 or n_remaining < 0.5 * (n_words + len(line.split())),
        )
        rows.extend([row] * n_copies)
        expected.extend(
            [(row[0], f"\n{body}" if removed else row[1], host, *expected_stats)]
            * n_copies
        )

    for i in range(12):
        add_document(
            "large",
            3 + i,
            f"Page {i} of {'OUR' if i % 2 else 'our'}  fine site!",
            removed=True,
        )
    for _ in range(5):
        add_document("large", 10, "At the absolute limit")
    for _ in range(30):
        add_document("large", 10)
    for _ in range(3):
        add_document(None, 10, "Above the share of a small host", removed=True)
    for _ in range(2):
        add_document("tiny", 10, "Page 1 of our fine site!", n_copies=4)
    for i in range(6):
        add_document("tables", 10, f"{i} 42")
    add_document("echo", 10, "Again.\n" * 20)

    assert_same_rows(
        strip_frequent_lines(documents(salted, rows, "site string"), "site", limits),
        expected,
    )
    assert sum(row[-1] for row in expected) == 3


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    rows = [
        (*row, site) for row in make_edge_case_documents() for site in ("one", None)
    ]
    extra_columns = ["finding", "host", "hashed", "lines"]
    docs = with_conflicting_columns(
        documents(spark, rows, "site string"), [*extra_columns, "n_lines_removed"]
    )
    expected = [
        (
            *row,
            *extra_columns,
            0,
            len(split_words(row[1])),
            len(split_words(row[1])) < 20,
        )
        for row in rows
    ]
    assert_same_rows(strip_frequent_lines(docs, "site"), expected)


def test_empty_input(spark):
    assert (
        strip_frequent_lines(
            with_text_statistics(documents(spark, [], "site string")), "site"
        ).collect()
        == []
    )
