"""All test documents are synthetic, including the junk and toxic examples."""

import random

import pytest

import corpus_pipeline
from loanloom.runtime import run_concurrently, create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)

COLUMNS = "lang string, source string, n_chars long"
FOOTER = "Copyright 2024 by {} and all rights are reserved"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Return a corpus folder and the expected output text by document ID. IDs >= 100 should be filtered out."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    vocabulary = random_text(rng, 300).split()
    benchmark_text = random_text(rng, 25)

    def make_body() -> str:
        return " ".join(rng.choices(vocabulary, k=60))

    clean_texts = {doc_id: make_body() for doc_id in range(100)}
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{FOOTER.format(random_text(rng, 1))}"
        for doc_id in range(9)
    }
    texts |= {doc_id: make_body().replace(" ", "$$$ ") for doc_id in range(100, 130)}
    texts |= {
        doc_id: f"{make_body()} you blithering nincompoop" for doc_id in range(130, 160)
    }
    texts |= {
        160: clean_texts[20],
        161: clean_texts[21].upper(),
        162: f"{make_body()} {benchmark_text.title()}, {make_body()}",
    }
    texts |= dict.fromkeys(range(170, 180), clean_texts[22])
    texts |= {31: f"{clean_texts[31]}\n{clean_texts[30]}"}
    rows = [
        (doc_id, text, "en", f"src{8 + doc_id % 2}", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(not 100 <= doc_id < 130), int(doc_id >= 130))
        for doc_id in range(160)
        if doc_id % 4
    ]
    documents(spark, rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), clean_texts | {0: texts[0]}


def test_pipeline_applies_every_stage(spark, corpus):
    folder, expected = corpus
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert all(
        row.text == expected.get(row.doc_id) and row.n_chars == len(row.text)
        for row in mixed
    )
    assert {row.doc_id for row in mixed} == set(expected)


def test_stages_preserve_columns_of_edge_case_rows(spark, corpus):
    extra_columns = [
        "row",
        "selected",
        "n_lines_dropped",
        "finding",
        "computed",
        "doc_key",
        "a.b",
    ]
    rows = [(*row, None, None, None) for row in make_edge_case_documents()]
    docs = with_conflicting_columns(documents(spark, rows, COLUMNS), extra_columns)
    results = run_concurrently(
        spark, lambda stage: stage[1](spark, docs, corpus[0]), corpus_pipeline.STAGES
    )
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
    input_rows = set(docs.collect())
    for result in results:
        assert {row[: len(docs.columns)] for row in result.collect()} <= input_rows


def test_stages_handle_empty_input(spark, corpus):
    docs = documents(spark, [], COLUMNS)
    counts = run_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, corpus[0]).count(),
        corpus_pipeline.STAGES,
    )
    assert counts == [0] * 5
