"""Tests for the jobs on the sample corpus, including query plan properties that matter only at scale."""

import re
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from loanloom.llm import corpus, stages
from loanloom.llm.line_templates import TemplateTree
from loanloom.llm.simhash import SimHash
from loanloom.llm.warc_source import WarcSource
from tests.support import sample_folder


def count_shuffled_text_copies(df: DataFrame) -> int:
    """Count the copies of the text, as a column or inside a packed row, shuffled by the plan's final job."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = " ".join(re.findall(r"\) Exchange\nInput.*", plan))
    return len(re.findall(r"text#|row#", exchange_inputs))


@pytest.mark.parametrize(
    "job", [corpus.quality_rule_verdicts, corpus.quality_grades, corpus.near_duplicates]
)
def test_reports_cover_every_document_without_shuffling_text(spread_out, job):
    report_df = job(spread_out, sample_folder("sf0.001"))
    assert count_shuffled_text_copies(report_df) == 0
    assert sorted(row.doc_id for row in report_df.collect()) == list(range(200))


def test_dropping_lines_shuffles_text_only_once(spread_out):
    sample_dir = sample_folder("sf0.001")
    docs_df = corpus.table(spread_out, sample_dir, "documents")
    assert (
        count_shuffled_text_copies(
            stages.drop_template_lines(spread_out, docs_df, sample_dir)
        )
        == 1
    )


@pytest.mark.parametrize(
    "stage", [stages.keep_one_of_each_group, stages.drop_benchmark_quotes]
)
def test_dropping_few_documents_does_not_shuffle_text(spread_out, stage):
    sample_dir = sample_folder("sf0.001")
    assert (
        count_shuffled_text_copies(
            stage(
                spread_out,
                corpus.table(spread_out, sample_dir, "documents"),
                sample_dir,
            )
        )
        == 0
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(salted):
    sample_dir = sample_folder("sf0.01")
    items = [
        text.upper()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: any(item in doc["text"].upper() for item in items)
        for doc in docs
    }
    report_df = corpus.contamination(salted, sample_dir)
    assert count_shuffled_text_copies(report_df) == 0
    assert {row.doc_id: row.contaminated for row in report_df.collect()} == expected


def test_mixture_matches_domain_weights_without_shuffling_text(spark):
    mixture_df = corpus.training_mixture(spark, sample_folder("sf0.1"))
    assert count_shuffled_text_copies(mixture_df) == 0
    tokens_by_domain = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: 10 * count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(corpus.TARGET_MIXTURE.weights["domain"], abs=0.1)


def test_executor_code_unpickles_without_importing_package():
    pickled_code = cloudpickle.dumps(
        [SimHash().fingerprints, TemplateTree().parse, WarcSource]
    )
    load_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'loanloom' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled_code, check=True, timeout=120
    )
