"""Job entry points that run the operators on a corpus folder with production settings.

The folder contains these Parquet tables: `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from loanloom.llm.decontamination import with_contamination
from loanloom.llm.language_id import identify_languages
from loanloom.llm.language_model import fit_language_model, in_fold, score_texts
from loanloom.llm.language_profiles import fit_profiles
from loanloom.llm.line_frequency import strip_frequent_lines
from loanloom.llm.line_templates import drop_recurring_lines
from loanloom.llm.mixing import Mixture, mix_documents
from loanloom.llm.quality_grades import fit_grader, with_grades
from loanloom.llm.simhash import near_duplicate_groups
from loanloom.llm.text_statistics import STATISTICS, with_text_statistics
from loanloom.llm.web_archive import archive_inventory, archive_pages
from loanloom.runtime import create_temp_folder

JUNK, TOXIC, CLEAN = range(3)

# Training on a bad document costs more than dropping a good one, so the threshold is above 0.5.
MIN_CLEAN_PROBABILITY = 0.75

# Target data mixture. Unlisted sources fall into the `web` domain, and unspecified weights default to 1.
DOMAINS = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
TARGET_MIXTURE = Mixture(
    weights={"domain": {"web": 5, "reference": 3, "news": 2}, "lang": {"en": 3}},
    max_epochs=3,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the cleaned `text` and removed line count."""
    return drop_recurring_lines(
        table(spark, folder, "documents").select("doc_id", "text")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language using profiles fitted on the labelled documents."""
    return identify_languages(
        table(spark, folder, "pages"), fit_profiles(table(spark, folder, "documents"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained on six of seven folds, flagging the remaining fold as `held_out`."""
    docs = table(spark, folder, "documents")
    is_held_out = in_fold(2, folds=7)
    scores = score_texts(docs, fit_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and rule-based quality filter result.

    A document is `kept` if it passes the base rules and is not depleted by removing its source's frequent lines.
    """
    docs = with_text_statistics(
        table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    is_kept = expr("NOT base_failed AND NOT depleted AS kept")
    stripped_docs = strip_frequent_lines(docs, host="source")
    return stripped_docs.select(
        "doc_id", *STATISTICS, "base_failed", is_kept, "n_lines_removed", "n_words_left"
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is selected."""
    graded_docs = with_corpus_grades(table(spark, folder, "documents"), folder)
    return graded_docs.select(
        "doc_id", "expected_grade", "tail_probability", col("selected").alias("kept")
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `archive_path` or a temp folder, then read them back and return an inventory."""
    archive_path = archive_path or create_temp_folder(spark, "archive")
    archive_pages(table(spark, folder, "pages"), archive_path)
    return archive_inventory(spark, archive_path)


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and closest benchmark match."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_contamination(docs, table(spark, folder, "benchmark")).drop("text")


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents to the target weights, returning a row for each epoch that includes a document."""
    return mix_to_targets(table(spark, folder, "documents"))


def with_corpus_grades(docs: DataFrame, folder: str) -> DataFrame:
    """Grade `docs` as junk, well-formed but toxic, or clean, using a grader trained on the corpus labels.

    Labels too incomplete to determine a grade are ignored.
    """
    spark = docs.sparkSession
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    labels = table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return with_grades(
        docs,
        fit_grader(table(spark, folder, "documents"), labels),
        CLEAN,
        MIN_CLEAN_PROBABILITY,
    )


def mix_to_targets(
    docs: DataFrame,
    domains: Mapping[str, Sequence[str]] = DOMAINS,
    mixture: Mixture = TARGET_MIXTURE,
) -> DataFrame:
    """Derive each row's `domain` from its source, then apply `mix_documents`."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in domains.items()
    )
    return mix_documents(
        docs.withColumn("domain", coalesce(*domain_cases, lit("web"))), mixture
    )
