"""Pipeline stages that wrap the operators. Each takes (spark, docs, folder), where `folder` is a corpus directory.

Every stage except `mix_sources` returns exactly the columns of `docs`, including extra columns of any name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from loanloom.llm.corpus import mix_to_targets, table, with_corpus_grades
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.line_templates import drop_recurring_lines
from loanloom.llm.simhash import SimHash, drop_near_duplicates
from loanloom.llm.texts import WORD_PATTERN

# Shared by both stages so that line deduplication exempts only what the near-duplicate stage will remove.
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=4, max_distance=4)


def keep_well_graded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the corpus labels rates as junk or toxic.

    Nothing is dropped if there are no labels. Each row is scored independently on its full text, with null treated
    as empty.
    """
    return _apply_preserving_columns(
        docs, lambda df: with_corpus_grades(df, folder).filter("selected")
    )


def drop_template_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them, and update `n_chars`.

    Exact duplicates stay identical. A near-duplicate keeps passages shared with its source only if the next stage
    will then match the two. Documents that lose all their words are dropped. Rows with no lines removed, including
    null and empty texts, are unchanged, and duplicate rows get the same result.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = col("n_lines_dropped") == 0
        deduplicated = drop_recurring_lines(
            df, keep_first=True, copies=NEAR_DUPLICATE_SIMHASH
        )
        filtered = deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        if "n_chars" not in docs.columns:
            return filtered
        return filtered.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )

    return _apply_preserving_columns(docs, deduplicate_lines)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep a single row with the smallest id per near-duplicate group. All texts with no words form one group."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMHASH)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows that quote the corpus benchmark anywhere in their text. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample to the target mixture weights, adding or replacing `domain`, `n_tokens`, `epoch` and `draw`.

    Texts with no words are excluded, a null language or source gets its own node, and duplicate rows get the same
    result.
    """
    return mix_to_targets(docs)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return the columns of `docs`, temporarily renaming unused ones to avoid collisions."""
    names = [
        name if name in ("doc_id", "text", "n_chars") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*names)).select(names).toDF(*docs.columns)
