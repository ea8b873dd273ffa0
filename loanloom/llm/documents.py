"""Helpers for joining operator results back to their source documents and rows.

Operators work on narrow tables of hashes and only read the text again to apply their results. Results are keyed by
`DOC_KEY_COLUMNS`: the document id plus a hash of the id and text. Rows with a null or duplicate id therefore get
the results for their own text, and rows with the same id and text get the same results.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from loanloom.operators.columns import columns_of_type
from loanloom.operators.joins import hottest, salted_left_join
from loanloom.runtime import materialize

DOC_KEY_COLUMNS = ("doc_id", "doc_key")
MAX_BROADCAST_ROWS = 1_000_000


def doc_id() -> Column:
    return col("doc_id").cast("long")


def doc_key(*extra_cols: str) -> Column:
    """Hash the id, the text and any extra columns that a result depends on."""
    return xxhash64(doc_id(), col("text").cast("string"), isnull("text"), *extra_cols)


def doc_key_exprs(*extra_cols: str) -> list[Column]:
    return [doc_id().alias("doc_id"), doc_key(*extra_cols).alias("doc_key")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate `expr` once, then add or replace the columns that `derive` builds from it."""
    temp_col = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, *extra_cols: str
) -> tuple[DataFrame, str]:
    """Left join `results` to `docs` as a nullable struct column, returning the DataFrame and that column's name.

    `results` must have at most one row per `doc_key_exprs(*extra_cols)` and contain only numbers or numeric arrays.
    With no array columns and at most `MAX_BROADCAST_ROWS` rows, its size is bounded, so it is broadcast to avoid
    shuffling the text. Otherwise a shuffle hash join shuffles the text once and streams it without sorting.
    """
    result_col = unique_column_name(docs, "finding")
    key_col = unique_column_name(docs, "doc_key")
    materialized = materialize(results)
    can_broadcast = (
        not columns_of_type(materialized, ArrayType)
        and materialized.count() <= MAX_BROADCAST_ROWS
    )
    packed = materialized.select(struct("*").alias(result_col)).hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )
    condition = (col(key_col) == col(result_col).doc_key) & doc_id().eqNullSafe(
        col(result_col).doc_id
    )
    # Precompute the hash as a column so that `text` is pruned from the join unless a later step needs it.
    return (
        docs.withColumn(key_col, doc_key(*extra_cols))
        .join(packed, condition, "left")
        .drop(key_col),
        result_col,
    )


def remove_lines(docs: DataFrame, line_numbers: Column) -> DataFrame:
    """Remove the lines at the zero-based `line_numbers` from `text`. A null array leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # Pass the split text as a lambda argument so it is split once. Inside the inner lambda it would be split per line.
    cleaned_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return docs.withColumn(
        "text", when(line_numbers.isNull(), col("text")).otherwise(cleaned_text)
    )


def skew_join_totals(
    df: DataFrame, totals: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join `totals` to `df`, salting hot keys by `spread_by` to spread them across tasks.

    `totals` must have one row per `key`, with the number of matching `df` rows in `count`. It is broadcast if its
    materialized size is small enough.
    """
    materialized = materialize(totals)
    return salted_left_join(
        df, materialized.drop("count"), [key], hottest(materialized, key), spread_by
    )
