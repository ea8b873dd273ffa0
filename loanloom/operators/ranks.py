"""Exact ranks and quantiles without sorting a whole column in one task.

A plain window over a column's values uses a single partition. Instead, equal values are counted first, so ties
collapse to one row. The distinct values are then range-partitioned, and each partition is ranked independently,
offset by the total of the preceding partitions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from loanloom.runtime import materialize


def with_ranks(
    counts_df: DataFrame, group_col: str, weight: str = "row_count"
) -> DataFrame:
    """Add `rows_below`, the total weight of the group's smaller values, and `group_rows`, the group's total weight.

    `counts_df` must have one row per group and distinct `value`, with no nulls in `group_col`.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned_df = materialize(
        counts_df.repartitionByRange(group_col, "value").withColumn(
            "_slice", spark_partition_id()
        )
    )

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    offset_window = Window.partitionBy(group_col).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(group_col, "_slice")
        .agg(F.sum(weight).alias("slice_rows"))
        .select(
            group_col,
            "_slice",
            sum_preceding("slice_rows", offset_window).alias("_offset"),
            F.sum("slice_rows").over(Window.partitionBy(group_col)).alias("group_rows"),
        )
    )
    value_window = Window.partitionBy(group_col, "_slice").orderBy("value")
    return (
        partitioned_df.join(offsets_df, [group_col, "_slice"])
        .withColumn("rows_below", col("_offset") + sum_preceding(weight, value_window))
        .drop("_slice", "_offset")
    )


def exact_cut_points(values_df: DataFrame, group_col: str, parts: int) -> DataFrame:
    """Return the exact quantile boundaries, as the array `cuts`, for each group with a non-null `value`.

    For n non-null values, the k-th cut is the value at rank ceiling(k * n / parts), for k from 1 to `parts` - 1.
    """
    counts_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy(group_col, "value")
        .agg(count("*").alias("row_count"))
    )
    rank_conditions = (
        f"(rows_below + row_count) * {parts} >= {k} * group_rows"
        for k in range(1, parts)
    )
    cut_exprs = (
        f"min(value) FILTER (WHERE {condition})" for condition in rank_conditions
    )
    return (
        with_ranks(counts_df, group_col)
        .groupBy(group_col)
        .agg(expr(f"array({', '.join(cut_exprs)}) AS cuts"))
    )


def bucket_index(parts: int) -> Column:
    """Return the zero-based bucket of `value`: the number of `cuts` strictly below it. Null for a null value."""
    return expr(" + ".join(f"int(cuts[{index}] < value)" for index in range(parts - 1)))
