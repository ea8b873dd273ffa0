"""Union and unpivot helpers that let a single aggregation cover many tables or columns."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import NumericType

from loanloom.functions.fragments import cast_to_string, literal, quoted


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive `expression` so that a later filter on it doesn't evaluate it twice.

    Spark would push the filter below the projection and compute the value in both. It can't push a filter
    through a generator, and this generator yields exactly one row.
    """
    return explode(array(expression))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like `union_all`, but allow column types to differ. Numeric types are widened; other conflicts become strings."""
    types_by_column = defaultdict(set)
    for field in chain.from_iterable(df.schema for df in dfs):
        types_by_column[field.name.lower()].add(
            NumericType if isinstance(field.dataType, NumericType) else field.dataType
        )

    def widen_column(name: str) -> str:
        return (
            f"{cast_to_string(name)} AS {quoted(name)}"
            if len(types_by_column[name.lower()]) > 1
            else quoted(name)
        )

    return union_all(df.selectExpr(*map(widen_column, df.columns)) for df in dfs)


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames, adding a leading `label` column with the name of each row's source table."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "*")
        for name, df in dfs_by_name.items()
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    label: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot `columns` to long format, including nulls. The result has the `keep` columns, `label` and `value`."""
    return df.unpivot(list(map(quoted, keep)), list(map(quoted, columns)), label, value)


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    aggregations: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate many columns in one pass, returning one row per `by` group and column.

    `aggregations` maps each output name to an SQL aggregate with `{column}` as a placeholder for the column.
    The result has `by`, `column_name`, `position` (1-based, in `df`) and one column per aggregation.
    """

    def build_summary_sql(name: str, position: int, column_sql: str) -> str:
        agg_exprs = (
            f"{template.format(column=column_sql)} AS {alias}"
            for alias, template in aggregations.items()
        )
        return f"struct({literal(name)} AS column_name, {position} AS position, {', '.join(agg_exprs)})"

    summaries_sql = ", ".join(
        build_summary_sql(name, df.columns.index(name) + 1, quoted(name))
        for name in columns
    )
    # With no columns the result is empty, but it still needs the right schema.
    array_sql = (
        f"array({summaries_sql})"
        if columns
        else f"array_repeat({build_summary_sql('', 0, 'double(NULL)')}, 0)"
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"{array_sql} AS summaries"))
        .selectExpr(*by, "inline(summaries)")
    )
