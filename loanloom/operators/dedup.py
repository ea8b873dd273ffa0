"""Deterministic deduplication: keep one whole row per key, regardless of input order.

The retained row is the first when the non-key columns are sorted ascending with nulls last. Null keys
are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loanloom.functions.fragments import quoted

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the `KEY_HASH` column if it is missing, for use as the leading key in a window or join.

    Spark sorts fastest when the first eight bytes of the leading key differ, but ids tend to share that
    prefix. The original keys follow the hash, so collisions don't affect the result.
    """
    return (
        df
        if KEY_HASH in df.columns
        else df.selectExpr("*", f"xxhash64({_column_list_sql(keys)}) AS {KEY_HASH}")
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    keep_hash: bool = False,
) -> DataFrame:
    """Keep the first row per key by `order_by`, which defaults to all non-key columns in schema order.

    Spark applies the rank limit both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per input task. With `keep_hash`, a subsequent join on `KEY_HASH` and the keys
    needs no additional shuffle.
    """
    if order_by is None:
        order_by = [name for name in df.columns if name not in keys]
    order_sql = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by or keys)
    row_number_sql = f"row_number() OVER (PARTITION BY {KEY_HASH}, {_column_list_sql(keys)} ORDER BY {order_sql}) AS _place"
    deduplicated_df = (
        with_key_hash(df, keys).selectExpr("*", row_number_sql).filter("_place = 1")
    )
    return (
        deduplicated_df.drop("_place")
        if keep_hash
        else deduplicated_df.drop("_place", KEY_HASH)
    )


def to_sortable_struct(columns: Sequence[str]) -> Column:
    """Pack `columns` into a struct whose `min` is the row that `deduplicate_by_key` keeps.

    Streaming queries can aggregate but not rank. Structs sort nulls first, so an is-null flag precedes each field.
    """
    fields = (
        f"{quoted(name)} IS NULL AS _null_{index}, {quoted(name)}"
        for index, name in enumerate(columns)
    )
    return expr(f"struct({', '.join(fields)})")


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))
