"""Joins that Spark doesn't provide: as-of joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    when,
)

from loanloom.feeds import ENTITY_KEY
from loanloom.functions.fragments import quoted
from loanloom.operators.reshape import union_all

# A key with at least this many rows is hot. Only the most frequent are salted; any other hot key then holds
# less than a thousandth of the rows and is joined without salting.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 256


def join_as_of(df: DataFrame, history_dfs: Sequence[DataFrame]) -> DataFrame:
    """Join each row to its customer's latest record in each history table, on or before the row's date.

    Nulls in that record are preserved, and a null id matches nothing. All inputs are unioned into one
    timeline per customer, so there is a single shuffle and no range join. Reduce
    `df` to one row per customer and month first to keep the window partitions small.
    """
    struct_cols = [f"_known_{index}" for index in range(len(history_dfs))]
    event_dfs = [
        _pack_history(history_df, name)
        for history_df, name in zip(history_dfs, struct_cols, strict=True)
    ]
    timeline_df = union_all([df.withColumn("_asked", lit(True)), *event_dfs])
    as_of_window = (
        Window.partitionBy("Customer_ID")
        .orderBy("snapshot_date", asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in struct_cols
            }
        )
        .filter("_asked")
        .selectExpr(*map(quoted, df.columns), *(f"{name}.*" for name in struct_cols))
    )


def hottest(counts: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the most frequent hot values of `key`, up to `MAX_HOT_KEYS`, given each value's `count`."""
    hot_keys_df = counts.filter(col(key).isNotNull() & (col("count") >= min_rows))
    return [
        row[key]
        for row in hot_keys_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: Sequence,
    spread_by: str,
) -> DataFrame:
    """Left join `lookup_df`, which has one row per key, salting hot keys to avoid skew.

    Rows whose first join key is in `hot_keys` are salted with a hash of `spread_by`, and only their
    lookup rows are replicated across the salt buckets. The result is the same as a plain left join.
    """
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), "left")
    num_salts = when(
        col(join_keys[0]).isin(list(hot_keys)), NUM_SALT_BUCKETS
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def _pack_history(history_df: DataFrame, struct_col: str) -> DataFrame:
    fields_sql = ", ".join(
        quoted(column) for column in history_df.columns if column not in ENTITY_KEY
    )
    return history_df.filter("Customer_ID IS NOT NULL").selectExpr(
        *ENTITY_KEY, f"struct({fields_sql}) AS {struct_col}"
    )
