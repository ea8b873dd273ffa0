"""Pearson correlations for all column pairs, using pairwise-complete observations.

Spark's correlation matrix can't exclude nulls pairwise, and hundreds of separate `corr` aggregates
are too wide for code generation. Instead, each task reduces its rows to one set of central moments per
pair, and Spark merges them. Only the moments are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loanloom.functions.fragments import literal, quoted

Batches = Iterator[pa.RecordBatch]

_MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_a`, `column_b`, `pair_count` and `correlation` for each pair of `columns`, paired in list order.

    The correlation is null if either column is constant over the pair's rows.
    """
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS c{index}" for index, name in enumerate(columns))
    )
    schema = "a bigint, b bigint, " + ", ".join(f"{name} double" for name in _MOMENTS)
    partials_df = numeric_df.mapInArrow(
        _make_moments_mapper(len(columns)), schema
    ).filter("n > 0")

    pair_window = Window.partitionBy("a", "b")
    for side in "ab":
        overall_mean = F.sum(expr(f"n * mean_{side}")).over(pair_window) / F.sum(
            "n"
        ).over(pair_window)
        partials_df = partials_df.withColumn(
            f"shift_{side}", col(f"mean_{side}") - overall_mean
        )
    moments_df = partials_df.groupBy("a", "b").agg(
        F.sum("n").cast("bigint").alias("pair_count"),
        expr("sum(products + n * shift_a * shift_b) AS products"),
        *(
            expr(
                f"""if(max(squares_{side}) > 0 OR min(mean_{side}) < max(mean_{side}),
                          sqrt(sum(squares_{side} + n * shift_{side} * shift_{side})), NULL) AS spread_{side}"""
            )
            for side in "ab"
        ),
    )

    names_sql = f"array({', '.join(map(literal, columns))})"
    pairs_df = df.sparkSession.sql(f"SELECT posexplode({names_sql}) AS (a, column_a)")
    pairs_df = pairs_df.selectExpr(
        "*", f"posexplode({names_sql}) AS (b, column_b)"
    ).filter("a < b")
    return pairs_df.join(moments_df, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_count, 0) AS pair_count",
        "try_divide(products, spread_a * spread_b) AS correlation",
    )


def _make_moments_mapper(num_columns: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function. It is a closure so that executors don't need this package installed."""
    a_indices, b_indices = np.triu_indices(num_columns, k=1)

    def compute_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
        if not len(x):
            return (0.0,) * len(_MOMENTS)
        # Shifting by the first value makes a constant column's deviations exactly zero.
        dx, dy = x - x[0], y - y[0]
        offset_x, offset_y = dx.mean(), dy.mean()
        dx -= offset_x
        dy -= offset_y
        return len(x), x[0] + offset_x, y[0] + offset_y, dx @ dx, dy @ dy, dx @ dy

    def merge_moments(acc: np.ndarray, partial: np.ndarray) -> np.ndarray:
        n = acc[0] + partial[0]
        weight = partial[0] / np.maximum(n, 1)
        dx, dy = partial[1:3] - acc[1:3]
        correction = acc[0] * weight * np.array([dx * dx, dy * dy, dx * dy])
        return np.vstack(
            [
                n,
                acc[1] + weight * dx,
                acc[2] + weight * dy,
                acc[3:] + partial[3:] + correction,
            ]
        )

    def reduce_batches(batches: Batches) -> Batches:
        acc = np.zeros((len(_MOMENTS), len(a_indices)))
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            valid_masks = [~np.isnan(column) for column in values]
            partial = np.empty_like(acc)
            for index, (a, b) in enumerate(zip(a_indices, b_indices, strict=True)):
                complete_rows = np.flatnonzero(valid_masks[a] & valid_masks[b])
                partial[:, index] = compute_moments(
                    values[a][complete_rows], values[b][complete_rows]
                )
            acc = merge_moments(acc, partial)
        yield pa.record_batch([a_indices, b_indices, *acc], names=["a", "b", *_MOMENTS])

    return reduce_batches
