"""K-means using Lloyd's algorithm, with initial centroids supplied by the caller.

MLlib's k-means initialises from a random sample that depends on how the rows are partitioned. Using fixed
initial centroids makes the result reproducible, and never worse than the grouping that they came from.

Each iteration is one scan in which every task sums its rows per cluster. The functions that run in tasks are
closures so that executors don't need this package installed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from loanloom.functions.fragments import quoted

Batches = Iterator[pa.RecordBatch]

MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. Rows are assigned to the nearest of `seeds`; `centres` are the resulting cluster means."""

    columns: Sequence[str]
    seeds: np.ndarray
    centres: np.ndarray

    def assign(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each row's `keep` columns, its assigned `cluster` and its `distance` from that cluster's centroid."""
        keep, centroids = list(keep), self.centres
        read_points = _make_point_reader(self.columns)
        find_nearest = _make_nearest_centroid_finder(self.seeds)

        def assign_batches(batches: Batches) -> Batches:
            for batch in batches:
                points = read_points(batch)
                cluster_ids, _ = find_nearest(points)
                distances = np.linalg.norm(points - centroids[cluster_ids], axis=1)
                columns = [
                    *batch.select(keep).columns,
                    cluster_ids.astype(np.int32),
                    distances,
                ]
                yield pa.record_batch(columns, names=[*keep, "cluster", "distance"])

        schema = (
            StructType([df.schema[name] for name in keep])
            .add("cluster", "integer")
            .add("distance", "double")
        )
        return df.selectExpr(*map(quoted, [*keep, *self.columns])).mapInArrow(
            assign_batches, schema
        )


def fit_clusters(
    df: DataFrame,
    columns: Sequence[str],
    initial_centroids: np.ndarray,
    num_clusters: int,
    tolerance: float = 0.01,
) -> Clusters:
    """Run k-means from `initial_centroids` until the fraction of reassigned rows is at most `tolerance`.

    `df` must not be empty, must have no nulls in `columns` and should be cheap to scan repeatedly. While
    there are fewer than `num_clusters` clusters and any can be split, the row farthest from its centroid seeds another.
    """
    points_df = df.selectExpr(*map(quoted, columns))
    previous_centroids = None
    centroids = initial_centroids
    for _ in range(MAX_ITERATIONS):
        cluster_stats = _summarize_clusters(points_df, centroids, previous_centroids)
        reassigned_fraction = sum(stats.moved for stats in cluster_stats) / sum(
            stats.size for stats in cluster_stats
        )
        if previous_centroids is not None and reassigned_fraction <= tolerance:
            return Clusters(columns, previous_centroids, centroids)

        means = np.array([np.divide(stats.sums, stats.size) for stats in cluster_stats])
        widest_cluster = max(cluster_stats, key=lambda stats: stats.farthest)
        outlier = widest_cluster.farthest.point
        can_split = not np.allclose(
            outlier, centroids[widest_cluster.cluster], rtol=1e-9, atol=0
        )
        if len(cluster_stats) < num_clusters and can_split:
            previous_centroids = None
            centroids = np.vstack([means, outlier])
        else:
            # Dropping an empty cluster renumbers the others, so the next iteration can't count reassignments.
            previous_centroids = (
                centroids if len(cluster_stats) == len(centroids) else None
            )
            centroids = means
    raise RuntimeError(f"The clusters have not settled after {MAX_ITERATIONS} passes.")


def _summarize_clusters(
    points_df: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray | None
) -> list[Row]:
    """Return statistics for each non-empty cluster. `moved` counts rows reassigned since `previous_centroids`."""
    read_points = _make_point_reader(points_df.columns)
    find_nearest = _make_nearest_centroid_finder(centroids)
    find_nearest_previous = _make_nearest_centroid_finder(
        centroids if previous_centroids is None else previous_centroids
    )

    def aggregate_batches(batches: Batches) -> Batches:
        for batch in batches:
            points = read_points(batch)
            cluster_ids, squared_distances = find_nearest(points)
            is_reassigned = cluster_ids != find_nearest_previous(points)[0]
            partial_stats = []
            for cluster_id in np.unique(cluster_ids):
                member_indices = np.flatnonzero(cluster_ids == cluster_id)
                farthest_index = member_indices[
                    squared_distances[member_indices].argmax()
                ]
                partial_stats.append(
                    {
                        "cluster": cluster_id,
                        "size": len(member_indices),
                        "moved": is_reassigned[member_indices].sum(),
                        "sums": points[member_indices].sum(axis=0),
                        "squared": squared_distances[farthest_index],
                        "point": points[farthest_index],
                    }
                )
            yield pa.RecordBatch.from_pylist(partial_stats)

    schema = "cluster bigint, size bigint, moved bigint, sums array<double>, squared double, point array<double>"
    sums_sql = ", ".join(
        f"sum(sums[{index}])" for index in range(len(points_df.columns))
    )
    cluster_stats_df = (
        points_df.mapInArrow(aggregate_batches, schema)
        .groupBy("cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            expr(f"array({sums_sql}) AS sums"),
            expr("max(struct(squared, point)) AS farthest"),
        )
    )
    return sorted(cluster_stats_df.collect())


def _make_point_reader(
    columns: Sequence[str],
) -> Callable[[pa.RecordBatch], np.ndarray]:
    return lambda batch: np.column_stack(
        [batch[name].to_numpy() for name in columns]
    ).astype(float, copy=False)


def _make_nearest_centroid_finder(
    centroids: np.ndarray,
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    def find_nearest(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squared_distances = np.array(
            [np.square(points - centroid).sum(axis=1) for centroid in centroids]
        )
        return squared_distances.argmin(axis=0), squared_distances.min(axis=0)

    return find_nearest
