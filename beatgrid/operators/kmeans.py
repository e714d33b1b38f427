"""K-means clustering that iterates until cluster assignments converge.

MLlib's implementation may stop early or return fewer clusters than requested. This one guarantees that no cluster
is empty and that every vector is assigned to its nearest centroid. Only centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.functions.geometry import array_sum, double

# Centroid shifts below this are floating-point noise caused by summation order.
_CONVERGENCE_TOLERANCE = 1e-12


def kmeans(df: DataFrame, vector_col: str, num_clusters: int) -> DataFrame:
    """Add each row's 1-based `cluster` and its `distance` to the centroid. `df` is scanned repeatedly.

    The result has fewer than `num_clusters` clusters only if there are fewer distinct vectors.
    """
    centroids: list[Sequence[float]] = []
    while True:
        # Seed initial centroids, and reseed empty clusters, with the vector farthest from all current centroids.
        while len(centroids) < num_clusters:
            farthest = (
                _assign_clusters(df, vector_col, centroids)
                .orderBy(F.desc("distance"), vector_col)
                .first()
            )
            if farthest is None or farthest.distance == 0:
                return _assign_clusters(df, vector_col, centroids)
            centroids.append(farthest[vector_col])
        centroid_expr = f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(len(centroids[0])))})"
        new_centroids = [
            row[1]
            for row in sorted(
                _assign_clusters(df, vector_col, centroids)
                .groupBy("cluster")
                .agg(*exprs(centroid_expr))
                .collect()
            )
        ]
        if len(new_centroids) == num_clusters and np.allclose(
            new_centroids,
            centroids,
            rtol=_CONVERGENCE_TOLERANCE,
            atol=_CONVERGENCE_TOLERANCE,
        ):
            return _assign_clusters(df, vector_col, centroids)
        centroids = new_centroids


def _assign_clusters(
    df: DataFrame, vector_col: str, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    centroid_literals = ", ".join(
        f"array({', '.join(map(double, centroid))})" for centroid in centroids
    )
    distance = f"sqrt({array_sum(f'zip_with({vector_col}, mean, (a, b) -> (a - b) * (a - b))')})"
    distances = f"transform(CAST(array({centroid_literals}) AS array<array<double>>), mean -> {distance}) AS _distances"
    return df.selectExpr("*", distances).selectExpr(
        "* EXCEPT (_distances)",
        "int(array_position(_distances, array_min(_distances))) AS cluster",
        "array_min(_distances) AS distance",
    )
