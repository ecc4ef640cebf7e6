"""Two principal components of the standardized session features.

The 12 x 12 population covariance is one aggregate pass (78 cross-product
sums); the eigen-decomposition of that small matrix runs on the driver and
the projection is a column expression, so sessions are never collected.
Each eigenvector's sign makes its largest-magnitude entry positive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_axes(z: DataFrame, cols: list[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and the ``k`` leading unit eigenvectors of the population covariance."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}"))
    row = z.agg(*aggs).collect()[0]
    n = row["n"] or 0
    if n == 0:
        return np.zeros(d), np.eye(d)[:k]
    mean = np.array([row[f"s{i}"] for i in range(d)], dtype=float) / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order].T
    for a in axes:
        top = int(np.argmax(np.abs(a)))
        if a[top] < 0:
            a *= -1.0
    return mean, axes


def pca_projection(features_z: DataFrame, cols: list[str]) -> DataFrame:
    """``session_id``, ``pc1``, ``pc2``, ``practice`` and ``total_cost`` per session."""
    mean, axes = principal_axes(features_z, cols)

    def project(axis):
        return sum((F.col(c) - F.lit(float(m))) * F.lit(float(w)) for c, m, w in zip(cols, mean, axis))

    return features_z.select("session_id", project(axes[0]).alias("pc1"), project(axes[1]).alias("pc2"), "practice", "total_cost")
