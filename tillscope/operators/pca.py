"""Principal components of the scaled feature vectors.

The covariance matrix is one aggregation (features x features population
covariances), so only a features-by-features matrix reaches the driver,
where it is diagonalised. Projections are then plain column expressions
with the loadings as literals, evaluated on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Components:
    """Unit eigenvectors by falling eigenvalue (rows), eigenvalues and means."""

    vectors: np.ndarray
    values: np.ndarray
    means: np.ndarray

    @property
    def explained_variance_ratio(self) -> np.ndarray:
        total = float(self.values.sum())
        return self.values / total if total > 0 else np.zeros_like(self.values)


def fit_components(points: DataFrame, dim: int, column: str = "scaled") -> Components:
    """Eigen-decomposition of the population covariance of ``column`` vectors."""
    x = [F.col(column)[i] for i in range(dim)]
    aggs = [F.avg(x[i]).alias(f"m{i}") for i in range(dim)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i, dim)]
    row = points.agg(*aggs).first()
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    means = np.array([row[f"m{i}"] or 0.0 for i in range(dim)])
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order].T
    for v in vectors:
        if v[np.argmax(np.abs(v))] < 0:
            v *= -1.0
    return Components(vectors=vectors, values=values, means=means)


def project(points: DataFrame, comps: Components, n_components: int = 2, column: str = "scaled") -> DataFrame:
    """Add ``pc1 .. pcN``: each centred vector projected on the leading components."""
    dim = comps.means.size
    out = points
    for c in range(n_components):
        expr = F.lit(0.0)
        for i in range(dim):
            expr = expr + (F.col(column)[i] - F.lit(float(comps.means[i]))) * F.lit(float(comps.vectors[c, i]))
        out = out.withColumn(f"pc{c + 1}", expr)
    return out


def explained_variance(spark: SparkSession, comps: Components, n_components: int = 2) -> DataFrame:
    """Share of total variance carried by each leading component."""
    ratio = comps.explained_variance_ratio
    rows = [(c + 1, float(ratio[c])) for c in range(min(n_components, ratio.size))]
    schema = T.StructType(
        [T.StructField("component", T.IntegerType()), T.StructField("explained_variance_ratio", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)
