"""How far rows lie from the bulk of a table, whatever the units of its columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Correlation matrices with a smaller eigenvalue have columns that follow from the others.
SMALLEST_EIGENVALUE = 1e-12


@dataclass
class Spread:
    """Means and deviations of columns, and the matrix that makes the standardised columns
    uncorrelated with variance 1."""

    columns: list[str]
    means: list[float]
    deviations: list[float]
    whitening: np.ndarray

    def standardised(self) -> list[Column]:
        return _standardised(self.columns, self.means, self.deviations)


def _standardised(columns, means, deviations) -> list[Column]:
    return [((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, m, s in zip(columns, means, deviations)]


def fit_spread(rows: DataFrame, columns: list[str]) -> Spread | None:
    """The spread of ``rows`` (finite values), or None if their covariance matrix has no inverse:
    too few rows, a constant column or one that follows from others. Two passes of aggregates."""
    found = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *(f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))),
    ).first()
    if found["n"] <= len(columns) or any(found[f"min_{c}"] == found[f"max_{c}"] for c in columns):
        return None
    means, deviations = [found[f"mean_{c}"] for c in columns], [found[f"sd_{c}"] for c in columns]
    vectors = VectorAssembler(inputCols=columns, outputCol="_x").transform(rows.select(*_standardised(columns, means, deviations)))
    correlation = Correlation.corr(vectors, "_x").first()[0].toArray()
    if not np.isfinite(correlation).all():
        return None
    eigenvalues, axes = np.linalg.eigh(correlation)
    if eigenvalues[0] < SMALLEST_EIGENVALUE:
        return None
    return Spread(columns, means, deviations, axes / np.sqrt(eigenvalues))


def mahalanobis(spread: Spread) -> Column:
    """Distance of a row from the mean, in standard deviations along the data's own axes."""
    whitening = spread.whitening

    @F.pandas_udf("double")
    def length(standardised):
        import pandas as pd

        if not len(standardised):
            return pd.Series([], dtype="float64")
        return pd.Series(np.sqrt(np.square(np.stack(standardised.to_numpy()) @ whitening).sum(axis=1)))

    return length(F.array(*spread.standardised()))
