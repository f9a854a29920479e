"""Logistic regression on Spark ML.

Fitting is Spark ML's distributed L-BFGS: each iteration broadcasts the
coefficients and tree-aggregates one gradient over the cached rows, so only
30 numbers per iteration cross the network. The defaults are those of the
fraud job: no penalty, an intercept, at most ten iterations, unscaled
features (Spark standardises internally, which does not change an
unpenalised optimum).

``fit_logreg_converged`` gives the maximum-likelihood coefficients with
iteratively reweighted least squares (Spark ML's binomial GLM), whose Newton
steps converge quadratically; each step aggregates a 30 x 30 normal matrix.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, LABEL
from tabclass.operators.features import feature_vector_assembler, label_indexer


def logreg_estimator(max_iter: int = 10, label_col: str = "indexedLabel", penalty: float = 0.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=label_col,
        maxIter=max_iter,
        regParam=penalty,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )


def pipeline_fit(train: DataFrame, labels: list[str], estimator) -> PipelineModel:
    """Encode the label, assemble the features, fit ``estimator`` and decode its
    prediction to ``predictedLabel``, as one unit. ``labels`` is the dictionary
    fitted before the split."""
    decode = IndexToString(inputCol="prediction", outputCol="predictedLabel", labels=labels)
    stages = [label_indexer(labels), feature_vector_assembler(), estimator, decode]
    return Pipeline(stages=stages).fit(train)


def positive_probability(labels: list[str], positive: str = "1.0", col: str = "probability") -> Column:
    """Probability of the positive label, read from its dictionary slot; 0
    when the dictionary has no positive label (no fraud was ever seen)."""
    if positive not in labels:
        return F.lit(0.0)
    return vector_to_array(F.col(col))[labels.index(positive)]


def _assembled(train: DataFrame, label: str, features: list[str] | None) -> DataFrame:
    features = features or FEATURES
    return feature_vector_assembler(features).transform(train.select(*features, F.col(label).cast("double").alias("y")))


def fit_logreg(train: DataFrame, max_iter: int = 10, label: str = LABEL, features: list[str] | None = None) -> LogisticRegressionModel:
    """Fit on a 0/1 label column directly (no dictionary)."""
    assembled = _assembled(train, label, features)
    return logreg_estimator(max_iter, "y").fit(assembled)


def fit_logreg_converged(train: DataFrame, label: str = LABEL, tol: float = 1e-12, max_iter: int = 100, features: list[str] | None = None):
    """Maximum-likelihood coefficients (intercept, weights) by IRLS."""
    assembled = _assembled(train, label, features)
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", labelCol="y", featuresCol="features",
        fitIntercept=True, regParam=0.0, maxIter=max_iter, tol=tol,
    )
    model = glm.fit(assembled)
    return float(model.intercept), [float(w) for w in model.coefficients]


def coefficient_rows(spark: SparkSession, intercept: float, weights: list[float]) -> DataFrame:
    """(term, coefficient): the intercept, then one row per feature."""
    rows = [("intercept", float(intercept))] + [(f, float(w)) for f, w in zip(FEATURES, weights)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def weight_rows(spark: SparkSession, model_id: str, intercept: float, weights: list[float]) -> DataFrame:
    """The model in the saved-weights layout: layer 1, unit 0, input -1 for the
    intercept and 0..28 for the features."""
    rows = [(model_id, 1, 0, -1, float(intercept))] + [
        (model_id, 1, 0, i, float(w)) for i, w in enumerate(weights)
    ]
    return spark.createDataFrame(rows, "model_id string, layer int, unit int, input int, weight double")


def linear_probability(intercept: float, weights: list[float], cols: list[str] | None = None) -> Column:
    """sigmoid(b + sum w_i x_i) as a plain column expression (code-generated,
    no Python on the executors)."""
    cols = cols or FEATURES
    z = F.lit(float(intercept))
    for c, w in zip(cols, weights):
        z = z + F.lit(float(w)) * F.col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
