"""Model fits on 0/1 features, where the right result can be worked out from counts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, LABEL
from tabclass.models.logreg import fit_logreg_converged
from tabclass.plans.archive import ARCHIVE
from tabclass.plans.experiments import experiment_rows, materialize
from tabclass.runtime import run_dir
from tabclass.sources.tables import read_card_txns


def _flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean archive with each feature as 1 where it is above 0, else 0."""
    clean = experiment_rows(read_card_txns(spark, base_dir, ARCHIVE))
    return clean.select(*((F.col(f) > 0).cast("double").alias(f) for f in FEATURES), LABEL)


def logreg_single_feature_log_odds(spark: SparkSession, base_dir: str, feature: str = "V14") -> DataFrame:
    """The coefficients of a logistic regression on one flag beside the log odds that
    they must equal. Both are null where a group lacks a class, as no finite optimum
    exists then."""
    rows = materialize(_flags(spark, base_dir).select(feature, LABEL))
    n = {(r[feature], r[LABEL]): r["count"] for r in rows.groupBy(feature, LABEL).count().collect()}
    schema = "term string, coefficient double, log_odds double"
    if len(n) < 4:
        return spark.createDataFrame([("intercept", None, None), ("x", None, None)], schema)
    odds = spark.createDataFrame([(float(n[x, 1.0]), float(n[x, 0.0])) for x in (0.0, 1.0)], "fraud double, genuine double")
    base, other = (r.log_odds for r in odds.select(F.log(F.col("fraud") / F.col("genuine")).alias("log_odds")).collect())
    intercept, (weight,) = fit_logreg_converged(rows, features=[feature])
    return spark.createDataFrame([("intercept", intercept, base), ("x", weight, other - base)], schema)


def forest_depth1_closed_form(spark: SparkSession, base_dir: str, num_trees: int = 10) -> DataFrame:
    """The split, its Gini gain and the fraud shares on both sides of it for each tree of a
    forest that sees all rows and all flags. Without a gain there is no split, and both
    shares are the overall one.

    A classifier joins leaves that predict the same class, as both sides mostly do where
    fraud is rare. A regression forest keeps them; on labels 0 and 1 its variance is half
    the Gini impurity, so it makes the same splits, and its leaves predict the shares."""
    rows = materialize(_flags(spark, base_dir))
    if rows.isEmpty():
        return spark.createDataFrame([], "tree int, feature string, gain double, share_0 double, share_1 double")
    forest = RandomForestRegressor(labelCol=LABEL, numTrees=num_trees, maxDepth=1, featureSubsetStrategy="all", bootstrap=False)
    path = f"{run_dir(spark, 'forest_depth1')}/model"
    forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)).save(path)
    nodes = spark.read.parquet(f"{path}/data").select(F.col("treeID").cast("int").alias("tree"), "nodeData.*")
    shares = nodes.select("tree", F.col("id").alias("child"), "prediction")
    root = nodes.where("id = 0").select("tree", "leftChild", "rightChild", F.col("prediction").alias("whole"), "gain", "split.featureIndex")
    split = F.col("leftChild") >= 0
    for side, name in (("leftChild", "share_0"), ("rightChild", "share_1")):
        root = root.join(shares.select("tree", F.col("child").alias(side), F.col("prediction").alias(name)), ["tree", side], "left")
    return root.select(
        "tree", F.when(split, F.get(F.array(*map(F.lit, FEATURES)), F.col("featureIndex"))).alias("feature"), F.when(split, 2 * F.col("gain")).alias("gain"),
        F.coalesce("share_0", "whole").alias("share_0"), F.coalesce("share_1", "whole").alias("share_1"),
    )
