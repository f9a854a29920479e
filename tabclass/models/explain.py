"""What saved models go by: the features behind a single alert, and those behind a
model's ranking as a whole."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions.metrics import ranking_auc
from tabclass.functions.ordered import with_rank
from tabclass.models.logreg import linear_probability
from tabclass.models.release import checked, model_probability
from tabclass.runtime import run_dir, write_table

UNMIXED = -1
SCORES_PER_TASK = 500_000


def alert_reasons(rows: DataFrame, intercept: float, weights: list[float], reasons: int = 3) -> DataFrame:
    """For each row that a linear model flags, the features that raise its score most
    above the average row's: (txn_id, reason_rank, probability, feature, value,
    contribution). Only features that raise the score are reasons; equal ones come in
    feature order.

    ``rows`` holds each transaction once and is read twice, for the means and for the scores."""
    means = rows.agg(*(F.avg(f).alias(f) for f in FEATURES)).first()
    parts = [
        F.struct(
            (F.lit(-w) * (F.col(f) - F.lit(means[f]))).alias("lowered"), F.lit(i).alias("place"),
            F.lit(f).alias("feature"), F.col(f).alias("value"),
        )
        for i, (f, w) in enumerate(zip(FEATURES, weights))
    ]
    flagged = rows.withColumn("probability", linear_probability(intercept, weights)).where("probability > 0.5")
    raising = F.filter(F.array(*parts), lambda part: part["lowered"] < 0)
    top = flagged.select(KEY, "probability", F.posexplode(F.slice(F.array_sort(raising), 1, reasons)).alias("pos", "part"))
    return top.select(
        KEY, (F.col("pos") + 1).alias("reason_rank"), "probability", "part.feature", "part.value", (-F.col("part.lowered")).alias("contribution")
    )


def with_mixed_features(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """30 versions of every row: as it is (``mixed`` = -1), and for each feature one in which
    this feature's value comes from the row with the next larger key (the last row takes the first one's).

    A task makes the versions of about ``rows_per_task`` rows, however many rows there are."""
    ranked = with_rank(rows, [F.col(KEY)], "place")
    ranked = write_table(ranked, f"{run_dir(rows.sparkSession, 'importance')}/ranked")
    n = max(ranked.count(), 1)
    following = ranked.select(F.pmod(F.col("place") - 1, F.lit(n)).alias("place"), *(F.col(f).alias(f"next_{f}") for f in FEATURES))
    tasks = math.ceil(n / rows_per_task)
    versions = F.explode(F.sequence(F.lit(UNMIXED), F.lit(len(FEATURES) - 1))).alias("mixed")
    both = ranked.repartition(tasks, "place").join(following.repartition(tasks, "place"), "place").select("*", versions)
    return both.select(
        KEY, LABEL, "mixed", *(F.when(F.col("mixed") == i, F.col(f"next_{f}")).otherwise(F.col(f)).alias(f) for i, f in enumerate(FEATURES))
    )


def feature_importance(models: dict[str, DataFrame], clean: DataFrame, decimals: int = 9) -> DataFrame:
    """For each well-formed model with one output and each feature: how well the model ranks
    the fraud of ``clean``, how well it does once the feature is mixed up between rows, and the
    difference. Scores are compared to ``decimals`` places.

    Scores are reduced to distinct levels with their counts before they are ordered."""
    spark = clean.sparkSession
    # One row for each model.
    names = [(r.model_id, r.kind) for r in checked(models).where("ok").orderBy("model_id", "kind").collect()]
    usable = [(m, k, p) for m, k in names if (p := model_probability(models, k, m)) is not None]
    # A model's scores with one feature mixed, or none, are a case. Its number stands for all
    # names, since the scores that are counted and ordered are many times the rows.
    cases = len(FEATURES) + 1
    asked = spark.createDataFrame(
        [(m, k, f, i * cases + UNMIXED, i * cases + j) for i, (m, k, _) in enumerate(usable) for j, f in enumerate(FEATURES)],
        "model_id string, kind string, feature string, whole int, case int",
    )
    name = ["model_id", "kind", "feature"]
    if not usable:
        return asked.selectExpr(*name, "double(null) auc", "double(null) auc_mixed", "double(null) importance")
    versions = with_mixed_features(clean, math.ceil(SCORES_PER_TASK / (cases * len(usable))))
    wide = versions.select("mixed", F.col(LABEL).alias("y"), *(p.alias(f"p{i}") for i, (*_, p) in enumerate(usable)))
    # Whole numbers take fewer bytes in a shuffle than the same scores with decimals.
    scores = [
        F.struct((F.lit(i * cases) + F.col("mixed")).alias("case"), F.rint(F.round(f"p{i}", decimals) * 10.0**decimals).alias("score"))
        for i in range(len(usable))
    ]
    aucs = ranking_auc(wide.select("y", F.inline(F.array(*scores))), ["case"])
    aucs = write_table(aucs, f"{run_dir(spark, 'importance')}/aucs")
    whole = aucs.select(F.col("case").alias("whole"), F.col("ranking_auc").alias("auc"))
    mixed = aucs.select("case", F.col("ranking_auc").alias("auc_mixed"))
    return asked.join(whole, "whole", "left").join(mixed, "case", "left").select(
        *name, "auc", "auc_mixed", (F.col("auc") - F.col("auc_mixed")).alias("importance")
    )
