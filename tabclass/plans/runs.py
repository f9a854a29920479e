"""Requested training runs: every row of ``run_specs`` becomes one result row.

Each run cleans the feed (binary labels only, or every numeric label as a
class when ``binary_only`` is false), splits by the run's seed and train
share, fits the named model with the run's settings and evaluates on the
test rows whose label is 0 or 1. A finished run's row is written to its own
folder of the results table in one Spark write; the folder becomes visible
only when the write commits, so a failed run leaves no partial row. On
restart, runs whose row is already in the table are skipped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions.metrics import full_metrics
from tabclass.models.dense_net import net_probability
from tabclass.models.forest import forest_estimator
from tabclass.models.logreg import logreg_estimator, pipeline_fit, positive_probability
from tabclass.operators import cleaning
from tabclass.operators.features import feature_array, label_counts, label_dictionary
from tabclass.operators.sampling import is_train
from tabclass.plans.experiments import materialize, train_dense_net
from tabclass.runtime import commit_part, committed_parts, side_by_side

RESULT_COLUMNS = [
    "run_id", "model", "n_train", "n_test", "tp", "fp", "fn", "tn", "hard_auc", "ranking_auc", "accuracy",
    "log_loss",
]
RESULT_SCHEMA = (
    "model string, n_train long, n_test long, tp long, fp long, fn long, tn long, hard_auc double, "
    "ranking_auc double, accuracy double, log_loss double, run_id long"
)


def _rows_for(card_txns: DataFrame, binary_only: bool) -> DataFrame:
    projected = card_txns.select(KEY, *FEATURES, LABEL)
    if binary_only:
        return cleaning.clean_transactions(projected)
    kept = projected.where(cleaning.features_finite() & F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
    return cleaning.dedupe_txns(kept)


def run_one(spark: SparkSession, spec: dict, rows: DataFrame) -> DataFrame:
    """One result row for one spec over its cleaned rows."""
    seed = int(spec["seed"])
    share = float(spec["train_share"])
    train_mask = is_train(F.col(KEY), share, seed)
    train, test = rows.where(train_mask), rows.where(~train_mask)
    model = spec["model"]
    if model == "dense_net":
        hidden = tuple(spec["hidden_units"] or (128, 64))
        bin_train = train.where(F.col(LABEL).isin(0.0, 1.0))
        net = train_dense_net(
            bin_train, hidden, float(spec["learning_rate"] or 0.001), int(spec["epochs"] or 10),
            int(spec["batch_size"] or 32), seed,
        )
        p = net_probability(spark, net.sizes, net.params, feature_array())
    else:
        labels = label_dictionary(label_counts(rows))
        if model == "logreg":
            est = logreg_estimator(int(spec["max_iter"] or 10))
        elif model == "forest":
            est = forest_estimator(int(spec["num_trees"] or 10), int(spec["max_depth"] or 5), seed)
        else:
            raise ValueError(f"unknown model {model!r}")
        fitted = pipeline_fit(train, labels, est)
        test = fitted.transform(test)
        p = positive_probability(labels) if "1.0" in labels else F.lit(0.0)
    scored = materialize(test.where(F.col(LABEL).isin(0.0, 1.0)).select(F.col(LABEL).alias("y"), p.alias("score")))
    metrics = full_metrics(scored)
    counts = rows.agg(F.count_if(train_mask).cast("long").alias("n_train")).withColumn("_one", F.lit(1))
    row = metrics.withColumn("_one", F.lit(1)).join(counts, "_one")
    return row.select(
        F.lit(int(spec["run_id"])).cast("long").alias("run_id"),
        F.lit(model).alias("model"),
        "n_train",
        F.col("n").alias("n_test"),
        "tp", "fp", "fn", "tn", "hard_auc", "ranking_auc", "accuracy", "log_loss",
    )


def run_spec_experiments(
    spark: SparkSession, run_specs: DataFrame, card_txns: DataFrame, results_dir: str
) -> DataFrame:
    """Run every spec not yet in ``results_dir``; return the results table."""
    done = {int(run_id) for run_id in committed_parts(spark, results_dir, "run_id")}
    specs = [r.asDict() for r in run_specs.orderBy("requested_ts", "run_id").collect()]
    specs = [spec for spec in specs if int(spec["run_id"]) not in done]
    rows = {binary: materialize(_rows_for(card_txns, binary)) for binary in {bool(spec["binary_only"]) for spec in specs}}

    def run(spec: dict) -> None:
        row = run_one(spark, spec, rows[bool(spec["binary_only"])])
        commit_part(row.select(*RESULT_COLUMNS[1:]), results_dir, "run_id", str(int(spec["run_id"])))

    side_by_side(spark, [partial(run, spec) for spec in specs])
    return spark.read.schema(RESULT_SCHEMA).parquet(results_dir).select(*RESULT_COLUMNS)
