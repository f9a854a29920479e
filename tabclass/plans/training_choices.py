"""Choices to make before a model is trained for production: its settings, how to treat the
rarity of fraud, and how often to train it anew. Models are trained on last month's archive
and tested on the current feed.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import KEY, LABEL
from tabclass.functions.metrics import binary_cross_entropy, full_metrics, ranking_auc
from tabclass.operators.features import label_counts, label_dictionary
from tabclass.operators.sampling import is_drawn
from tabclass.plans.archive import MODELS, SLOWEST_FIRST, archive_and_feed, union
from tabclass.plans.experiments import fit_and_score
from tabclass.runtime import run_dir, side_by_side, write_table

WEEK = 7 * 86_400
FIRST_WEEK = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
VALIDATION_START = dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc)

# For each model the settings to try; the first wins ties.
GRID = {
    "logreg": {f"penalty={p}": {"penalty": float(p)} for p in ("0", "0.001", "0.01", "0.1")},
    "forest": {f"depth={d}": {"max_depth": d} for d in (5, 3, 8)},
    "dense_net": {f"rate={r}": {"lr": float(r)} for r in ("0.001", "0.0003", "0.003")},
}


def _scores(spark, model: str, train: DataFrame, test: DataFrame, seed: int, settings: dict | None = None) -> DataFrame:
    """``fit_and_score``, or null probabilities if the training rows lack a class."""
    labels = label_dictionary(label_counts(train))
    if len(labels) < 2:
        return test.select(KEY, F.col(LABEL).alias("y"), F.lit(None).cast("double").alias("probability"))
    return fit_and_score(spark, model, train, test, labels, seed, settings)


def _auc(scores: DataFrame) -> float | None:
    """The ranking area of one scored table."""
    found = ranking_auc(scores, None, "y", "probability").first()
    return found and found["ranking_auc"]


def tune_models(spark: SparkSession, base_dir: str, validation_start: dt.datetime = VALIDATION_START, seed: int = 42) -> DataFrame:
    """Each model's setting that ranks the archive's last days best after training on the days
    before. Only the chosen settings, trained on the whole archive, meet the feed."""
    archive, feed = archive_and_feed(spark, base_dir, ("event_ts",))
    early = F.col("event_ts") < F.lit(validation_start)
    fitted, held = archive.where(early), archive.where(~early)
    n_fit, n_valid, folder, rows = fitted.count(), held.count(), run_dir(spark, "tune_models"), []
    for model, grid in GRID.items():
        aucs = {
            name: _auc(write_table(_scores(spark, model, fitted, held, seed, settings), f"{folder}/validation/{model}-{i}"))
            for i, (name, settings) in enumerate(grid.items())
        }
        chosen = max(grid, key=lambda name: -1.0 if aucs[name] is None else aucs[name])
        test_auc = _auc(write_table(_scores(spark, model, archive, feed, seed, grid[chosen]), f"{folder}/test/{model}"))
        rows += [(model, name, n_fit, n_valid, aucs[name], name == chosen, test_auc if name == chosen else None) for name in grid]
    return spark.createDataFrame(
        rows, "model string, setting string, n_fit long, n_valid long, valid_auc double, chosen boolean, test_auc double"
    )


def weekly_retraining_backtest(spark: SparkSession, base_dir: str, first_week: dt.datetime = FIRST_WEEK, seed: int = 42) -> DataFrame:
    """Each week of the feed, scored by models trained once on the archive and by models that were
    also trained on what the feed had delivered when the week began."""
    archive, feed = archive_and_feed(spark, base_dir, ("event_ts", "ingest_ts"))
    start = int(first_week.timestamp())
    week = F.floor((F.unix_micros("event_ts") / 1_000_000 - start) / WEEK) * WEEK + start
    # One value for each week of the feed.
    weeks = sorted(r[0] for r in feed.select(week.cast("long")).distinct().collect())
    folder, scored, trained = run_dir(spark, "weekly_retraining"), [], []
    n_archive = archive.count()
    known = {}
    for w in weeks:
        begins = F.timestamp_seconds(F.lit(w))
        known[w] = feed.where((F.col("event_ts") < begins) & (F.col("ingest_ts") < begins))
    n_known = {w: rows.count() for w, rows in known.items()}
    week_of = feed.select(KEY, F.timestamp_seconds(week.cast("long")).alias("week_start"))

    def score_once(model: str) -> DataFrame:
        return write_table(_scores(spark, model, archive, feed, seed).join(week_of, KEY), f"{folder}/{model}/once")

    def score_week(model: str, w: int) -> DataFrame:
        scores = _scores(spark, model, archive.unionByName(known[w]), feed.where(week == w), seed)
        return write_table(scores, f"{folder}/{model}/{w}")

    fits = {}
    for model in SLOWEST_FIRST:  # and the latest week first, as it trains on most rows
        fits |= {(model, w): partial(score_week, model, w) for w in reversed(weeks) if n_known[w]}
        fits[model, None] = partial(score_once, model)
    found = dict(zip(fits, side_by_side(spark, list(fits.values()))))
    for model in MODELS:
        once = found[model, None]
        scored.append(once.select(F.lit(model).alias("model"), F.lit("once").alias("policy"), "week_start", "y", "probability"))
        for w in weeks:
            begins = F.timestamp_seconds(F.lit(w))
            # With nothing to add to the archive, the model is the same.
            scores = found[model, w] if n_known[w] else once.where(F.col("week_start") == begins)
            scored.append(scores.select(F.lit(model).alias("model"), F.lit("weekly").alias("policy"), begins.alias("week_start"), "y", "probability"))
            trained += [(model, "once", w, n_archive), (model, "weekly", w, n_archive + n_known[w])]
    if not weeks:
        return spark.createDataFrame(
            [], "model string, policy string, week_start timestamp, n_train long, n_test long, test_error double, ranking_auc double"
        )
    key = ["model", "policy", "week_start"]
    sizes = spark.createDataFrame(trained, "model string, policy string, week long, n_train long")
    sizes = sizes.withColumn("week_start", F.timestamp_seconds("week"))
    result = full_metrics(union(scored), key, "y", "probability").join(F.broadcast(sizes), key)
    result = result.select(*key, "n_train", F.col("n").alias("n_test"), (1 - F.col("hard_auc")).alias("test_error"), "ranking_auc")
    return write_table(result, f"{folder}/result")


def class_balance_experiment(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each model trained on the archive as it is, with frauds weighted up to the genuine rows, and
    with genuine rows thinned out to the frauds.

    Both treatments make fraud look more frequent than it is. ``fraud_weight`` says how much, and
    ``log_loss`` is that of the probabilities after this is taken back."""
    archive, feed = archive_and_feed(spark, base_dir)
    frauds = F.col(LABEL) == 1.0
    counts = archive.agg(F.count_if(frauds).alias("frauds"), F.count_if(~frauds).alias("genuine")).first()
    schema = "model string, treatment string, n_train long, fraud_weight double"
    results = "n_test long, tp long, fp long, fn long, tn long, test_error double, ranking_auc double, log_loss double"
    if not counts.frauds or not counts.genuine:
        return spark.createDataFrame([], f"{schema}, {results}")
    ratio, n = counts.genuine / counts.frauds, counts.genuine + counts.frauds
    thinned = archive.where(frauds | is_drawn(F.col(KEY), 1 / ratio, seed))
    n_thinned = thinned.count()
    kept = n_thinned - counts.frauds
    treatments = {
        "plain": (archive, {}, n, 1.0),
        "weighted": (archive, {"fraud_weight": ratio}, n, ratio),
        "undersampled": (thinned, {}, n_thinned, counts.genuine / kept if kept else None),
    }
    folder, scored, fits = run_dir(spark, "class_balance"), [], []
    for model in MODELS:
        for treatment, (rows, settings, n_train, fraud_weight) in treatments.items():
            s = F.col("probability")
            true_share = s / (s + (1 - s) * F.lit(fraud_weight).cast("double"))
            scores = _scores(spark, model, rows, feed, seed, settings).select(
                F.lit(model).alias("model"), F.lit(treatment).alias("treatment"), KEY, "y", "probability", true_share.alias("corrected")
            )
            scored.append(write_table(scores, f"{folder}/scores/{model}-{treatment}"))
            fits.append((model, treatment, n_train, fraud_weight))
    key, everything = ["model", "treatment"], union(scored)
    metrics = full_metrics(everything, key, "y", "probability").drop("log_loss")
    losses = binary_cross_entropy(everything, key, "y", "corrected").select(*key, "log_loss")
    counted = [F.coalesce(c, F.lit(0)).alias(name) for c, name in (("n", "n_test"), *((c, c) for c in ("tp", "fp", "fn", "tn")))]
    result = spark.createDataFrame(fits, schema).join(metrics, key, "left").join(losses, key, "left")
    result = result.select(*key, "n_train", "fraud_weight", *counted, (1 - F.col("hard_auc")).alias("test_error"), "ranking_auc", "log_loss")
    return write_table(result, f"{folder}/result")
