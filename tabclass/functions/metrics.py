"""Evaluation metrics of binary scores, as grouped Spark aggregates.

Every metric takes a DataFrame with a 0/1 label column, a score (probability
of the positive class) and optional grouping keys, and returns one row per
group. Threshold metrics are single-pass aggregates with map-side partial
aggregation, so a hot group (one scorer, one merchant) never lands whole in
one task.

The exact ROC area needs the order of the scores. It is computed without
gathering a group: scores are first reduced to distinct levels with their
positive and negative counts; the levels are range-partitioned on
(keys, score) so that every partition holds a contiguous slice of each
group's order; each partition sums its own pairs in one Arrow pass and
reports its totals; and a window over the per-partition totals (one row per
partition and group) supplies the negatives that lie in lower partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.functions.joins import join_small
from tabclass.runtime import run_dir, write_table

CLIP = 1e-7


def _keys(keys: Sequence[str] | None) -> list[str]:
    return list(keys or [])


def clipped(p: Column, eps: float = CLIP) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(y: Column, p: Column, eps: float = CLIP) -> Column:
    """Binary cross-entropy of one row, with ``p`` clipped to [eps, 1 - eps]."""
    pc = clipped(p, eps)
    return -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))


def hard_auc_of(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """ROC area of 0/1 predictions: the balanced accuracy. Null when a class
    is absent."""
    return (F.try_divide(tp.cast("double"), tp + fn) + F.try_divide(tn.cast("double"), tn + fp)) / 2.0


def confusion_aggs(y: Column, pred: Column) -> list[Column]:
    """tp, fp, fn, tn of a 0/1 prediction against a 0/1 label."""
    pos = y == 1.0
    return [
        F.count_if(pos & pred).cast("long").alias("tp"),
        F.count_if(~pos & pred).cast("long").alias("fp"),
        F.count_if(pos & ~pred).cast("long").alias("fn"),
        F.count_if(~pos & ~pred).cast("long").alias("tn"),
    ]


def binary_summary(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    label: str = "y",
    score: str = "score",
    threshold: float = 0.5,
    eps: float = CLIP,
) -> DataFrame:
    """n, tp, fp, fn, tn (prediction = score > threshold), hard_auc, accuracy
    and log_loss per group."""
    y = F.col(label).cast("double")
    pred = F.col(score) > F.lit(threshold)
    agg = df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        *confusion_aggs(y, pred),
        F.avg(log_loss_term(y, F.col(score), eps)).alias("log_loss"),
    )
    return agg.withColumn("hard_auc", hard_auc_of(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))).withColumn(
        "accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n"))
    )


def binary_accuracy(df: DataFrame, keys=None, label="y", score="score", threshold=0.5) -> DataFrame:
    y = F.col(label).cast("double")
    hit = (F.col(score) > F.lit(threshold)) == (y == 1.0)
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(hit.cast("double")).alias("accuracy"),
    )


def binary_cross_entropy(df: DataFrame, keys=None, label="y", score="score", eps=CLIP) -> DataFrame:
    y = F.col(label).cast("double")
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(log_loss_term(y, F.col(score), eps)).alias("log_loss"),
    )


def confusion_at_thresholds(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    label: str = "y",
    score: str = "score",
    thresholds: Sequence[float] = tuple(round(0.1 * i, 1) for i in range(1, 10)),
) -> DataFrame:
    """tp, fp, fn, tn, precision and recall per group and threshold, all
    thresholds in one pass over the rows."""
    y = F.col(label).cast("double")
    pos = y == 1.0
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(pos).alias("_p")]
    for i, t in enumerate(thresholds):
        pred = F.col(score) > F.lit(float(t))
        aggs.append(F.count_if(pos & pred).alias(f"_tp{i}"))
        aggs.append(F.count_if(~pos & pred).alias(f"_fp{i}"))
    wide = df.groupBy(*_keys(keys)).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"_tp{i}").alias("tp"),
                F.col(f"_fp{i}").alias("fp"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = wide.select(*_keys(keys), "_n", "_p", F.explode(rows).alias("r"))
    tp, fp = F.col("r.tp"), F.col("r.fp")
    fn = F.col("_p") - tp
    tn = F.col("_n") - F.col("_p") - fp
    return long.select(
        *_keys(keys),
        F.col("r.threshold").alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"),
        tn.cast("long").alias("tn"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
    )


def score_levels(df: DataFrame, keys=None, label: str = "y", score: str = "score") -> DataFrame:
    """Distinct (keys, score) with their positive and negative counts."""
    y = F.col(label).cast("double")
    return (
        df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
        .groupBy(*_keys(keys), F.col(score).alias("s"))
        .agg(
            F.count_if(y == 1.0).cast("long").alias("pos"),
            F.count_if(y == 0.0).cast("long").alias("neg"),
        )
    )


def _ranged_levels(levels: DataFrame, keys: list[str]) -> DataFrame:
    """Levels range-partitioned on (keys, s) and sorted inside each partition.
    Range bounds come from a sample, so partitions are balanced even when one
    group holds most of the levels."""
    order = [*keys, "s"]
    return levels.repartitionByRange(*order).sortWithinPartitions(*order)


def _level_summary_fn(nkeys: int):
    """Per partition, per group: lowest score, positives, negatives, and the
    pairs won inside the partition (ties count half)."""

    def summarize(batches):
        import numpy as np
        import pandas as pd

        state: dict = {}
        order: list = []
        for pdf in batches:
            if pdf.empty:
                continue
            key_cols = list(pdf.columns[:nkeys])
            groups = pdf.groupby(key_cols, sort=False, dropna=False) if key_cols else [((), pdf)]
            for key, sub in groups:
                key = key if isinstance(key, tuple) else (key,)
                st = state.get(key)
                if st is None:
                    st = [float(sub["s"].iloc[0]), 0, 0, 0.0]
                    state[key] = st
                    order.append(key)
                pos = sub["pos"].to_numpy(dtype=np.float64)
                neg = sub["neg"].to_numpy(dtype=np.float64)
                below = st[2] + np.cumsum(neg) - neg
                st[3] += float(np.dot(pos, below) + 0.5 * np.dot(pos, neg))
                st[1] += int(pos.sum())
                st[2] += int(neg.sum())
        if order:
            out = pd.DataFrame([list(k) + state[k] for k in order])
            yield out

    return summarize


def ranking_auc(df: DataFrame, keys=None, label: str = "y", score: str = "score") -> DataFrame:
    """Exact ROC area per group: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting half. Null when a class
    is absent."""
    keys = _keys(keys)
    levels = score_levels(df, keys, label, score)
    schema = T.StructType(
        [levels.schema[k] for k in keys]
        + [
            T.StructField("lo", T.DoubleType()),
            T.StructField("P", T.LongType()),
            T.StructField("N", T.LongType()),
            T.StructField("inner", T.DoubleType()),
        ]
    )
    parts = _ranged_levels(levels, keys).mapInPandas(_level_summary_fn(len(keys)), schema)
    w = Window.partitionBy(*keys).orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = parts.withColumn("below", F.coalesce(F.sum("N").over(w), F.lit(0)))
    out = with_offset.groupBy(*keys).agg(
        F.sum("P").cast("long").alias("n_pos"),
        F.sum("N").cast("long").alias("n_neg"),
        F.sum(F.col("inner") + F.col("P") * F.col("below").cast("double")).alias("_won"),
    )
    return out.select(
        *keys,
        "n_pos",
        "n_neg",
        F.try_divide(F.col("_won"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("ranking_auc"),
    )


def _roc_fn(nkeys: int):
    """Per partition, with levels from the highest down: positives and negatives
    at or above each level within the partition, then one total row per group.
    Running totals pass from batch to batch, so one batch is held at a time."""

    def curve(batches):
        import pandas as pd
        from pyspark import TaskContext

        part, totals = TaskContext.get().partitionId(), {}
        for pdf in batches:
            if pdf.empty:
                continue
            key_cols = list(pdf.columns[:nkeys])
            groups = pdf.groupby(key_cols, sort=False, dropna=False) if key_cols else [((), pdf)]
            outs = []
            for key, sub in groups:
                before = totals.get(key)
                out = sub[[*key_cols, "s", "pos", "neg"]].copy()
                for name in ("pos", "neg"):
                    out[f"ge_{name}"] = sub[name].cumsum() + (0 if before is None else int(before[f"ge_{name}"].iloc[0]))
                out["part"], out["is_total"] = part, False
                totals[key] = out.iloc[-1:]
                outs.append(out)
            yield pd.concat(outs, ignore_index=True)
        if totals:
            yield pd.concat(totals.values(), ignore_index=True).assign(is_total=True)

    return curve


def _stored_curve(df: DataFrame, keys: list[str], label: str, score: str) -> tuple[DataFrame, DataFrame]:
    """The levels with their counts from the top of their part of the order, and each part's totals."""
    levels = score_levels(df, keys, label, score)
    counts = [T.StructField(c, T.LongType()) for c in ("pos", "neg", "ge_pos", "ge_neg")]
    schema = T.StructType(
        [levels.schema[k] for k in keys]
        + [T.StructField("s", T.DoubleType()), *counts, T.StructField("part", T.IntegerType()), T.StructField("is_total", T.BooleanType())]
    )
    ranged = levels.repartitionByRange(*keys, "s").sortWithinPartitions(*keys, F.col("s").desc())
    curve = ranged.mapInPandas(_roc_fn(len(keys)), schema)
    # Written once: the level rows and the per-partition totals below must
    # come from the same pass, and the curve has one row per distinct score.
    curve = write_table(curve, f"{run_dir(df.sparkSession, 'roc_curve')}/levels")
    return curve.where(~F.col("is_total")), curve.where("is_total").select(*keys, "part", F.col("s").alias("lo"), "ge_pos", "ge_neg")


def _with_part(df: DataFrame, keys: list[str], score: str) -> DataFrame:
    """``df`` with ``part``: which of up to 512 stretches of its group's order a score lies in,
    counted from the lowest. Equal scores share a part.

    Parts hold about as many rows each. Their upper ends are found once and sorted, and a
    score's part is the number of ends below it, found digit by digit to the base 8."""
    group = keys or ["_all"]
    known = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    known = known if keys else known.withColumn("_all", F.lit(0))
    ends = F.array_sort(F.array_distinct(F.percentile_approx(score, [i / 512 for i in range(1, 512)], 1_000)))
    placed = join_small(known, known.groupBy(*group).agg(ends.alias("_ends")), group).withColumn("part", F.lit(0))
    for step in (64, 8, 1):
        below = [F.try_element_at("_ends", F.col("part") + i * step) < F.col(score) for i in range(1, 8)]
        placed = placed.withColumn("part", F.col("part") + sum(F.when(b, step).otherwise(0) for b in below))
    return placed


def _curve(df: DataFrame, keys: list[str], label: str, score: str) -> tuple[DataFrame, DataFrame]:
    """What ``_stored_curve`` returns, from parts that depend on the score alone, so that
    nothing needs to be stored."""
    part = [*keys, "part"]
    levels = score_levels(_with_part(df, keys, score), part, label, score)
    from_top = Window.partitionBy(*part).orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = levels.withColumns({f"ge_{c}": F.sum(c).over(from_top) for c in ("pos", "neg")})
    return rows, levels.groupBy(*part).agg(F.min("s").alias("lo"), F.sum("pos").alias("ge_pos"), F.sum("neg").alias("ge_neg"))


def counts_above(df: DataFrame, keys=None, label: str = "y", score: str = "score", store: bool = True) -> DataFrame:
    """(keys, s, pos, neg, pos_from, neg_from, n_pos, n_neg) at every distinct score
    ``s``: the positives and negatives with this score, with at least this score, and
    in the whole group.

    All levels are written once and read back. Without ``store``, ``df`` is read twice
    instead, which is cheaper if its scores come from a table with many of them in a row."""
    keys = _keys(keys)
    curve, totals = (_stored_curve if store else _curve)(df, keys, label, score)
    above = Window.partitionBy(*keys).orderBy(F.col("lo").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "part",
        F.coalesce(F.sum("ge_pos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("ge_neg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("ge_pos").over(whole).alias("n_pos"),
        F.sum("ge_neg").over(whole).alias("n_neg"),
    )
    rows = curve.join(offsets, [*keys, "part"], "inner")
    reached = [(F.col(f"{c}_above") + F.col(f"ge_{c}")).alias(f"{c}_from") for c in ("pos", "neg")]
    return rows.select(*keys, "s", "pos", "neg", *reached, "n_pos", "n_neg")


def roc_curve(df: DataFrame, keys=None, label: str = "y", score: str = "score", store: bool = True) -> DataFrame:
    """(keys, threshold, tpr, fpr) at every distinct score: the shares of
    positives and negatives scoring at or above the threshold. ``store`` is that of
    ``counts_above``."""
    return counts_above(df, keys, label, score, store).select(
        *_keys(keys),
        F.col("s").alias("threshold"),
        F.try_divide(F.col("pos_from").cast("double"), F.col("n_pos")).alias("tpr"),
        F.try_divide(F.col("neg_from").cast("double"), F.col("n_neg")).alias("fpr"),
    )


def paired_difference(scores: DataFrame, key: str, scorer: str, label: str = "y", score: str = "score") -> DataFrame:
    """For each two scorers that share a ``key``: their ROC areas over the shared rows,
    the difference, its standard error and their quotient (DeLong et al. 1988).

    A positive's placement is the share of negatives below it, and a negative's the share of
    positives above it, ties counting half; the error follows from how much the placements
    under both scorers differ. One pass ranks the rows of all pairs of scorers under both."""
    known = scores.where(F.col(score).isNotNull() & ~F.isnan(score))
    a = known.select(key, F.col(scorer).alias("model_a"), F.col(label).alias("y"), F.col(score).alias("score_a"))
    b = known.select(key, F.col(scorer).alias("model_b"), F.col(score).alias("score_b"))
    both = a.join(b, key).where("model_a < model_b").drop(key)
    both = write_table(both, f"{run_dir(scores.sparkSession, 'paired')}/both")
    pair = ["model_a", "model_b"]
    sides = [F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("s")) for side in "ab"]
    levels = counts_above(both.select(*pair, "y", F.inline(F.array(*sides))), [*pair, "side"], "y", "s")
    for side in "ab":
        placed = levels.where(F.col("side") == side).select(
            *pair,
            F.col("s").alias(f"score_{side}"),
            (1 - F.try_divide(F.col("neg_from") - F.col("neg") / 2, "n_neg")).alias(f"pos_{side}"),
            F.try_divide(F.col("pos_from") - F.col("pos") / 2, "n_pos").alias(f"neg_{side}"),
        )
        both = both.join(placed, [*pair, f"score_{side}"])
    pos, neg = F.col("y") == 1.0, F.col("y") == 0.0
    found = both.groupBy(*pair).agg(
        F.count_if(pos).alias("n_pos"),
        F.count_if(neg).alias("n_neg"),
        F.avg(F.when(pos, F.col("pos_a"))).alias("auc_a"),
        F.avg(F.when(pos, F.col("pos_b"))).alias("auc_b"),
        F.var_samp(F.when(pos, F.col("pos_a") - F.col("pos_b"))).alias("_pos"),
        F.var_samp(F.when(neg, F.col("neg_a") - F.col("neg_b"))).alias("_neg"),
    )
    found = found.withColumns({
        "auc_diff": F.col("auc_a") - F.col("auc_b"),
        "std_error": F.sqrt(F.try_divide("_pos", "n_pos") + F.try_divide("_neg", "n_neg")),
    })
    return found.select(*pair, "n_pos", "n_neg", "auc_a", "auc_b", "auc_diff", "std_error", F.try_divide("auc_diff", "std_error").alias("z"))


def ranking_auc_binned(
    df: DataFrame, keys=None, label: str = "y", score: str = "score", bins: int = 1000, accuracy: int = 20_000
) -> DataFrame:
    """Approximate ROC area per group from at most ``bins`` thresholds.

    Thresholds are per-group approximate quantiles of the score, so every bin
    holds about the same share of rows; pairs inside one bin count as ties.
    Rows are counted into (group, bin) cells in one aggregation: no sort of the
    data. The error is at most half the share of pairs sharing a bin, about
    1/(8 * bins * fraud share * genuine share) for equal-mass bins.
    """
    keys = _keys(keys)
    y = F.col(label).cast("double")
    scored = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    if not keys:
        scored = scored.withColumn("_all", F.lit(0))
        group = ["_all"]
    else:
        group = keys
    probs = [i / bins for i in range(1, bins)]
    edges = scored.groupBy(*group).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(score, probs, accuracy))).alias("edges")
    )
    # One row of at most ``bins`` edges per group; the rows meet their edges
    # through a broadcast (or, for very many groups, a salted join), so a
    # group holding most rows does not land in one task.
    binned = join_small(scored, edges, group, "inner")
    # Bin of a score: the number of edges strictly below it, found by a
    # binary search over the sorted edges in log2(bins) steps.
    binned = binned.withColumn("bin", F.lit(0))
    step = 1
    while step * 2 <= bins:
        step *= 2
    while step >= 1:
        nxt = F.col("bin") + F.lit(step)
        probe = F.try_element_at(F.col("edges"), nxt)
        binned = binned.withColumn(
            "bin", F.when((nxt <= F.size("edges")) & (probe < F.col(score)), nxt).otherwise(F.col("bin"))
        )
        step //= 2
    cells = binned.groupBy(*group, "bin").agg(
        F.count_if(y == 1.0).cast("long").alias("pos"),
        F.count_if(y == 0.0).cast("long").alias("neg"),
    )
    w = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    out = cells.groupBy(*group).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(
            F.col("pos") * F.col("below").cast("double") + 0.5 * F.col("pos") * F.col("neg").cast("double")
        ).alias("_won"),
    )
    return out.select(
        *keys,
        "n_pos",
        "n_neg",
        F.try_divide(F.col("_won"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("ranking_auc_approx"),
    )


def full_metrics(
    df: DataFrame, keys=None, label: str = "y", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """binary_summary joined with the exact ranking AUC, one row per group."""
    keys = _keys(keys)
    if not keys:
        df = df.withColumn("_all", F.lit(0))
    group = keys or ["_all"]
    summary = binary_summary(df, group, label, score, threshold)
    auc = ranking_auc(df, group, label, score).select(*group, "ranking_auc")
    out = summary.join(auc, group, "left")
    return out.drop("_all") if not keys else out
