"""Saved models in versions: all tables of a version are switched to at once.

A store is a folder with one subfolder for each version, which holds the tables of that
version. A version is written under a name that readers skip and then renamed, which
shared file systems do in one step. So readers see whole versions only, and a release
that stops half-way changes nothing. One release may write to a store at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import KEY, LABEL
from tabclass.functions.metrics import ranking_auc
from tabclass.models import saved
from tabclass.runtime import committed_parts, rename_folder, run_dir, write_table

TABLES = {"layers": "model_weights", "forest": "forest_nodes"}


def newest_version(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    """The tables of the current version by kind of model, or None in an empty store."""
    versions = committed_parts(spark, store, "version")
    return {kind: spark.read.parquet(f"{store}/version={versions[-1]}/{name}") for kind, name in TABLES.items()} if versions else None


def publish(models: dict[str, DataFrame], store: str) -> dict[str, DataFrame]:
    """Make ``models`` (a table for each kind) the store's next version."""
    spark = next(iter(models.values())).sparkSession
    unfinished = f"{store}/_writing-{uuid.uuid4().hex}"
    for kind, rows in models.items():
        rows.write.parquet(f"{unfinished}/{TABLES[kind]}")
    last = committed_parts(spark, store, "version")
    rename_folder(spark, unfinished, f"{store}/version={int(last[-1]) + 1 if last else 1:08d}")
    return newest_version(spark, store)


def checked(models: dict[str, DataFrame]) -> DataFrame:
    """(model_id, kind, ok, n_rows) of every model."""
    counts = [rows.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit(kind)) for kind, rows in models.items()]
    verdicts = saved.saved_model_validate(models["layers"], models["forest"]).select("model_id", "kind", "ok")
    return counts[0].unionByName(counts[1]).join(verdicts, ["model_id", "kind"])


def model_probability(models: dict[str, DataFrame], kind: str, model_id: str) -> F.Column | None:
    """Fraud probability under a well-formed model; None if it has several outputs."""
    if kind == "forest":
        return saved.forest_probability_saved(models[kind], model_id)
    sizes, _ = saved.net_from_weight_rows(models[kind], model_id)
    return saved.net_probability_saved(models[kind], model_id) if sizes[-1] == 1 else None


def version_aucs(clean: DataFrame, versions: dict[str, tuple[dict[str, DataFrame], list[tuple[str, str]]]]) -> DataFrame:
    """(version, model_id, kind, auc): how well each listed model ranks fraud among
    ``clean``. All models of all versions score the rows in one pass."""
    probabilities = [
        (version, model_id, kind, p)
        for version, (models, names) in versions.items()
        for model_id, kind in names
        if (p := model_probability(models, kind, model_id)) is not None
    ]
    if not probabilities:
        return clean.sparkSession.createDataFrame([], "version string, model_id string, kind string, auc double")
    wide = clean.select(F.col(LABEL).alias("y"), *(p.alias(f"p{i}") for i, (*_, p) in enumerate(probabilities)))
    scores = [
        F.struct(F.lit(version).alias("version"), F.lit(model_id).alias("model_id"), F.lit(kind).alias("kind"), F.col(f"p{i}").alias("score"))
        for i, (version, model_id, kind, _) in enumerate(probabilities)
    ]
    long = write_table(wide.select("y", F.inline(F.array(*scores))), f"{run_dir(clean.sparkSession, 'release')}/scores")
    return ranking_auc(long, ["version", "model_id", "kind"]).select("version", "model_id", "kind", F.col("ranking_auc").alias("auc"))


def release_models(store: str, delivered: dict[str, DataFrame], clean: DataFrame) -> DataFrame:
    """Replace saved models by the well-formed ones among ``delivered``, each as a whole.

    Returns one row per model: action ('kept', 'refused', 'replaced' or 'added'), its
    saved rows before and after, and how well the saved version ranks the fraud of
    ``clean`` before and after (null where there is none that can be scored). If the
    release changes no row, no version is written."""
    spark = clean.sparkSession
    before = newest_version(spark, store) or {kind: rows.limit(0) for kind, rows in delivered.items()}
    name = ["model_id", "kind"]
    # A handful of rows, one for each model, that decide what is written.
    report = checked(before).select(*name, F.col("ok").alias("ok_before"), F.col("n_rows").alias("rows_before")).join(
        checked(delivered).select(*name, F.col("ok").alias("ok_new"), F.col("n_rows").alias("rows_new")), name, "full"
    ).collect()
    accepted = {kind: [r.model_id for r in report if r.ok_new and r.kind == kind] for kind in TABLES}
    after = {}
    for kind, rows in before.items():
        new = F.col("model_id").isin(accepted[kind])
        after[kind] = rows.where(~new).unionByName(delivered[kind].select(*rows.columns).where(new))
    if any(not after[kind].exceptAll(before[kind]).isEmpty() or not before[kind].exceptAll(after[kind]).isEmpty() for kind in TABLES):
        publish(after, store)

    aucs = version_aucs(clean, {
        "before": (before, [(r.model_id, r.kind) for r in report if r.ok_before]),
        "new": (delivered, [(r.model_id, r.kind) for r in report if r.ok_new]),
    })
    auc = {(r.version, r.model_id, r.kind): r.auc for r in aucs.collect()}
    rows = []
    for r in report:
        action = "kept" if r.ok_new is None else "refused" if not r.ok_new else "replaced" if r.rows_before else "added"
        old, new = auc.get(("before", r.model_id, r.kind)), auc.get(("new", r.model_id, r.kind))
        n = r.rows_before or 0
        rows.append((r.model_id, r.kind, action, n, r.rows_new if r.ok_new else n, old, new if r.ok_new else old))
    return spark.createDataFrame(rows, "model_id string, kind string, action string, rows_before long, rows_after long, auc_before double, auc_after double")
