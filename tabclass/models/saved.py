"""Saved models: scoring with them and checking them.

Saved logistic and dense-network models live in a long weights table
(model_id, layer, unit, input, weight; input -1 is a bias). Saved forests live
in a node table. A model is a handful of parameters whatever the data size,
so its rows are read once on the driver and turned into a scoring
expression: a linear model becomes a code-generated column expression, a
forest a nested CASE per tree, and a network a pandas UDF with broadcast
weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.columns import FEATURES
from tabclass.models.dense_net import net_from_weight_rows, net_probability
from tabclass.models.forest import forest_probability
from tabclass.models.logreg import linear_probability
from tabclass.operators.features import feature_array

N_FEATURES = len(FEATURES)
MAX_TREE_DEPTH = 5


def linear_weights_saved(weights: DataFrame, model_id: str) -> tuple[float, list[float]]:
    """(intercept, weight of each feature) of a one-layer, one-unit saved model."""
    rows = (
        weights.where((F.col("model_id") == model_id) & (F.col("layer") == 1) & (F.col("unit") == 0))
        .select("input", "weight")
        .collect()
    )
    if not rows:
        raise ValueError(f"no linear model named {model_id!r}")
    by_input = {int(r["input"]): float(r["weight"]) for r in rows}
    return by_input.get(-1, 0.0), [by_input.get(i, 0.0) for i in range(N_FEATURES)]


def logreg_probability_saved(weights: DataFrame, model_id: str) -> Column:
    """sigmoid(bias + sum w_i x_i) of a one-layer, one-unit saved model."""
    return linear_probability(*linear_weights_saved(weights, model_id))


def net_probability_saved(weights: DataFrame, model_id: str) -> Column:
    sizes, params = net_from_weight_rows(weights, model_id)
    return net_probability(weights.sparkSession, sizes, params, feature_array())


def forest_probability_saved(nodes: DataFrame, model_id: str) -> Column:
    return forest_probability(nodes, model_id)


def scored(rows: DataFrame, probability: Column, keep: list[str] | None = None) -> DataFrame:
    """(keep..., probability, prediction) with prediction = probability > 0.5."""
    keep = keep or ["txn_id"]
    return rows.select(*keep, probability.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    )


def validate_layer_models(weights: DataFrame) -> DataFrame:
    """One row per model in the weights table: parameter count against the
    count its layer sizes imply, and whether any (layer, unit, input) is
    missing. Everything is computed with aggregates over the table."""
    w = weights.dropDuplicates(["model_id", "layer", "unit", "input"])
    layers = w.groupBy("model_id", "layer").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.max("unit") + 1).alias("units"),
        F.countDistinct("unit").alias("distinct_units"),
        F.min("input").alias("min_input"),
        F.max("input").alias("max_input"),
        F.count_if(F.col("weight").isNull() | F.isnan("weight")).alias("bad_weights"),
    )
    order = Window.partitionBy("model_id").orderBy("layer")
    layers = layers.withColumn("prev_units", F.lag("units").over(order)).withColumn(
        "pos", F.row_number().over(order)
    )
    layers = layers.withColumn(
        "inputs", F.when(F.col("pos") == 1, F.lit(N_FEATURES)).otherwise(F.col("prev_units"))
    ).withColumn("expected", F.col("units") * (F.col("inputs") + 1))
    per_model = layers.groupBy("model_id").agg(
        F.sum("rows").cast("long").alias("n_params"),
        F.sum("expected").cast("long").alias("expected_params"),
        F.max(F.col("layer") != F.col("pos")).alias("layer_gap"),
        F.max((F.col("distinct_units") != F.col("units")) | (F.col("rows") != F.col("expected"))).alias(
            "missing"
        ),
        F.max((F.col("min_input") < -1) | (F.col("max_input") >= F.col("inputs"))).alias("bad_input"),
        F.sum("bad_weights").alias("bad_weights"),
    )
    problem = (
        F.when(F.col("layer_gap"), "layers are not numbered 1..L")
        .when(F.col("bad_input"), "an input index is out of range")
        .when(F.col("n_params") != F.col("expected_params"), "parameter count differs from the layer sizes")
        .when(F.col("missing"), "a (layer, unit, input) is missing")
        .when(F.col("bad_weights") > 0, "a weight is null or NaN")
    )
    return per_model.select(
        "model_id",
        F.lit("layers").alias("kind"),
        "n_params",
        "expected_params",
        problem.isNull().alias("ok"),
        problem.alias("problems"),
    )


def validate_forests(nodes: DataFrame, max_depth: int = MAX_TREE_DEPTH) -> DataFrame:
    """One row per forest: node count and the first failed structural test.

    Depth is found by following child links level by level with joins (at
    most ``max_depth + 1`` rounds over the node table)."""
    n = nodes.dropDuplicates(["model_id", "tree", "node"])
    inner = F.col("feature").isNotNull() | F.col("left_child").isNotNull() | F.col("right_child").isNotNull()
    n = n.withColumn("inner", inner)
    kids = n.where("inner").select(
        "model_id", "tree", F.explode(F.array("left_child", "right_child")).alias("child")
    )
    known = n.select("model_id", "tree", F.col("node").alias("child"), F.lit(True).alias("found"))
    child_missing = (
        kids.join(known, ["model_id", "tree", "child"], "left")
        .groupBy("model_id")
        .agg(F.count_if(F.col("found").isNull() | F.col("child").isNull()).alias("missing_children"))
    )
    # Level of each node reachable from the root, one join per level.
    frontier = n.where(F.col("node") == 0).select("model_id", "tree", "node", F.lit(0).alias("depth"))
    reached = frontier
    links = n.where("inner").select("model_id", "tree", "node", "left_child", "right_child")
    for _ in range(max_depth + 1):
        frontier = frontier.join(links, ["model_id", "tree", "node"]).select(
            "model_id",
            "tree",
            F.explode(F.array("left_child", "right_child")).alias("node"),
            (F.col("depth") + 1).alias("depth"),
        )
        reached = reached.unionByName(frontier)
    depth = reached.groupBy("model_id").agg(F.max("depth").alias("depth"))
    per_model = n.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_params"),
        F.countDistinct("tree").alias("trees"),
        F.count_if((F.col("node") == 0)).alias("roots"),
        F.count_if(
            F.col("inner")
            & (
                F.col("feature").isNull()
                | (F.col("feature") < 0)
                | (F.col("feature") >= N_FEATURES)
                | F.col("threshold").isNull()
                | F.isnan("threshold")
                | F.col("left_child").isNull()
                | F.col("right_child").isNull()
            )
        ).alias("bad_inner"),
        F.count_if(
            ~F.col("inner")
            & (F.col("fraud_share").isNull() | ~((F.col("fraud_share") >= 0) & (F.col("fraud_share") <= 1)))
        ).alias("bad_leaf"),
    )
    joined = per_model.join(child_missing, "model_id", "left").join(depth, "model_id", "left")
    problem = (
        F.when(F.col("roots") < F.col("trees"), "a tree has no node 0")
        .when(F.col("bad_inner") > 0, "an inner node lacks a feature in 0..28, a threshold or a child")
        .when(F.coalesce(F.col("missing_children"), F.lit(0)) > 0, "a child node is not in its tree")
        .when(F.col("bad_leaf") > 0, "a leaf has no fraud_share in [0, 1]")
        .when(F.coalesce(F.col("depth"), F.lit(0)) > max_depth, f"a tree is deeper than {max_depth}")
    )
    return joined.select(
        "model_id",
        F.lit("forest").alias("kind"),
        "n_params",
        F.col("n_params").alias("expected_params"),
        problem.isNull().alias("ok"),
        problem.alias("problems"),
    )


def saved_model_validate(weights: DataFrame, nodes: DataFrame) -> DataFrame:
    return validate_layer_models(weights).unionByName(validate_forests(nodes))
