"""Random forest on Spark ML, and forests stored as node tables.

Spark ML grows the trees with distributed histograms: rows are binned once,
then each level of every tree is one aggregation of per-node class counts.
A fitted forest is exported to the node layout (model_id, tree, node,
feature, threshold, left_child, right_child, fraud_share) by saving it with
Spark ML's writer into the shared folder and reading its node data back as a
table, so the export is itself a Spark job.

A node table is scored without Python: each tree becomes a nested CASE
expression (a row goes left when value <= threshold), and the forest's
probability is the mean of the reached leaves' fraud shares.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import FEATURES


def forest_estimator(
    num_trees: int = 10,
    max_depth: int = 5,
    seed: int = 42,
    label_col: str = "indexedLabel",
    max_bins: int = 32,
) -> RandomForestClassifier:
    """Bagged Gini trees; ``auto`` tries ceil(sqrt(29)) = 6 features per node."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="auto",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
    )


def forest_node_table(
    spark: SparkSession, model: RandomForestClassificationModel, path: str, model_id: str, positive_slot: int = 1
) -> DataFrame:
    """The fitted forest in the node layout. ``positive_slot`` is the class
    index whose leaf share is reported as ``fraud_share``."""
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    nd = F.col("nodeData")
    stats = nd.getField("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    is_leaf = nd.getField("leftChild") < 0
    share = F.try_divide(F.try_element_at(stats, F.lit(positive_slot + 1)), total)
    return data.select(
        F.lit(model_id).alias("model_id"),
        F.col("treeID").cast("int").alias("tree"),
        nd.getField("id").cast("int").alias("node"),
        F.when(~is_leaf, nd.getField("split").getField("featureIndex")).cast("int").alias("feature"),
        F.when(~is_leaf, F.element_at(nd.getField("split").getField("leftCategoriesOrThreshold"), 1)).alias(
            "threshold"
        ),
        F.when(~is_leaf, nd.getField("leftChild")).cast("int").alias("left_child"),
        F.when(~is_leaf, nd.getField("rightChild")).cast("int").alias("right_child"),
        F.when(is_leaf, F.coalesce(share, F.lit(0.0))).alias("fraud_share"),
    )


def check_tree(nodes: dict, tree: int, n_features: int) -> None:
    """Raise when a tree cannot be walked: no root, an inner node without a
    feature, threshold or child in the tree, or a leaf without a share."""
    if 0 not in nodes:
        raise ValueError(f"tree {tree} has no node 0")
    for node, row in nodes.items():
        inner = row["feature"] is not None or row["left_child"] is not None or row["right_child"] is not None
        if inner:
            ok = (
                row["feature"] is not None
                and 0 <= row["feature"] < n_features
                and row["threshold"] is not None
                and row["left_child"] in nodes
                and row["right_child"] in nodes
            )
            if not ok:
                raise ValueError(f"tree {tree} node {node} is a malformed inner node")
        elif row["fraud_share"] is None or not 0.0 <= row["fraud_share"] <= 1.0:
            raise ValueError(f"tree {tree} leaf {node} has no fraud share in [0, 1]")


def _tree_expr(nodes: dict, node: int, cols: list[str], depth: int = 0) -> Column:
    row = nodes[node]
    if row["feature"] is None:
        return F.lit(float(row["fraud_share"]))
    if depth > 64:
        raise ValueError("tree deeper than 64 levels")
    go_left = F.col(cols[row["feature"]]) <= F.lit(float(row["threshold"]))
    return F.when(go_left, _tree_expr(nodes, row["left_child"], cols, depth + 1)).otherwise(
        _tree_expr(nodes, row["right_child"], cols, depth + 1)
    )


def forest_probability(nodes: DataFrame, model_id: str, cols: list[str] | None = None) -> Column:
    """Mean leaf fraud share over the trees of ``model_id``. The node rows are
    the model itself (bounded by trees x 2^depth) and are read once. A
    malformed forest is refused rather than scored."""
    cols = cols or FEATURES
    rows = (
        nodes.where(F.col("model_id") == model_id)
        .select("tree", "node", "feature", "threshold", "left_child", "right_child", "fraud_share")
        .collect()
    )
    trees: dict[int, dict] = {}
    for r in rows:
        trees.setdefault(r["tree"], {})[r["node"]] = r.asDict()
    if not trees:
        raise ValueError(f"no forest named {model_id!r}")
    total = None
    for t in sorted(trees):
        check_tree(trees[t], t, len(cols))
        e = _tree_expr(trees[t], 0, cols)
        total = e if total is None else total + e
    return total / F.lit(float(len(trees)))
