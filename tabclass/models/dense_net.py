"""A dense feed-forward network trained across the cluster.

The network is n_in -> hidden ReLU layers -> 1 sigmoid, trained on binary
cross-entropy with Adam and mini-batches, as it would be trained on one
machine. Training rows never leave the executors; this uses local training with
parameter averaging (Zinkevich et al. 2010; McMahan et al. 2017):

1. Each row gets a shard from a hash of its key. The sharded table has one
   partition for each shard, its rows in the order of their hash, and is
   checkpointed once into the shared folder.
2. Each epoch broadcasts the weights, both Adam moments and the step count.
   ``mapInPandas`` over the shard-partitioned table runs sequential Adam over
   mini-batches of each shard as its rows arrive, so a worker holds one Arrow
   batch however large the shard is. Rows of an Arrow batch are taken in an order
   fixed by (seed, epoch, shard); they are read where they lie and never shuffled
   again.
3. Each shard returns its state, and Spark ML's ``Summarizer`` averages the
   states weighted by shard size in two levels (about sqrt(shards) groups of
   about sqrt(shards) shards), so no task receives every state. Only the
   averaged state (3 x parameter count) reaches the driver.

With one shard this is ordinary sequential Adam. Scoring broadcasts the
weights to an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.runtime import shared_dir

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-7
SHARDS = 4


def layer_sizes(n_in: int, hidden) -> list[int]:
    return [int(n_in), *[int(h) for h in hidden], 1]


def param_count(sizes: list[int]) -> int:
    return sum(sizes[i] * sizes[i + 1] + sizes[i + 1] for i in range(len(sizes) - 1))


def glorot_init(sizes: list[int], seed: int) -> np.ndarray:
    """Glorot-uniform weights and zero biases, flattened layer by layer as
    (W row-major by input, then b)."""
    rng = np.random.default_rng(seed)
    parts = []
    for i in range(len(sizes) - 1):
        fan_in, fan_out = sizes[i], sizes[i + 1]
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        parts.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)).ravel())
        parts.append(np.zeros(fan_out))
    return np.concatenate(parts)


@dataclass
class DenseNet:
    """Fitted network: layer sizes and flat parameters."""

    sizes: list[int]
    params: np.ndarray
    history: list[dict] = field(default_factory=list)

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return unflatten(self.sizes, self.params)


def unflatten(sizes: list[int], flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    out, pos = [], 0
    for i in range(len(sizes) - 1):
        a, b = sizes[i], sizes[i + 1]
        w = flat[pos : pos + a * b].reshape(a, b)
        pos += a * b
        bias = flat[pos : pos + b]
        pos += b
        out.append((w, bias))
    return out


def forward_numpy(sizes: list[int], flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Probabilities of a batch of rows."""
    a = x
    layers = unflatten(sizes, flat)
    for i, (w, b) in enumerate(layers):
        z = a @ w + b
        a = np.maximum(z, 0.0) if i < len(layers) - 1 else z
    z = a[:, 0]
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def batch_gradient_fn(sizes, fraud_weight: float = 1.0):
    """A function (theta, x, y) -> (loss per row, p, flat gradient of the mean
    loss), self-contained so that it ships to the workers by value. The loss
    is binary cross-entropy computed from the logit. In the gradient, a row with label 1
    counts ``fraud_weight`` times."""
    sizes = [int(s) for s in sizes]
    n_params = sum(sizes[i] * sizes[i + 1] + sizes[i + 1] for i in range(len(sizes) - 1))

    def gradient(theta, x, y):
        import numpy as np

        grad = np.zeros(n_params)
        ws, bs, gws, gbs, pos = [], [], [], [], 0
        for i in range(len(sizes) - 1):
            a, b = sizes[i], sizes[i + 1]
            ws.append(theta[pos : pos + a * b].reshape(a, b))
            gws.append(grad[pos : pos + a * b].reshape(a, b))
            pos += a * b
            bs.append(theta[pos : pos + b])
            gbs.append(grad[pos : pos + b])
            pos += b
        nl = len(ws)
        acts, zs = [x], []
        for li in range(nl):
            z = acts[-1] @ ws[li] + bs[li]
            zs.append(z)
            acts.append(np.maximum(z, 0.0) if li < nl - 1 else z)
        logit = zs[-1][:, 0]
        p = 0.5 * (1.0 + np.tanh(0.5 * logit))
        loss = np.maximum(logit, 0.0) - logit * y + np.log1p(np.exp(-np.abs(logit)))
        delta = (np.where(y == 1.0, fraud_weight, 1.0) * (p - y) / len(y))[:, None]
        for li in range(nl - 1, -1, -1):
            gws[li][...] = acts[li].T @ delta
            gbs[li][...] = delta.sum(axis=0)
            if li > 0:
                delta = (delta @ ws[li].T) * (zs[li - 1] > 0.0)
        return loss, p, grad

    return gradient


def _epoch_fn(sizes, lr, batch_size, seed, epoch, state_bc, fraud_weight=1.0):
    """The training of one shard for one epoch (self-contained for workers)."""
    n_params = sum(sizes[i] * sizes[i + 1] + sizes[i + 1] for i in range(len(sizes) - 1))
    beta1, beta2, eps = ADAM_BETA1, ADAM_BETA2, ADAM_EPS
    gradient = batch_gradient_fn(sizes, fraud_weight)

    def train_partition(batches):
        """One shard, trained on as its rows arrive."""
        import numpy as np
        import pandas as pd

        state = np.array(state_bc.value, dtype=np.float64)
        theta = state[:n_params].copy()
        m = state[n_params : 2 * n_params].copy()
        v = state[2 * n_params : 3 * n_params].copy()
        t = int(state[3 * n_params])
        n, loss_sum, correct, steps = 0, 0.0, 0, 0

        def step(xb, yb):
            nonlocal n, loss_sum, correct, steps, t, theta, m, v
            loss, p, grad = gradient(theta, xb, yb)
            n += len(yb)
            loss_sum += float(loss.sum())
            correct += int(((p > 0.5) == (yb == 1.0)).sum())
            t += 1
            steps += 1
            m *= beta1
            m += (1.0 - beta1) * grad
            v *= beta2
            v += (1.0 - beta2) * grad * grad
            alpha = lr * np.sqrt(1.0 - beta2**t) / (1.0 - beta1**t)
            theta -= alpha * m / (np.sqrt(v) + eps)

        shard, x, y = None, None, None  # x and y: rows that did not fill a mini-batch
        for pdf in batches:
            if not len(pdf):
                continue
            if shard is None:
                shard = int(pdf["shard"].iloc[0])
                rng = np.random.default_rng([int(seed), int(epoch), shard])
            pdf = pdf.sort_values("key", kind="mergesort")
            order = rng.permutation(len(pdf))
            new_x = np.stack(pdf["features"].to_numpy()).astype(np.float64)[order]
            new_y = pdf["label"].to_numpy(dtype=np.float64)[order]
            del pdf
            x = new_x if x is None else np.concatenate([x, new_x])
            y = new_y if y is None else np.concatenate([y, new_y])
            full = len(y) - len(y) % batch_size
            for start in range(0, full, batch_size):
                step(x[start : start + batch_size], y[start : start + batch_size])
            x, y = x[full:].copy(), y[full:].copy()
        if shard is None:
            return
        if len(y):
            step(x, y)
        if not np.all(np.isfinite(theta)):
            raise FloatingPointError("network weights became non-finite; check the inputs are finite")
        yield pd.DataFrame(
            {
                "shard": [shard],
                "n": [n],
                "loss_sum": [loss_sum],
                "n_correct": [correct],
                "steps": [steps],
                "state": [np.concatenate([theta, m, v])],
            }
        )

    return train_partition


EPOCH_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("loss_sum", T.DoubleType()),
        T.StructField("n_correct", T.LongType()),
        T.StructField("steps", T.LongType()),
        T.StructField("state", T.ArrayType(T.DoubleType())),
    ]
)


def dense_net_fit(
    matrix: DataFrame,
    hidden=(128, 64),
    lr: float = 0.001,
    epochs: int = 10,
    batch_size: int = 32,
    seed: int = 42,
    key: str = "txn_id",
    shards: int = SHARDS,
    fraud_weight: float = 1.0,
) -> DenseNet:
    """Train on ``matrix`` (key, features array<double>, label) and return the
    averaged network with one history row per epoch (epoch, n_rows, loss,
    accuracy). ``shards`` is the number of workers that train side by side. It
    shapes the result, so it is a setting of the job and follows neither the table nor
    the cluster; raise it for large tables."""
    spark = matrix.sparkSession
    shared_dir(spark)
    sharded = matrix.select(
        F.col(key).alias("key"),
        "features",
        F.col("label").cast("double").alias("label"),
        F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(shards)).cast("int").alias("shard"),
    )
    by_hash = [F.xxhash64("key", F.lit(int(seed))), "key"]
    sharded = sharded.repartitionById(shards, "shard").sortWithinPartitions(*by_hash).checkpoint(eager=True)
    first = sharded.select(F.size("features").alias("k")).first()
    if first is None:
        raise ValueError("no training rows")
    sizes = layer_sizes(first["k"], hidden)

    n_params = param_count(sizes)
    theta = glorot_init(sizes, seed)
    state = np.concatenate([theta, np.zeros(2 * n_params), [0.0]])
    history = []
    sc = spark.sparkContext
    for epoch in range(1, epochs + 1):
        bc = sc.broadcast(state)
        try:
            # The table is already partitioned by shard, so the epoch reads it
            # in place: no shuffle of training rows.
            shard_states = sharded.mapInPandas(_epoch_fn(sizes, lr, batch_size, seed, epoch, bc, fraud_weight), EPOCH_SCHEMA)
            # Two-level weighted average: about sqrt(shards) groups, each
            # averaging about sqrt(shards) states, then the group means. No
            # task ever receives more than ~sqrt(shards) states.
            groups = max(1, int(math.isqrt(shards)))
            partial = shard_states.groupBy((F.col("shard") % groups).alias("grp")).agg(
                Summarizer.mean(array_to_vector("state"), F.col("n").cast("double")).alias("mean"),
                F.sum("n").alias("n"),
                F.sum("loss_sum").alias("loss_sum"),
                F.sum("n_correct").alias("n_correct"),
                F.sum(F.col("steps") * F.col("n")).alias("w_steps"),
            )
            agg = partial.select(
                Summarizer.mean(F.col("mean"), F.col("n").cast("double")).alias("mean"),
                F.sum("n").alias("n"),
                F.sum("loss_sum").alias("loss_sum"),
                F.sum("n_correct").alias("n_correct"),
                F.sum("w_steps").alias("w_steps"),
            ).first()
        finally:
            bc.unpersist()
        mean = np.asarray(agg["mean"].toArray(), dtype=np.float64)
        total = int(agg["n"])
        steps = int(round(agg["w_steps"] / total))
        state = np.concatenate([mean, [state[-1] + steps]])
        history.append(
            {
                "epoch": epoch,
                "n_rows": total,
                "loss": float(agg["loss_sum"]) / total,
                "accuracy": float(agg["n_correct"]) / total,
            }
        )
    return DenseNet(sizes=sizes, params=state[:n_params].copy(), history=history)


def history_table(spark: SparkSession, net: DenseNet) -> DataFrame:
    return spark.createDataFrame(
        [(h["epoch"], h["n_rows"], h["loss"], h["accuracy"]) for h in net.history],
        "epoch int, n_rows bigint, loss double, accuracy double",
    )


def net_probability(spark: SparkSession, sizes: list[int], params: np.ndarray, features: Column) -> Column:
    """Probability column from a feature array column, computed by an
    Arrow-batched pandas UDF with the weights broadcast once."""
    bc = spark.sparkContext.broadcast(np.asarray(params, dtype=np.float64))
    sizes = list(sizes)

    @F.pandas_udf(T.DoubleType())
    def probability(feats):
        import numpy as np
        import pandas as pd

        flat = bc.value
        if len(feats) == 0:
            return pd.Series([], dtype="float64")
        a = np.stack(feats.to_numpy()).astype(np.float64)
        pos = 0
        nl = len(sizes) - 1
        for i in range(nl):
            r, c = sizes[i], sizes[i + 1]
            w = flat[pos : pos + r * c].reshape(r, c)
            pos += r * c
            b = flat[pos : pos + c]
            pos += c
            z = a @ w + b
            a = np.maximum(z, 0.0) if i < nl - 1 else z
        return pd.Series(0.5 * (1.0 + np.tanh(0.5 * a[:, 0])))

    return probability(features)


def net_weight_rows(spark: SparkSession, model_id: str, net: DenseNet) -> DataFrame:
    """The network in the saved-weights layout (model_id, layer, unit, input,
    weight); input -1 is a unit's bias. Built on the driver from the fitted
    parameters, whose size is fixed by the architecture."""
    rows = []
    for li, (w, b) in enumerate(net.layers(), start=1):
        n_in, n_out = w.shape
        for u in range(n_out):
            rows.append((model_id, li, u, -1, float(b[u])))
            for i in range(n_in):
                rows.append((model_id, li, u, i, float(w[i, u])))
    return spark.createDataFrame(rows, "model_id string, layer int, unit int, input int, weight double")


def net_from_weight_rows(weights: DataFrame, model_id: str) -> tuple[list[int], np.ndarray]:
    """Read a saved network back: (layer sizes, flat parameters)."""
    rows = (
        weights.where(F.col("model_id") == model_id)
        .select("layer", "unit", "input", "weight")
        .toPandas()
    )
    if rows.empty:
        raise ValueError(f"no network named {model_id!r}")
    layers = sorted(rows["layer"].unique())
    sizes = []
    parts = []
    for li in layers:
        sub = rows[rows["layer"] == li]
        n_out = int(sub["unit"].max()) + 1
        n_in = int(sub["input"].max()) + 1
        if not sizes:
            sizes.append(n_in)
        sizes.append(n_out)
        w = np.zeros((n_in, n_out))
        b = np.zeros(n_out)
        ins = sub["input"].to_numpy()
        units = sub["unit"].to_numpy()
        vals = sub["weight"].to_numpy(dtype=np.float64)
        bias = ins < 0
        b[units[bias]] = vals[bias]
        w[ins[~bias], units[~bias]] = vals[~bias]
        parts.append(w.ravel())
        parts.append(b)
    return sizes, np.concatenate(parts)
