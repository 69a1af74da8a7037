"""A small dense autoencoder trained data-parallel on Spark.

Training is synchronous parameter averaging: every round the current
weights go to each shard of the rows; within ``mapInPandas`` each shard runs
one pass of mini-batch Adam over its training rows with NumPy and returns
its weights scaled by its row count, plus the held-out loss of the weights
it started from. A Spark aggregation sums the scaled weights per parameter
and the driver divides by the total count. One round is one pass over the
data (an epoch); early stopping keeps the round with the lowest held-out
loss. Shards are fixed by a hash of the event id, so training does not
depend on how the input happened to be partitioned.

Encoding and reconstruction are pure functions of the weights, applied per
Arrow batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.sampling import keyed_uniform

# Layer widths input -> bottleneck -> output; the bottleneck is layer 3.
WIDTHS = [9, 32, 16, 6, 16, 32, 9]
BOTTLENECK = 3
# Rows per training shard; one shard's pass is sequential mini-batch Adam.
ROWS_PER_SHARD = 200_000


def layer_shapes(widths: list[int]) -> list[tuple[int, int]]:
    return [(widths[i], widths[i + 1]) for i in range(len(widths) - 1)]


def n_params(widths: list[int]) -> int:
    return sum(a * b + b for a, b in layer_shapes(widths))


def init_weights(widths: list[int], seed: int) -> np.ndarray:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases, flattened."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in layer_shapes(widths):
        bound = 1.0 / math.sqrt(a)
        parts.append(rng.uniform(-bound, bound, size=a * b))
        parts.append(rng.uniform(-bound, bound, size=b))
    return np.concatenate(parts)


def unflatten(flat: np.ndarray, widths: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    out, pos = [], 0
    for a, b in layer_shapes(widths):
        w = flat[pos:pos + a * b].reshape(a, b)
        pos += a * b
        out.append((w, flat[pos:pos + b]))
        pos += b
    return out


def forward(params: list, x: np.ndarray, relu_last: bool = False) -> list[np.ndarray]:
    """Activations of every layer (ReLU on hidden layers; the last is linear unless ``relu_last``)."""
    acts = [x]
    last = -1 if relu_last else len(params) - 1
    for i, (w, b) in enumerate(params):
        z = acts[-1] @ w + b
        acts.append(z if i == last else np.maximum(z, 0.0))
    return acts


def _gradients(params: list, x: np.ndarray) -> tuple[float, list]:
    acts = forward(params, x)
    out = acts[-1]
    diff = out - x
    loss = float(np.mean(diff * diff))
    delta = 2.0 * diff / diff.size
    grads = [None] * len(params)
    for i in range(len(params) - 1, -1, -1):
        w, _ = params[i]
        grads[i] = (acts[i].T @ delta, delta.sum(axis=0))
        if i > 0:
            delta = (delta @ w.T) * (acts[i] > 0)
    return loss, grads


def _adam_pass(flat: np.ndarray, widths: list[int], x: np.ndarray, batch: int, lr: float,
               rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """One shuffled mini-batch Adam pass; returns new weights and the summed batch loss x rows."""
    theta = flat.copy()
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    b1, b2, eps = 0.9, 0.999, 1e-8
    order = rng.permutation(len(x))
    total, t = 0.0, 0
    for start in range(0, len(x), batch):
        xb = x[order[start:start + batch]]
        loss, grads = _gradients(unflatten(theta, widths), xb)
        g = np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])
        t += 1
        m = b1 * m + (1 - b1) * g
        v = b2 * v + (1 - b2) * g * g
        theta -= lr * (m / (1 - b1 ** t)) / (np.sqrt(v / (1 - b2 ** t)) + eps)
        total += loss * len(xb)
    return theta, total


def _mse_rows(flat: np.ndarray, widths: list[int], x: np.ndarray) -> np.ndarray:
    out = forward(unflatten(flat, widths), x)[-1]
    return np.mean((out - x) ** 2, axis=1)


def _round_fn(flat: np.ndarray, widths: list[int], batch: int, lr: float, seed: int, epoch: int):
    def run(batches):
        from pyspark import TaskContext
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, widths[0]))
        held = pdf["held"].to_numpy(dtype=bool)
        xt, xv = x[~held], x[held]
        val_sum = float(_mse_rows(flat, widths, xv).sum()) if len(xv) else 0.0
        shard = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, epoch, shard])
        if len(xt):
            new, train_sum = _adam_pass(flat, widths, xt, batch, lr, rng)
        else:
            new, train_sum = flat, 0.0
        yield pd.DataFrame({"n": [len(xt)], "w": [new * len(xt)], "train_sum": [train_sum],
                            "n_val": [len(xv)], "val_sum": [val_sum]})
    return run


def prepare(rows: DataFrame, val_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """(EVENT_ID, x, held) sharded by a hash of the id, sorted within shards, persisted."""
    n = rows.count()
    shards = max(1, math.ceil(n / ROWS_PER_SHARD))
    data = rows.select("EVENT_ID", F.col("features").alias("x"),
                       (keyed_uniform(F.col("EVENT_ID"), seed, 7) < val_fraction).alias("held"))
    return data.repartition(shards, "EVENT_ID").sortWithinPartitions("EVENT_ID").persist(
        StorageLevel.MEMORY_AND_DISK)


def train(rows: DataFrame, widths: list[int] = WIDTHS, epochs: int = 50, patience: int = 8, batch: int = 256,
          lr: float = 1e-3, seed: int = 42) -> tuple[np.ndarray, list[dict]]:
    """Best weights by held-out loss and the per-epoch loss history.

    ``rows``: (EVENT_ID, features array of width ``widths[0]``).
    """
    data = prepare(rows, seed=seed)
    schema = "n long, w array<double>, train_sum double, n_val long, val_sum double"
    flat = init_weights(widths, seed)
    size = n_params(widths)
    history: list[dict] = []
    best, best_loss, since = flat, math.inf, 0
    pending = None
    for epoch in range(1, epochs + 2):
        if epoch > epochs:
            # One more evaluation-only pass for the last epoch's weights.
            fn_rows = data.select("EVENT_ID", "x", "held").filter(F.col("held"))
            val = fn_rows.mapInPandas(_round_fn(flat, widths, batch, 0.0, seed, epoch), schema) \
                .agg(F.sum("n_val"), F.sum("val_sum")).first()
            val_loss = float(val[1]) / float(val[0]) if val[0] else math.inf
        else:
            out = data.mapInPandas(_round_fn(flat, widths, batch, lr, seed, epoch), schema)
            out = out.persist(StorageLevel.MEMORY_AND_DISK)
            totals = out.agg(F.sum("n").alias("n"), F.sum("train_sum").alias("t"), F.sum("n_val").alias("nv"),
                             F.sum("val_sum").alias("vs")).first()
            summed = out.select(F.posexplode("w").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
            vec = np.zeros(size)
            for r in summed.collect():
                vec[r["i"]] = r["v"]
            out.unpersist()
            val_loss = float(totals["vs"]) / float(totals["nv"]) if totals["nv"] else math.inf
            new_flat = vec / float(totals["n"]) if totals["n"] else flat
            train_loss = float(totals["t"]) / float(totals["n"]) if totals["n"] else math.nan
        if pending is not None:
            # ``val_loss`` belongs to the weights the previous epoch produced.
            pending["val_loss"] = val_loss
            history.append(pending)
            if val_loss < best_loss:
                best, best_loss, since = flat, val_loss, 0
            else:
                since += 1
        if epoch > epochs or since >= patience:
            break
        pending = {"epoch": epoch, "train_loss": train_loss}
        flat = new_flat
    data.unpersist()
    return best, history


def encode(rows: DataFrame, flat: np.ndarray, widths: list[int] = WIDTHS, bottleneck: int = BOTTLENECK,
           key: str = "EVENT_ID") -> DataFrame:
    """(key, embedding) from the encoder half."""
    def run(batches):
        params = unflatten(flat, widths)
        for pdf in batches:
            x = np.stack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, widths[0]))
            z = forward(params[:bottleneck], x, relu_last=True)[-1]
            yield pd.DataFrame({key: pdf[key].to_numpy(), "embedding": list(z)})
    return rows.select(key, "features").mapInPandas(run, f"{key} long, embedding array<double>")


def reconstruction_error(rows: DataFrame, flat: np.ndarray, widths: list[int] = WIDTHS,
                         key: str = "EVENT_ID") -> DataFrame:
    """(key, recon_error): mean squared difference between input and reconstruction."""
    def run(batches):
        for pdf in batches:
            x = np.stack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, widths[0]))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "recon_error": _mse_rows(flat, widths, x)})
    return rows.select(key, "features").mapInPandas(run, f"{key} long, recon_error double")
