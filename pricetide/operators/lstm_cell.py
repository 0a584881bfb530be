"""A small LSTM forecaster in NumPy: forward pass, backpropagation through time, Adam.

This module runs inside Spark's Python workers and imports nothing from the package,
so it can be shipped to the workers by value.

The cell follows the common Keras layout with ReLU in place of both tanh calls:
per step ``z = x·K + h·R + b`` split into gates ``i, f, g, o``;
``c = σ(f)·c + σ(i)·relu(g)``, ``h = σ(o)·relu(c)``; the output is ``h·D + d`` after
the last step. ``K`` is 1×4u, ``R`` u×4u, ``b`` 4u, ``D`` u and ``d`` a scalar.
Initial weights: Glorot-uniform ``K`` and ``D``, orthogonal ``R``, zero biases except
the forget gate's, which is 1. Training minimises the mean squared error with Adam
(Kingma and Ba, 2015) on shuffled mini-batches; the last short batch is kept.

Many series train at once: every array carries a leading series axis, so the
Python-level work of one update is shared by all series of a task. Each series
keeps its own random stream, batches and Adam step count, so it follows exactly
the path it would follow alone; a series without a batch left in an epoch simply
skips the update.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7


@dataclass
class Weights:
    """One model, or with a leading series axis, one model per series."""

    kernel: np.ndarray  # ([k,] 4u)      input weights, one input feature
    recurrent: np.ndarray  # ([k,] u, 4u)
    bias: np.ndarray  # ([k,] 4u)
    dense: np.ndarray  # ([k,] u)
    dense_bias: np.ndarray | float  # ([k])

    @property
    def units(self) -> int:
        return self.dense.shape[-1]

    def arrays(self) -> list[np.ndarray]:
        return [self.kernel, self.recurrent, self.bias, self.dense, self.dense_bias]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def series_seed(seed: int, key: str) -> int:
    """A stable per-series seed: the same series always starts from the same weights."""
    return (int(seed) * 1_000_003 + zlib.crc32(key.encode("utf-8"))) % (2**32)


def initial_weights(units: int, rng: np.random.Generator) -> Weights:
    gates = 4 * units
    limit_k = np.sqrt(6.0 / (1 + gates))
    kernel = rng.uniform(-limit_k, limit_k, size=gates)
    a = rng.standard_normal((gates, units))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    recurrent = q.T.copy()
    bias = np.zeros(gates)
    bias[units : 2 * units] = 1.0
    limit_d = np.sqrt(6.0 / (units + 1))
    dense = rng.uniform(-limit_d, limit_d, size=units)
    return Weights(kernel, recurrent, bias, dense, 0.0)


def stack(models: list[Weights]) -> Weights:
    """Single models stacked along a new leading series axis."""
    return Weights(
        np.stack([m.kernel for m in models]),
        np.stack([m.recurrent for m in models]),
        np.stack([m.bias for m in models]),
        np.stack([m.dense for m in models]),
        np.array([float(m.dense_bias) for m in models]),
    )


def unstack(w: Weights, s: int) -> Weights:
    return Weights(
        w.kernel[s].copy(), w.recurrent[s].copy(), w.bias[s].copy(), w.dense[s].copy(),
        float(w.dense_bias[s]),
    )


def predict_many(w: Weights, x: np.ndarray) -> np.ndarray:
    """Predictions for windows ``x`` of shape (series, batch, steps) → (series, batch)."""
    u = w.units
    k, n, steps = x.shape
    h = np.zeros((k, n, u))
    c = np.zeros((k, n, u))
    kernel, bias = w.kernel[:, None, :], w.bias[:, None, :]
    for t in range(steps):
        z = x[:, :, t : t + 1] * kernel + h @ w.recurrent + bias
        gates = _sigmoid(z)
        c = gates[..., u : 2 * u] * c + gates[..., :u] * np.maximum(z[..., 2 * u : 3 * u], 0.0)
        h = gates[..., 3 * u :] * np.maximum(c, 0.0)
    return np.einsum("knu,ku->kn", h, w.dense) + w.dense_bias[:, None]


def predict(w: Weights, x: np.ndarray) -> np.ndarray:
    """One-step predictions of one model for windows ``x`` of shape (batch, steps)."""
    return predict_many(stack([w]), x[None])[0]


def loss_and_gradients_many(w: Weights, x: np.ndarray, y: np.ndarray, weight: np.ndarray):
    """Weighted squared error per series and its gradients for every weight.

    ``x`` is (series, batch, steps), ``y`` and ``weight`` (series, batch); with
    ``weight = 1/m`` on a series' ``m`` real rows and 0 on padding, the loss is that
    series' mean squared error over its batch.
    """
    u = w.units
    k, n, steps = x.shape
    h = np.zeros((k, n, u))
    c = np.zeros((k, n, u))
    kernel, bias = w.kernel[:, None, :], w.bias[:, None, :]
    tape = []
    for t in range(steps):
        xt = x[:, :, t : t + 1]
        z = xt * kernel + h @ w.recurrent + bias
        gates = _sigmoid(z)  # i, f and o are read from here; the g slot is unused
        g_pre = z[..., 2 * u : 3 * u]
        g = np.maximum(g_pre, 0.0)
        c_prev, h_prev = c, h
        c = gates[..., u : 2 * u] * c_prev + gates[..., :u] * g
        rc = np.maximum(c, 0.0)
        h = gates[..., 3 * u :] * rc
        tape.append((xt, h_prev, c_prev, gates, g_pre, g, c, rc))
    out = np.einsum("knu,ku->kn", h, w.dense) + w.dense_bias[:, None]
    err = out - y
    loss = (weight * err * err).sum(axis=1)

    d_out = 2.0 * err * weight
    grads = Weights(
        np.zeros_like(w.kernel), np.zeros_like(w.recurrent), np.zeros_like(w.bias),
        np.einsum("knu,kn->ku", h, d_out), d_out.sum(axis=1),
    )
    dh = d_out[:, :, None] * w.dense[:, None, :]
    dc = np.zeros((k, n, u))
    dz = np.empty((k, n, 4 * u))
    r_t = np.swapaxes(w.recurrent, 1, 2)
    for xt, h_prev, c_prev, gates, g_pre, g, c, rc in reversed(tape):
        i, f, o = gates[..., :u], gates[..., u : 2 * u], gates[..., 3 * u :]
        dc = dc + dh * o * (c > 0.0)
        dz[..., :u] = dc * g
        dz[..., u : 2 * u] = dc * c_prev
        dz[..., 3 * u :] = dh * rc
        dz *= gates * (1.0 - gates)
        dz[..., 2 * u : 3 * u] = dc * i * (g_pre > 0.0)
        grads.kernel += np.einsum("kn,kng->kg", xt[..., 0], dz)
        grads.recurrent += np.swapaxes(h_prev, 1, 2) @ dz
        grads.bias += dz.sum(axis=1)
        dh = dz @ r_t
        dc = dc * f
    return loss, grads


def loss_and_gradients(w: Weights, x: np.ndarray, y: np.ndarray):
    """Mean squared error of one model on a batch and its gradients."""
    n = x.shape[0]
    loss, g = loss_and_gradients_many(stack([w]), x[None], y[None], np.full((1, n), 1.0 / n))
    return float(loss[0]), unstack(g, 0)


@dataclass
class SeriesData:
    """One series' training and validation windows and its seed."""

    x_train: np.ndarray
    y_train: np.ndarray
    x_val: np.ndarray
    y_val: np.ndarray
    seed: int


def _padded(xs: list[np.ndarray], ys: list[np.ndarray]):
    """Stacks ragged window sets into (series, rows, steps) with a mean-weight mask."""
    k = len(xs)
    rows = max(1, max(len(y) for y in ys))
    steps = xs[0].shape[1] if len(xs[0].shape) == 2 else 0
    x = np.zeros((k, rows, steps))
    y = np.zeros((k, rows))
    weight = np.zeros((k, rows))
    for s, (xi, yi) in enumerate(zip(xs, ys)):
        m = len(yi)
        if m:
            x[s, :m], y[s, :m], weight[s, :m] = xi, yi, 1.0 / m
    return x, y, weight


def train_many(
    series: list[SeriesData],
    units: int = 10,
    epochs: int = 200,
    batch_size: int = 32,
    learning_rate: float = 0.001,
):
    """Fits one model per series; returns (status, weights, loss, val_loss) per series.

    ``loss`` is the mean of an epoch's batch losses while the weights change;
    ``val_loss`` uses the weights at the end of the epoch. A non-finite loss stops
    that series' training with status 'diverged'; the others go on.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        return _train_many(series, units, epochs, batch_size, learning_rate)


def _train_many(series, units, epochs, batch_size, learning_rate):
    k = len(series)
    rngs = [np.random.default_rng(s.seed) for s in series]
    w = stack([initial_weights(units, rng) for rng in rngs])
    params = w.arrays()
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    steps_taken = np.zeros(k)
    status = ["ok"] * k
    live = np.ones(k, dtype=bool)
    losses: list[list[float]] = [[] for _ in range(k)]
    val_losses: list[list[float]] = [[] for _ in range(k)]
    sizes = np.array([len(s.y_train) for s in series])
    batches = -(-sizes // batch_size)
    time_step = series[0].x_train.shape[1]
    # Every series' windows in one array; row 0 is padding.
    x_all = np.concatenate([np.zeros((1, time_step))] + [s.x_train for s in series])
    y_all = np.concatenate([np.zeros(1)] + [s.y_train for s in series])
    offsets = np.concatenate([[1], 1 + np.cumsum(sizes)[:-1]])
    x_val, y_val, w_val = _padded([s.x_val for s in series], [s.y_val for s in series])
    slots = int(batches.max()) * batch_size
    for _ in range(epochs):
        gather = np.zeros((k, slots), dtype=np.int64)
        for s, rng in enumerate(rngs):
            gather[s, : sizes[s]] = offsets[s] + rng.permutation(sizes[s])
        epoch_losses = np.zeros(k)
        for j in range(int(batches.max())):
            idx = gather[:, j * batch_size : (j + 1) * batch_size]
            real = idx > 0
            active = live & (j < batches)
            counts = real.sum(axis=1)
            weight = np.where(real, 1.0 / np.maximum(counts, 1)[:, None], 0.0)
            loss, grads = loss_and_gradients_many(w, x_all[idx], y_all[idx], weight)
            bad = active & ~np.isfinite(loss)
            if bad.any():
                for s in np.flatnonzero(bad):
                    status[s] = "diverged"
                live &= ~bad
                active &= ~bad
            epoch_losses += np.where(active, loss, 0.0)
            steps_taken += active
            t = np.maximum(steps_taken, 1)
            lr_t = learning_rate * np.sqrt(1 - ADAM_BETA2**t) / (1 - ADAM_BETA1**t)
            for p, mp, vp, gp in zip(params, m, v, grads.arrays()):
                shape = (k,) + (1,) * (p.ndim - 1)
                on = active.reshape(shape)
                gp = np.where(on, gp, 0.0)
                mp[...] = np.where(on, ADAM_BETA1 * mp + (1 - ADAM_BETA1) * gp, mp)
                vp[...] = np.where(on, ADAM_BETA2 * vp + (1 - ADAM_BETA2) * gp * gp, vp)
                step = lr_t.reshape(shape) * mp / (np.sqrt(vp) + ADAM_EPSILON)
                p -= np.where(on, step, 0.0)
        if not live.any():
            break
        val_err = predict_many(w, x_val) - y_val
        val = (w_val * val_err * val_err).sum(axis=1)
        for s in np.flatnonzero(live):
            losses[s].append(float(epoch_losses[s] / batches[s]))
            val_losses[s].append(float(val[s]))
            if not (np.isfinite(losses[s][-1]) and np.isfinite(val_losses[s][-1])):
                status[s] = "diverged"
                live[s] = False
    return [(status[s], unstack(w, s), losses[s], val_losses[s]) for s in range(k)]


def train(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_val: np.ndarray,
    y_val: np.ndarray,
    units: int = 10,
    epochs: int = 200,
    batch_size: int = 32,
    learning_rate: float = 0.001,
    seed: int = 0,
):
    """Fits one model; returns (status, weights, per-epoch loss, per-epoch val_loss)."""
    data = SeriesData(x_train, y_train, x_val, y_val, seed)
    return train_many([data], units, epochs, batch_size, learning_rate)[0]


def weights_from_row(row) -> Weights:
    units = int(row["units"])
    return Weights(
        np.asarray(row["kernel"], dtype=float),
        np.asarray(row["recurrent"], dtype=float).reshape(units, 4 * units),
        np.asarray(row["bias"], dtype=float),
        np.asarray(row["dense"], dtype=float),
        float(row["dense_bias"]),
    )


def _windows(features) -> np.ndarray:
    return np.array([np.asarray(f, dtype=float) for f in features], dtype=float)


def _model_row(keys: dict, units: int, time_step: int, fitted=None) -> dict:
    row = {
        **keys, "status": "too_short", "units": units, "time_step": time_step,
        "kernel": None, "recurrent": None, "bias": None, "dense": None,
        "dense_bias": None, "loss": None, "val_loss": None,
    }
    if fitted is not None:
        status, w, loss, val_loss = fitted
        row.update(
            status=status, kernel=w.kernel.tolist(), recurrent=w.recurrent.ravel().tolist(),
            bias=w.bias.tolist(), dense=w.dense.tolist(), dense_bias=float(w.dense_bias),
            loss=loss, val_loss=val_loss,
        )
    return row


def fit_partitions(key_names, time_step, units, epochs, batch_size, learning_rate, seed,
                   series_per_fit=64):
    """Builds the per-partition function that fits every series of a partition.

    Rows arrive sorted by series key, split and position. Complete series are
    gathered into chunks of at most ``series_per_fit`` and each chunk is fitted in
    one vectorised run, so memory stays bounded by the chunk.
    """

    def fit_chunk(chunk):
        trainable = [(keys, d) for keys, d in chunk if d is not None]
        fitted = train_many([d for _, d in trainable], units, epochs, batch_size, learning_rate) if trainable else []
        by_key = {tuple(keys.values()): f for (keys, _), f in zip(trainable, fitted)}
        rows = [_model_row(keys, units, time_step, by_key.get(tuple(keys.values()))) for keys, _ in chunk]
        return pd.DataFrame(rows)

    def series_data(keys: dict, pdf: pd.DataFrame):
        pdf = pdf[pdf["features"].notna()]
        tr = pdf[pdf["split"] == "train"]
        te = pdf[pdf["split"] == "test"]
        if not (len(tr) and len(te)):
            return None
        key_text = "\x1f".join(str(keys[k]) for k in key_names)
        return SeriesData(
            _windows(tr["features"]), tr["label"].to_numpy(dtype=float),
            _windows(te["features"]), te["label"].to_numpy(dtype=float),
            series_seed(seed, key_text),
        )

    def run(batches):
        pending = None  # rows of the series still being read
        chunk = []
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            keys = pdf[list(key_names)].astype(object)
            last_key = tuple(keys.iloc[-1])
            is_last = (keys == pd.Series(last_key, index=list(key_names))).all(axis=1)
            pending = pdf[is_last]
            done = pdf[~is_last]
            for key, group in done.groupby(list(key_names), sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                kd = dict(zip(key_names, key))
                chunk.append((kd, series_data(kd, group)))
                if len(chunk) >= series_per_fit:
                    yield fit_chunk(chunk)
                    chunk = []
        if pending is not None and not pending.empty:
            kd = dict(zip(key_names, tuple(pending[list(key_names)].iloc[0])))
            chunk.append((kd, series_data(kd, pending)))
        if chunk:
            yield fit_chunk(chunk)

    return run


def predict_group(key_names):
    """Builds the co-grouped function that scores one series' windows with its model."""

    def score(windows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        out_cols = [*key_names, "split", "idx", "date", "label", "prediction"]
        if windows.empty or models.empty:
            return pd.DataFrame(columns=out_cols)
        model = models.iloc[0]
        if model["status"] != "ok":
            return pd.DataFrame(columns=out_cols)
        w = weights_from_row(model)
        out = windows[[*key_names, "split", "idx", "date", "label"]].copy()
        out["prediction"] = predict(w, _windows(windows["features"]))
        return out[out_cols]

    return score


def forecast_batches(horizon):
    """Builds the per-batch function that rolls every series' forecast forward at once.

    Series of a batch that share a model size are stacked and advanced together:
    predict from the latest inputs, append the prediction, drop the oldest input.
    """

    def roll(batches):
        for pdf in batches:
            preds = [None] * len(pdf)
            for units, group in pdf.groupby("units", sort=False):
                models = stack([weights_from_row(r) for _, r in group.iterrows()])
                window = _windows(group["seed"])[:, None, :]
                steps = window.shape[2]
                out = []
                for _ in range(horizon):
                    p = predict_many(models, window[:, :, -steps:])[:, 0]
                    out.append(p)
                    window = np.concatenate([window, p[:, None, None]], axis=2)
                for pos, row_preds in zip(group.index, np.stack(out, axis=1)):
                    preds[pdf.index.get_loc(pos)] = row_preds.tolist()
            result = pdf.drop(columns=["kernel", "recurrent", "bias", "dense", "dense_bias", "units", "seed"])
            result["predictions"] = preds
            yield result

    return roll
