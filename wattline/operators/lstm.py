"""A one-layer LSTM regressor in numpy.

This is the per-task kernel of the forecaster: forward pass, back-propagation
through time and Adam updates for a single LSTM layer feeding one dense
output (Hochreiter and Schmidhuber, 1997; Kingma and Ba, 2015).  Spark
distributes it: each task trains on its shard of sequences and the weights
are averaged between epochs.  Parameters travel as one flat float64 vector.

Gate layout follows the usual convention: input, forget, cell, output, with
the forget bias initialised to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ADAM_LR = 1e-3
ADAM_B1 = 0.9
ADAM_B2 = 0.999
ADAM_EPS = 1e-7


@dataclass(frozen=True)
class Shape:
    hidden: int = 64
    inputs: int = 1

    @property
    def sizes(self) -> list[tuple[str, tuple[int, ...]]]:
        h, d = self.hidden, self.inputs
        return [("wx", (d, 4 * h)), ("wh", (h, 4 * h)), ("b", (4 * h,)), ("wd", (h, 1)), ("bd", (1,))]

    @property
    def count(self) -> int:
        return int(sum(np.prod(s) for _, s in self.sizes))

    def unpack(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, i = {}, 0
        for name, s in self.sizes:
            n = int(np.prod(s))
            out[name] = flat[i:i + n].reshape(s)
            i += n
        return out

    def pack(self, parts: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([parts[name].ravel() for name, _ in self.sizes])


def init_params(shape: Shape, seed: int) -> np.ndarray:
    """Glorot-uniform input and output kernels, orthogonal recurrent kernel, forget bias 1."""
    rng = np.random.default_rng(seed)
    h, d = shape.hidden, shape.inputs
    lim = np.sqrt(6.0 / (d + 4 * h))
    wx = rng.uniform(-lim, lim, (d, 4 * h))
    q, r = np.linalg.qr(rng.normal(size=(4 * h, h)))
    wh = (q * np.sign(np.diag(r))).T[:h, :4 * h]
    b = np.zeros(4 * h)
    b[h:2 * h] = 1.0
    lim_d = np.sqrt(6.0 / (h + 1))
    wd = rng.uniform(-lim_d, lim_d, (h, 1))
    return shape.pack({"wx": wx, "wh": wh, "b": b, "wd": wd, "bd": np.zeros(1)})


def _kernel(p: dict[str, np.ndarray]) -> np.ndarray:
    """All weights of the gates as one matrix for (state, inputs, 1), scaled so that one exponential serves every gate."""
    hsz = p["wh"].shape[0]
    scale = np.full(4 * hsz, -1, dtype=p["wh"].dtype)
    scale[2 * hsz:3 * hsz] = -2
    return np.ascontiguousarray((np.concatenate([p["wh"], p["wx"], p["b"][None]]) * scale).T)


def _gates(kernel: np.ndarray, state: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Sigmoid of the i, f, o gates and tanh of the cell gate, one gate after the other."""
    hsz = len(out) // 4
    np.matmul(kernel, state, out=out)
    np.exp(out, out=out)
    out += 1
    np.reciprocal(out, out=out)
    cell = out[2 * hsz:3 * hsz]
    cell *= 2
    cell -= 1
    return out


def _tanh(x: np.ndarray) -> np.ndarray:
    """``np.tanh`` through the exponential, which numpy computes several values at a time."""
    y = np.exp(x * -2)
    y += 1
    np.divide(2, y, out=y)
    y -= 1
    return y


def _steps_first(x: np.ndarray, hsz: int, dtype) -> np.ndarray:
    """States for every step and one more, shape (steps + 1, hidden + inputs + 1, batch), inputs and the 1 filled in."""
    x = x[:, :, None] if x.ndim == 2 else x
    n, steps, d = x.shape
    states = np.zeros((steps + 1, hsz + d + 1, n), dtype=dtype)
    states[:steps, hsz:hsz + d] = x.transpose(1, 2, 0)
    states[:, -1] = 1
    return states


def predict(shape: Shape, flat: np.ndarray, x: np.ndarray, dtype=np.float64, chunk: int = 512) -> np.ndarray:
    """Predictions for ``x`` of shape (batch, steps) or (batch, steps, inputs), computed in chunks that bound the states held."""
    if len(x) > chunk:
        return np.concatenate([predict(shape, flat, x[s:s + chunk], dtype, chunk) for s in range(0, len(x), chunk)])
    p = shape.unpack(flat.astype(dtype))
    hsz = shape.hidden
    kernel, states = _kernel(p), _steps_first(x, hsz, dtype)
    c = np.zeros((hsz, len(x)), dtype=dtype)
    a = np.empty((4 * hsz, len(x)), dtype=dtype)
    with np.errstate(over="ignore"):  # a closed gate: 1 / (1 + inf) is 0
        for t in range(len(states) - 1):
            _gates(kernel, states[t], a)
            c *= a[hsz:2 * hsz]
            c += a[:hsz] * a[2 * hsz:3 * hsz]
            np.multiply(a[3 * hsz:], _tanh(c), out=states[t + 1, :hsz])
    return p["wd"][:, 0] @ states[-1, :hsz] + p["bd"]


def loss_and_grad(shape: Shape, flat: np.ndarray, x: np.ndarray, y: np.ndarray, dtype=np.float32,
                  weight: np.ndarray | float = 1.0) -> tuple[float, np.ndarray]:
    """Mean of the weighted squared errors of the batch and its gradient with respect to the flat parameters.

    Computed in ``dtype`` (float32 by default, for speed); the gradient is
    returned as float64 for the optimiser.  The batch is the last axis, so each
    gate is one block of memory.
    """
    p = shape.unpack(flat.astype(dtype))
    hsz = shape.hidden
    kernel, states = _kernel(p), _steps_first(x, hsz, dtype)
    steps, n = len(states) - 1, len(x)
    cs = np.zeros((steps + 1, hsz, n), dtype=dtype)
    tcs = np.empty((steps, hsz, n), dtype=dtype)
    gates = np.empty((steps, 4 * hsz, n), dtype=dtype)
    with np.errstate(over="ignore"):  # a closed gate: 1 / (1 + inf) is 0
        for t in range(steps):
            a = _gates(kernel, states[t], gates[t])
            np.multiply(a[hsz:2 * hsz], cs[t], out=cs[t + 1])
            cs[t + 1] += a[:hsz] * a[2 * hsz:3 * hsz]
            tcs[t] = _tanh(cs[t + 1])
            np.multiply(a[3 * hsz:], tcs[t], out=states[t + 1, :hsz])
    err = p["wd"][:, 0] @ states[steps, :hsz] + p["bd"] - y.astype(dtype)
    loss = float(np.mean(err.astype(np.float64) ** 2 * weight))
    dpred = (2.0 / n * err * weight).astype(dtype)
    g = {"wd": (states[steps, :hsz] @ dpred)[:, None], "bd": dpred.sum(keepdims=True)}
    weights = np.zeros((4 * hsz, states.shape[1]), dtype=dtype)
    dz = np.empty((4 * hsz, n), dtype=dtype)
    dh = p["wd"] * dpred
    dc = np.zeros((hsz, n), dtype=dtype)
    for t in range(steps - 1, -1, -1):
        i, f, cell, o = gates[t].reshape(4, hsz, n)
        tc = tcs[t]
        through = dh * o
        np.multiply(through * tc, 1 - o, out=dz[3 * hsz:])
        through *= 1 - tc * tc
        dc += through
        into = dc * i
        np.multiply(into * cell, 1 - i, out=dz[:hsz])
        np.multiply(into, 1 - cell * cell, out=dz[2 * hsz:3 * hsz])
        dc *= f
        np.multiply(dc * cs[t], 1 - f, out=dz[hsz:2 * hsz])
        weights += dz @ states[t].T
        dh = p["wh"] @ dz
    weights = weights.T
    g["wh"], g["wx"], g["b"] = weights[:hsz], weights[hsz:-1], weights[-1]
    return loss, shape.pack(g).astype(np.float64)


@dataclass
class AdamState:
    m: np.ndarray
    v: np.ndarray
    t: int = 0

    @classmethod
    def zeros(cls, n: int) -> "AdamState":
        return cls(np.zeros(n), np.zeros(n), 0)


def adam_step(flat: np.ndarray, grad: np.ndarray, state: AdamState, lr: float = ADAM_LR) -> np.ndarray:
    state.t += 1
    state.m = ADAM_B1 * state.m + (1 - ADAM_B1) * grad
    state.v = ADAM_B2 * state.v + (1 - ADAM_B2) * grad * grad
    lr_t = lr * np.sqrt(1 - ADAM_B2 ** state.t) / (1 - ADAM_B1 ** state.t)
    return flat - lr_t * state.m / (np.sqrt(state.v) + ADAM_EPS)


def distinct_windows(x: np.ndarray, y: np.ndarray, most: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal windows with equal labels as one row that weighs as much as all of them.

    Filled gaps repeat the same window many times.  A window that occurs more
    than ``most`` times becomes several rows, so no single row rules a batch.
    """
    rows, counts = np.unique(np.column_stack([x, y]), axis=0, return_counts=True)
    parts = -(-counts // most)
    return np.repeat(rows[:, :-1], parts, axis=0), np.repeat(rows[:, -1], parts), np.repeat(counts / parts, parts)


def train_epoch(shape: Shape, flat: np.ndarray, state: AdamState, x: np.ndarray, y: np.ndarray, batch: int,
                rng: np.random.Generator, weight: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """One shuffled pass over (x, y) in mini-batches; returns new parameters and the mean batch loss."""
    order = rng.permutation(len(y))
    weight = np.ones(len(y)) if weight is None else weight / weight.mean()
    losses = []
    for s in range(0, len(order), batch):
        idx = order[s:s + batch]
        loss, grad = loss_and_grad(shape, flat, x[idx], y[idx], weight=weight[idx])
        flat = adam_step(flat, grad, state)
        losses.append(loss)
    return flat, float(np.mean(losses)) if losses else float("nan")


def mse(shape: Shape, flat: np.ndarray, x: np.ndarray, y: np.ndarray, chunk: int = 512,
        weight: np.ndarray | None = None) -> tuple[float, int]:
    """Sum of squared errors and count, computed in chunks."""
    weight = np.ones(len(y)) if weight is None else weight
    total = 0.0
    for s in range(0, len(y), chunk):
        e = predict(shape, flat, x[s:s + chunk], np.float32).astype(np.float64) - y[s:s + chunk]
        total += float(np.sum(e * e * weight[s:s + chunk]))
    return total, round(float(weight.sum()))


def fit_local(shape: Shape, x: np.ndarray, y: np.ndarray, xv: np.ndarray, yv: np.ndarray, epochs: int = 20,
              batch: int = 128, patience: int = 3, seed: int = 42) -> tuple[np.ndarray, int, float]:
    """Train in one process with early stopping on validation loss; keeps the best weights.

    Used for keyed models, where each key's series is trained by one task.
    Returns (parameters, epochs run, best validation loss).
    """
    rng = np.random.default_rng(seed)
    flat = init_params(shape, seed)
    state = AdamState.zeros(shape.count)
    best, best_loss, waited, run = flat.copy(), np.inf, 0, 0
    x, y, weight = distinct_windows(x, y)
    if len(yv):
        xv, yv, weight_v = distinct_windows(xv, yv, len(yv))
    for _ in range(epochs):
        flat, _ = train_epoch(shape, flat, state, x, y, batch, rng, weight)
        run += 1
        if len(yv):
            sse, n = mse(shape, flat, xv, yv, weight=weight_v)
            val = sse / n
        else:
            val = 0.0
        if val < best_loss:
            best, best_loss, waited = flat.copy(), val, 0
        else:
            waited += 1
            if waited >= patience:
                break
    return best, run, float(best_loss)
