"""NumPy forward and backward passes of the conversion classifier.

The network: steps whose features all equal the pad value are masked, then
LSTM(64) returning sequences, dropout 0.3, LSTM(32), dropout 0.3 and one
sigmoid unit. A masked step carries the previous hidden and cell state
forward, so right padding never changes a score. These functions work on
one batch held by one task; the Spark jobs in ``sequence_model`` shard the
journeys, call them per partition and average the results.
"""

from __future__ import annotations

import numpy as np

from touchcredit.constants import PAD_VALUE

HIDDEN_1 = 64
HIDDEN_2 = 32
DROPOUT = 0.3
# Journeys that pass the network together when it only scores: every step's gates are held for each of them.
ROWS_AT_ONCE = 512
PARAM_NAMES = ("W1", "U1", "b1", "W2", "U2", "b2", "Wd", "bd")


def _sigmoid(z):
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _glorot(rng, fan_in, fan_out):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_params(n_features: int = 2, h1: int = HIDDEN_1, h2: int = HIDDEN_2, seed: int = 42) -> dict[str, np.ndarray]:
    """Glorot input kernels, orthogonal recurrent kernels, forget-gate bias 1."""
    rng = np.random.default_rng(seed)

    def lstm(d, h):
        w = _glorot(rng, d, 4 * h)
        u = np.concatenate([_orthogonal(rng, h, h) for _ in range(4)], axis=1)
        b = np.zeros(4 * h)
        b[h : 2 * h] = 1.0
        return w, u, b

    W1, U1, b1 = lstm(n_features, h1)
    W2, U2, b2 = lstm(h1, h2)
    return {
        "W1": W1, "U1": U1, "b1": b1,
        "W2": W2, "U2": U2, "b2": b2,
        "Wd": _glorot(rng, h2, 1), "bd": np.zeros(1),
    }


def step_mask(x: np.ndarray, pad: float = PAD_VALUE) -> np.ndarray:
    """1.0 for real steps, 0.0 for steps whose features all equal ``pad``."""
    return (~np.all(x == pad, axis=2)).astype(x.dtype)


def _lstm_forward(x, mask, W, U, b):
    n, steps, _ = x.shape
    h_size = U.shape[0]
    h = np.zeros((n, h_size))
    c = np.zeros((n, h_size))
    outputs = np.zeros((n, steps, h_size))
    cache = []
    for t in range(steps):
        z = x[:, t] @ W + h @ U + b
        i = _sigmoid(z[:, :h_size])
        f = _sigmoid(z[:, h_size : 2 * h_size])
        g = np.tanh(z[:, 2 * h_size : 3 * h_size])
        o = _sigmoid(z[:, 3 * h_size :])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        m = mask[:, t : t + 1]
        cache.append((h, c, i, f, g, o, tc))
        c = m * c_new + (1.0 - m) * c
        h = m * h_new + (1.0 - m) * h
        outputs[:, t] = h
    return outputs, cache


def _lstm_backward(x, mask, W, U, cache, d_outputs):
    n, steps, _ = x.shape
    h_size = U.shape[0]
    dW, dU, db = np.zeros_like(W), np.zeros_like(U), np.zeros(4 * h_size)
    dx = np.zeros_like(x, dtype=float)
    dh_next = np.zeros((n, h_size))
    dc_next = np.zeros((n, h_size))
    for t in reversed(range(steps)):
        h_prev, c_prev, i, f, g, o, tc = cache[t]
        m = mask[:, t : t + 1]
        dh = d_outputs[:, t] + dh_next
        dh_new = m * dh
        dc_new = m * dc_next + dh_new * o * (1.0 - tc**2)
        do = dh_new * tc
        di = dc_new * g
        dg = dc_new * i
        df = dc_new * c_prev
        dz = np.concatenate(
            [di * i * (1.0 - i), df * f * (1.0 - f), dg * (1.0 - g**2), do * o * (1.0 - o)], axis=1
        )
        dW += x[:, t].T @ dz
        dU += h_prev.T @ dz
        db += dz.sum(axis=0)
        dx[:, t] = dz @ W.T
        dh_next = dz @ U.T + (1.0 - m) * dh
        dc_next = dc_new * f + (1.0 - m) * dc_next
    return dx, dW, dU, db


def forward(params, x, training=False, rng=None, rate=DROPOUT):
    """Probabilities for a batch ``x`` of shape (n, steps, features), and a cache."""
    x = np.asarray(x, dtype=float)
    mask = step_mask(x)
    h1, c1 = _lstm_forward(x, mask, params["W1"], params["U1"], params["b1"])
    if training and rate > 0:
        keep1 = (rng.random(h1.shape) >= rate) / (1.0 - rate)
    else:
        keep1 = np.ones_like(h1)
    a1 = h1 * keep1
    h2, c2 = _lstm_forward(a1, mask, params["W2"], params["U2"], params["b2"])
    last = h2[:, -1]
    if training and rate > 0:
        keep2 = (rng.random(last.shape) >= rate) / (1.0 - rate)
    else:
        keep2 = np.ones_like(last)
    a2 = last * keep2
    logit = a2 @ params["Wd"] + params["bd"]
    prob = _sigmoid(logit[:, 0])
    cache = (x, mask, c1, keep1, a1, c2, h2, keep2, a2)
    return prob, cache


def backward(params, cache, d_logit):
    """Gradients of sum(d_logit * logit) with respect to parameters and inputs."""
    x, mask, c1, keep1, a1, c2, h2, keep2, a2 = cache
    d_logit = np.asarray(d_logit, dtype=float)[:, None]
    grads = {"Wd": a2.T @ d_logit, "bd": d_logit.sum(axis=0)}
    d_last = (d_logit @ params["Wd"].T) * keep2
    d_h2 = np.zeros_like(h2)
    d_h2[:, -1] = d_last
    d_a1, grads["W2"], grads["U2"], grads["b2"] = _lstm_backward(a1, mask, params["W2"], params["U2"], c2, d_h2)
    d_h1 = d_a1 * keep1
    dx, grads["W1"], grads["U1"], grads["b1"] = _lstm_backward(x, mask, params["W1"], params["U1"], c1, d_h1)
    return grads, dx


def weighted_bce(prob, y, weights=None, eps=1e-7):
    p = np.clip(prob, eps, 1.0 - eps)
    loss = -(y * np.log(p) + (1.0 - y) * np.log(1.0 - p))
    if weights is not None:
        loss = loss * weights
    return float(loss.mean())


def loss_gradients(params, x, y, weights, rng, rate=DROPOUT):
    """Mean weighted cross-entropy of a batch and its parameter gradients."""
    prob, cache = forward(params, x, training=True, rng=rng, rate=rate)
    n = len(y)
    d_logit = weights * (prob - y) / n
    grads, _ = backward(params, cache, d_logit)
    return weighted_bce(prob, y, weights), grads


def _slices(x):
    return (x[start : start + ROWS_AT_ONCE] for start in range(0, len(x), ROWS_AT_ONCE))


def predict(params, x):
    """Probabilities of any number of journeys, dropout off, in the memory of a few."""
    return np.concatenate([forward(params, part)[0] for part in _slices(x)])


def _slice_saliency(params, x):
    prob, cache = forward(params, x, training=False)
    _, dx = backward(params, cache, prob * (1.0 - prob))
    return prob, np.sqrt((dx**2).sum(axis=2))


def input_saliency(params, x):
    """Probabilities and the per-step L2 norm of d probability / d input, dropout off; zero on padded steps."""
    prob, saliency = zip(*(_slice_saliency(params, part) for part in _slices(np.asarray(x))))
    return np.concatenate(prob), np.concatenate(saliency)


class Adam:
    """Adam with bias correction; its moments can be averaged across shards."""

    def __init__(self, params, lr=1e-3, beta1=0.9, beta2=0.999, eps=1e-7, state=None):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps
        if state is None:
            state = {
                "t": 0,
                "m": {k: np.zeros_like(v) for k, v in params.items()},
                "v": {k: np.zeros_like(v) for k, v in params.items()},
            }
        self.state = state

    def step(self, params, grads):
        s = self.state
        s["t"] += 1
        t = s["t"]
        for k in params:
            s["m"][k] = self.beta1 * s["m"][k] + (1 - self.beta1) * grads[k]
            s["v"][k] = self.beta2 * s["v"][k] + (1 - self.beta2) * grads[k] ** 2
            m_hat = s["m"][k] / (1 - self.beta1**t)
            v_hat = s["v"][k] / (1 - self.beta2**t)
            params[k] = params[k] - self.lr * m_hat / (np.sqrt(v_hat) + self.eps)
        return params


def local_epoch(params, opt_state, x, y, weights, lr, seed, batch_size=32):
    """One pass of mini-batch Adam over one shard's rows, in a seeded order."""
    rng = np.random.default_rng(seed)
    params = {k: v.copy() for k, v in params.items()}
    state = {"t": opt_state["t"], "m": {k: v.copy() for k, v in opt_state["m"].items()},
             "v": {k: v.copy() for k, v in opt_state["v"].items()}}
    opt = Adam(params, lr=lr, state=state)
    order = rng.permutation(len(y))
    total = 0.0
    for start in range(0, len(order), batch_size):
        idx = order[start : start + batch_size]
        loss, grads = loss_gradients(params, x[idx], y[idx], weights[idx], rng)
        params = opt.step(params, grads)
        total += loss * len(idx)
    return params, opt.state, total / max(len(y), 1)


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.asarray(params[k], dtype=float).ravel() for k in PARAM_NAMES])


def unflatten(vector: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for k in PARAM_NAMES:
        size = like[k].size
        out[k] = np.asarray(vector[pos : pos + size], dtype=float).reshape(like[k].shape)
        pos += size
    return out
