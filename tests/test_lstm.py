import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from touchcredit.operators import lstm, sequence_model


def _small_batch(rng, n=5, steps=4):
    x = rng.uniform(0, 1, size=(n, steps, 2))
    x[1, 3:] = -1.0  # right padding
    x[2, 2:] = -1.0
    return x


def test_parameter_count_matches_architecture():
    params = lstm.init_params()
    assert sum(v.size for v in params.values()) == 29_601


def test_parameter_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = lstm.init_params(h1=5, h2=3, seed=1)
    x = _small_batch(rng)
    y = np.array([1.0, 0.0, 1.0, 0.0, 1.0])
    w = np.array([1.0, 2.0, 1.0, 0.5, 1.0])

    def loss_of(p):
        prob, _ = lstm.forward(p, x, training=False)
        return lstm.weighted_bce(prob, y, w)

    prob, cache = lstm.forward(params, x, training=False)
    grads, _ = lstm.backward(params, cache, w * (prob - y) / len(y))
    eps = 1e-6
    for name in lstm.PARAM_NAMES:
        flat = params[name].ravel()
        for k in rng.choice(flat.size, size=min(6, flat.size), replace=False):
            plus = {n: v.copy() for n, v in params.items()}
            minus = {n: v.copy() for n, v in params.items()}
            plus[name].ravel()[k] += eps
            minus[name].ravel()[k] -= eps
            numeric = (loss_of(plus) - loss_of(minus)) / (2 * eps)
            assert grads[name].ravel()[k] == pytest.approx(numeric, rel=1e-4, abs=1e-8)


def test_input_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = lstm.init_params(h1=4, h2=3, seed=2)
    x = _small_batch(rng)
    _, sal = lstm.input_saliency(params, x)
    prob, cache = lstm.forward(params, x, training=False)
    _, dx = lstm.backward(params, cache, prob * (1 - prob))
    eps = 1e-6
    for b, t, f in [(0, 0, 0), (0, 3, 1), (1, 2, 0), (2, 1, 1), (4, 2, 0)]:
        plus, minus = x.copy(), x.copy()
        plus[b, t, f] += eps
        minus[b, t, f] -= eps
        numeric = (lstm.forward(params, plus)[0][b] - lstm.forward(params, minus)[0][b]) / (2 * eps)
        assert dx[b, t, f] == pytest.approx(numeric, rel=1e-4, abs=1e-9)
    assert sal[1, 3] == 0.0 and sal[2, 2] == 0.0 and sal[2, 3] == 0.0
    assert (sal >= 0).all()


def test_extra_padding_does_not_change_scores():
    rng = np.random.default_rng(3)
    params = lstm.init_params(seed=3)
    x = _small_batch(rng)
    padded = np.concatenate([x, -np.ones((x.shape[0], 3, 2))], axis=1)
    a, _ = lstm.forward(params, x)
    b, _ = lstm.forward(params, padded)
    np.testing.assert_allclose(a, b, rtol=1e-12)


def test_flatten_round_trip():
    params = lstm.init_params(seed=5)
    back = lstm.unflatten(lstm.flatten(params), params)
    for k in lstm.PARAM_NAMES:
        np.testing.assert_array_equal(back[k], params[k])


@pytest.mark.parametrize("explain", [False, True])
def test_scoring_many_journeys_takes_the_memory_of_few(explain):
    params = lstm.init_params(seed=1)
    x = np.random.default_rng(2).random((6_000, 8, 2))
    shared = {"shapes": {k: v.shape for k, v in params.items()}, "params": lstm.flatten(params).tobytes()}
    rows = pd.DataFrame({"user_id": "u", "label": 1.0, "features": list(x.reshape(len(x), -1)), "channels": [["direct"]] * len(x)})
    run = (sequence_model._saliency_fn if explain else sequence_model._score_fn)(SimpleNamespace(value=shared), 8)
    tracemalloc.start()
    found = next(run(iter([rows])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    some = slice(500, 530)  # on both sides of a cut
    if explain:
        assert np.allclose(np.stack(found["saliency"][some]), lstm.input_saliency(params, x[some])[1])
    else:
        assert np.allclose(found["probability"][some], lstm.forward(params, x[some])[0])
