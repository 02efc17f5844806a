"""The numpy LSTM kernel: gradient check and learning a periodic series."""

import tracemalloc

import numpy as np

from wattline.operators import lstm


def test_gradient_matches_finite_differences():
    shape = lstm.Shape(hidden=5)
    rng = np.random.default_rng(0)
    flat = lstm.init_params(shape, 1) + rng.normal(scale=0.1, size=shape.count)
    x = rng.normal(size=(4, 6))
    y = rng.normal(size=4)
    _, grad = lstm.loss_and_grad(shape, flat, x, y, np.float64)
    eps = 1e-6
    for i in rng.choice(shape.count, 40, replace=False):
        d = np.zeros(shape.count)
        d[i] = eps
        num = (lstm.loss_and_grad(shape, flat + d, x, y, np.float64)[0]
               - lstm.loss_and_grad(shape, flat - d, x, y, np.float64)[0]) / (2 * eps)
        assert abs(num - grad[i]) < 1e-6 + 1e-4 * abs(num)


def test_parameter_count_of_the_default_network():
    assert lstm.Shape(hidden=64).count == 16961


def test_learns_a_sine_better_than_persistence():
    t = np.arange(1200)
    series = 0.5 + 0.4 * np.sin(2 * np.pi * t / 50)
    w = 12
    x = np.stack([series[i:i + w] for i in range(len(series) - w - 1)])
    y = series[w:len(series) - 1]
    cut = int(0.8 * len(y))
    shape = lstm.Shape(hidden=16)
    params, epochs, best = lstm.fit_local(shape, x[:cut], y[:cut], x[cut:], y[cut:], epochs=15, batch=32)
    pred = lstm.predict(shape, params, x[cut:])
    persistence = x[cut:, -1]
    assert np.mean((pred - y[cut:]) ** 2) < np.mean((persistence - y[cut:]) ** 2)
    assert 1 <= epochs <= 15


def test_repeated_windows_count_as_often_as_they_occur():
    rng = np.random.default_rng(3)
    few = rng.random((6, 9))
    rows = np.repeat(few, [1, 2, 30, 8, 9, 1], axis=0)
    x, y = rows[:, :-1], rows[:, -1]
    shorter, labels, weight = lstm.distinct_windows(x, y)
    assert len(labels) < len(y) and np.isclose(weight.sum(), len(y)) and weight.max() <= 8
    shape = lstm.Shape(hidden=4)
    flat = lstm.init_params(shape, 2)
    loss, grad = lstm.loss_and_grad(shape, flat, x, y, np.float64)
    same_loss, same_grad = lstm.loss_and_grad(shape, flat, shorter, labels, np.float64, weight / weight.mean())
    assert np.isclose(loss, same_loss) and np.allclose(grad, same_grad)
    assert np.allclose(lstm.mse(shape, flat, x, y), lstm.mse(shape, flat, shorter, labels, weight=weight))


def test_predicting_many_windows_takes_little_memory():
    shape = lstm.Shape()
    flat = lstm.init_params(shape, 5)
    x = np.random.default_rng(5).random((5_000, 72))
    tracemalloc.start()
    found = lstm.predict(shape, flat, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(found[[0, 700, 4_999]], lstm.predict(shape, flat, x[[0, 700, 4_999]]))
    assert peak < 50e6
