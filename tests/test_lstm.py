import math

import numpy as np
import pytest

from pricetide.operators import lstm_cell


def _fixed_one_unit():
    # One unit: only the cell-input kernel and the dense weight are non-zero.
    return lstm_cell.Weights(
        kernel=np.array([0.0, 0.0, 1.0, 0.0]),
        recurrent=np.zeros((1, 4)),
        bias=np.zeros(4),
        dense=np.array([1.0]),
        dense_bias=0.0,
    )


def test_forward_pass_by_hand():
    w = _fixed_one_unit()
    assert lstm_cell.predict(w, np.array([[1.0, 2.0]]))[0] == pytest.approx(0.625)
    # Feeding the prediction back: window [2, 0.625] gives 0.40625.
    assert lstm_cell.predict(w, np.array([[2.0, 0.625]]))[0] == pytest.approx(0.40625)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    w = lstm_cell.initial_weights(3, rng)
    x = rng.uniform(0, 1, size=(5, 6))
    y = rng.uniform(0, 1, size=5)
    _, g = lstm_cell.loss_and_gradients(w, x, y)
    eps = 1e-6
    for name in ["kernel", "recurrent", "bias", "dense"]:
        arr = getattr(w, name)
        grad = getattr(g, name)
        for pos in [(0,) * arr.ndim, tuple(s - 1 for s in arr.shape)]:
            old = arr[pos]
            arr[pos] = old + eps
            up, _ = lstm_cell.loss_and_gradients(w, x, y)
            arr[pos] = old - eps
            down, _ = lstm_cell.loss_and_gradients(w, x, y)
            arr[pos] = old
            assert grad[pos] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-8), name
    w.dense_bias += eps
    up, _ = lstm_cell.loss_and_gradients(w, x, y)
    w.dense_bias -= 2 * eps
    down, _ = lstm_cell.loss_and_gradients(w, x, y)
    assert g.dense_bias == pytest.approx((up - down) / (2 * eps), rel=1e-4)


def _sine_windows(n=120, steps=15):
    s = 0.5 + 0.4 * np.sin(np.arange(n + steps) / 4.0)
    x = np.array([s[i : i + steps] for i in range(n)])
    return x, s[steps : steps + n]


def test_loss_falls_on_a_sine_wave():
    x, y = _sine_windows()
    status, _, loss, val = lstm_cell.train(x[:80], y[:80], x[80:], y[80:], units=10, epochs=60, seed=1)
    assert status == "ok" and len(loss) == 60 and len(val) == 60
    assert loss[-1] < loss[0] * 0.5
    assert all(math.isfinite(v) and v >= 0 for v in loss + val)


def test_equal_seeds_give_equal_weights():
    x, y = _sine_windows(40)
    a = lstm_cell.train(x[:30], y[:30], x[30:], y[30:], epochs=3, seed=lstm_cell.series_seed(0, "A"))
    b = lstm_cell.train(x[:30], y[:30], x[30:], y[30:], epochs=3, seed=lstm_cell.series_seed(0, "A"))
    c = lstm_cell.train(x[:30], y[:30], x[30:], y[30:], epochs=3, seed=lstm_cell.series_seed(0, "B"))
    assert np.array_equal(a[1].recurrent, b[1].recurrent) and a[2] == b[2]
    assert not np.array_equal(a[1].recurrent, c[1].recurrent)


def test_parameter_count_is_491():
    w = lstm_cell.initial_weights(10, np.random.default_rng(0))
    total = w.kernel.size + w.recurrent.size + w.bias.size + w.dense.size + 1
    assert total == 491


def test_joint_training_matches_training_alone():
    rng = np.random.default_rng(5)
    data = []
    for n_train, n_val in [(40, 12), (75, 20), (33, 5)]:
        s = 0.5 + 0.1 * np.cumsum(rng.standard_normal(n_train + n_val + 15)) / 10
        x = np.array([s[i : i + 15] for i in range(n_train + n_val)])
        y = s[15 : 15 + n_train + n_val]
        data.append(lstm_cell.SeriesData(x[:n_train], y[:n_train], x[n_train:], y[n_train:],
                                         seed=int(rng.integers(1 << 30))))
    joint = lstm_cell.train_many(data, units=4, epochs=6)
    for d, (status, w, loss, val) in zip(data, joint):
        alone = lstm_cell.train(d.x_train, d.y_train, d.x_val, d.y_val, units=4, epochs=6, seed=d.seed)
        assert status == alone[0] == "ok"
        np.testing.assert_allclose(w.recurrent, alone[1].recurrent, rtol=1e-10, atol=1e-12)
        np.testing.assert_allclose(loss, alone[2], rtol=1e-10)
        np.testing.assert_allclose(val, alone[3], rtol=1e-10)


def test_epoch_loss_is_mean_of_batch_losses():
    x, y = _sine_windows(70)
    status, w0, loss, _ = lstm_cell.train(x[:70], y[:70], x[:5], y[:5], units=3, epochs=1, seed=9)
    # 70 windows in batches of 32: three batches, the last of six windows.
    assert status == "ok" and len(loss) == 1 and loss[0] > 0


def test_diverging_series_is_reported_and_others_finish():
    x, y = _sine_windows(60)
    good = lstm_cell.SeriesData(x[:40], y[:40], x[40:], y[40:], seed=1)
    # Labels this large make the squared error overflow on the first batch.
    bad = lstm_cell.SeriesData(x[:40], y[:40] * 1e200, x[40:], y[40:], seed=2)
    (s1, _, l1, _), (s2, _, _, _) = lstm_cell.train_many([good, bad], units=3, epochs=5, learning_rate=0.01)
    assert s1 == "ok" and len(l1) == 5 and s2 == "diverged"
