"""The network's gradient against finite differences, and the forward pass
against the saved-weights reader."""

from __future__ import annotations

import numpy as np

from tabclass.models.dense_net import batch_gradient_fn, forward_numpy, glorot_init, layer_sizes, param_count


def mean_loss(grad_fn, theta, x, y):
    loss, _, _ = grad_fn(theta, x, y)
    return loss.mean()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = layer_sizes(5, (7, 4))
    theta = glorot_init(sizes, 3) + rng.normal(0, 0.05, param_count(sizes))
    x = rng.normal(0, 1.5, size=(16, 5))
    y = (rng.random(16) < 0.4).astype(float)
    fn = batch_gradient_fn(sizes)
    _, p, grad = fn(theta, x, y)
    assert np.allclose(p, forward_numpy(sizes, theta, x))
    h = 1e-6
    for i in rng.choice(len(theta), size=40, replace=False):
        up, down = theta.copy(), theta.copy()
        up[i] += h
        down[i] -= h
        numeric = (mean_loss(fn, up, x, y) - mean_loss(fn, down, x, y)) / (2 * h)
        assert abs(numeric - grad[i]) <= 1e-6 + 1e-4 * abs(numeric)


def test_glorot_shapes():
    sizes = layer_sizes(29, (128, 64))
    theta = glorot_init(sizes, 42)
    assert len(theta) == param_count(sizes) == 12161
    assert np.all(theta[29 * 128 : 29 * 128 + 128] == 0.0)  # first-layer biases start at zero
    assert np.abs(theta[: 29 * 128]).max() <= np.sqrt(6 / (29 + 128))
