"""Least-squares fits of many series under many settings, scored on held-out weeks.

Series are stacked as arrays (series x weeks), shorter ones padded with NaN, so
every step is one array operation over all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mixcast.operators import fit
from mixcast.schema import CHANNELS


def stacked(lists: pa.ListArray) -> np.ndarray:
    """Lists of numbers as rows of one array, padded with NaN at the end."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(sizes), sizes.max(initial=1)), np.nan)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def carry(spend: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Geometric carryover along the weeks of ``spend`` (series x weeks x columns), each column with its own decay."""
    out = spend.copy()
    for t in range(1, out.shape[1]):
        out[:, t] += decay * out[:, t - 1]
    return out


def _medians(values: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Median over the weeks of each series' ``counted`` values; 1 where there are none."""
    found = counted.sum(axis=1)[..., None]
    ordered = np.sort(np.where(counted, values, np.inf).transpose(0, 2, 1), axis=2)
    low, high = (np.take_along_axis(ordered, at, axis=2) for at in (np.maximum(found - 1, 0) // 2, np.minimum(found // 2, values.shape[1] - 1)))
    return np.where(found > 0, (low + high) / 2, 1.0)[..., 0]


def _accuracy(errors: np.ndarray, actual: np.ndarray, tested: np.ndarray, with_smape: bool) -> dict[str, np.ndarray]:
    """Accuracy per series and setting; ``errors`` and ``actual`` are 0 in weeks that are not ``tested``."""
    n = tested.sum(axis=1)[:, None]
    size = np.abs(errors)
    sse = np.einsum("gct,gct->gc", errors, errors)
    off_mean = np.where(tested, actual - actual.sum(axis=1, keepdims=True) / n, 0.0)
    spread = (np.where(tested, actual, -np.inf).max(axis=1) - np.where(tested, actual, np.inf).min(axis=1))[:, None]
    sst = np.where(spread == 0, 0.0, (off_mean**2).sum(axis=1)[:, None])
    rmse = np.sqrt(sse / n)
    nonzero = actual != 0
    if not np.isfinite(errors).all():
        size = np.where(nonzero[:, None], size, 0.0)
    share = np.where(nonzero, 1.0 / np.abs(np.where(nonzero, actual, 1.0)), 0.0)
    out = {
        "r2": np.where(sst == 0, np.where(sse == 0, 1.0, 0.0), 1 - sse / sst),
        "mape": 100 * (size @ share[..., None])[..., 0] / np.maximum(nonzero.sum(axis=1), 1)[:, None],
        "rmse": rmse,
        "nrmse": np.where(spread == 0, 0.0, rmse / spread),
    }
    if with_smape:
        middle = (np.abs(actual[:, None]) + np.abs(errors + actual[:, None])) / 2
        some = middle != 0
        out["smape"] = 100 * np.where(some, np.abs(errors) / np.where(some, middle, 1.0), 0.0).sum(axis=2) / np.maximum(some.sum(axis=2), 1)
    return {"tested": np.broadcast_to(n > 0, sse.shape), **{name: np.where(n > 0, values, np.nan) for name, values in out.items()}}


#: Columns of ``fit.sufficient_stats`` beside the key and ``n``.
SUMS: tuple[str, ...] = (
    *(f"m_{i}" for i in range(len(fit.REGRESSORS) + 1)),
    *(f"g_{i}_{j}" for i, j in fit._pairs()),
    *(f"b_{i}" for i in range(len(fit.REGRESSORS))),
    "s_yy",
    *fit.SCALES,
)


def train_sums(revenue: np.ndarray, controls: np.ndarray, carried: np.ndarray, train: np.ndarray) -> dict[str, np.ndarray]:
    """``n`` and the ``SUMS`` of every series over its ``train`` weeks, with a column of ``carried`` per channel."""
    known = ~np.isnan(revenue)
    scale = _medians(revenue[..., None], (train & known)[..., None])
    scale = np.where(scale == 0, 1.0, scale)
    scales = _medians(carried, train[..., None] & (carried > 0))
    z = carried / scales[:, None]
    h = np.where(np.isinf(z * z) & np.isfinite(z), 1.0, z * z / (1.0 + z * z))
    x = np.concatenate([h, controls, (revenue / scale)[..., None]], axis=2)
    learned = (train & known & ~np.isnan(controls).any(axis=2))[..., None]
    n = learned.sum(axis=1)
    mean = np.where(learned, x, 0.0).sum(axis=1) / np.maximum(n, 1)
    centred = np.where(learned, x - mean[:, None], 0.0)
    products = centred.transpose(0, 2, 1) @ centred
    last = x.shape[2] - 1
    values = [*mean.T, *(products[:, i, j] for i, j in fit._pairs()), *products[:, :last, last].T, products[:, last, last], scale[:, 0], *scales.T]
    return {"n": n[:, 0], **dict(zip(SUMS, values, strict=True))}


def held_out_accuracy(
    revenue: np.ndarray,
    controls: np.ndarray,
    carried: np.ndarray,
    train: np.ndarray,
    test: np.ndarray,
    used: np.ndarray,
    shapes: np.ndarray,
    min_rows: int,
    with_smape: bool = False,
) -> dict[str, np.ndarray]:
    """Fit every series under every setting on its ``train`` weeks and score its ``test`` weeks.

    A setting takes one column of ``carried`` (series x weeks x columns) per
    channel, named by its row of ``used``, and a Hill shape. Scales are medians
    of the train weeks. ``fitted`` says where coefficients were found and
    ``tested`` which series have a week to score; metrics of others are NaN.
    """
    some = ~np.isnan(revenue) & ~np.isnan(controls).any(axis=2)
    scale = _medians(revenue[..., None], (train & ~np.isnan(revenue))[..., None])
    scale = np.where(scale == 0, 1.0, scale)
    z = carried / _medians(carried, train[..., None] & (carried > 0))[:, None]
    learned, tested = (train & some)[..., None], test & some
    n = learned.sum(axis=1)
    tested_first = np.argsort(~tested, axis=1, kind="stable")[:, : max(tested.sum(axis=1).max(), 1)]
    tested = np.take_along_axis(tested, tested_first, axis=1)
    actual = np.where(tested, np.take_along_axis(revenue, tested_first, axis=1), 0.0)
    series, width = len(revenue), carried.shape[2] + controls.shape[2]
    always = np.broadcast_to(np.arange(carried.shape[2], width), (len(used), controls.shape[2]))
    used = np.concatenate([used, always], axis=1)
    out: dict[str, np.ndarray] = {}
    for shape in np.unique(shapes):
        pick = np.flatnonzero(shapes == shape)
        own = used[pick]
        zs = z * z if shape == 2 else np.power(z, shape)
        h = np.where(np.isinf(zs) & np.isfinite(z), 1.0, zs / (1.0 + zs))
        x = np.concatenate([h, controls, (revenue / scale)[..., None]], axis=2)
        # Sums of products of all columns hold those of every setting's own columns.
        mean = np.where(learned, x, 0.0).sum(axis=1) / np.maximum(n, 1)
        centred = np.where(learned, x - mean[:, None], 0.0)
        sums = np.ascontiguousarray((centred.transpose(0, 2, 1) @ centred).transpose(1, 2, 0))
        at = own.T
        systems = len(pick) * series
        beta = fit.least_squares(
            sums[at[:, None], at[None]].reshape(len(at), len(at), systems).transpose(2, 0, 1),
            sums[at, width].reshape(len(at), systems).T,
            mean.T[at].reshape(len(at), systems).T,
            np.tile(mean[:, width], len(pick)),
            np.tile(n[:, 0].astype(float), len(pick)),
        )
        beta[:, : 1 + len(CHANNELS)] = np.maximum(beta[:, : 1 + len(CHANNELS)], 0.0)
        beta = beta.reshape(len(pick), series, -1).transpose(1, 0, 2)
        fitted = np.isfinite(beta).all(axis=2) & (n >= min_rows)
        beta = np.where(fitted[..., None], beta, 0.0) * scale[..., None]
        seen = np.where(tested[..., None], np.take_along_axis(x[..., :width], tested_first[..., None], axis=1), 0.0)
        if np.isfinite(seen).all():
            weights = np.zeros((series, len(pick), width + 2))
            weights[:, np.arange(len(pick))[:, None], own] = beta[..., 1:]
            weights[..., width] = beta[..., 0]
            weights[..., width + 1] = -1.0
            errors = weights @ np.concatenate([seen, tested[..., None], actual[..., None]], axis=2).transpose(0, 2, 1)
        else:
            errors = beta[..., :1] * tested[:, None] + np.einsum("gtci,gci->gct", seen[:, :, own], beta[..., 1:]) - actual[:, None]
        found = {"fitted": fitted, **_accuracy(errors, actual, tested, with_smape)}
        for name, values in found.items():
            out.setdefault(name, np.empty((series, len(shapes)), dtype=values.dtype))[:, pick] = values
    return out
