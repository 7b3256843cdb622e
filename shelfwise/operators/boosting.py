"""A compact gradient-boosted regression-tree fit for one series, in NumPy.

Squared-error boosting with second-order leaf weights and L2-regularised
leaves (Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System", KDD
2016), grown level by level on per-feature histograms with a cut point between
any two neighbouring values. One series is small (hundreds of rows, six inputs), so many are
fitted side by side in the same NumPy calls; Spark supplies the parallelism across groups of series. The fit
has no randomness, so it is repeatable, and trees are plain arrays, so a model
serialises to a few kilobytes without pickling code.
"""

from __future__ import annotations

import io

import numpy as np


def _cut_points(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if values.size <= 1:
        return np.empty(0)
    return (values[:-1] + values[1:]) / 2.0


# Histogram bins of the series fitted together: enough to spread the cost of each NumPy call, few enough for the CPU's cache.
BINS_TOGETHER = 4000


def fit(X: np.ndarray, y: np.ndarray, **params) -> dict:
    """Fit boosted trees to ``X`` (rows x features) and ``y``; see :func:`fit_many`."""
    return fit_many([(X, y)], **params)[0]


def fit_many(series: list[tuple[np.ndarray, np.ndarray]], **params) -> list[dict]:
    """One model for each ``(X, y)``, the same as if it was fitted alone; returned as arrays.

    A split sends ``x < threshold`` left. Node ``i`` has children ``2i+1`` and
    ``2i+2``; a node whose feature is -1 is a leaf. Series with about as many
    different values grow their trees side by side.
    """
    data = [(np.asarray(X, dtype=np.float64), np.asarray(y, dtype=np.float64)) for X, y in series]
    cuts = [[_cut_points(column) for column in X.T] for X, _ in data]
    widths = [sum(c.size + 1 for c in of_series) for of_series in cuts]
    models: list = [None] * len(data)
    together: list[int] = []
    for i in sorted(range(len(data)), key=widths.__getitem__):
        if together and (len(together) + 1) * widths[i] > BINS_TOGETHER:
            _fit_together(data, cuts, together, models, **params)
            together = []
        together.append(i)
    if together:
        _fit_together(data, cuts, together, models, **params)
    return models


def _fit_together(
    data: list,
    cuts: list,
    members: list[int],
    models: list,
    n_trees: int = 200,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    reg_lambda: float = 1.0,
    min_child_weight: float = 1.0,
) -> None:
    """Fit the series numbered ``members`` level by level and put their models into ``models``.

    Histograms have a row for each bin and a column for each open node, so every
    step runs along whole rows. The features' bins follow each other; a feature
    has as many as the series with most of its values needs.
    """
    count = len(members)
    # Last features without any cut point (a series without promotions, say) cannot split a node and are left out.
    n_features = max([f + 1 for i in members for f, c in enumerate(cuts[i]) if c.size], default=1)
    widths = [max(cuts[i][f].size for i in members) + 1 for f in range(n_features)]
    starts = np.concatenate([[0], np.cumsum(widths)])
    width = int(starts[-1])
    bin_feature = np.repeat(np.arange(n_features), widths)
    # Row of the running sums where a bin's feature begins; row 0 is zero.
    bin_start = np.repeat(starts[:-1], widths)
    bin_threshold = np.zeros((count, width))
    packed_parts = []
    for s, i in enumerate(members):
        for f, start in enumerate(starts[:-1]):
            bin_threshold[s, start : start + cuts[i][f].size] = cuts[i][f]
        columns = [starts[f] + 1 + np.searchsorted(cuts[i][f], data[i][0][:, f], side="right") for f in range(n_features)]
        packed_parts.append(np.stack(columns))
    packed = np.concatenate(packed_parts, axis=1).astype(np.int64)
    sizes = [data[i][1].size for i in members]
    of_series = np.repeat(np.arange(count), sizes)
    y = np.concatenate([data[i][1] for i in members])
    base = np.array([float(data[i][1].mean()) if data[i][1].size else 0.0 for i in members])
    pred = base[of_series]

    max_nodes = 2 ** (max_depth + 1) - 1
    feature = np.full((count, n_trees, max_nodes), -1, dtype=np.int32)
    threshold = np.zeros((count, n_trees, max_nodes))
    value = np.zeros((count, n_trees, max_nodes))

    for t in range(n_trees):
        grad = pred - y
        node = np.zeros(y.size, dtype=np.int64)
        # The rows still moving down, the open node of each, and the series and number of each open node.
        rows, slot = np.arange(y.size), of_series
        owner, number = np.arange(count), np.zeros(count, dtype=np.int64)
        for depth in range(max_depth + 1):
            g = grad.take(rows)
            g_tot = np.bincount(slot, weights=g, minlength=owner.size)
            h_tot = np.bincount(slot, minlength=owner.size).astype(np.float64)
            value[owner, t, number] = -g_tot / (h_tot + reg_lambda) * learning_rate
            large = h_tot >= 2 * min_child_weight
            if depth == max_depth or not large.any():
                break
            if not large.all():
                stay = np.flatnonzero(large.take(slot))
                rows, g, slot = rows.take(stay), g.take(stay), (np.cumsum(large) - 1).take(slot.take(stay))
                owner, number, g_tot, h_tot = owner[large], number[large], g_tot[large], h_tot[large]
            shape = (width + 1, owner.size)
            key = packed.take(rows, axis=1)
            key *= owner.size
            key += slot
            key = key.ravel()
            g_cum = np.bincount(key, weights=np.tile(g, n_features), minlength=shape[0] * shape[1]).reshape(shape).cumsum(axis=0)
            h_cum = np.bincount(key, minlength=shape[0] * shape[1]).reshape(shape).cumsum(axis=0).astype(np.float64)
            g_left = g_cum[1:] - g_cum.take(bin_start, axis=0)
            h_left = h_cum[1:] - h_cum.take(bin_start, axis=0)
            g_right, h_right = g_tot - g_left, h_tot - h_left
            allowed = np.minimum(h_left, h_right) >= min_child_weight
            gain = np.square(g_left, out=g_left)
            gain /= np.add(h_left, reg_lambda, out=h_left)
            np.square(g_right, out=g_right)
            gain += np.divide(g_right, np.add(h_right, reg_lambda, out=h_right), out=g_right)
            gain -= g_tot**2 / (h_tot + reg_lambda)
            gain = np.where(allowed, gain, -np.inf)
            best = gain.argmax(axis=0)
            split = gain[best, np.arange(owner.size)] > 1e-12
            if not split.any():
                break
            chosen = bin_feature[best]
            feature[owner[split], t, number[split]] = chosen[split]
            threshold[owner[split], t, number[split]] = bin_threshold[owner, best][split]
            moving = np.flatnonzero(split.take(slot))
            rows, slot = rows.take(moving), slot.take(moving)
            right = packed.take((chosen * y.size).take(slot) + rows) > (best + 1).take(slot)
            slot = (2 * (np.cumsum(split) - 1)).take(slot) + right
            owner = np.repeat(owner[split], 2)
            number = (2 * number[split][:, None] + np.array([1, 2])).ravel()
            node[rows] = number.take(slot)
        pred += value[of_series, t, node]
    # Only leaves are read, and zeros take no room in a stored model.
    value[feature >= 0] = 0.0
    for s, i in enumerate(members):
        models[i] = {"base": base[s : s + 1], "feature": feature[s], "threshold": threshold[s], "value": value[s]}


# Places in trees (rows x trees) that a prediction walks at once: bounds its memory.
PLACES_TOGETHER = 1 << 16


def predict(model: dict, X: np.ndarray) -> np.ndarray:
    """Predictions of a fitted model for the rows of ``X``; each row walks all trees at once."""
    X = np.asarray(X, dtype=np.float64)
    feature, threshold, value = model["feature"], model["threshold"], model["value"]
    trees = np.arange(feature.shape[0])
    step = max(1, PLACES_TOGETHER // max(1, trees.size))
    out = np.empty(X.shape[0])
    for low in range(0, X.shape[0], step):
        part = X[low : low + step]
        rows = np.arange(part.shape[0])[:, None]
        node = np.zeros((part.shape[0], trees.size), dtype=np.int64)
        while True:
            f = feature[trees, node]
            inner = f >= 0
            if not inner.any():
                break
            right = part[rows, np.where(inner, f, 0)] >= threshold[trees, node]
            node = np.where(inner, 2 * node + 1 + right, node)
        # A running sum adds the trees in their order, so the result does not depend on how many rows are asked for.
        steps = np.column_stack([np.full(part.shape[0], float(model["base"][0])), value[trees, node]])
        out[low : low + step] = steps.cumsum(axis=1)[:, -1]
    return out


def to_bytes(model: dict) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **model)
    return buffer.getvalue()


def from_bytes(payload: bytes) -> dict:
    with np.load(io.BytesIO(payload), allow_pickle=False) as data:
        return {k: data[k] for k in data.files}
