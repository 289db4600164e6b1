"""Reference implementations of the models: one series at a time, favoring clarity over speed."""

import numpy as np

from stockcast.forecasting import boosted_trees as trees


def exponential_smoothing(units, weight):
    """Return the final level and the sum of squared one-step errors."""
    level, sse = units[0], 0.0
    for value in units:
        sse += (value - level) ** 2
        level += weight * (value - level)
    return level, sse


def holt_winters(units, alpha, beta, gamma, level, trend, season, steps=4):
    """Return the sum of squared one-step errors and the forecasts."""
    season, sse = list(season), 0.0
    for week, value in enumerate(units):
        error = value - level - trend - season[week % 13]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        season[week % 13] += gamma * error
        sse += error**2
    return sse, [
        level + (h + 1) * trend + season[(len(units) + h) % 13] for h in range(steps)
    ]


def arima(units, d, intercept, ar, ma, steps=4):
    """Return the one-step errors and the forecasts."""
    values = [intercept / (1 - sum(ar))] * 3
    errors = [0.0] * 3

    def predict_next():
        lagged = [
            *zip(ar, values[::-1], strict=False),
            *zip(ma, errors[::-1], strict=False),
        ]
        return intercept + sum(weight * value for weight, value in lagged)

    for value in np.diff(units, d):
        errors.append(value - predict_next())
        values.append(value)
    for _ in range(steps):
        values.append(predict_next())
        errors.append(0.0)
    forecast = np.array(values[-steps:])
    return errors[3:-steps], units[-1] + forecast.cumsum() if d else forecast


def lag_features(history):
    ewm_means = [
        np.average(history[::-1], weights=decay ** np.arange(len(history)))
        for decay in (3 / 5, 7 / 9, 15 / 17)
    ]
    return [*ewm_means, np.mean(history[-4:]), np.mean(history[-8:])]


def fit_boosted_trees(features, target):
    """Fit each tree by exhaustive split search and return a function that predicts one row."""
    features, ensemble = np.float32(features), []
    residual = np.array(target) - np.mean(target)
    row_samples = trees.sample_indices_per_tree(
        len(target), trees.ROW_SAMPLE_FRACTION, stream=0
    )
    feature_samples = trees.sample_indices_per_tree(
        features.shape[1], trees.FEATURE_SAMPLE_FRACTION, stream=1
    )
    for rows, columns in zip(row_samples, feature_samples, strict=True):
        ensemble.append(_grow_tree(features[rows], residual[rows], columns, depth=6))
        residual -= [ensemble[-1](row) for row in features]
    return lambda row: np.mean(target) + sum(tree(np.float32(row)) for tree in ensemble)


def _grow_tree(features, residual, columns, depth):
    def score_node(node_residual):
        return node_residual.sum() ** 2 / (len(node_residual) + 1)

    candidates = []
    for column in columns if depth else ():
        values = np.unique(features[:, column]).astype(float)
        for threshold in (values[1:] + values[:-1]) / 2:
            candidates.append((column, threshold, features[:, column] > threshold))
    best_score = score_node(residual)
    best_split = None
    for column, threshold, right_mask in sorted(
        candidates, key=lambda split: -split[2].sum()
    ):
        score = score_node(residual[right_mask]) + score_node(residual[~right_mask])
        if score > best_score * (1 + 1e-12):
            best_score = score
            best_split = (column, threshold, right_mask)
    if best_split is None:
        return lambda row: 0.1 * residual.sum() / (len(residual) + 1)
    column, threshold, right_mask = best_split
    left, right = (
        _grow_tree(features[x], residual[x], columns, depth - 1)
        for x in (~right_mask, right_mask)
    )
    return lambda row: right(row) if row[column] > threshold else left(row)
