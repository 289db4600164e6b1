"""One small gradient-boosted tree model per product (Friedman, 2001; Chen and Guestrin, 2016).

A product has a few dozen training rows, far too few for distributed training, so Spark
distributes the products instead. Within a task, the trees for a block of products are grown
together, one level at a time. Feature arrays are indexed by (feature, product, week).
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.forecasting.batches import Solver, fit_per_series
from stockcast.operators.features import (
    EWM_SPANS,
    ROLLING_WEEKS,
    WARMUP_WEEKS,
    decay_factor,
)

# Boosting hyperparameters for squared-error loss.
TREES = 100
DEPTH = 6
LEARNING_RATE = 0.1
ROW_SAMPLE_FRACTION = 0.8
FEATURE_SAMPLE_FRACTION = 0.8
L2_PENALTY = 1.0
SEED = 42

# Split finding uses residuals quantized to integers of this bit width. Integer sums are exact,
# so a product's trees do not depend on the other products in its block.
_RESIDUAL_BITS = 19
_RESIDUAL_OFFSET = 1 << (_RESIDUAL_BITS - 1)
_RESULT_FIELDS = {"predictions": "array<double>", "train_mse": "double"}


class _TreeLevel(NamedTuple):
    """The splits of one tree level. With ``k`` nodes, node ``n`` has children ``n`` and ``n + k``.

    A product's root id is its index in the block. An infinite threshold sends all rows left.
    """

    feature: np.ndarray
    threshold: np.ndarray

    def goes_right(self, node: np.ndarray, values: np.ndarray) -> np.ndarray:
        flat_idx = _take_unchecked(self.feature * node.size, node)
        flat_idx += _positions(node.size).reshape(node.shape)
        return _take_unchecked(values, flat_idx) > _take_unchecked(self.threshold, node)

    def descend(self, node: np.ndarray, goes_right: np.ndarray) -> np.ndarray:
        child = goes_right.astype(node.dtype)
        child *= len(self.feature)
        child += node
        return child


# A tree's levels and leaf values.
_Tree = tuple[list[_TreeLevel], np.ndarray]


class _TreeEnsemble(NamedTuple):
    base: np.ndarray
    trees: Iterable[_Tree]

    def predict(self, values: np.ndarray) -> np.ndarray:
        prediction = self.base
        for levels, leaf_values in self.trees:
            node = _root_indices(values)
            for level in levels:
                node = level.descend(node, level.goes_right(node, values))
            prediction = prediction + leaf_values[node]
        return prediction


def boosted_trees(units: Column, features: Column, ahead: Column) -> Column:
    """Train on ``features`` and return ``predictions`` for the future feature rows in ``ahead``.

    The result also includes ``train_mse``, the mean squared error on the training rows.
    """
    return _fit_per_product(_fit_and_predict, units, features, ahead)


def recursive_boosted_trees(units: Column, features: Column, ahead: Column) -> Column:
    """Like ``boosted_trees``, but compute future lag features from the model's own predictions.

    Feature rows must start with the lag features; their values in ``ahead`` are ignored.
    """
    return _fit_per_product(_fit_and_predict_recursive, units, features, ahead)


def sample_indices_per_tree(size: int, fraction: float, stream: int) -> np.ndarray:
    """Sample the row or feature indices for each tree, without replacement."""
    shuffled = (
        np.random.default_rng([SEED, stream]).random((TREES, size)).argsort(axis=1)
    )
    return np.sort(shuffled[:, : max(1, round(fraction * size))])


def _fit_per_product(
    solver: Solver, units: Column, features: Column, ahead: Column
) -> Column:
    inputs = (units, F.flatten(features), F.flatten(ahead))
    return fit_per_series(solver, _RESULT_FIELDS, *inputs, min_length=WARMUP_WEEKS + 1)


def _fit_and_predict(
    units: np.ndarray, features: np.ndarray, ahead: np.ndarray
) -> dict:
    values, future, base, residual = _prepare_inputs(units, features, ahead)
    # Consume the trees lazily so that the full ensemble is never held in memory.
    predictions = _TreeEnsemble(base, _boost(values, residual)).predict(future)
    return {"predictions": predictions, "train_mse": (residual**2).mean(axis=1)}


def _fit_and_predict_recursive(
    units: np.ndarray, features: np.ndarray, ahead: np.ndarray
) -> dict:
    values, future, base, residual = _prepare_inputs(units, features, ahead)
    ensemble = _TreeEnsemble(base, list(_boost(values, residual)))
    steps = future.shape[2]
    for week_features in np.split(future, steps, axis=2):
        lags = _lag_features(units)
        week_features[: len(lags), :, 0] = lags
        units = np.hstack([units, ensemble.predict(week_features.copy())])
    return {"predictions": units[:, -steps:], "train_mse": (residual**2).mean(axis=1)}


def _lag_features(units: np.ndarray) -> list[np.ndarray]:
    """Compute the lag features for the week following ``units``."""
    weights = [
        decay_factor(span) ** np.arange(units.shape[1])[::-1] for span in EWM_SPANS
    ]
    ewm_means = [np.average(units, axis=1, weights=weight) for weight in weights]
    return ewm_means + [units[:, -weeks:].mean(axis=1) for weeks in ROLLING_WEEKS]


def _prepare_inputs(
    units: np.ndarray, features: np.ndarray, ahead: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the training features, future features, per-product means and initial residuals."""
    target = units[:, WARMUP_WEEKS:]
    products = len(target)
    n_features = features.size // target.size
    # Cast to float32 so that rounding noise does not produce distinct feature values.
    values, future = (
        flat.reshape(products, -1, n_features)
        .transpose(2, 0, 1)
        .astype(np.float32, order="C")
        for flat in (features, ahead)
    )
    base = target.mean(axis=1, keepdims=True)
    return values, future, base, target - base


def _boost(values: np.ndarray, residual: np.ndarray) -> Iterator[_Tree]:
    """Yield each round's trees, subtracting their predictions from ``residual`` in place."""
    (n_features, products, weeks), grower = values.shape, _TreeGrower(values)
    samples = (
        sample_indices_per_tree(weeks, ROW_SAMPLE_FRACTION, 0),
        sample_indices_per_tree(n_features, FEATURE_SAMPLE_FRACTION, 1),
    )
    for rows, columns in zip(*samples, strict=True):
        sampled_residual = _take_unchecked(residual, rows, axis=1)
        levels, leaf_ids = grower.grow(rows, columns, sampled_residual)
        sampled_leaf_ids = _take_unchecked(leaf_ids, rows, axis=1).ravel()
        sums = np.bincount(
            sampled_leaf_ids, sampled_residual.ravel(), minlength=products << DEPTH
        )
        counts = np.bincount(sampled_leaf_ids, minlength=products << DEPTH)
        leaf_values = LEARNING_RATE * sums / (counts + L2_PENALTY)
        residual -= _take_unchecked(leaf_values, leaf_ids)
        yield levels, leaf_values


class _LevelNodes:
    """The nodes of a level as ranges of sorted rows, with the same boundaries for every feature.

    Split gain depends on how far the left child's sum deviates from its proportional share of the
    node total. ``fair`` is the expected cumulative sum at each position under that allocation.
    Arrays of sorted rows are indexed by (position, product).
    """

    def __init__(self, local_node: np.ndarray, cumsum: np.ndarray, depth: int) -> None:
        (rows, products), dtype = local_node.shape, cumsum.dtype.type
        is_end = np.ones(local_node.shape, bool)
        count = products << depth
        np.not_equal(local_node[:-1], local_node[1:], out=is_end[:-1])
        node = (local_node * products + _positions(products, dtype)).astype(np.intp)
        [ends] = is_end.ravel().nonzero()
        node_ids = _take_unchecked(node, ends)
        next_ids = _take_unchecked(node[1:], ends[:-products])
        self.node = node
        self.ends = ends
        self.numbers = node_ids
        self.count = count

        stops = ends // products + 1.0
        sums = _take_unchecked(cumsum, ends)
        (starts, weights, totals), sum_offsets = np.zeros((3, count)), np.zeros(
            count, dtype
        )
        starts[next_ids], sum_offsets[next_ids] = stops[:-products], sums[:-products]
        size = stops - _take_unchecked(starts, node_ids)
        total = (sums - _take_unchecked(sum_offsets, node_ids)).astype(float)
        weight = size + 2 * L2_PENALTY
        weights[node_ids], totals[node_ids] = weight, total
        self.unsplit = (total / weight) ** 2 / (size + L2_PENALTY)

        node_weight, expected_sum, left_weight = (
            _take_unchecked(x, node) for x in (weights, totals, 1 + L2_PENALTY - starts)
        )
        left_weight += _row_numbers(rows, products, float)
        expected_sum *= left_weight
        expected_sum /= node_weight
        self.fair = np.rint(expected_sum, out=expected_sum).astype(dtype)
        self.fair += _take_unchecked(sum_offsets, node)
        node_weight -= left_weight
        self.balance = np.multiply(left_weight, node_weight, out=node_weight)

    def best_cuts(self, deviation: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the node id, product and last left-child position of each positive-gain split.

        Ties are broken in favour of the smaller left child.
        """
        (rows, products), score = deviation.shape, deviation.astype(float)
        score *= score
        score /= self.balance
        score.ravel()[self.ends] = 0
        # Non-negative doubles sort in the same order as their bit patterns. The lowest bits are far
        # below the residuals' precision, so they can encode the position.
        position_mask = _low_bit_mask(rows.bit_length())
        best = np.zeros(self.count, np.int64)
        packed = np.bitwise_or(
            score.view(np.int64), position_mask, out=self.balance.view(np.int64)
        )
        packed -= _row_numbers(rows, products, np.int64)
        np.maximum.at(best, self.node.ravel(), packed.ravel())
        split_pos = ~_take_unchecked(best, self.numbers) & position_mask
        product = self.numbers - self.numbers // products * products
        [accepted] = (
            _take_unchecked(score, split_pos * products + product) > self.unsplit
        ).nonzero()
        return tuple(
            _take_unchecked(x, accepted) for x in (self.numbers, product, split_pos)
        )


class _TreeGrower:
    """Grows one tree per product in a block using exact greedy split finding.

    Each sort key packs a row's node id, feature rank and residual, so a single integer sort
    orders the residuals within every node by every feature.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.by_rank = np.sort(values)
        self.rank_bits = values.shape[2].bit_length()
        self.key_type = (
            np.int32 if DEPTH + self.rank_bits + _RESIDUAL_BITS <= 32 else np.int64
        )
        self.rank_keys = (
            _ranks(values, self.by_rank).astype(self.key_type) << _RESIDUAL_BITS
        )

    def grow(
        self, rows: np.ndarray, columns: np.ndarray, residual: np.ndarray
    ) -> tuple[list[_TreeLevel], np.ndarray]:
        """Fit the residuals of the sampled rows. Return the levels and every row's leaf id."""
        max_abs = np.abs(residual).max(axis=1, keepdims=True) + np.finfo(float).tiny
        # Quantize to even integers so that a split and its mirror image get identical scores.
        quantized = 2 * np.rint(
            residual / max_abs * (_RESIDUAL_OFFSET // 2 - 1)
        ).astype(self.key_type)
        keys = _take_unchecked(self.rank_keys[columns], rows, axis=2)
        keys |= quantized + _RESIDUAL_OFFSET
        sorted_keys = np.empty_like(keys)
        node_keys = np.zeros_like(quantized)
        node, levels = _root_indices(self.values), []
        for depth in range(DEPTH):
            np.bitwise_or(keys, node_keys, out=sorted_keys).sort()
            levels.append(level := self._split(sorted_keys, depth, columns))
            goes_right = level.goes_right(node, self.values)
            node = level.descend(node, goes_right)
            if depth + 1 < DEPTH:
                branch_bit = _take_unchecked(goes_right, rows, axis=1).astype(
                    self.key_type
                )
                node_keys |= branch_bit << (depth + self.rank_bits + _RESIDUAL_BITS)
        return levels, node

    def _split(
        self, sorted_keys: np.ndarray, depth: int, columns: np.ndarray
    ) -> _TreeLevel:
        """Find the best splits for a level. Overwrites ``sorted_keys``."""
        (_, products, weeks), stride = self.values.shape, sorted_keys[..., 0].size
        # Put the position axis first so that one addition advances all cumulative sums by a row.
        ranks = sorted_keys.transpose(2, 0, 1).copy()
        sums = np.bitwise_and(
            ranks, _low_bit_mask(_RESIDUAL_BITS), out=sorted_keys.reshape(ranks.shape)
        )
        sums -= _RESIDUAL_OFFSET
        for prev_row, row in pairwise(sums.reshape(-1, stride)):
            row += prev_row
        ranks >>= _RESIDUAL_BITS
        is_boundary = ranks[:-1] < ranks[1:]
        nodes = _LevelNodes(ranks[:, 0] >> self.rank_bits, sums[:, 0], depth)

        deviations = np.subtract(sums, nodes.fair[:, None], out=sums)
        np.abs(deviations, out=deviations)
        deviations[:-1] *= is_boundary.view(np.uint8)
        split_nodes, product, split_pos = nodes.best_cuts(deviations.max(axis=1))

        # Break ties between features by choosing the first.
        flat_idx, col_indices = (
            split_pos * stride + product,
            np.arange(len(columns))[:, None],
        )
        split_deviations = _take_unchecked(
            deviations, flat_idx + col_indices * products
        )
        col_bits = len(columns).bit_length()
        best_col = (col_indices - (split_deviations.astype(np.int64) << col_bits)).min(
            axis=0
        ) & _low_bit_mask(col_bits)
        flat_idx += best_col * products
        feature = _take_unchecked(columns, best_col)
        rank_offset = (feature * products + product) * weeks
        lower, upper = (
            _take_unchecked(
                self.by_rank,
                rank_offset
                + (_take_unchecked(ranks, idx) & _low_bit_mask(self.rank_bits)),
            )
            for idx in (flat_idx, flat_idx + stride)
        )
        level = _TreeLevel(
            np.zeros(products << depth, int), np.full(products << depth, np.inf)
        )
        level.feature[split_nodes], level.threshold[split_nodes] = (
            feature,
            (lower.astype(float) + upper) / 2,
        )
        return level


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` with indices known to be in range. Bounds checking would triple the cost."""
    return values.take(indices, axis, mode="wrap")


def _ranks(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return zero-based ranks along the last axis, giving ties the minimum rank."""
    sorted_ranks, ranks = np.zeros((2, *values.shape), np.int32)
    sorted_ranks[..., 1:] = np.arange(1, values.shape[-1]) * (
        sorted_values[..., 1:] > sorted_values[..., :-1]
    )
    np.put_along_axis(
        ranks, values.argsort(), np.maximum.accumulate(sorted_ranks, axis=-1), -1
    )
    return ranks * ~np.isnan(values)


@lru_cache(maxsize=8)
def _positions(count: int, kind: type = int) -> np.ndarray:
    return np.arange(count, dtype=kind)


@lru_cache(maxsize=4)
def _row_numbers(rows: int, products: int, kind: type) -> np.ndarray:
    return np.arange(rows, dtype=kind)[:, None].repeat(products, axis=1)


def _root_indices(values: np.ndarray) -> np.ndarray:
    _, products, weeks = values.shape
    return np.arange(products)[:, None].repeat(weeks, axis=1)


def _low_bit_mask(count: int) -> int:
    return (1 << count) - 1
