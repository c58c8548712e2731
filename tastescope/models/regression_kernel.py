"""Executor-side numerical routines for sharded logistic regression.

A *block* holds a batch of examples. A *shard* holds the standardized weights of every
``n_shards``-th feature, one row per class. The intercept is a trailing feature with constant value 1.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from types import SimpleNamespace as Record

import numpy as np


def build_block(examples: Iterable[tuple], n_features: int, n_shards: int) -> Record:
    """Pack ``(label, indices, values)`` examples into a sparse COO block of their active features."""
    labels, indices, values = zip(*examples)
    features = np.fromiter(chain(*indices, [n_features] * len(labels)), np.int32)
    active_features, columns = np.unique(features, return_inverse=True)
    row_ids = np.arange(len(labels), dtype=np.int32)
    return Record(
        labels=np.array(labels, np.int32),
        rows=np.append(row_ids.repeat(list(map(len, indices))), row_ids),
        columns=columns.astype(np.int32),
        values=np.fromiter(chain(*values, [1.0] * len(labels)), float),
        places=active_features // n_shards,
        routes=[
            np.flatnonzero(active_features % n_shards == shard_id)
            for shard_id in range(n_shards)
        ],
    )


def emit_feature_moments(block_id: int, block: Record) -> Iterator[tuple]:
    """Emit the block's active features with their sums and sums of squares, keyed by shard."""
    sums = np.array(
        [np.bincount(block.columns, block.values**power) for power in (1, 2)]
    )
    for shard_id, shard_columns in enumerate(block.routes):
        yield shard_id, (
            block_id,
            (block.places[shard_columns], sums[:, shard_columns]),
        )


def init_shard(shard_id: int, moments: Iterable[tuple], problem: Record) -> Record:
    """Initialize a shard with zero weights, except for the intercepts."""
    features = np.arange(shard_id, problem.n_features + 1, problem.n_shards)
    sums, routes = np.zeros((2, len(features))), {}
    for block_id, (local_indices, block_sums) in sorted(moments):
        routes[block_id] = local_indices
        sums[:, local_indices] += block_sums
    mean = sums[0] / problem.size
    is_intercept = features == problem.n_features
    std = np.sqrt(np.maximum(sums[1] - sums[0] * mean, 0) / (problem.size - 1))
    weights = np.outer(problem.intercepts, is_intercept)
    return Record(
        routes=routes,
        mean=mean * ~is_intercept,
        scale=np.divide(1, std, out=is_intercept * 1.0, where=std > 0),
        penalty=problem.penalty * ~is_intercept,
        weights=weights,
        basis=np.empty((0, *weights.shape)),
    )


def unscaled(
    shard: Record, step: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights for raw counts after ``step``, and each margin's mean-centring offset."""
    weights = (shard.weights + step) * shard.scale
    return weights, (weights * shard.mean).sum(axis=1)


def emit_weights(
    shard_id: int, shard: Record, basis_coeffs: np.ndarray
) -> Iterator[tuple]:
    """Emit the updated weights of each block's active features, keyed by block."""
    weights, offset = unscaled(shard, _compute_step(shard, basis_coeffs))
    for block_id, local_indices in shard.routes.items():
        yield block_id, (shard_id, (weights[:, local_indices], offset))


def emit_fitted_weights(
    shard_id: int, shard: Record, moments: Iterable[tuple]
) -> Iterator[tuple]:
    """Emit the fitted weights for the active features of each test block in ``moments``."""
    weights, offset = unscaled(shard)
    for block_id, (local_indices, _) in moments:
        yield block_id, (shard_id, (weights[:, local_indices], offset))


def count_correct(block: Record, messages: Iterable[tuple]) -> int:
    """Count the correctly classified examples in the block."""
    margins, _ = _compute_margins(block, messages)
    return int((margins.argmax(axis=0) == block.labels).sum())


def emit_gradients(
    block_id: int, block: Record, messages: Iterable[tuple]
) -> Iterator[tuple]:
    """Emit each shard's gradient slice and the error sums. Only shard 0 receives the block's loss."""
    margins, n_weight_rows = _compute_margins(block, messages)
    rows = block.rows.astype(np.intp)
    columns = block.columns.astype(np.intp)
    margins -= margins.max(axis=0)
    margins -= np.log(np.exp(margins).sum(axis=0))
    one_hot = block.labels == np.arange(len(margins))[:, None]
    errors = (np.exp(margins) - one_hot)[-n_weight_rows:]
    loss = -margins[one_hot].sum()
    gradient = np.array(
        [np.bincount(columns, err[rows] * block.values) for err in errors]
    )
    error_sums = errors.sum(axis=1)
    for shard_id, shard_columns in enumerate(block.routes):
        yield shard_id, (
            block_id,
            (gradient[:, shard_columns], error_sums, 0.0 if shard_id else loss),
        )


def update_shard(
    shard: Record, messages: Iterable[tuple], basis_coeffs: np.ndarray, problem: Record
) -> Record:
    """Return the shard after a step, with its partial objective and partial basis Gram matrix."""
    step = _compute_step(shard, basis_coeffs)
    weights = shard.weights + step
    gradient = np.zeros_like(step)
    errors = 0.0
    loss = 0.0
    for block_id, (block_gradient, block_errors, block_loss) in sorted(messages):
        gradient[:, shard.routes[block_id]] += block_gradient
        errors = errors + block_errors
        loss = loss + block_loss
    gradient = (gradient - np.outer(errors, shard.mean)) * shard.scale / problem.size
    gradient += shard.penalty * weights
    history = (
        [*shard.basis[:-1], step, gradient - shard.basis[-1]]
        if len(shard.basis)
        else []
    )
    basis = np.array([*history[-2 * problem.memory :], gradient])
    updates = {
        "weights": weights,
        "basis": basis,
        "objective": loss / problem.size + (shard.penalty * weights**2).sum() / 2,
        "products": np.einsum("aij,bij->ab", basis, basis),
    }
    return Record(**vars(shard) | updates)


def _compute_margins(
    block: Record, messages: Iterable[tuple]
) -> tuple[np.ndarray, int]:
    """Return the class-by-example margin matrix and the number of classes that have weights."""
    weight_slices, offsets = zip(*(payload for _, payload in sorted(messages)))
    weights = np.empty((len(offsets[0]), len(block.places)))
    weights[:, np.concatenate(block.routes)] = np.hstack(weight_slices)
    rows = block.rows.astype(np.intp)
    columns = block.columns.astype(np.intp)
    margins = np.array([np.bincount(rows, w[columns] * block.values) for w in weights])
    margins -= sum(offsets)[:, None]
    # A binomial model only has weights for the positive class.
    if len(weights) == 1:
        margins = np.vstack([np.zeros_like(margins), margins])
    return margins, len(weights)


def _compute_step(shard: Record, basis_coeffs: np.ndarray) -> np.ndarray:
    return np.einsum("a,aij->ij", basis_coeffs, shard.basis)
