"""MLlib-compatible logistic regression with the weights sharded across executors.

MLlib sends model-sized gradients to the driver on every iteration. Here, example blocks and weight
shards are instead joined on their shared features by shuffles, and each iteration returns only a
few hundred dot products per shard. Weights are collected once to build a model, and never for fits
that are only used for evaluation.
"""

import math
from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tastescope.models import lbfgs
from tastescope.models import regression_kernel as kernel
from tastescope.sources.scratch import new_temp_path

WEIGHTS_PER_SHARD = 262_144

# Each block receives the weights of all its features, so keep blocks large to limit shuffle volume.
EXAMPLES_PER_BLOCK = 250_000

# Shard checkpoint interval. Losing an executor recomputes at most this many iterations.
STEPS_PER_CHECKPOINT = 20

# Serialize the kernel with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernel)


def fit_sharded(
    estimator: LogisticRegression,
    train_df: DataFrame,
    n_features: int,
    label_counts: list[int],
) -> tuple[LogisticRegressionModel, list[float]]:
    """Fit a model with sharded weights and return it with its objective history.

    Uses the estimator's family, L2 penalty and iteration limit. The ``features`` column must hold
    sparse vectors, and ``label_counts`` must cover at least two labels.
    """
    is_multinomial = estimator.getFamily() != "binomial"
    problem = _build_problem(estimator, n_features, label_counts)
    blocks = _build_blocks(train_df, problem.size, estimator.getLabelCol(), problem)
    objective = _Objective(train_df.sparkSession, blocks, problem)
    point, objectives = lbfgs.minimize(
        objective.start(), objective.move, estimator.getMaxIter()
    )
    weights = np.empty((len(problem.intercepts), n_features + 1))
    offsets = 0.0
    for shard_id, (shard_weights, offset) in point.shards.mapValues(
        kernel.unscaled
    ).collect():
        weights[:, shard_id :: problem.n_shards], offsets = (
            shard_weights,
            offsets + offset,
        )
    point.shards.unpersist()
    blocks.unpersist()

    intercepts = weights[:, -1] - offsets
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        DenseMatrix(
            len(weights), n_features, weights[:, :-1].ravel(), isTransposed=True
        ),
        DenseVector(intercepts - intercepts.mean() if is_multinomial else intercepts),
        len(label_counts),
        is_multinomial,
    )
    return estimator._copyValues(LogisticRegressionModel(java_model)), objectives


def count_correct_sharded(
    estimators: Sequence[LogisticRegression],
    train_df: DataFrame,
    test_df: DataFrame,
    n_features: int,
    label_counts: list[int],
) -> list[int]:
    """Fit each estimator as in ``fit_sharded`` and count its correct predictions on ``test_df``.

    ``test_df`` must not be empty. All fits reuse the same blocks, so the estimators must have the
    same family and label column.
    """
    label_col = estimators[0].getLabelCol()
    problems = [
        _build_problem(estimator, n_features, label_counts) for estimator in estimators
    ]
    train_blocks = _build_blocks(train_df, sum(label_counts), label_col, problems[0])
    test_blocks = _build_blocks(test_df, test_df.count(), label_col, problems[0])
    moments = test_blocks.flatMap(lambda block: kernel.emit_feature_moments(*block))
    n_correct = []
    for estimator, problem in zip(estimators, problems):
        objective = _Objective(train_df.sparkSession, train_blocks, problem)
        point, _ = lbfgs.minimize(
            objective.start(), objective.move, estimator.getMaxIter()
        )
        weights = _route_messages(moments, point.shards).flatMap(
            lambda x: kernel.emit_fitted_weights(*x)
        )
        correct_counts = _route_messages(weights, test_blocks).map(
            lambda x: kernel.count_correct(*x[1:])
        )
        n_correct.append(correct_counts.sum())
        point.shards.unpersist()
    train_blocks.unpersist()
    test_blocks.unpersist()
    return n_correct


def _build_problem(
    estimator: LogisticRegression, n_features: int, label_counts: list[int]
) -> SimpleNamespace:
    log_counts = np.log1p(label_counts)
    is_multinomial = estimator.getFamily() != "binomial"
    intercepts = (
        log_counts - log_counts.mean()
        if is_multinomial
        else np.diff(np.log(label_counts))
    )
    return SimpleNamespace(
        size=sum(label_counts),
        n_features=n_features,
        n_shards=math.ceil(n_features * len(intercepts) / WEIGHTS_PER_SHARD),
        intercepts=intercepts,
        penalty=estimator.getRegParam(),
        memory=lbfgs.HISTORY_SIZE,
    )


def _build_blocks(
    examples: DataFrame, size: int, label_col: str, problem: SimpleNamespace
) -> RDD:
    n_blocks = math.ceil(size / EXAMPLES_PER_BLOCK)
    block_id = F.pmod(F.xxhash64(*examples.drop("features").columns), F.lit(n_blocks))
    vector = F.unwrap_udt("features")
    return (
        examples.select(block_id, label_col, vector["indices"], vector["values"])
        .rdd.map(lambda row: (row[0], row[1:]))
        .groupByKey(n_blocks)
        .mapValues(
            lambda rows: kernel.build_block(rows, problem.n_features, problem.n_shards)
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


class _Objective:
    """L2-regularized mean loss. Each block and shard stays in the partition matching its id."""

    def __init__(self, spark: SparkSession, blocks: RDD, problem: SimpleNamespace):
        self.spark = spark
        self.blocks = blocks
        self.problem = problem

    def start(self) -> lbfgs.Point:
        """Return the initial point, where all weights except the intercepts are zero."""
        problem = self.problem
        moments = self.blocks.flatMap(lambda block: kernel.emit_feature_moments(*block))
        shards = moments.groupByKey(problem.n_shards).map(
            lambda x: (x[0], kernel.init_shard(*x, problem))
        )
        return self._evaluate(shards, np.empty(0), 0)

    def move(self, point: lbfgs.Point, basis_coeffs: np.ndarray) -> lbfgs.Point:
        """Apply the step given by ``basis_coeffs`` and return the new point."""
        should_checkpoint = point.age and point.age % STEPS_PER_CHECKPOINT == 0
        shards = self._stored(point.shards) if should_checkpoint else point.shards
        return self._evaluate(shards, basis_coeffs, point.age + 1)

    def _stored(self, shards: RDD) -> RDD:
        sc = self.spark.sparkContext
        path = new_temp_path(self.spark)
        shards.saveAsPickleFile(path)
        files = (
            f"{path}/part-{shard_id:05}" for shard_id in range(self.problem.n_shards)
        )
        return sc.union([sc.pickleFile(file, 1).coalesce(1) for file in files])

    def _evaluate(
        self, shards: RDD, basis_coeffs: np.ndarray, iteration: int
    ) -> lbfgs.Point:
        problem = self.problem
        weights = shards.flatMap(
            lambda shard: kernel.emit_weights(*shard, basis_coeffs)
        )
        gradients = _route_messages(weights, self.blocks).flatMap(
            lambda x: kernel.emit_gradients(*x)
        )
        new_shards = (
            _route_messages(gradients, shards)
            .map(lambda x: (x[0], kernel.update_shard(*x[1:], basis_coeffs, problem)))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        partials = (
            new_shards.values()
            .map(lambda shard: (shard.objective, shard.products))
            .collect()
        )
        objective, gram = map(sum, zip(*partials))
        return lbfgs.Point(new_shards, float(objective), gram, iteration)


def _route_messages(messages: RDD, targets: RDD) -> RDD:
    """Return ``(id, target, messages)`` for each target, shuffling only the messages."""
    grouped_messages = messages.partitionBy(targets.getNumPartitions()).values().glom()
    return targets.zip(grouped_messages).map(lambda pair: (*pair[0], pair[1]))
