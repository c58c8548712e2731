"""Logistic regression on standardized domain counts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastescope.models import features
from tastescope.models.labels import LabelIndex
from tastescope.models.sharded_regression import count_correct_sharded, fit_sharded
from tastescope.operators.visits import LABEL_COLUMN, count_example_domains
from tastescope.session import get_shuffle_partitions
from tastescope.sources.filesystem import ensure_replaceable
from tastescope.sources.scratch import materialize

# Default L2 regularization strength and iteration limit.
PENALTY = 0.001
MAX_ITERATIONS = 10

# Every task and every block of examples produces a model-sized gradient, so both must be large.
# Task gradients are summed by tree aggregation with a bounded fan-in.
EXAMPLES_PER_TASK = 40_000
BLOCK_MEGABYTES = 16
GRADIENTS_PER_MERGE = 16

# MLlib aggregates gradients to the driver on every iteration. Above this many gradient values
# across all tasks, use the sharded solver, which takes the same steps and yields the same model.
GATHERED_WEIGHTS = 65_536


class DomainClassifier:
    """Wrapper around an MLlib ``PipelineModel`` holding the vocabulary, weights and labels.

    A newly fitted model also has its objective history in ``objectives``, starting at iteration 0.
    """

    def __init__(self, pipeline: PipelineModel, objectives: Sequence[float] = ()):
        self.pipeline = pipeline
        self.objectives = objectives
        self.vectorizer, self.regression, self.decoder = pipeline.stages

    @classmethod
    def load(cls, path: str) -> "DomainClassifier":
        """Load the model saved at ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        ensure_replaceable(SparkSession.active(), path, "metadata", "stages")
        self.pipeline.write().overwrite().save(path)

    @property
    def labels(self) -> list[str]:
        """The training labels, ordered by class index."""
        return list(self.decoder.getLabels())

    @property
    def rule(self) -> str:
        """The name of the domain rule used for both training and scoring."""
        return features.get_domain_rule_name(self.vectorizer)

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add the ``predicted`` label, its ``probability`` and all class probabilities (``chances``)."""
        scored = self.decoder.transform(self.regression.transform(vectors))
        class_probs = vector_to_array(F.col("probability"))
        return scored.select(
            *vectors.columns, "predicted", class_probs.alias("chances")
        ).withColumn("probability", F.array_max("chances"))

    def predict_counts(self, counts: DataFrame) -> DataFrame:
        """Predict a label for each key in ``(*keys, domain, n)`` counts."""
        return self.predict(features.vectorize_counts(counts, self.vectorizer))

    def score_counts(self, counts: DataFrame) -> DataFrame:
        """Return ``(*keys, n_visits, predicted, probability)``, matching ``predict_counts``.

        Joins the counts to the weights and aggregates map-side to avoid building feature vectors.
        """
        keys = counts.drop("domain", "n").columns
        class_ids = range(len(self.labels))
        # A binomial model only has weights for the positive class.
        weights = self.regression.coefficientMatrix.toArray()
        weights = np.vstack([np.zeros_like(weights), weights])[-len(class_ids) :]
        intercepts = np.append(0.0, self.regression.interceptVector.toArray())[
            -len(class_ids) :
        ]
        table = pa.table(
            {"domain": list(self.vectorizer.vocabulary), "weights": list(weights.T)}
        )
        domain_weights = F.broadcast(counts.sparkSession.createDataFrame(table))
        sums = (
            F.sum(F.col("n") * F.coalesce(F.col("weights")[i], F.lit(0.0)))
            for i in class_ids
        )
        margins = F.array(
            *(total + intercept for total, intercept in zip(sums, intercepts.tolist()))
        )
        grouped = counts.join(domain_weights, "domain", "left").groupBy(*keys)
        aggregated = grouped.agg(F.sum("n").alias("n_visits"), margins.alias("margins"))
        max_margin = F.array_max("margins")
        label = F.element_at(
            F.lit(self.labels), F.array_position("margins", max_margin).cast("int")
        )
        sum_exp = F.aggregate(
            "margins", F.lit(0.0), lambda acc, x: acc + F.exp(x - max_margin)
        )
        probability = F.nanvl(1 / sum_exp, F.lit(1.0)).alias("probability")
        return aggregated.select(
            *keys, "n_visits", label.alias("predicted"), probability
        )

    def predict_visits(self, rows: DataFrame) -> DataFrame:
        """Predict a label for each row from its ``visits``. Supports streaming DataFrames."""
        return self.predict(features.vectorize_visits(rows, self.vectorizer))

    def chance_of(self, label: str) -> Column:
        """Return the probability of ``label`` in ``predict`` output, or 0 for an unseen label."""
        return (
            F.col("chances")[self.labels.index(label)]
            if label in self.labels
            else F.lit(0.0)
        )

    def weigh_visits(self, rows: DataFrame) -> DataFrame:
        """Add ``n_visits`` and ``evidence``, the contribution of ``visits`` to each class margin.

        The model is linear, so the contributions of a history's parts sum to that of the whole.
        """
        scored = self.regression.transform(
            features.vectorize_visits(rows, self.vectorizer)
        )
        margins = vector_to_array(F.col("rawPrediction"))
        raw_evidence = F.zip_with(
            margins, self._priors(), lambda x, intercept: x - intercept
        )
        # A single-class model has an infinite intercept, so the subtraction yields NaN.
        evidence = F.transform(raw_evidence, lambda x: F.nanvl(x, F.lit(0.0)))
        return scored.select(*rows.columns, "n_visits", evidence.alias("evidence"))

    def label_for(self, evidence: Column) -> Column:
        """Return the most likely label given the summed margin contributions in ``evidence``."""
        margins = F.zip_with(
            evidence, self._priors(), lambda x, intercept: x + intercept
        )
        max_position = F.array_position(margins, F.array_max(margins))
        return F.element_at(F.lit(self.labels), max_position.cast("int"))

    def _priors(self) -> Column:
        zero_vector = Vectors.sparse(self.regression.numFeatures, [], [])
        return F.lit(self.regression.predictRaw(zero_vector).toArray().tolist())


@dataclass(frozen=True)
class TrainingSet:
    """Training examples, vectorized once and reused across fits.

    Attributes:
        counts: Materialized ``(*keys, domain, n)`` rows; the label is one of the keys.
        examples: Materialized ``(*keys, n_visits, n_domains, features)`` rows.
    """

    counts: DataFrame
    examples: DataFrame
    label: str
    vectorizer: CountVectorizerModel
    index: LabelIndex

    @classmethod
    def of_histories(cls, histories: DataFrame, rule: str = "strict") -> "TrainingSet":
        """Build a training set from nested visit histories, with one example per user and label."""
        return cls.of_counts(
            materialize(count_example_domains(histories, rule)), LABEL_COLUMN, rule
        )

    @classmethod
    def of_counts(
        cls, counts: DataFrame, label_col: str = LABEL_COLUMN, rule: str = "strict"
    ) -> "TrainingSet":
        """Build a training set, fitting vocabulary and labels only on the materialized ``counts``."""
        vocabulary = features.build_vocabulary(features.domain_totals(counts))
        vectorizer = features.build_vectorizer(vocabulary, rule)
        examples = features.vectorize_counts(counts, vectorizer)
        return cls(
            counts, examples, label_col, vectorizer, LabelIndex.fit(examples, label_col)
        )

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(self.index.frequencies)

    def fit(
        self,
        penalty: float = PENALTY,
        max_iterations: int = MAX_ITERATIONS,
        family: str = "multinomial",
    ) -> DomainClassifier:
        """Fit a classifier with an L2 ``penalty`` on the weights and unpenalized intercepts."""
        if not self.size:
            raise ValueError("there are no labelled examples to train on")
        n_features = len(self.vectorizer.vocabulary)
        vectors = LabelledVectors(self.examples, n_features, self.label, self.index)
        regression, objectives = vectors.fit(penalty, max_iterations, family)
        decoder = self.index.decoder("prediction", "predicted")
        return DomainClassifier(
            PipelineModel([self.vectorizer, regression, decoder]), objectives
        )


class LabelledVectors:
    """Materialized feature vectors and labels for the regression, without the domain names."""

    def __init__(
        self, examples: DataFrame, n_features: int, label_col: str, index: LabelIndex
    ):
        self.examples = examples
        self.n_features = n_features
        self.frequencies = index.frequencies
        self.encoder = index.encoder(label_col, "label_index")
        target_tasks = math.ceil(sum(self.frequencies) / EXAMPLES_PER_TASK)
        self.tasks = min(target_tasks, get_shuffle_partitions(examples.sparkSession))
        n_labels = len(index.labels)
        self.is_sharded = (
            n_labels > 1 and n_features * n_labels * self.tasks > GATHERED_WEIGHTS
        )

    def fit(
        self,
        penalty: float,
        max_iterations: int = MAX_ITERATIONS,
        family: str = "multinomial",
    ) -> tuple[LogisticRegressionModel, list[float]]:
        """Fit the regression and return it with its objective history, starting at iteration 0."""
        estimator = self._estimator(penalty, max_iterations, family)
        if self.is_sharded:
            indexed = self.encoder.transform(self.examples)
            return fit_sharded(estimator, indexed, self.n_features, self.frequencies)
        regression = estimator.fit(
            self.encoder.transform(self.examples.coalesce(self.tasks))
        )
        return regression, regression.summary.objectiveHistory

    def count_correct(
        self, test_df: DataFrame, penalties: Sequence[float]
    ) -> list[int]:
        """Fit a model per penalty and count its correct predictions on a non-empty ``test_df``."""
        # Labels unseen in training get an extra index that is never predicted.
        test_df = self.encoder.transform(test_df, {self.encoder.handleInvalid: "keep"})
        if self.is_sharded:
            estimators = list(map(self._estimator, penalties))
            indexed = self.encoder.transform(self.examples)
            return count_correct_sharded(
                estimators, indexed, test_df, self.n_features, self.frequencies
            )
        correct_cols = [f"is_right_{i}" for i in range(len(penalties))]
        is_correct = F.col("prediction") == F.col("label_index")
        for correct_col, penalty in zip(correct_cols, penalties):
            regression, _ = self.fit(penalty)
            test_df = regression.transform(test_df).select(
                *test_df.columns, is_correct.alias(correct_col)
            )
        return list(test_df.agg(*map(F.count_if, correct_cols)).first())

    def _estimator(
        self,
        penalty: float,
        max_iterations: int = MAX_ITERATIONS,
        family: str = "multinomial",
    ) -> LogisticRegression:
        return LogisticRegression(
            family=family,
            regParam=penalty,
            maxIter=max_iterations,
            labelCol="label_index",
            aggregationDepth=max(
                2, math.ceil(math.log(self.tasks, GRADIENTS_PER_MERGE))
            ),
            maxBlockSizeInMB=BLOCK_MEGABYTES,
        )
