"""Class label indexing."""

from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.operators.ranking import Ordering, with_global_rank


def number_labels(examples: DataFrame, label_col: str) -> DataFrame:
    """Return ``(label_col, label_index, n_examples)``, indexed from 0 by descending frequency."""
    ranked = with_global_rank(
        _label_counts(examples, label_col), _frequency_order(label_col)
    )
    return ranked.select(
        label_col, (F.col("rank") - 1).alias("label_index"), "n_examples"
    )


@dataclass(frozen=True)
class LabelIndex:
    """Bidirectional mapping between labels and indices, ordered as in ``number_labels``."""

    labels: list[str]
    frequencies: list[int]

    @classmethod
    def fit(cls, examples: DataFrame, label_col: str) -> "LabelIndex":
        """Index the values of ``label_col``. Expects one row per example."""
        rows = (
            _label_counts(examples, label_col)
            .orderBy(*_frequency_order(label_col))
            .collect()
        )
        return cls([row[label_col] for row in rows], [row.n_examples for row in rows])

    def encoder(self, label_col: str, index_col: str) -> StringIndexerModel:
        """Return a transformer that encodes ``label_col`` into a new ``index_col``."""
        return StringIndexerModel.from_labels(
            self.labels, inputCol=label_col, outputCol=index_col
        )

    def decoder(self, index_col: str, label_col: str) -> IndexToString:
        """Return a transformer that decodes ``index_col`` into a new ``label_col``."""
        return IndexToString(
            labels=self.labels, inputCol=index_col, outputCol=label_col
        )


def _label_counts(examples: DataFrame, label_col: str) -> DataFrame:
    return examples.groupBy(label_col).agg(F.count("*").alias("n_examples"))


def _frequency_order(label_col: str) -> Ordering:
    return [F.desc("n_examples"), label_col]
