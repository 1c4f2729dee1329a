"""PCA and ridge regression from sufficient statistics that Spark aggregates in one pass.

The driver only solves a square matrix sized by the vector dimension, regardless of row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull

from vicinage.functions.matrices import (
    null_mask,
    pieces,
    piecewise,
    to_matrix,
    to_vectors,
)
from vicinage.functions.vectors import VECTOR_TYPE
from vicinage.operators.aggregates import mean_vectors, sum_batches


def cross_products(matrix: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the columns after prepending a column of ones."""
    augmented = np.hstack([np.ones((len(matrix), 1)), matrix])
    return augmented.T @ augmented


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, mean and scatter matrix of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_cross_products(cls, products: np.ndarray) -> Self:
        count = int(products[0, 0])
        mean = products[0, 1:] / max(count, 1)
        return cls(count, mean, products[1:, 1:] - count * np.outer(mean, mean))

    @classmethod
    def measure(cls, df: DataFrame, dimension: int) -> Self:
        """Compute the moments of all columns, concatenated into vectors of length `dimension`."""

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            return cross_products(
                np.hstack([to_matrix(column) for column in batch.columns])
            )

        return cls.from_cross_products(
            sum_batches(df, aggregate_batch, (dimension + 1, dimension + 1))
        )


def leading_directions(
    scatter: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top orthonormal eigenvectors of `scatter`, as columns, and their eigenvalues."""
    eigenvalues, directions = np.linalg.eigh(scatter)
    directions = directions[:, ::-1][:, :num_components]
    # An eigenvector's sign is arbitrary; fixing it makes runs comparable.
    largest_loadings = directions[
        np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])
    ]
    return directions * np.sign(largest_loadings), np.maximum(
        eigenvalues[::-1][:num_components], 0
    )


@dataclass(frozen=True, eq=False)
class Projection:
    """A PCA projection fitted to a vector column."""

    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    variance_kept: float

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str, dimension: int, reduced_dimension: int
    ) -> Self:
        moments = Moments.measure(df.select(vector_col), dimension)
        directions, eigenvalues = leading_directions(moments.scatter, reduced_dimension)
        total_scatter = np.trace(moments.scatter)
        explained_ratio = (
            min(1.0, eigenvalues.sum() / total_scatter) if total_scatter > 0 else 1.0
        )
        return cls(
            moments.mean,
            directions,
            np.sqrt(eigenvalues / max(moments.count, 1)),
            explained_ratio,
        )

    def apply(self, vector_col: Column | str) -> Column:
        """Centre each vector and project it onto the principal components."""
        mean, directions = self.mean, self.directions

        @arrow_udf(VECTOR_TYPE)
        @piecewise
        def project(vectors: pa.Array) -> pa.Array:
            return to_vectors(
                ((to_matrix(vectors) - mean) @ directions).astype(np.float32)
            )

        return project(vector_col)


@dataclass(frozen=True, eq=False)
class Ridge:
    """Multi-output ridge regression with an unpenalised intercept."""

    examples: int
    feature_mean: np.ndarray
    target_mean: np.ndarray
    weights: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features_col: str,
        target_col: str,
        prior: np.ndarray,
        penalty: float,
    ) -> Self:
        """Fit the model on rows with a non-null target.

        `prior` has a row per feature and a column per target element. The penalty shrinks the
        weights toward it: typically zeros, or the identity to keep the output close to the input.
        """
        train_df = df.filter(isnotnull(target_col)).select(features_col, target_col)
        moments = Moments.measure(train_df, sum(prior.shape))
        num_features = len(prior)
        precision = np.linalg.inv(
            moments.scatter[:num_features, :num_features]
            + penalty * np.eye(num_features)
        )
        weights = precision @ (
            moments.scatter[:num_features, num_features:] + penalty * prior
        )
        return cls(
            moments.count,
            moments.mean[:num_features],
            moments.mean[num_features:],
            weights,
            precision,
        )

    @classmethod
    def fit_classes(
        cls,
        df: DataFrame,
        features_col: str,
        label_col: str,
        num_features: int,
        penalty: float,
    ) -> tuple[Self, list[str]]:
        """Fit one output per non-null string label; return the model and labels in output order.

        One-hot targets are never materialized, since each class's size and mean vector suffice.
        """
        train_df = df.filter(isnotnull(label_col))
        moments = Moments.measure(train_df.select(features_col), num_features)
        classes = (
            mean_vectors(train_df, label_col, features_col).toArrow().sort_by(label_col)
        )
        sizes = classes["members"].to_numpy()
        means = to_matrix(classes["mean"]).reshape(-1, num_features)
        precision = np.linalg.inv(moments.scatter + penalty * np.eye(num_features))
        weights = precision @ ((means - moments.mean).T * sizes)
        model = cls(
            moments.count,
            moments.mean,
            sizes / max(moments.count, 1),
            weights,
            precision,
        )
        return model, classes[label_col].to_pylist()

    def predict_unseen(
        self, features_col: Column | str, target_col: Column | str
    ) -> Column:
        """Return each row's out-of-sample prediction, or null if no other training row exists.

        A row without a target gets the full model's prediction. A training row gets exactly what
        refitting on all other rows would give (the leave-one-out identity; Allen, 1974), which
        needs no second fit.
        """

        @arrow_udf("array<double>")
        @piecewise
        def predict(vectors: pa.Array, targets: pa.Array) -> pa.Array:
            train_mask = ~null_mask(targets)
            predictions = self._unseen(
                to_matrix(vectors), train_mask, to_matrix(targets.filter(train_mask))
            )
            no_training_data = self.examples - train_mask < 1
            return to_vectors(predictions).take(
                pa.array(np.arange(len(train_mask)), mask=no_training_data)
            )

        return predict(features_col, target_col)

    def classify_unseen(
        self, features_col: Column | str, label_col: Column | str, labels: Sequence[str]
    ) -> Column:
        """Return the highest-scoring label of a `fit_classes` model, scored as in `predict_unseen`."""

        @arrow_udf("string")
        @piecewise
        def classify(vectors: pa.Array, true_labels: pa.Array) -> pa.Array:
            class_names = pa.array(labels, pa.string())
            class_ids = pc.index_in(true_labels, class_names).fill_null(-1).to_numpy()
            predicted_ids = np.zeros(len(class_ids), np.int64)
            train_mask = class_ids >= 0
            for chunk in pieces(len(class_ids) if labels else 0, len(labels)):
                targets = class_ids[chunk][train_mask[chunk], None] == np.arange(
                    len(labels)
                )
                predicted_ids[chunk] = self._unseen(
                    to_matrix(vectors[chunk]), train_mask[chunk], targets
                ).argmax(1)
            return class_names.take(
                pa.array(predicted_ids, mask=self.examples - train_mask < 1)
            )

        return classify(features_col, label_col)

    def _unseen(
        self, matrix: np.ndarray, train_mask: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Predict all rows, applying the leave-one-out correction to those in `train_mask`."""
        centred = matrix - self.feature_mean
        predictions = centred @ self.weights + self.target_mean
        if self.examples > 1 and train_mask.any():
            x_train = centred[train_mask]
            leverage = 1 / self.examples + ((x_train @ self.precision) * x_train).sum(
                axis=1, keepdims=True
            )
            predictions[train_mask] = (predictions[train_mask] - leverage * targets) / (
                1 - leverage
            )
        return predictions
