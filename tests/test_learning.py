"""Tests for trained models, including persistence and the absence of label leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.building import make_clustered_vectors, to_sorted_tuples, make_vector_df
from vicinage.errors import ConvergenceError
from vicinage.functions.matrices import to_matrix
from vicinage.operators import quantiles
from vicinage.operators.kmeans import kmeans
from vicinage.operators.linear import Projection
from vicinage.plans.learning import classify_themes, predict_themes
from vicinage.sources.models import load_arrays, save_arrays
from vicinage.store import CollectionSpec, Field, Snapshot

PAGES = CollectionSpec("pages", Field("pageid"), dimension=3)


def test_singleton_class_is_predicted_by_saved_model_but_not_when_held_out(
    spark, tmp_path
):
    pages = [(f"p{i}", "prix", [1.0, 0.0, 0.0]) for i in range(5)]
    pages += [(f"e{i}", "emploi", [0.0, 1.0, 0.0]) for i in range(5)]
    pages += [("lone", "santé", [1.0, 0.0, 9.0]), ("blank", None, [0.0, 1.0, 0.0])]
    df = spark.createDataFrame(
        pages, "pageid string, theme string, embedding array<float>"
    )
    snapshot = Snapshot(PAGES, df)
    articles_df = df.selectExpr("0 row_no", "pageid id", "theme")

    held_out = classify_themes(snapshot, articles_df, str(tmp_path / "model"))
    predicted = dict(
        to_sorted_tuples(held_out.predictions, "pageid", "predicted_theme")
    )
    assert (predicted["lone"], predicted["blank"]) == ("prix", "emploi")
    assert to_sorted_tuples(held_out.report) == [(11, 10 / 11)]
    saved_model_predictions_df = predict_themes(snapshot, str(tmp_path / "model"))
    assert dict(to_sorted_tuples(saved_model_predictions_df)) == predicted | {
        "lone": "santé"
    }


def test_reloaded_projection_matches_original(spark, tmp_path):
    df = make_vector_df(spark, make_clustered_vectors(50, 8, clusters=3, noise=0))
    projection = Projection.fit(df, "vector", 8, 2)
    save_arrays(spark, str(tmp_path / "model"), vars(projection))
    reloaded = Projection(**load_arrays(spark, str(tmp_path / "model")))
    assert reloaded.variance_kept == pytest.approx(1)
    assert df.filter(projection.apply("vector") != reloaded.apply("vector")).isEmpty()


def test_kmeans_converges_on_all_rows_not_just_initial_sample(spark):
    vectors = make_clustered_vectors(6000, 16, noise=5)
    clustering = kmeans(make_vector_df(spark, vectors), "key", 16, count=4)
    labels = np.array(
        [
            label
            for _, label in to_sorted_tuples(clustering.members, "key", "cluster_id")
        ]
    )
    centroids = np.array(
        [np.float64(vectors)[labels == label].mean(axis=0) for label in range(4)]
    )
    assert clustering.means == pytest.approx(centroids)
    assert clustering.sizes.tolist() == np.bincount(labels).tolist()
    assert (
        np.mean(
            np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(1) == labels
        )
        >= 0.99
    )


def test_kmeans_raises_when_not_converged(spark):
    df = make_vector_df(spark, make_clustered_vectors(6000, 16, noise=5))
    with pytest.raises(ConvergenceError):
        kmeans(df, "key", 16, count=4, tolerance=0, most_passes=1)


def test_classifier_supports_thousands_of_themes(spark, tmp_path):
    df = spark.range(5000).selectExpr("string(id) AS pageid", "string(id) AS theme")
    snapshot = Snapshot(
        PAGES, df.withColumn("embedding", lit([1, 0, 0]).cast("array<float>"))
    )
    articles_df = df.selectExpr("0 row_no", "pageid id", "theme")
    assert to_sorted_tuples(
        classify_themes(snapshot, articles_df, str(tmp_path / "model")).report
    ) == [(5000, 0)]


def test_distance_percentiles_use_every_row(spark, monkeypatch):
    """For uniform points on the unit interval, the pairwise distance CDF is 1 - (1 - d)²."""
    rows_processed = spark.sparkContext.accumulator(0)

    def counting_to_matrix(vectors):
        rows_processed.add(len(vectors))
        return to_matrix(vectors)

    monkeypatch.setattr(quantiles, "to_matrix", counting_to_matrix)
    monkeypatch.setattr(quantiles, "_ROWS_PER_PANEL", 256)
    monkeypatch.setattr(quantiles, "_POINTS_PER_PANEL", 250)
    points_df = make_vector_df(
        spark, np.linspace(0, 1, 520_000, dtype=np.float32)[:, None]
    )
    df = points_df.withColumn("shape", lit("line"))
    estimates = to_sorted_tuples(
        quantiles.distance_percentiles(df, "shape", "key", [1, 50, 95])
    )
    percentile_ranks = [100 * (1 - (1 - distance) ** 2) for _, _, distance in estimates]
    assert percentile_ranks == pytest.approx([1, 50, 95], abs=0.5)
    assert rows_processed.value == 520_000
