"""Jobs that train models on stored vectors. All predictions are out-of-sample."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    var_pop,
)

from vicinage.functions.responses import get_response_vector
from vicinage.functions.vectors import (
    VECTOR_TYPE,
    is_valid_vector,
    l2_distance,
    round_distance,
)
from vicinage.operators.aggregates import mean_vectors
from vicinage.operators.linear import Ridge
from vicinage.operators.matching import VECTOR
from vicinage.operators.selection import first_per_key, union_all, join_source
from vicinage.plans.card_search import VIEWS, with_both_views
from vicinage.plans.corpora import first_listings, first_revisions
from vicinage.plans.loading import parse_responses
from vicinage.runtime import checkpoint, run_concurrently, materialize
from vicinage.sources.models import load_arrays, save_arrays
from vicinage.store import Collection, Snapshot


@dataclass(frozen=True)
class Evaluation:
    """Held-out `predictions` per row, and a summary `report` of evaluation metrics."""

    predictions: DataFrame
    report: DataFrame


def compute_theme_centroids(stored: Snapshot, articles: DataFrame) -> DataFrame:
    """Compute each theme's centroid, its members' mean distance to it, and the nearest member."""
    themes = first_revisions(articles, "theme").filter(isnotnull("theme"))
    members = checkpoint(join_source(stored.usable(), themes, "pageid"))
    centroids = materialize(mean_vectors(members, "theme", VECTOR))
    distance = round_distance(l2_distance(VECTOR, "mean")).alias("dst")
    distance_stats = (
        members.join(centroids.for_join(), "theme")
        .select("theme", "pageid", distance)
        .groupBy("theme")
        .agg(
            avg("dst").alias("mean_dst"),
            min_by("pageid", struct("dst", "pageid")).alias("typical_pageid"),
        )
    )
    return distance_stats.join(centroids.for_join(), "theme").select(
        "theme", "members", col("mean").alias("centroid"), "mean_dst", "typical_pageid"
    )


def classify_themes(
    stored: Snapshot, articles: DataFrame, model_path: str, penalty: float = 0.5
) -> Evaluation:
    """Predict each page's theme from its vector, using ridge regression with one output per theme.

    Saves the model trained on all labelled pages. The report contains the held-out `accuracy`.
    """
    pages = checkpoint(
        stored.usable().join(first_revisions(articles, "theme"), "pageid", "left")
    )
    model, labels = Ridge.fit_classes(
        pages, VECTOR, "theme", stored.spec.dimension, penalty
    )
    save_arrays(
        pages.sparkSession, model_path, {**vars(model), "themes": np.array(labels, str)}
    )

    predictions = checkpoint(_with_predicted_theme(pages, model, labels))
    theme = col("theme")
    is_correct = theme.eqNullSafe(col("predicted_theme")).cast("int")
    report = predictions.filter(theme.isNotNull()).agg(
        count("*").alias("labelled"), avg(is_correct).alias("accuracy")
    )
    return Evaluation(predictions, report)


def predict_themes(stored: Snapshot, model_path: str) -> DataFrame:
    """Predict themes for new pages with a model saved by `classify_themes`."""
    model_arrays = load_arrays(stored.rows.sparkSession, model_path)
    labels = model_arrays.pop("themes").tolist()
    pages = stored.usable(lit(None).cast("string").alias("theme"))
    return _with_predicted_theme(pages, Ridge(**model_arrays), labels).drop("theme")


def _with_predicted_theme(
    pages: DataFrame, model: Ridge, labels: list[str]
) -> DataFrame:
    """Add the `predicted_theme` column and drop `vector`."""
    prediction = model.classify_unseen(VECTOR, "theme", labels)
    return pages.withColumn("predicted_theme", prediction).drop(VECTOR)


def probe_card_views(
    cards: Snapshot, catalogue: DataFrame, penalty: float = 1.0
) -> Evaluation:
    """Fit a linear probe per view to measure how well each prompt's embedding encodes card cost.

    The report compares each view's held-out `mean_squared_error` with the cost's `variance`.
    """
    cost = col("mana_value")
    costs = first_listings(catalogue, cost).filter(F.abs(cost) < float("inf"))
    labelled = join_source(with_both_views(cards), costs, "uuid").withColumn(
        "target", array(cost)
    )
    examples = checkpoint(labelled.select("uuid", cost, "target", *VIEWS.values()))

    def run_probe(view: str) -> DataFrame:
        prior = np.zeros((cards.spec.dimension, 1))
        model = Ridge.fit(examples, VIEWS[view], "target", prior, penalty)
        prediction = model.predict_unseen(VIEWS[view], "target")[0].alias("predicted")
        return examples.select("uuid", lit(view).alias("view"), cost, prediction)

    results = run_concurrently(
        examples.sparkSession, [partial(run_probe, view) for view in VIEWS]
    )
    predictions = checkpoint(union_all(results))
    report = predictions.groupBy("view").agg(
        count("*").alias("cards"),
        avg((col("predicted") - cost) ** 2).alias("mean_squared_error"),
        var_pop(cost).alias("variance"),
    )
    return Evaluation(predictions, report)


def get_latest_vectors(responses: DataFrame, stored: Snapshot, model: str) -> DataFrame:
    """Return the latest valid vector from `model` for each key of a collection, as `target`."""
    matching = responses.filter(
        (col("collection") == stored.spec.name) & (col("model") == model)
    )
    vectors = parse_responses(matching.filter(isnotnull("item_key"))).select(
        col("item_key").alias(stored.key),
        "response_id",
        get_response_vector().alias("target"),
    )
    valid_vectors = vectors.filter(is_valid_vector("target", stored.spec.dimension))
    return first_per_key(valid_vectors, stored.key, [desc("response_id")]).drop(
        "response_id"
    )


def adapt_to_model(
    stored: Snapshot,
    responses: DataFrame,
    model: str,
    destination: Collection,
    mapping_path: str,
    penalty: float = 3.0,
) -> DataFrame:
    """Map a collection into a newer model's embedding space without re-embedding every entry.

    Fits a linear map on the keys that `model` has already embedded and applies it to all vectors.
    The result overwrites `destination`, which records `model` as its model.
    Returns each key, its `has_target` flag and its `adapted` vector.
    """
    key = stored.key
    spec = stored.spec
    vector_col = stored.spec.vectors[0]
    targets = materialize(get_latest_vectors(responses, stored, model)).for_join()
    attributes = [field.name for field in spec.attributes]
    rows = stored.usable(*attributes).join(targets, key, "left")
    mapping = Ridge.fit(rows, VECTOR, "target", np.eye(spec.dimension), penalty)

    mapped = mapping.predict_unseen(VECTOR, "target").cast(VECTOR_TYPE)
    adapted = rows.select(key, *attributes, coalesce(mapped, VECTOR).alias(vector_col))
    run_concurrently(
        rows.sparkSession,
        [
            lambda: save_arrays(rows.sparkSession, mapping_path, vars(mapping)),
            lambda: destination.replace(adapted, model),
        ],
    )

    written = destination.read().join(
        targets.select(key, lit(1).alias("answered")), key, "left"
    )
    has_target = isnotnull("answered").alias("has_target")
    return written.select(key, has_target, col(vector_col).alias("adapted"))
