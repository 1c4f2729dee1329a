"""Compute summaries and train models from stored vectors or source text."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vicinage.embedders.latent import load_latent, save_latent, train_latent
from vicinage.functions.matrices import to_vectors
from vicinage.functions.vectors import is_nonzero
from vicinage.operators.embedding import embed
from vicinage.operators.kmeans import kmeans
from vicinage.operators.layout import layout_2d
from vicinage.operators.linear import Projection
from vicinage.operators.matching import VECTOR
from vicinage.operators.selection import union_all
from vicinage.plans import learning
from vicinage.queries.tables import Tables, publish
from vicinage.runtime import ensure_parallelism, work_folder
from vicinage.sources.models import save_arrays
from vicinage.store import ARTICLES, CARDS, DEFINITIONS, WORDS

_log = logging.getLogger(__name__)

_NEWER_MODEL = "tesselmark-r2"


def theme_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid, spread and most representative page of each article theme."""
    tables = Tables(spark, data_dir)
    return learning.compute_theme_centroids(
        tables.snapshot(ARTICLES), tables["articles"]
    )


def cluster_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the English nouns into 16 k-means clusters and write the centroids and cluster sizes."""
    nouns = Tables(spark, data_dir).snapshot(DEFINITIONS).usable()
    clusters = kmeans(nouns, "word", DEFINITIONS.dimension, count=16)
    nonempty = np.flatnonzero(clusters.sizes).astype(np.int32)
    centroids = {
        "cluster_id": nonempty,
        "size": clusters.sizes[nonempty],
        "mean": to_vectors(clusters.means[nonempty]),
    }
    publish(spark.createDataFrame(pa.table(centroids)).coalesce(1), "cluster-means")
    return clusters.members.drop(VECTOR)


def reduce_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce article vectors to 32 dimensions with PCA; save the projection and new collection."""
    tables = Tables(spark, data_dir)
    articles = tables.snapshot(ARTICLES).usable()
    spec = replace(
        ARTICLES, name="articles_reduced", vectors=("reduced",), dimension=32
    )
    projection = Projection.fit(articles, VECTOR, ARTICLES.dimension, spec.dimension)
    _log.info(
        "the projection keeps %.1f%% of the variance", 100 * projection.variance_kept
    )
    save_arrays(spark, work_folder(spark, "projection"), vars(projection))
    collection = tables.new_store().ensure(spec)
    collection.append(
        articles.select("pageid", projection.apply(VECTOR).alias("reduced"))
    )
    return collection.read()


def classify_article_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's actual theme and held-out prediction, and write an accuracy report."""
    tables = Tables(spark, data_dir)
    model_dir = work_folder(spark, "theme-model")
    result = learning.classify_themes(
        tables.snapshot(ARTICLES), tables["articles"], model_dir
    )
    publish(result.report, "theme-accuracy")
    return result.predictions


def probe_card_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card costs from each embedding view separately and write the error per view."""
    tables = Tables(spark, data_dir)
    result = learning.probe_card_views(tables.snapshot(CARDS), tables["cards"])
    publish(result.report, "cost-errors")
    return result.predictions


def adapt_to_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map French nouns into the newer model's space, training on those it has already embedded."""
    tables = Tables(spark, data_dir)
    return learning.adapt_to_model(
        tables.snapshot(WORDS),
        tables["model_responses"],
        _NEWER_MODEL,
        destination=tables.new_store().ensure(WORDS),
        mapping_path=work_folder(spark, "model-mapping"),
    )


def train_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a 64-dimensional model on the articles, then reload it to embed them."""
    articles = Tables(spark, data_dir)["articles"].select("row_no", "content")
    model_dir = work_folder(spark, "latent-model")
    save_latent(spark, train_latent(articles, "content"), model_dir)
    embedded = ensure_parallelism(articles).withColumn(
        VECTOR, embed("content", load_latent(spark, model_dir))
    )
    return embedded.select(
        "row_no", when(is_nonzero(VECTOR), col(VECTOR)).alias("embedding")
    )


def map_collections_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a shared 2D layout of all four collections that keeps neighbours close together."""
    entries = union_all(
        snapshot.labelled() for snapshot in Tables(spark, data_dir).snapshots()
    )
    return layout_2d(entries, ["collection", "item_key"])
