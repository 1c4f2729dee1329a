"""Approximate searches and joins that trade some recall for far fewer vector comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vicinage.indexes import CellIndex, CodeIndex
from vicinage.operators.neighbours import knn_graph
from vicinage.operators.ranking import RANK
from vicinage.operators.selection import pending_rows
from vicinage.plans import similarity
from vicinage.plans.card_search import filterable_cards, meets_filters
from vicinage.plans.corpora import ENGLISH_NOUNS
from vicinage.plans.searches import SEARCH_ID, filter_valid_searches
from vicinage.plans.tuning import compute_recall_curve
from vicinage.queries.tables import Tables, publish
from vicinage.runtime import checkpoint, work_folder
from vicinage.store import ARTICLES, CARDS, DEFINITIONS, WORDS

# Joins are tuned to this recall on a sample, leaving a margin above their stated 90% recall.
_JOIN_RECALL = 0.97
_HITS = 10


def _build_and_load_index(items: DataFrame, key: str) -> CellIndex:
    """Build an index in a new directory and reload it, as a downstream job would."""
    index_dir = work_folder(items.sparkSession, "cell-index")
    CellIndex.build(items, key, index_dir)
    return CellIndex.load(items.sparkSession, index_dir)


def approx_indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 definitions per search from a persisted index."""
    tables = Tables(spark, data_dir)
    definitions = tables.snapshot(DEFINITIONS)
    index = _build_and_load_index(definitions.usable(), "word")
    hits = index.search(
        filter_valid_searches(tables["saved_searches"], [definitions]), SEARCH_ID, _HITS
    )
    return hits.select(SEARCH_ID, RANK, "word", "dst")


def approx_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append French nouns to an index of English nouns and search the combined index."""
    tables = Tables(spark, data_dir)
    english, french = tables.snapshots(DEFINITIONS, WORDS)
    index = _build_and_load_index(english.usable(lit(False).alias("added")), "word")
    index.add(
        pending_rows(french.usable(lit(True).alias("added")), english.rows, "word")
    )
    searches = filter_valid_searches(tables["saved_searches"], [english, french])
    return index.search(searches, SEARCH_ID, _HITS).select(
        SEARCH_ID, RANK, "word", "added", "dst"
    )


def approx_index_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete words that are no longer nouns from a persisted index, then search it."""
    tables = Tables(spark, data_dir)
    definitions = tables.snapshot(DEFINITIONS)
    index = _build_and_load_index(definitions.usable(), "word")
    nouns = (
        tables.source(ENGLISH_NOUNS).filter(ENGLISH_NOUNS.is_selected()).select("word")
    )
    index.delete(
        pending_rows(definitions.rows.select("word"), nouns.distinct(), "word")
    )
    searches = filter_valid_searches(tables["saved_searches"], [definitions])
    hits = CellIndex.load(spark, index.folder).search(searches, SEARCH_ID, _HITS)
    return hits.select(SEARCH_ID, RANK, "word", "dst")


def approx_filtered_card_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 cards matching each search's filters, using one shared index."""
    tables = Tables(spark, data_dir)
    cards = tables.snapshot(CARDS).view("full_embedding")
    items = checkpoint(filterable_cards(cards, tables["cards"]))
    index = CellIndex.build(items, "uuid", work_folder(spark, "cell-index"))
    searches = filter_valid_searches(
        tables["saved_searches"], [cards], "card_type", "max_mana"
    )
    hits = index.search_where(searches, SEARCH_ID, _HITS, meets_filters)
    return hits.select(SEARCH_ID, RANK, "uuid", "dst")


def approx_compressed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select candidate articles using 128-byte codes, then re-rank to the top 10 per search."""
    tables = Tables(spark, data_dir)
    index_dir = work_folder(spark, "code-index")
    articles = tables.snapshot(ARTICLES)
    index = CodeIndex.build(articles.usable(), "pageid", ARTICLES.dimension, index_dir)
    searches = filter_valid_searches(tables["saved_searches"], [articles])
    hits = index.search(searches, SEARCH_ID, articles.vectors(), _HITS)
    return hits.select(SEARCH_ID, RANK, "pageid", "dst")


def approx_article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the approximate top 10 words for each article to a table."""
    articles, words = Tables(spark, data_dir).snapshots(ARTICLES, WORDS)
    tags = similarity.tag_with_terms(articles, [words], recall=_JOIN_RECALL)
    return publish(tags.select("pageid", RANK, "word", "dst"), "article-terms")


def approx_similar_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the approximate top 5 neighbours of each card to a table, excluding self-matches."""
    cards = Tables(spark, data_dir).snapshot(CARDS).usable()
    edges = knn_graph(cards, "uuid", k=5, recall=_JOIN_RECALL)
    return publish(edges.select("uuid", RANK, "neighbour_uuid", "dst"), "similar-cards")


def approx_near_identical_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate card pairs (distance 0.5 or less). A few pairs may be missed."""
    pairs = similarity.near_identical_cards(
        Tables(spark, data_dir).snapshot(CARDS), exact=False
    )
    return pairs.select("uuid_a", "uuid_b", "dst")


def recall_effort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exact hits are found at scan budgets of 5, 10, 25, 50 and 100% of the vectors."""
    tables = Tables(spark, data_dir)
    curve = compute_recall_curve(tables["saved_searches"], tables.snapshot(DEFINITIONS))
    publish(curve.summary, "recall-per-budget")
    return curve.hits
