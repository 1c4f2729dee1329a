"""Passage-level search for long articles, where a single embedding would lose detail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    transform,
)

from vicinage.embedders import Embedder
from vicinage.functions.vectors import is_nonzero
from vicinage.operators.embedding import embed
from vicinage.operators.matching import VECTOR, Matcher
from vicinage.operators.ranking import RANK
from vicinage.operators.search import QuerySet
from vicinage.plans.corpora import Corpus, first_revisions
from vicinage.plans.indexing import index_corpus
from vicinage.plans.searches import DEFAULT_HITS, SEARCH_ID
from vicinage.store import CollectionSpec, Field, Snapshot, VectorStore

_ATTRIBUTES = (Field("pageid"), Field("passage_no", "int"), Field("passage"))


def split_passages(articles: DataFrame, length: int, overlap: int) -> DataFrame:
    """Chunk each page's first revision into numbered passages (`length` and `overlap` in words)."""
    if not 0 <= overlap < length:
        raise ValueError("the overlap must be shorter than a passage")
    words = regexp_extract_all("content", lit(r"[^ \t\r\n]+"), 0)
    pages = first_revisions(articles, "content").withColumn("words", words)
    last_start = greatest(array_size("words") - overlap, lit(1))
    passages = transform(
        sequence(lit(1), last_start, lit(length - overlap)),
        lambda start: array_join(F.slice("words", start, length), " "),
    )
    exploded = pages.select(
        "pageid", posexplode(passages).alias("passage_no", "passage")
    )
    return exploded.filter(col("passage") != "").withColumn(
        "passage_no", col("passage_no") + 1
    )


def index_passages(
    store: VectorStore,
    articles: DataFrame,
    embedder: Embedder,
    length: int = 128,
    overlap: int = 32,
) -> Snapshot:
    """Index new passages into `passages_<length>_<overlap>` and return its snapshot."""
    spec = CollectionSpec(
        f"passages_{length}_{overlap}", Field("passage_id"), _ATTRIBUTES
    )
    corpus = Corpus(
        spec, prompts={"embedding": "{passage}"}, position=("pageid", "passage_no")
    )
    passages = split_passages(articles, length, overlap)
    keyed_passages = passages.withColumn(
        "passage_id", concat_ws(":", "pageid", "passage_no")
    )
    index_corpus(store, corpus, keyed_passages, embedder)
    return store.ensure(spec).snapshot()


def search_passages(
    searches: DataFrame, passages: Snapshot, embedder: Embedder, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return each text's top `k` articles, ranked by nearest passage. Zero vectors are excluded."""
    passages.spec.require_model(embedder)
    query_vectors = searches.select(SEARCH_ID, embed("text", embedder).alias(VECTOR))
    output_cols = [field.name for field in _ATTRIBUTES]
    hits = QuerySet(query_vectors.filter(is_nonzero(VECTOR)), [SEARCH_ID]).find(
        passages.usable(*output_cols).filter(is_nonzero(VECTOR)),
        Matcher(["pageid", "passage_no"], k=k, one_per="pageid"),
    )
    return hits.select(SEARCH_ID, RANK, *output_cols, "dst")
