"""Distributed batch inference over text columns."""

from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from vicinage.embedders.base import Embedder, Encoder
from vicinage.functions.matrices import runs, to_vectors
from vicinage.functions.text import NULL_TEXT, render_prompt
from vicinage.functions.vectors import VECTOR_TYPE
from vicinage.runtime import ensure_parallelism

# A task with fewer rows than this does not justify the cost of loading the model.
_MIN_ROWS_PER_TASK = 256


def make_embedding_udf(embedder: Embedder) -> Callable[[Column | str], Column]:
    """Create a UDF that embeds each text as a single vector.

    The model is loaded once per task. Texts are deduplicated within each batch, and nulls produce
    null vectors without being sent to the model. The UDF is marked as non-deterministic so that
    the optimizer never plans a second call for the same row.
    """

    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = embedder.open()
        for texts in batches:
            yield from _embed_batch(encode, texts)

    return arrow_udf(embed, VECTOR_TYPE).asNondeterministic()


def _embed_batch(encode: Encoder, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Yield embeddings in small chunks, caching only those needed again later in the batch."""
    batch_dict = texts.dictionary_encode()
    last_row = {code: row for row, code in enumerate(batch_dict.indices.to_pylist())}
    # Dictionary codes number the distinct texts in order of first occurrence.
    embeddings = enumerate(_encode_in_chunks(encode, batch_dict.dictionary))
    cache = {}
    for chunk in runs(len(texts)):
        chunk_dict = batch_dict.indices[chunk].dictionary_encode()
        codes = chunk_dict.dictionary.to_pylist()
        cache.update(islice(embeddings, sum(code not in cache for code in codes)))
        vectors = [
            cache.pop(code) if last_row[code] < chunk.stop else cache[code]
            for code in codes
        ]
        yield to_vectors(np.array(vectors, np.float32, ndmin=2)).take(
            chunk_dict.indices
        )


def _encode_in_chunks(encode: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Encode texts in small chunks to bound the model's memory usage."""
    for chunk in runs(len(texts)) if len(texts) else ():
        inputs = texts[chunk].to_pylist()
        embeddings = np.asarray(encode(inputs), np.float32)
        if len(embeddings) != len(inputs):
            raise ValueError(f"{len(inputs)} texts gave {len(embeddings)} vectors")
        yield from map(np.copy, embeddings)


def embed(text: Column | str, embedder: Embedder) -> Column:
    """Return the embedding of a text column."""
    return make_embedding_udf(embedder)(text)


def add_embedding_columns(
    df: DataFrame,
    prompts: Mapping[str, str],
    embedder: Embedder,
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Add one vector column per entry of `prompts`, which maps column names to templates."""
    return df.withColumns(
        {
            column: embed(render_prompt(template, null_text), embedder)
            for column, template in prompts.items()
        }
    )


def repartition_for_embedding(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition `row_count` texts across cores, as they are small but slow to embed."""
    return ensure_parallelism(df, at_most=row_count // _MIN_ROWS_PER_TASK)
