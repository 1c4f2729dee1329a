"""Column expressions over the JSON answers of an embedding service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    explode_outer,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    to_json,
    transform,
    when,
)

from vicinage.functions.text import parse_json
from vicinage.functions.vectors import VECTOR_TYPE

_RESPONSE_SCHEMA = (
    "struct<embeddings: array<array<float>>, error: variant, total_duration: bigint>"
)


def parse_answers(responses: DataFrame, body: str = "body") -> DataFrame:
    """Replace the JSON column `body` by `embeddings`, `error` and `total_duration`.

    All three are null unless the body is one complete JSON object. No body raises an error.
    """
    answer = col("_answer")
    # A generator keeps later filters from each getting their own copy of the parser.
    parsed = responses.withColumn(
        "_answer", explode_outer(array(parse_json(body, _RESPONSE_SCHEMA)))
    )
    error_is_text = schema_of_variant(answer["error"]) == "STRING"
    return parsed.withColumns(
        {
            "embeddings": coalesce(
                answer["embeddings"], _parse_embeddings_individually(body)
            ),
            "error": when(error_is_text, answer["error"].cast("string")),
            "total_duration": answer["total_duration"],
        }
    ).drop("_answer", body)


def _parse_embeddings_individually(body: str) -> Column:
    """The slower reading of a list that holds more than numbers: a bad entry is all nulls."""
    entries = parse_json(body, "struct<embeddings: array<variant>>")["embeddings"]
    no_number = lit(None).cast("float")
    return transform(
        transform(entries, lambda entry: to_json(entry)),
        lambda entry: coalesce(
            from_json(entry, VECTOR_TYPE),
            array_repeat(no_number, json_array_length(entry)),
        ),
    )


def get_response_vector(position: int = 0) -> Column:
    """The parsed answer's vector at a zero-based position, or null if it has none there."""
    return get("embeddings", position)


def is_successful_response() -> Column:
    """Whether the parsed answer holds at least one vector. Never null."""
    return (array_size("embeddings") > 0).eqNullSafe(True)
