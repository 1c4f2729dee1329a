"""Collection schemas and row-level constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lit, when

from vicinage.embedders.base import DEFAULT_DIMENSION, Embedder
from vicinage.errors import ModelMismatchError
from vicinage.functions.vectors import invalid_vector_reason

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


@dataclass(frozen=True)
class Field:
    """A key or attribute column. `max_length` is in code points; `pattern` must match in full."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    pattern: str | None = None
    required: bool = False

    def problem(self, column: str | None = None) -> Column:
        """Return the failure reason ('missing', 'too_long' or 'malformed'), or null if valid."""
        value = col(column or self.name)
        reason = when(
            value.isNull(), lit("missing" if self.required else None).cast("string")
        )
        if self.max_length is not None:
            reason = reason.when(length(value) > self.max_length, "too_long")
        if self.pattern is not None:
            reason = reason.when(~value.rlike(rf"\A(?:{self.pattern})\z"), "malformed")
        return reason


@dataclass(frozen=True)
class CollectionSpec:
    """A collection schema: a unique key, optional attributes and one or more vector columns.

    Null keys never conflict with each other, and vectors are nullable. `model` is the name of the
    embedding model; it is None for a new collection or vectors of unknown origin.
    `shown_as` optionally names the attribute displayed in search results instead of the key.
    """

    name: str
    key: Field
    attributes: tuple[Field, ...] = ()
    vectors: tuple[str, ...] = ("embedding",)
    dimension: int = DEFAULT_DIMENSION
    model: str | None = None
    shown_as: str | None = None

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Self:
        nested = {
            "key": Field(**data["key"]),
            "attributes": tuple(Field(**field) for field in data["attributes"]),
            "vectors": tuple(data["vectors"]),
        }
        return cls(**{**data, **nested})

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.key, *self.attributes)

    @property
    def columns(self) -> list[str]:
        return [*(field.name for field in self.fields), *self.vectors]

    @property
    def schema(self) -> str:
        fields = [f"`{field.name}` {field.data_type}" for field in self.fields]
        return ", ".join(
            [*fields, *(f"`{name}` array<float>" for name in self.vectors)]
        )

    @property
    def detail(self) -> Field | None:
        """The first string attribute, which is the one a service response can populate."""
        return next(
            (field for field in self.attributes if field.data_type == "string"), None
        )

    def with_attributes(self, *fields: Field) -> Self:
        return replace(self, attributes=(*self.attributes, *fields))

    def field_checks(self) -> dict[str, Column]:
        return {field.name: field.problem() for field in self.fields}

    def vector_checks(self) -> dict[str, Column]:
        return {
            name: invalid_vector_reason(name, self.dimension) for name in self.vectors
        }

    def require_model(self, embedder: Embedder) -> None:
        """Raise `ModelMismatchError` if the embedder is incompatible with the collection."""
        self.require_same_space(embedder.name, embedder.dimension)

    def require_same_space(self, model: str | None, dimension: int) -> None:
        """Raise `ModelMismatchError` if dimensions differ, or both models are known and differ."""
        if dimension != self.dimension:
            raise ModelMismatchError(
                f"{self.name} has dimension {self.dimension}, not {dimension}"
            )
        if model and self.model and model != self.model:
            raise ModelMismatchError(
                f"{self.name} was made by {self.model}, not {model}"
            )


# The four standard collections, with their length limits.
WORDS = CollectionSpec(
    "words", Field("word", max_length=30), (Field("language", max_length=2),)
)
DEFINITIONS = replace(WORDS, name="definitions")
ARTICLES = CollectionSpec("articles", Field("pageid", max_length=5))
CARDS = CollectionSpec(
    "cards",
    Field("uuid", pattern=UUID_PATTERN, required=True),
    (Field("name", max_length=800),),
    vectors=("base_embedding", "full_embedding"),
    shown_as="name",
)
STANDARD_SPECS = (WORDS, DEFINITIONS, ARTICLES, CARDS)
