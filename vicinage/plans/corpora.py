"""Corpus definitions that map source rows to collection entries."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, struct

from vicinage.functions.text import all_equal, has_text, template_fields
from vicinage.operators.selection import first_per_key
from vicinage.store import ARTICLES, CARDS, DEFINITIONS, WORDS, CollectionSpec


class NullIdentityPolicy(Enum):
    """How indexing handles rows with a null identity key."""

    REJECT = auto()
    KEEP_EACH = auto()
    KEEP_ONE = auto()


@dataclass(frozen=True)
class Corpus:
    """Configuration of one source for the indexing, streaming and audit jobs.

    Attributes:
        spec: the target collection.
        prompts: a prompt template for each vector column.
        position: source columns that identify a row and define the source order.
        equals: equality filters that a row must satisfy to be selected.
        needs_text: a column that must not be null or empty for a row to be selected.
        renames: a mapping from source column names to collection column names.
        constants: attributes that are the same for every entry.
        defaults: fill values for nulls.
        identified_by: the attribute to deduplicate on (the identity key), if not the key.
        prefer: SQL sort expressions that rank rows with the same identity key, before `position`.
        null_identity: how to handle rows with a null identity key.
    """

    spec: CollectionSpec
    prompts: Mapping[str, str]
    position: tuple[str, ...]
    equals: Mapping[str, str] = field(default_factory=dict)
    needs_text: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    identified_by: str | None = None
    prefer: tuple[str, ...] = ()
    null_identity: NullIdentityPolicy = NullIdentityPolicy.REJECT

    @property
    def identity(self) -> str:
        return self.identified_by or self.spec.key.name

    def rejecting_nulls(self) -> Self:
        """Return a copy that rejects null identity keys, so reruns do not insert them again."""
        return replace(self, null_identity=NullIdentityPolicy.REJECT)

    def is_selected(self) -> Column:
        """Return the filter predicate for the corpus's source rows; treat null as false."""
        condition = all_equal(self.equals)
        return condition & has_text(self.needs_text) if self.needs_text else condition

    def renamed(self, source: DataFrame) -> DataFrame:
        return source.withColumnsRenamed(dict(self.renames))

    def candidates(self, source: DataFrame) -> DataFrame:
        """Filter the source, apply the column mappings, and select the columns indexing needs."""
        defaults = {
            name: coalesce(name, lit(value)) for name, value in self.defaults.items()
        }
        constants = {name: lit(value) for name, value in self.constants.items()}
        rows = self.renamed(source.filter(self.is_selected())).withColumns(
            defaults | constants
        )
        prompt_cols = [
            name for prompt in self.prompts.values() for name in template_fields(prompt)
        ]
        columns = [
            *self.position,
            *(column.name for column in self.spec.fields),
            *prompt_cols,
        ]
        return rows.select(*dict.fromkeys(columns))

    def preference(self) -> Column:
        """Return a sort key that ranks the preferred row per identity key first, nulls last."""
        sort_exprs = [F.expr(expr) for expr in (*self.prefer, *self.position)]
        return struct(
            *(column for expr in sort_exprs for column in (expr.isNull(), expr))
        )


FRENCH_NOUNS = Corpus(
    WORDS,
    prompts={"embedding": "{word}"},
    position=("line_no",),
    equals={"cgram": "NOM", "nombre": "s"},
    renames={"lemme": "word"},
    constants={"language": "fr"},
)

ENGLISH_NOUNS = Corpus(
    DEFINITIONS,
    prompts={"embedding": "{word}: {definition}"},
    position=("line_no",),
    equals={"pos": "n."},
    constants={"language": "en"},
    defaults={"definition": ""},
)

ARTICLE_PAGES = Corpus(
    ARTICLES,
    prompts={"embedding": "{content}"},
    position=("row_no",),
    renames={"id": "pageid"},
    null_identity=NullIdentityPolicy.KEEP_EACH,
)

# Deduplicate printings by card name, preferring the longest text, then the smallest uuid.
ENGLISH_CARDS = Corpus(
    CARDS,
    prompts={
        "base_embedding": "[{name}] {text}",
        "full_embedding": (
            'Game card "{name}". Type "{type}", cost {mana_cost} (total {mana_value:.1f}). '
            "Description: {text}"
        ),
    },
    position=("row_no",),
    equals={"language": "English"},
    needs_text="text",
    renames={"manaCost": "mana_cost", "manaValue": "mana_value"},
    identified_by="name",
    prefer=("-length(text)", "uuid"),
    null_identity=NullIdentityPolicy.KEEP_ONE,
)

STANDARD_CORPORA = (FRENCH_NOUNS, ENGLISH_NOUNS, ARTICLE_PAGES, ENGLISH_CARDS)


def first_revisions(articles: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each non-null `pageid` with `columns` from its first revision (the indexed one)."""
    revisions = ARTICLE_PAGES.renamed(articles).select("pageid", "row_no", *columns)
    return _first_row_per_key(revisions, "pageid")


def first_listings(catalogue: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each non-null card `uuid` with `columns` from its first row in the catalogue."""
    return _first_row_per_key(catalogue.select("uuid", "row_no", *columns), "uuid")


def _first_row_per_key(df: DataFrame, key: str) -> DataFrame:
    return first_per_key(df.filter(isnotnull(key)), key, ["row_no"]).drop("row_no")
