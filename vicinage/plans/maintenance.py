"""Maintenance jobs for stored collections: rebuild, refresh, merge, prune and restore."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from vicinage.embedders import Embedder
from vicinage.errors import CorruptDumpError
from vicinage.functions.text import render_prompt
from vicinage.functions.vectors import l2_norm
from vicinage.operators.embedding import (
    embed,
    add_embedding_columns,
    repartition_for_embedding,
)
from vicinage.operators.selection import pending_rows, union_all
from vicinage.operators.validation import find_key_conflicts
from vicinage.plans.corpora import ARTICLE_PAGES, Corpus
from vicinage.plans.indexing import accepted, file_rejected, plan_entries
from vicinage.runtime import checkpoint, materialize
from vicinage.sources.dump import read_dump
from vicinage.store import Collection, Field, Snapshot, VectorStore


def rebuild_collection(
    store: VectorStore, corpus: Corpus, source: DataFrame, embedder: Embedder
) -> None:
    """Re-embed a whole corpus with a new model and atomically replace the collection.

    Readers see the old vectors until the commit, or if the job fails. After the commit, the
    collection rejects all other models.
    """
    collection = store.ensure(corpus.spec)
    snapshot = collection.snapshot()
    plan = plan_entries(corpus, source, replace(snapshot, rows=snapshot.rows.limit(0)))
    file_rejected(store, corpus, plan)
    embedded = add_embedding_columns(
        repartition_for_embedding(accepted(plan), plan.count), corpus.prompts, embedder
    )
    collection.replace(embedded, embedder.name, embedder.dimension)


def refresh_articles(
    collection: Collection, articles: DataFrame, embedder: Embedder
) -> DataFrame:
    """Embed and upsert new pages and pages whose latest text differs from the indexed revision.

    Returns the changed pages with their `action`, the latest revision's `row_no` and the new
    vector. A null timestamp sorts as oldest. Upserted entries store a digest of their text, so
    reruns embed only newer revisions; entries without one are compared with their first revision.
    """
    spec = collection.spec
    spec.require_model(embedder)
    digest = _digest_field("embedding")
    collection.add_attributes(digest)
    revisions = ARTICLE_PAGES.renamed(articles)
    latest = max_by(struct("row_no", "content"), struct("revised_at", "row_no"))
    pages = (
        revisions.filter(isnotnull("pageid") & spec.key.problem().isNull())
        .groupBy("pageid")
        .agg(min_by(xxhash64("content"), "row_no").alias("first"), latest.alias("last"))
    )
    stored = collection.read().select(
        "pageid", digest.name, lit(True).alias("is_stored")
    )
    is_changed = xxhash64("last.content") != coalesce(digest.name, "first")
    action = (
        when(isnull("is_stored"), "insert").when(is_changed, "update").alias("action")
    )
    page_actions = pages.join(stored, "pageid", "left").select(
        "pageid", action, "last.*"
    )
    pending = materialize(page_actions.filter(isnotnull("action")))

    texts = repartition_for_embedding(pending.rows, pending.count).withColumn(
        digest.name, xxhash64("content")
    )
    changed = checkpoint(
        add_embedding_columns(texts, ARTICLE_PAGES.prompts, embedder).drop("content")
    )
    if pending.count:
        collection.upsert(changed, made_by=embedder)
    return changed.drop(digest.name)


def change_prompts(
    collection: Collection,
    source: DataFrame,
    old_templates: Mapping[str, str],
    new_templates: Mapping[str, str],
    embedder: Embedder,
) -> DataFrame:
    """Re-embed only the vectors whose prompt changes under `new_templates`.

    `source` has the template fields, with one row per key; unmatched entries are left unchanged.
    Each updated vector stores a digest of its prompt, which then takes precedence over
    `old_templates`. Returns the key, `vector_column`, `prompt` and stored `embedding` per change.
    """
    collection.spec.require_model(embedder)
    digest_cols = {column: _digest_field(column).name for column in new_templates}
    collection.add_attributes(*map(_digest_field, new_templates))
    stored = collection.snapshot()
    last_commit = collection.last_commit

    def get_changed_prompt(column: str) -> Column:
        old_digest = coalesce(
            digest_cols[column], xxhash64(render_prompt(old_templates[column]))
        )
        prompt = render_prompt(new_templates[column])
        return when(
            xxhash64(prompt) != old_digest, struct(prompt.alias("prompt"))
        ).alias(column)

    matched = stored.rows.select(stored.key, *digest_cols.values()).join(
        source, stored.key
    )
    plan = matched.select(stored.key, *map(get_changed_prompt, new_templates)).dropna(
        how="all", subset=list(new_templates)
    )
    pending = materialize(plan.select(stored.key, struct(*new_templates).alias("due")))
    if pending.count:
        rows = checkpoint(stored.rows.join(pending.for_join(), stored.key))
        updates = {}
        for column, digest_col in digest_cols.items():
            unchanged, prompt = isnull(f"due.{column}"), col(f"due.{column}.prompt")
            updates[column] = when(unchanged, col(column)).otherwise(
                embed(prompt, embedder)
            )
            updates[digest_col] = when(unchanged, col(digest_col)).otherwise(
                xxhash64(prompt)
            )
        collection.upsert(
            repartition_for_embedding(rows, pending.count).withColumns(updates),
            embedder,
        )

    updated = collection.read(after=last_commit).join(pending.for_join(), stored.key)
    return union_all(
        updated.filter(isnotnull(f"due.{column}")).select(
            stored.key,
            lit(column).alias("vector_column"),
            f"due.{column}.prompt",
            col(column).alias("embedding"),
        )
        for column in new_templates
    )


def _digest_field(vector: str) -> Field:
    return Field(f"{vector}_digest", "bigint")


def merge_collections(
    store: VectorStore, name: str, first: Snapshot, second: Snapshot
) -> DataFrame:
    """Merge two collections into `name`, keeping the entire row from `first` on a key conflict.

    Returns each merged key and its attributes, with its `origin`, a `clashed` conflict flag and
    its `vector_length`. Rows with a null key are skipped. The merge is idempotent.
    """
    first.spec.require_same_space(second.spec.model, second.spec.dimension)
    key = first.key
    destination = store.ensure(replace(first.spec, name=name))
    for snapshot in (first, second):
        destination.append(
            pending_rows(snapshot.rows.filter(isnotnull(key)), destination.read(), key)
        )

    first_keys = first.rows.select(key, lit(first.spec.name).alias("first"))
    second_keys = second.rows.select(key, lit(second.spec.name).alias("second"))
    fields = [field.name for field in first.spec.fields]
    merged = destination.read().select(
        *fields, l2_norm(first.spec.vectors[0]).alias("vector_length")
    )
    return (
        merged.join(first_keys, key, "left")
        .join(second_keys, key, "left")
        .select(
            *fields,
            coalesce("first", "second").alias("origin"),
            (isnotnull("first") & isnotnull("second")).alias("clashed"),
            "vector_length",
        )
    )


def prune_orphans(
    collection: Collection, corpus: Corpus, source: DataFrame
) -> DataFrame:
    """Delete entries whose key is null or missing from the source, and return their keys.

    If the key identifies a source row and is not the identity key (e.g. a card's uuid), the entry
    is retained as long as that row exists, even if it no longer passes the corpus filter.
    """
    stored = collection.snapshot()
    source_rows = (
        source if corpus.identified_by else source.filter(corpus.is_selected())
    )
    source_keys = corpus.renamed(source_rows).select(stored.key).distinct()
    stored_keys = stored.rows.select(stored.key)
    is_null_key = isnull(stored.key)
    unmatched_keys = pending_rows(
        stored_keys.filter(~is_null_key), source_keys, stored.key
    )
    orphans = materialize(union_all([unmatched_keys, stored_keys.filter(is_null_key)]))
    if orphans.count:
        collection.delete(orphans.rows.distinct())
    return orphans.rows.select(stored.label, stored.item_key)


def restore(store: VectorStore, dump_dir: str) -> Collection:
    """Overwrite a collection from its dump. A corrupt dump leaves the collection unchanged."""
    dump = read_dump(store.spark, dump_dir)
    if duplicate := find_key_conflicts(dump.rows, dump.rows.limit(0), dump.key).first():
        raise CorruptDumpError(f"{dump_dir}: the key {duplicate[0]!r} comes twice")
    collection = store.ensure(dump.spec)
    collection.add_attributes(*dump.spec.attributes)
    collection.replace(dump.rows, dump.spec.model, dump.spec.dimension)
    return collection
