"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are removed, and PartEnum signatures are computed for each distinct text.
2. Similar texts share several signatures, so each text's most frequent ones can be skipped. This
   prunes texts that have only boilerplate in common.
3. Texts that share a remaining signature form a candidate group (the `circle` column). Overlapping
   signatures mostly map to the same group, so each shingle set is shuffled about once, and
   candidate pairs are never materialized as rows.
4. Candidate groups are verified against the actual shingle sets, in tiles of bounded size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from vicinage.functions.matrices import pieces
from vicinage.llm.arrays import Ragged, split_batches_by_text_size, factorize
from vicinage.llm.recurring import find_duplicate_keys
from vicinage.llm.signatures import NUM_BANDS, HASH_BITS, PartEnum, shingle_sets
from vicinage.llm.staging import (
    deduplicate_texts,
    select_id_and_text,
    stage,
    stage_and_sum,
    text_digest,
)
from vicinage.operators.components import (
    UnionFind,
    connected_components,
    merge_components,
)
from vicinage.operators.selection import adaptive_join, first_per_key

# Target number of shingles per block, and approximate maximum number of sets per block.
BLOCK_SHINGLES = 1 << 18
_BLOCK_SETS = 256
# Each grid row costs one pass over its group. Closing isolated components costs about this many.
_CHEAP_ROWS = 16


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its cluster.

    A document's shingles are its distinct n-grams of `width` words, split on ASCII whitespace with
    A-Z lowercased; a shorter text is a single shingle. Two documents match when their Jaccard
    similarity is at least `percent`, and clusters are the connected components of those matches.
    `block` bounds a task's memory and never changes the result.

    A text that is null or has no words has no shingles and matches nothing. Every row is a separate
    document, even if its id is null or duplicated; a cluster of only null ids has a null id.
    """
    texts, size = deduplicate_texts(docs)
    shingle_counts = texts.select("digest", "text_no", "text").mapInArrow(
        partial(_with_shingle_sets, width, False),
        "digest binary, text_no long, size long",
    )
    clusters = shingle_counts.join(
        _assign_clusters(texts, size, PartEnum(width, percent), block), "digest"
    )
    doc_digests = select_id_and_text(docs).select("doc_id", text_digest())
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    return doc_digests.join(
        stage(clusters.select("digest", "size", "first"), "classes"), "digest"
    ).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `cluster_near_duplicates` cluster.

    Rows without words match nothing, so they are never dropped. All columns are preserved.
    """
    texts, size = deduplicate_texts(docs)
    clusters = _assign_clusters(texts, size, PartEnum(width, percent), block)
    duplicate_digests = stage(
        clusters.filter("digest != first.digest").select("digest"), "beaten"
    )
    has_words = coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    keyed_docs = docs.filter(has_words).select(text_digest(), struct("*").alias("row"))
    distinct_docs = first_per_key(keyed_docs, "digest", [asc_nulls_last("row.doc_id")])
    deduplicated = distinct_docs.join(duplicate_digests, "digest", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(docs.filter(~has_words))


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return all matching pairs of distinct texts: `doc_id`, a larger `other_id` and `similarity`.

    Exact duplicates are represented by their smallest id; otherwise matching works as in
    `cluster_near_duplicates`. Prefer that function for large clusters, which produce many pairs.
    """
    texts, size = deduplicate_texts(docs)
    members = _build_candidate_groups(texts, size, PartEnum(width, percent), block)
    members = members.withColumns({"root": col("text_no"), "is_open": lit(True)})
    grids, _ = _build_block_grids(members, block)
    tiles = _tiles(members, grids)
    schema = "node long, parent long, doc_id long, other_id long, similarity double"
    edges = tiles.applyInArrow(
        lambda tile: _all_similarity_edges(tile, percent), schema
    )
    return edges.distinct().drop("node", "parent")


def _assign_clusters(
    texts: DataFrame, size: int, scheme: PartEnum, block: int
) -> DataFrame:
    """Map each text's `digest` to `first`, its cluster representative's `doc_id` and `digest`."""
    roots = _find_connected_components(
        _build_candidate_groups(texts, size, scheme, block), scheme.percent, block
    )
    with_parents = texts.join(
        roots.withColumnRenamed("node", "text_no"), "text_no", "left"
    )
    with_roots = with_parents.select(
        "doc_id", "digest", coalesce("parent", "text_no").alias("root")
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = stage(with_roots.groupBy("root").agg(representative), "firsts")
    return with_roots.join(representatives, "root").select("digest", "first")


def _build_candidate_groups(
    texts: DataFrame, size: int, scheme: PartEnum, block: int
) -> DataFrame:
    """Group texts, with their `shingles`, so that any two similar texts share a `circle` key."""
    # There are fewer signatures than words, and a word plus its space is rarely under four bytes.
    signatures = stage(
        find_duplicate_keys(texts, scheme.of_texts, size / 4), "signatures"
    )
    signature_aggs = count("*").alias("uses"), F.min("text_no").alias("circle")
    with_counts = signatures.join(
        stage(signatures.groupBy("key").agg(*signature_aggs), "uses"), "key"
    )
    band = shiftright("key", HASH_BITS).cast("int")
    frequency_window = Window.partitionBy("text_no", band).orderBy(desc("uses"), "key")
    band_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_counts.repartition("text_no").withColumns(
        {
            "place": row_number().over(frequency_window),
            "pull": F.sum("uses").over(band_window),
        }
    )
    min_shared = lit(scheme.promised(np.arange(NUM_BANDS)).tolist())[band]
    selective_signatures = ranked.filter(col("place") >= min_shared)
    centrality = F.max("pull").alias("pull")
    members = stage(
        selective_signatures.groupBy("text_no", "circle").agg(centrality), "circles"
    )

    # A group's id is the id of one of its texts. Merge it into that text's lowest-numbered group.
    group_merges = (
        members.groupBy("text_no").agg(F.min("circle")).toDF("circle", "lower")
    )
    group_merges = stage(group_merges.filter("lower < circle"), "merges")
    for _ in range(2):
        with_targets = members.join(group_merges, "circle", "left")
        members = with_targets.select(
            "text_no", "pull", coalesce("lower", "circle").alias("circle")
        )
    members = (
        members.repartition("text_no").groupBy("text_no", "circle").agg(centrality)
    )

    schema = (
        "text_no long, circle long, pull long, doc_id long, size long, shingles binary"
    )
    with_text = members.join(texts.select("text_no", "doc_id", "text"), "text_no")
    with_shingles = with_text.mapInArrow(
        partial(_with_shingle_sets, scheme.width, True), schema
    )
    weight = least(greatest("size", lit(block // _BLOCK_SETS)), lit(block))
    return stage(with_shingles.withColumn("weight", weight), "sets")


def _find_connected_components(
    members: DataFrame, percent: int, block: int
) -> DataFrame:
    """Find the similarity graph's components, verifying only pairs that could still merge them.

    Each block of a candidate group is first verified on its own, together with the group's most
    central text (the hub). This connects most of a large near-duplicate cluster in linear time. If
    the remaining texts span many blocks, they are rehashed into new blocks, which connects the
    group's other clusters. Only texts that could still connect two components are then compared
    across blocks. Later passes emit edges between components, so known edges are never repeated.
    """

    def find_spanning_edges(tiles: GroupedData) -> DataFrame:
        return tiles.applyInArrow(
            lambda tile: _spanning_forest_edges(tile, percent), "node long, parent long"
        )

    hub = F.max(struct("pull", "text_no"))["text_no"].alias("hub")
    group_stats = members.groupBy("circle").agg(_blocks(block).alias("blocks"), hub)
    large_groups, num_large_groups = stage_and_sum(
        group_stats.filter("blocks > 1"), "large"
    )
    with_stats = members.join(large_groups, "circle", "left").fillna({"blocks": 1})
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_block = array(pmod(xxhash64("text_no"), "blocks"))
    tile_id = explode(
        when(col("text_no") == col("hub"), all_blocks).otherwise(hashed_block)
    )
    blocks = with_stats.select(
        "circle", tile_id.alias("tile"), col("text_no").alias("root"), "shingles"
    )
    roots = connected_components(find_spanning_edges(blocks.groupBy("circle", "tile")))
    if not num_large_groups:
        return roots

    candidates = _prune_unmatchable_texts(
        _with_component_roots(members.join(large_groups, "circle"), roots), percent
    )
    grids, excess_rows = _build_block_grids(candidates, block)
    if excess_rows:
        open_texts = candidates.filter("is_open").join(
            grids.filter("height > 1"), "circle"
        )
        tile_id = pmod(xxhash64("circle", "text_no"), "height")
        blocks = open_texts.select("circle", tile_id.alias("tile"), "root", "shingles")
        roots = merge_components(
            roots, find_spanning_edges(blocks.groupBy("circle", "tile"))
        )
        candidates = _close_isolated_components(
            stage(_with_component_roots(candidates, roots), "crowds"), percent, block
        )
        grids, _ = _build_block_grids(candidates, block)
    return merge_components(roots, find_spanning_edges(_tiles(candidates, grids)))


def _with_component_roots(crowd: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each text's component `root`, and set `is_open` if its `hub` is in another component."""
    for node_col, root_col in (("text_no", "root"), ("hub", "hub_root")):
        joined = crowd.join(roots.withColumnRenamed("node", node_col), node_col, "left")
        crowd = joined.withColumn(root_col, coalesce("parent", node_col)).drop("parent")
    return crowd.withColumn("is_open", col("root") != col("hub_root")).drop("hub_root")


def _prune_unmatchable_texts(members: DataFrame, percent: int) -> DataFrame:
    """Drop texts that have too many unique shingles to match any other text."""
    members, total_shingles = stage_and_sum(members, "crowds", col("size"))
    sets = members.select("text_no", col("shingles").alias("text")).dropDuplicates(
        ["text_no"]
    )
    shared_shingles = find_duplicate_keys(
        sets, partial(Ragged.of_bytes, dtype="u8"), total_shingles
    )
    with_counts = members.join(shared_shingles.groupBy("text_no").count(), "text_no")
    return stage(
        with_counts.filter(100 * col("count") >= percent * col("size")), "linkable"
    )


def _close_isolated_components(crowd: DataFrame, percent: int, block: int) -> DataFrame:
    """Clear `is_open` on texts of a major component that cannot match another one in their group.

    A major component contains the hub or spans more than one block. Texts from two such components
    can only overlap on shingles that occur in several of them; all their other shingles only add
    to the union. Texts outside major components stay open, so they are still compared with every
    text in the group.
    """

    @arrow_udf("array<long>")
    def decode_shingles(shingles: pa.Array) -> pa.Array:
        sets = Ragged.of_bytes(shingles, "i8")
        return pa.ListArray.from_arrays(sets.bounds.astype(np.int32), sets.values)

    component_keys = ["circle", "root"]
    member_keys = ["circle", "text_no"]
    shingle_keys = ["circle", "shingle"]
    component_sizes = crowd.groupBy(*component_keys, "is_open").agg(
        _blocks(block).alias("blocks")
    )
    major_components = stage(
        component_sizes.filter("blocks > 1 OR NOT is_open").select(component_keys),
        "families",
    )
    major_members, other_members = (
        crowd.join(major_components, component_keys, how)
        for how in ("left_semi", "left_anti")
    )

    exploded = major_members.select(
        *member_keys,
        "root",
        "size",
        explode(decode_shingles("shingles")).alias("shingle")
    )
    shingle_flags = exploded.groupBy(shingle_keys).agg(
        (F.min("root") < F.max("root")).alias("is_mixed")
    )
    shared_shingles = adaptive_join(
        exploded, shingle_flags.filter("is_mixed").select(shingle_keys), shingle_keys
    )
    shared_counts = stage(
        shared_shingles.groupBy(*member_keys, "size").count(), "overlaps"
    )
    min_unshared = shared_counts.groupBy("circle").agg(
        F.min(col("size") - col("count")).alias("unmixed")
    )
    may_match = 100 * col("count") >= percent * (col("size") + col("unmixed"))
    matchable = (
        adaptive_join(shared_counts, min_unshared, "circle")
        .filter(may_match)
        .select(*member_keys, "unmixed")
    )

    still_open = col("is_open") & isnotnull("unmixed")
    updated = adaptive_join(major_members, matchable, member_keys, "left").withColumn(
        "is_open", still_open
    )
    return stage(updated.drop("unmixed").unionByName(other_members), "crowds")


def _blocks(block: int, condition: Column | bool = True) -> Column:
    return ceil(F.sum(when(lit(condition), col("weight"))) / block)


def _build_block_grids(members: DataFrame, block: int) -> tuple[DataFrame, int]:
    """Size each group's grid: one row per block of open texts, one column per block of all texts.

    Also returns the number of rows in excess of `_CHEAP_ROWS`, summed over all grids.
    """
    dimensions = _blocks(block, col("is_open")).alias("height"), _blocks(block).alias(
        "width"
    )
    grids = members.groupBy("circle").agg(*dimensions).filter("height > 0")
    return stage_and_sum(grids, "grids", greatest(col("height") - _CHEAP_ROWS, lit(0)))


def _tiles(members: DataFrame, grids: DataFrame) -> GroupedData:
    """Build tiles of about two blocks that pair each `is_open` text with the rest of its group."""
    id_hash = xxhash64("text_no")
    height = col("height")
    width = col("width")
    column_tiles = sequence(pmod(id_hash, width), height * width - 1, width)
    row_tiles = sequence(
        pmod(id_hash, height) * width, (pmod(id_hash, height) + 1) * width - 1
    )
    tile_id = explode(
        when(col("is_open"), array_union(row_tiles, column_tiles)).otherwise(
            column_tiles
        )
    )
    tiled = members.join(grids, "circle").select(
        "circle", tile_id.alias("tile"), "root", "doc_id", "shingles"
    )
    return tiled.groupBy("circle", "tile")


def _with_shingle_sets(
    width: int, keep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `size` of its shingle set, plus the `shingles` if `keep` is true."""
    for batch in split_batches_by_text_size(batches):
        sets = shingle_sets(batch["text"], width)
        with_size = batch.drop_columns("text").append_column(
            "size", pa.array(sets.sizes)
        )
        yield (
            with_size.append_column("shingles", sets.to_bytes()) if keep else with_size
        )


def _verify_tile_pairs(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each matching pair in a tile."""
    sets = Ragged.of_bytes(tile["shingles"], "u8")
    shingle_ids, _ = factorize(sets.values)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    rows = sets.rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    intersection = np.zeros((len(tile), len(tile)), np.int64)
    for chunk in pieces(is_shared.sum(), len(tile)):
        in_chunk = (columns >= chunk.start) & (columns < chunk.stop)
        incidence = np.zeros((len(tile), chunk.stop - chunk.start), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - chunk.start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = np.add.outer(sets.sizes, sets.sizes) - intersection
    left, right = np.nonzero(np.triu(100 * intersection >= percent * union, 1))
    return left, right, intersection[left, right] / union[left, right]


def _spanning_forest_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the tile's matches: same components, fewer edges than rows."""
    forest = UnionFind(tile["root"])
    forest.link(*_verify_tile_pairs(tile, percent)[:2])
    return pa.table(forest.links())


def _all_similarity_edges(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by([("doc_id", "ascending"), ("root", "ascending")])
    left, right, similarity = _verify_tile_pairs(tile, percent)
    return pa.table(
        {
            "node": tile["root"].take(left),
            "parent": tile["root"].take(right),
            "doc_id": tile["doc_id"].take(left),
            "other_id": tile["doc_id"].take(right),
            "similarity": similarity,
        }
    )
