"""Joins between two large vector tables, partitioned into tiles of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from vicinage.operators.blocks import BlockReader, Blocks, row_hash
from vicinage.operators.matching import SCOPE, SCOPES, meetings
from vicinage.runtime import TILE_ROWS, materialize

# Compares a query block with an item block and yields only the candidate rows.
TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]
# Merges a tile's results across all of its item blocks.
MergeFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Selects the (queries, items) pairs to compare from a tile's queries and item blocks.
MeetFunction = Callable[
    [pa.Table, Iterable[pa.Table]], Iterator[tuple[pa.Table, pa.Table]]
]

# Work is measured in pair comparisons. Shuffling one vector costs this many comparisons.
_WORK_PER_ROW = 3000
# Minimum work that justifies the overhead of a separate task.
_LEAST_WORK = 3_000_000
# Above this limit each task processes several tiles, to cap the number of shuffle partitions.
_MAX_TASKS = 200_000
# Items are streamed, so a tile can cover many item blocks, which reduces query replication.
_ITEM_BLOCKS_PER_TILE = 16
# Tiles are built by a shuffle only up to this replication factor, plus a fixed block allowance.
_MAX_REPLICATION = 2
_SPARE_BLOCKS = 8
# Each tile of a stored query block emits its own hits, so limit the tiles per block.
_MAX_STRIPES = 16
_TILES_PER_CORE = 4


def tiled_join(
    queries: DataFrame | Blocks,
    query_key: Sequence[str],
    items: DataFrame | Blocks,
    item_key: Sequence[str],
    compare: TileFunction,
    schema: StructType,
    sizes: tuple[int, int] | None = None,
    merge: MergeFunction = iter,
    meet: MeetFunction = meetings,
) -> DataFrame:
    """Compare each query with every item in its scopes exactly once, using `compare`.

    Each scope's queries and items are hash-partitioned into blocks based on their row counts, and
    a pair of blocks forms a tile. This bounds memory and balances work regardless of table size or
    skew; nothing is broadcast without a size check, and pairs never become Spark rows.
    Unless `sizes` gives the row counts of two unscoped inputs, both are read twice, first to
    count them, so checkpoint inputs that are expensive to compute.

    A shuffle replicates each row once per tile. If replication would be excessive, or both inputs
    are `Blocks`, each side is written once to shared storage and the tiles read from there.
    Those tiles pair their rows using `meet`, which may prune rows that cannot match.
    """
    if isinstance(queries, Blocks) and isinstance(items, Blocks):
        return _join_stored_blocks(queries, items, compare, merge, meet, schema)
    has_scopes = SCOPES in queries.columns
    query_df = _prepare_join_side(
        queries, query_key, explode(SCOPES) if has_scopes else lit(0), "_query"
    )
    item_df = _prepare_join_side(
        items, item_key, col(SCOPE) if has_scopes else lit(0), "_item"
    )
    combined_df = query_df.unionByName(item_df, allowMissingColumns=True)
    if has_scopes:
        grid_df, num_tasks, shuffle_rows = _with_grid_per_scope(combined_df)
    else:
        sizes = sizes or count_sides(queries, items)
        grid_df, num_tasks, shuffle_rows = _with_global_grid(combined_df, *sizes)

    excess_rows = shuffle_rows - _SPARE_BLOCKS * TILE_ROWS.get(combined_df.sparkSession)
    if excess_rows > 0 and excess_rows > _MAX_REPLICATION * sum(
        sizes or count_sides(queries, items)
    ):
        items = items.drop(SCOPES) if has_scopes else items.drop(SCOPE, SCOPES)
        stored_blocks = Blocks.write(queries.drop(SCOPE), query_key), Blocks.write(
            items, item_key
        )
        return _join_stored_blocks(*stored_blocks, compare, merge, meet, schema)

    tiles_df = grid_df.select(
        SCOPE, _tiles().alias("_tile"), "_is_item", "_query", "_item"
    )
    partition_id = pmod(F.hash(SCOPE) + col("_tile"), lit(num_tasks)).cast("int")
    sorted_df = tiles_df.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        SCOPE, "_tile", "_is_item"
    )
    return sorted_df.mapInArrow(partial(_compare_tiles, compare, merge), schema)


def count_sides(queries: DataFrame, items: DataFrame) -> tuple[int, int]:
    """Count the query and item rows in a single Spark job."""
    combined_df = queries.selectExpr("false AS is_item").union(
        items.selectExpr("true AS is_item")
    )
    return tuple(
        combined_df.selectExpr("count_if(NOT is_item)", "count_if(is_item)").first()
    )


def _join_stored_blocks(
    queries: Blocks,
    items: Blocks,
    compare: TileFunction,
    merge: MergeFunction,
    meet: MeetFunction,
    schema: StructType,
) -> DataFrame:
    """Join blocks via their file listings. A tile is one query file and a stripe of item files."""
    spark = queries.rows.sparkSession
    full_stripes = items.count / TILE_ROWS.get(spark) / _ITEM_BLOCKS_PER_TILE
    min_stripes = (
        _TILES_PER_CORE * spark.sparkContext.defaultParallelism / max(queries.files, 1)
    )
    full_scan_stripes = math.ceil(max(min(full_stripes, _MAX_STRIPES), 2))
    # A query file that matches only a fraction of the item files needs proportionally fewer stripes.
    query_file_window = Window.partitionBy("queries")
    item_file_fraction = count("*").over(query_file_window) / max(items.files, 1)
    num_stripes = ceil(
        greatest(item_file_fraction * full_scan_stripes, lit(min_stripes))
    )

    query_files_df = queries.listing.toDF("queries", SCOPE, "askers")
    work = expr(
        f"sum(double(askers) * size + (askers + size) * {_WORK_PER_ROW}) AS work"
    )
    file_pairs_df = (
        query_files_df.join(items.listing, SCOPE).groupBy("queries", "file").agg(work)
    )
    work_rank = row_number().over(query_file_window.orderBy(desc("work"), "file"))
    tiles = materialize(
        file_pairs_df.withColumn("stripe", work_rank % num_stripes)
        .groupBy("queries", "stripe")
        .agg(
            sort_array(collect_list("file")).alias("items"), F.sum("work").alias("work")
        ),
        work=F.sum("work"),
    )
    num_tasks = _task_count(spark, tiles.metrics["work"] or 1, tiles.count)
    # Partition by range: round-robin restarts in each input partition and would skew the tasks.
    partitioned_df = tiles.rows.repartitionByRange(
        max(1, min(num_tasks, tiles.count)), "stripe", "queries"
    )
    read_tiles = partial(_read_tiles, queries.read, items.read, compare, merge, meet)
    return partitioned_df.mapInArrow(read_tiles, schema)


def _read_tiles(
    read_queries: BlockReader,
    read_items: BlockReader,
    compare: TileFunction,
    merge: MergeFunction,
    meet: MeetFunction,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Load each tile's query file and compare it with one scope of one item file at a time."""
    for batch in batches:
        for tile in batch.to_pylist():
            # Workers are reused and would otherwise retain memory freed by earlier tiles and stages.
            pa.default_memory_pool().release_unused()
            blocks = chain.from_iterable(map(read_items.by_scope, tile["items"]))
            block_pairs = meet(read_queries(tile["queries"]), blocks)
            yield from merge(chain.from_iterable(starmap(compare, block_pairs)))


def _prepare_join_side(
    df: DataFrame, key_cols: Sequence[str], scope: Column, side: str
) -> DataFrame:
    """Return one row per input row and scope, with the row as a struct and its block hash."""
    return df.select(
        scope.alias(SCOPE),
        lit(side == "_item").alias("_is_item"),
        row_hash(key_cols).alias("_hash"),
        struct(*(name for name in df.columns if name not in (SCOPE, SCOPES))).alias(
            side
        ),
    )


def _with_global_grid(
    combined_df: DataFrame, queries: int, items: int
) -> tuple[DataFrame, int, int]:
    """Add the grid's `_height` and `_width`, sized for roughly square tiles and full task waves.

    Also returns the number of tasks and the total row count across all tiles.
    """
    block_size = TILE_ROWS.get(combined_df.sparkSession)
    min_height = math.ceil(queries / block_size) or 1
    min_width = math.ceil(items / block_size / _ITEM_BLOCKS_PER_TILE) or 1
    work = queries * items + (queries + items) * _WORK_PER_ROW
    num_tasks = _task_count(combined_df.sparkSession, work, min_height * min_width)
    square_height = math.isqrt(num_tasks * queries // max(items, 1))
    height = max(min_height, min(square_height, num_tasks // min_width))
    shape = {"_height": height, "_width": max(min_width, num_tasks // height)}
    grid_df = combined_df.withColumns(
        {name: lit(size).cast("long") for name, size in shape.items()}
    )
    return grid_df, num_tasks, queries * shape["_width"] + items * height


def _with_grid_per_scope(combined_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Like `_with_global_grid`, but size a grid for each scope that has both queries and items."""
    spark = combined_df.sparkSession
    counts = expr("count_if(NOT _is_item) AS _queries"), expr(
        "count_if(_is_item) AS _items"
    )
    sizes = materialize(
        combined_df.groupBy(SCOPE).agg(*counts).filter("_queries > 0 AND _items > 0"),
        work=expr(
            f"sum(double(_queries) * _items + (_queries + _items) * {_WORK_PER_ROW})"
        ),
    )
    work = sizes.metrics["work"] or 1
    max_block_size = TILE_ROWS.get(spark)
    num_tasks = _task_count(spark, work, work / max_block_size**2)
    block_size = min(max_block_size, math.sqrt(work / num_tasks))
    height, width = (
        ceil(col(count_col) / block_size) for count_col in ("_queries", "_items")
    )
    sized_df = combined_df.join(sizes.for_join(), SCOPE)
    shuffle_rows = sizes.rows.agg(
        F.sum(col("_queries") * width + col("_items") * height)
    ).first()[0]
    return (
        sized_df.withColumns({"_height": height, "_width": width}),
        num_tasks,
        shuffle_rows or 0,
    )


def _task_count(spark: SparkSession, work: float, full_tiles: float) -> int:
    num_cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = math.ceil(full_tiles / num_cores) * num_cores
    return max(1, min(full_wave_tasks, math.ceil(work / _LEAST_WORK), _MAX_TASKS))


def _tiles() -> Column:
    """Explode to tile IDs: one row of the scope's grid for a query, one column for an item."""
    height, width = col("_height"), col("_width")
    row_start = pmod("_hash", height) * width
    grid_row = sequence(row_start, row_start + width - 1)
    grid_column = sequence(pmod("_hash", width), height * width - 1, width)
    return explode(when(col("_is_item"), grid_column).otherwise(grid_row))


def _compare_tiles(
    compare: TileFunction, merge: MergeFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's queries, which sort first, then compare them with its streamed items."""

    def compare_tile(
        runs: Iterator[tuple[tuple, bool, pa.Table]],
    ) -> Iterator[pa.RecordBatch]:
        query_buffer = []
        for _, is_item, rows in runs:
            if not is_item:
                query_buffer.append(rows)
            elif query_buffer:
                yield from compare(pa.concat_tables(query_buffer), rows)

    for _, runs in groupby(_runs(batches), key=itemgetter(0)):
        yield from merge(compare_tile(runs))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.Table]]:
    """Split sorted batches into runs of equal keys, yielding ((scope, tile), is_item, rows)."""
    for batch in filter(len, batches):
        keys = [batch[name] for name in (SCOPE, "_tile", "_is_item")]
        changes = [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        starts = np.flatnonzero(np.any(changes, axis=0)) + 1
        for start, stop in pairwise([0, *starts, batch.num_rows]):
            scope, tile, is_item = (key[start].as_py() for key in keys)
            rows = batch["_item" if is_item else "_query"][start:stop]
            yield (scope, tile), is_item, pa.Table.from_struct_array(rows)
