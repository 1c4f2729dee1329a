"""Connected components of an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from vicinage.operators.selection import adaptive_join
from vicinage.runtime import checkpoint


class UnionFind:
    """Task-local disjoint-set forest in which each tree is rooted at its smallest node."""

    def __init__(self, nodes: pa.ChunkedArray) -> None:
        self._names = pc.unique(nodes).sort()
        self._numbers = pc.index_in(nodes, self._names).to_numpy()
        self._roots = np.arange(len(self._names))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the nodes at each (`left`, `right`) pair of positions."""
        left = self._roots[self._numbers[left]]
        right = self._roots[self._numbers[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {
                "node": self._names.take(non_roots),
                "parent": self._names.take(self._roots[non_roots]),
            }
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node of the undirected (`node`, `parent`) edges to the root of its component.

    The root is the smallest node and has no row of its own. Edges are first contracted locally
    within each batch. Large-star and small-star steps (Kiveris et al., SoCC 2014) then flatten the
    graph in a number of iterations that is polylogarithmic in its size.
    """
    oriented_df = _orient_edges(edges_df, "node", "parent")
    components_df = checkpoint(
        oriented_df.mapInArrow(_contract_edges, oriented_df.schema)
    )
    while not _is_flat(components_df):
        components_df = checkpoint(_small_star(_large_star(components_df)))
    return components_df


def merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update a `connected_components` result with new edges between its roots.

    Only the new edges are flattened. All other nodes are remapped to their new root in one join.
    """
    merged_roots_df = connected_components(edges_df)
    joined_df = adaptive_join(
        components_df, merged_roots_df.toDF("parent", "lowest"), "parent", "left"
    )
    remapped_df = joined_df.select("node", coalesce("lowest", "parent").alias("parent"))
    return checkpoint(remapped_df.union(merged_roots_df))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        forest = UnionFind(pa.chunked_array([edges["node"], edges["parent"]]))
        positions = np.arange(edges.num_rows)
        forest.link(positions, positions + edges.num_rows)
        yield forest.links()


def _orient_edges(edges_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(left_col, right_col).alias("node"), least(
        left_col, right_col
    ).alias("parent")
    return (
        edges_df.filter(col(left_col) != col(right_col)).select(*endpoints).distinct()
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = adaptive_join(edges_df, min_parents_df, "parent", "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined_df = adaptive_join(edges_df, _min_parents(edges_df), "node")
    endpoints_df = joined_df.select(
        explode(array("node", "parent")).alias("end"), "lowest"
    )
    return _orient_edges(endpoints_df, "end", "lowest")


def _is_flat(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("uses")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("uses") > 1)).isEmpty()
