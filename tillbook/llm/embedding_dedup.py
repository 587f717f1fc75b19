"""Near-duplicate embedding detection using E8 lattice LSH and cosine similarity verification."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    xxhash64,
)

from tillbook.llm.arrays import pack_lists
from tillbook.llm.frames import deduplicate_by_id, workspace
from tillbook.llm.lattice_hash import LatticeHash
from tillbook.llm.tiles import (
    BLOCK_ROWS,
    iter_index_pair_batches,
    map_tiles,
    assign_tiles,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import force_reshuffle
from tillbook.operators.rows import union_all
from tillbook.sources.scratch import materialize, materialize_with_count

# Batch the hash tables to bound disk usage: the cell keys for all tables take more space than the
# vectors, and larger corpora need more tables.
_TABLES_PER_BATCH = 2


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors with the same `label` whose `embedding` cosine similarity meets `threshold`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability `recall`, more similar pairs with higher probability, and exact duplicates always.
    Exact duplicates are hashed once. Skewed cells are split into tiles that return link counts and
    a spanning forest instead of all pairs. Hash tables are searched in batches, so disk usage does
    not grow with the number of tables.

    Returns one row per vector: vec_id, n_links (number of direct links), component_id (the minimum
    vec_id in its connected component) and kept (whether vec_id equals component_id). A vector has
    no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows with a null vec_id are dropped,
    and duplicate IDs keep the greatest vector. Other columns are ignored. Empty input returns an
    empty result.
    """
    with workspace(vectors.sparkSession) as save_result:
        records = vectors.select(col("vec_id").cast("long"), "embedding", "label")
        records = deduplicate_by_id(records, "vec_id", "embedding")
        dedup_keys = ["label", "embedding"]
        valid_df = records.filter(
            isnotnull("label") & _is_finite_nonzero(col("embedding"))
        )
        nodes = valid_df.groupBy(dedup_keys).agg(F.min("vec_id"), count("*"))
        nodes, num_nodes = materialize_with_count(
            nodes.toDF(*dedup_keys, "node", "copies")
        )

        lsh = LatticeHash.tuned(num_nodes, threshold, recall, seed)
        edges = union_all(
            _links(
                nodes,
                lsh,
                slice(start, start + _TABLES_PER_BATCH),
                threshold,
                block_rows,
            )
            for start in range(0, lsh.tables, _TABLES_PER_BATCH)
        )
        components = connected_components(edges.select("node", "linked_to"))
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes.select("node", "copies").join(degrees, "node", "left")
        node_stats = materialize(node_stats.join(components, "node", "left"))

        id_to_node = records.join(
            nodes.filter("copies > 1").drop("copies"), dedup_keys, "left"
        )
        id_to_node = id_to_node.select(
            "vec_id", coalesce("node", "vec_id").alias("node")
        )
        link_count = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        component_id = coalesce("component", "node")
        result = id_to_node.join(node_stats, "node", "left").select(
            "vec_id",
            link_count.alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
        return save_result(result)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _links(
    nodes: DataFrame, lsh: LatticeHash, tables: slice, threshold: float, block_rows: int
) -> DataFrame:
    """Return partial link counts (`links`) and spanning forest edges (`node`, `linked_to`)."""

    def verify_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [_verify_pairs_in_tiles(batch, lsh, threshold)]

    with workspace(nodes.sparkSession) as save_result:
        tiles = assign_tiles(
            _meetings(nodes, lsh, tables), "cell", ["node"], block_rows
        )
        tiles = tiles.join(nodes.drop("label").hint("merge"), "node")
        return save_result(
            map_tiles(tiles, verify_batch, "node long, links long, linked_to long")
        )


def _meetings(nodes: DataFrame, lsh: LatticeHash, tables: slice) -> DataFrame:
    """Return the probes that form a candidate pair and so need their vector for verification.

    A pair forms when a query node (`asks`) probes the home cell of an indexed node (`answers`)
    with a higher ID.
    """

    def join_cell_bound(
        df: DataFrame, other_df: DataFrame, bound_expr: Column
    ) -> DataFrame:
        cell_bounds = other_df.groupBy("cell").agg(bound_expr.alias("other"))
        return df.join(force_reshuffle(cell_bounds).hint("merge"), "cell")

    with workspace(nodes.sparkSession) as save_result:
        probes = _generate_probes(nodes, lsh, tables)
        homes = probes.filter("at_home")
        queries = materialize(
            join_cell_bound(probes, homes, F.max("node")).filter("node < other")
        )
        indexed = join_cell_bound(homes, queries, F.min("node")).filter("node > other")
        is_query = col("node") < col("other")
        role_cols = [is_query.alias("asks"), (~is_query).alias("answers")]
        return save_result(
            queries.union(indexed).select("node", "cell", "table", *role_cols)
        )


def _generate_probes(nodes: DataFrame, lsh: LatticeHash, tables: slice) -> DataFrame:
    """Return one row per `node`, `table` and probed `cell`; `at_home` flags the home cell."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = lsh.cells(_to_scaled_matrix(batch["embedding"]), tables)
            cell_lists = pack_lists(
                cells.ravel(), np.arange(len(batch) + 1) * cells[0].size
            )
            yield batch.drop_columns("embedding").append_column("cells", cell_lists)

    blocking_key = xxhash64("label", size("embedding")).alias("scope")
    hashed = nodes.select("node", blocking_key, "embedding")
    hashed = materialize(
        hashed.mapInArrow(hash_batches, "node long, scope long, cells array<long>")
    )
    return hashed.select(
        "node", "scope", posexplode("cells").alias("at", "point")
    ).select(
        "node",
        xxhash64("scope", "point").alias("cell"),
        (tables.start + floor(col("at") / lsh.cells_per_table)).alias("table"),
        (col("at") % lsh.cells_per_table == 0).alias("at_home"),
    )


def _verify_pairs_in_tiles(
    batch: pa.RecordBatch, lsh: LatticeHash, threshold: float
) -> pa.RecordBatch:
    """Verify each query node against the indexed nodes with higher IDs in the same tile.

    A pair may collide in several hash tables, so it is counted only in the first.
    """
    nodes, first_rows, node_idx = np.unique(batch["node"].to_numpy(), True, True)
    vectors = _to_scaled_matrix(batch["embedding"].take(first_rows))
    norms = np.linalg.norm(vectors, axis=1)
    copy_counts = batch["copies"].to_numpy()[first_rows]
    tiles = batch["tile"].to_numpy()
    tables = batch["table"].to_numpy()
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    queries = np.flatnonzero(is_query)
    indexed = np.flatnonzero(~is_query)
    bounds = (
        np.searchsorted(tiles[indexed], tiles[queries], side)
        for side in ("left", "right")
    )

    cells = np.zeros((len(nodes), lsh.tables, lsh.cells_per_table), np.int64)
    is_hashed = np.zeros(len(nodes), bool)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for i, j in iter_index_pair_batches(*bounds):
        pairs = np.stack((node_idx[queries[i]], node_idx[indexed[j]], queries[i]))
        low, high, _ = pairs = pairs[:, pairs[0] < pairs[1]]
        cosines = _compute_dot_products(vectors, low, high) / (norms[low] * norms[high])
        low, high, row_idx = pairs[:, cosines >= threshold]

        to_hash = np.flatnonzero(
            np.bincount(np.append(low, high), minlength=len(nodes)) * ~is_hashed
        )
        cells[to_hash], is_hashed[to_hash] = lsh.cells(vectors[to_hash]), True
        collisions = (cells[low] == cells[high, :, :1]).any(axis=2)
        is_first_collision = collisions.argmax(axis=1) == tables[row_idx]
        low = low[is_first_collision]
        high = high[is_first_collision]
        np.add.at(link_counts, low, copy_counts[high])
        np.add.at(link_counts, high, copy_counts[low])
        roots = _merge_components(roots, low, high)
    edges = pa.record_batch(
        {"node": nodes, "links": link_counts, "linked_to": nodes[roots]}
    )
    return edges.filter(link_counts > 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling each row by a power of two to magnitude ~1."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs, in column chunks to bound temporary memory."""
    chunks = np.array_split(vectors, -(-vectors.shape[1] // 64), axis=1)
    return sum(np.einsum("ij,ij->i", chunk[left], chunk[right]) for chunk in chunks)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the pairs using union-find and return the minimum index in each node's component."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
