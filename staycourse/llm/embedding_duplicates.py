"""Near-duplicate detection for embeddings: link same-label vectors whose cosine similarity meets a threshold.

Each distinct vector is assigned to its nearest multi-index cell and also probes the next nearest cells.
A cell's query vectors are compared with its indexed vectors in bounded-size tiles, where a matrix product
gives exact cosine similarities. A tile emits each vector's link count and one edge to its component
rather than all pairs. Identical vectors are deduplicated first, and links within a dense cluster
(`crowd`) are counted without comparisons, so neither kind of large group causes quadratic work.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import find, list_array_to_matrix, matrix_to_list_array
from staycourse.llm.components import connected_components
from staycourse.llm.multi_index import Crowds, MultiIndex, normalize_rows
from staycourse.llm.runtime import hash_sample, map_batches, map_groups
from staycourse.operators.joins import DimensionTable, join_by_key
from staycourse.sources.workspace import staged

TILE_SIDE = 1024

_IS_VALID_VECTOR = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    rows_per_cell: int = 128,
    max_sample_rows: int = 16_384,
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the component's minimum id) and `kept`.

    `vectors` must have `vec_id`, `embedding` and `label`. Pairs below `threshold` are never linked.
    Recall is about `target_recall` at the threshold and higher for more similar pairs. The codebooks
    are fitted on at most `max_sample_rows` vectors, but every vector is indexed.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null
    or non-finite element. Vectors of different dimensions are never linked. Rows are deduplicated by
    id, with conflicts resolved by hash. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    keyed = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "concat(size(embedding), ':', string(label)) AS pool",
        f"if({_IS_VALID_VECTOR}, concat(xxhash64(label, embedding), ':', xxhash64(embedding, label)), NULL) AS digest",
    )
    digests = staged(keyed.groupBy("vec_id").agg(F.max("digest").alias("digest")))
    copy_counts = (
        digests.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    distinct = staged(
        copy_counts.join(
            keyed.drop("vec_id").dropna().dropDuplicates(["digest"]), "digest"
        )
    )

    index, clusters = _fit_index_and_clusters(
        distinct, threshold, target_recall, rows_per_cell, max_sample_rows
    )
    assigned = staged(_assign_cells_and_clusters(distinct, index, clusters))
    tiled = _assign_tiles(assigned).join(
        assigned.select("id", "copies", "cells", "embedding"), "id"
    )
    tile_edges = map_groups(
        tiled,
        "tile",
        partial(_compare_tile, threshold=threshold),
        "a long, b long, n_links long",
    )
    edges = staged(tile_edges.unionByName(_link_within_clusters(assigned)))

    link_counts = edges.groupBy(F.col("a").alias("id")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(edges.select("a", "b")).toDF("id", "component_id")
    linked = (
        distinct.select("digest", "id", "copies")
        .join(link_counts, "id", "left")
        .join(components, "id", "left")
    )
    return join_by_key(digests, "digest", DimensionTable(linked)).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, id, vec_id) AS component_id",
        "vec_id = coalesce(component_id, id, vec_id) AS kept",
    )


def _fit_index_and_clusters(
    distinct: DataFrame,
    threshold: float,
    target_recall: float,
    rows_per_cell: int,
    max_sample_rows: int,
) -> tuple[MultiIndex, Crowds]:
    (max_pool_size,) = distinct.groupBy("pool").count().agg(F.max("count")).first()
    sample_table = hash_sample(
        distinct.select("id", "embedding"), "id", max_sample_rows
    ).toArrow()
    embeddings = (
        sample_table["embedding"].to_numpy() if len(sample_table) else [np.ones(2)]
    )
    ((most_common_dim, _),) = Counter(map(len, embeddings)).most_common(1)
    sample = normalize_rows(
        np.array(
            [embedding for embedding in embeddings if len(embedding) == most_common_dim]
        )
    )
    n_cells = (max_pool_size or 1) / rows_per_cell
    return MultiIndex.fit(sample, n_cells, threshold, target_recall), Crowds.fit(
        sample, threshold
    )


def _assign_cells_and_clusters(
    distinct: DataFrame, index: MultiIndex, clusters: Crowds
) -> DataFrame:
    """Add the `cells` to probe, starting with the vector's own cell, and its cluster id, `crowd`.

    A vector whose dimension differs from the index is truncated or zero-padded for cell assignment
    only, and is not assigned to a cluster.
    """
    dim = index.n_dimensions
    vectors = distinct.select("id", "copies", "pool", "embedding")

    def assign_batch(batch: pa.RecordBatch) -> dict:
        unit_vectors = normalize_rows(list_array_to_matrix(batch["direction"]))
        cluster_ids = clusters.of(unit_vectors) * (
            batch["embedding"].value_lengths().to_numpy() == dim
        )
        cells = matrix_to_list_array(index.nearest_cells(unit_vectors))
        return {name: batch[name] for name in batch.column_names} | {
            "cells": cells,
            "crowd": cluster_ids,
        }

    resized = F.expr(
        f"slice(CAST(embedding AS array<double>) || array_repeat(0D, {dim}), 1, {dim})"
    )
    schema = vectors.selectExpr(
        "*", "CAST(NULL AS array<long>) AS cells", "CAST(NULL AS long) AS crowd"
    ).schema
    return map_batches(vectors.withColumn("direction", resized), assign_batch, schema)


def _assign_tiles(assigned: DataFrame) -> DataFrame:
    """Assign each vector to its tiles, as either an indexed vector (`resident`) or a query.

    A group (`party`) holds either the indexed vectors or the queries for one cell and cluster. Groups
    are split into chunks, and a tile pairs an indexed chunk with a query chunk, unless both are in the
    same cluster. A group is paired with at most one group per cluster, so its `meetings` list stays small.
    """
    queries = assigned.selectExpr(
        "id", "pool", "crowd", "false AS resident", "explode(cells) AS cell"
    )
    indexed = assigned.selectExpr(
        "id", "pool", "crowd", "true AS resident", "cells[0] AS cell"
    )
    members = queries.union(indexed).withColumn(
        "party", F.concat_ws(":", "resident", "crowd", "cell", "pool")
    )
    n_chunks = F.ceil(F.count("*") / TILE_SIDE).alias("n_chunks")
    groups = staged(
        members.groupBy("party", "pool", "cell", "crowd", "resident").agg(n_chunks)
    )

    group_pairs = (
        groups.filter("resident")
        .alias("r")
        .join(groups.filter("NOT resident").alias("v"), ["pool", "cell"])
    )
    pair_sides = group_pairs.filter("r.crowd = 0 OR r.crowd != v.crowd").selectExpr(
        "concat(v.crowd, ':', r.party) AS meeting",
        "stack(2, r.party, r.n_chunks, v.n_chunks, v.party, v.n_chunks, r.n_chunks) AS (party, n_own, n_other)",
    )
    pairs_by_group = pair_sides.groupBy("party").agg(
        F.expr("collect_list(struct(meeting, n_own, n_other)) AS meetings")
    )
    joined = join_by_key(
        members.select("id", "resident", "party"),
        "party",
        DimensionTable(staged(pairs_by_group), "inner"),
    )
    chunks = joined.selectExpr("id", "resident", "inline(meetings)").selectExpr(
        "*",
        "pmod(xxhash64(id, 1), n_own) AS own",
        "explode(sequence(0, n_other - 1)) AS other",
    )
    tile_expr = "concat_ws(':', if(resident, own, other), if(resident, other, own), meeting) AS tile"
    return chunks.selectExpr("id", "resident", tile_expr)


def _compare_tile(tile: pa.Table, threshold: float) -> dict:
    """Count the links owned by this tile and map each linked vector to its tile-local component.

    Each link is owned by exactly one tile. A same-cell pair is compared twice and is counted where the
    query has the smaller id. A cross-cell pair compared in both cells is counted in the higher-numbered one.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    cells = list_array_to_matrix(tile["cells"])
    unit_vectors = normalize_rows(list_array_to_matrix(tile["embedding"]))
    is_indexed = tile["resident"].to_numpy()
    query_rows = np.flatnonzero(~is_indexed)
    indexed_rows = np.flatnonzero(is_indexed)
    rows, columns = np.nonzero(
        unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= threshold
    )
    query = query_rows[rows]
    neighbor = indexed_rows[columns]

    query_cell = cells[query, 0]
    tile_cell = cells[neighbor, 0]
    n_cells = cells.max() + 1
    probe_keys = np.sort(
        (indexed_rows[:, None] * n_cells + cells[indexed_rows]).ravel()
    )
    is_mutual = find(probe_keys, neighbor * n_cells + query_cell) >= 0
    is_owned = np.where(
        query_cell == tile_cell,
        ids[query] < ids[neighbor],
        (query_cell < tile_cell) | ~is_mutual,
    )
    query = query[is_owned]
    neighbor = neighbor[is_owned]

    nodes, endpoints = np.unique(
        ids[np.concatenate([query, neighbor])], return_inverse=True
    )
    n_links = np.bincount(
        endpoints, copies[np.concatenate([neighbor, query])], len(nodes)
    )
    return {
        "a": nodes,
        "b": nodes[_local_connected_components(*np.split(endpoints, 2), len(nodes))],
        "n_links": n_links.astype(int),
    }


def _local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    component_ids = np.arange(n_nodes)
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
        np.minimum.at(component_ids, dst, component_ids[src])
        component_ids = component_ids[component_ids]
    return component_ids


def _link_within_clusters(assigned: DataFrame) -> DataFrame:
    members = assigned.filter("crowd > 0").select(
        "id", "copies", F.concat_ws(":", "crowd", "pool").alias("crowd")
    )
    clusters = members.groupBy("crowd").agg(
        F.min("id").alias("b"), F.sum("copies").alias("size")
    )
    return join_by_key(members, "crowd", DimensionTable(staged(clusters))).selectExpr(
        "id AS a", "b", "size - copies AS n_links"
    )
