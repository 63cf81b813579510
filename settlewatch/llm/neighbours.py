"""Approximate maximum inner product search over a sharded graph index.

Rows are hash-partitioned into shards of bounded size, so dense regions do not cause skew. Each
shard has its own graph. Every query block searches every shard, and Spark keeps the top-k results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.llm import arrays
from settlewatch.llm.graph import NO_NODE, Graph, GraphSettings
from settlewatch.llm.tasks import ship_package
from settlewatch.sources.scratch import materialize

SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
BEAM = 96

_NODES = "length int, shard int, node int, ids array<long>, vector array<double>, edges array<int>, entry boolean"
_HITS = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Index every valid ``vec_id`` and ``embedding`` row, returning a materialised table with one row per node.

    A row is invalid if its id or vector is null, or the vector is zero or has a null or non-finite
    component. Rows are deduplicated, and identical vectors within a shard share a node.
    """
    ship_package(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)

    def build_shard(table: pa.Table) -> pa.Table:
        table, shard_id = table.sort_by("vec_id"), table["shard"][0]
        points, inverse = np.unique(
            _lists_to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        graph = Graph.build(points, settings, shard_id.as_py())
        ids = table["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
        nodes = np.arange(len(points), dtype=np.int32)
        return pa.table(
            {
                "length": pa.repeat(table["length"][0], len(points)),
                "shard": pa.repeat(shard_id, len(points)),
                "node": nodes,
                "ids": arrays.to_lists(
                    ids, arrays.lengths_to_offsets(np.bincount(inverse))
                ),
                "vector": _matrix_to_lists(points),
                "edges": _matrix_to_lists(graph.edges.astype(np.int32)),
                "entry": np.isin(nodes, graph.entries),
            }
        )

    # Shards are small but compute-heavy, so give each its own task.
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartitionById(num_shards, "shard")
    return materialize(
        sharded.groupBy("length", "shard").applyInArrow(build_shard, _NODES)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = BEAM,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches found per valid query.

    The score is the double-precision inner product of the original vectors, with ties broken by the
    smaller id. Candidates must have the same dimension as the query and a different id.
    Queries with the same id share one ranking.
    """
    ship_package(queries.sparkSession)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    replicated_queries = (
        _filter_valid_vectors(queries)
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
    )
    group_keys = ("length", "shard", "block")
    cogrouped = (
        index.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy(*group_keys)
        .cogroup(replicated_queries.groupBy(*group_keys))
    )
    hits = cogrouped.applyInArrow(
        lambda nodes, block: _search_shard(nodes, block, k, max(beam, k + 1)), _HITS
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(nodes) or not len(queries):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    nodes = nodes.sort_by("node")
    points = _lists_to_matrix(nodes["vector"])
    query_vectors = _lists_to_matrix(queries["vector"])
    graph = Graph(
        points,
        _lists_to_matrix(nodes["edges"]),
        np.flatnonzero(nodes["entry"].to_numpy()),
    )
    candidates = graph.search(query_vectors, beam)

    # Sum in component order so that identical vectors get identical scores in every shard.
    scores = sum(
        component[candidates] * weight[:, None]
        for component, weight in zip(points.T, query_vectors.T)
    )
    query_idx, beam_idx = np.nonzero(candidates != NO_NODE)
    ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1).take(
        candidates[query_idx, beam_idx]
    )
    parent_idx = pc.list_parent_indices(ids).to_numpy()
    query_ids = queries["vec_id"].to_numpy()[query_idx[parent_idx]]
    hits = pa.table(
        {
            "query_id": query_ids,
            "vec_id": ids.flatten(),
            "score": scores[query_idx, beam_idx][parent_idx],
        }
    )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    hits = hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"])).sort_by(
        sort_keys
    )
    _, counts = np.unique(hits["query_id"].to_numpy(), return_counts=True)
    return hits.filter(arrays.positions_in_row(arrays.lengths_to_offsets(counts)) < k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return valid_vectors.distinct().withColumn("length", F.size("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
