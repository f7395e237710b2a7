"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile
that one task multiplies, keeping k hits per query by partial selection. Each query's hit lists are
then tree-merged, so no task holds more than ``fan_in`` of them. Nothing is broadcast or collected,
and the full set of pairwise scores is never materialized as rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)
from pyspark.sql.types import IntegralType

from salestrata.llm.workers import distribute_library

_SCORES_PER_BATCH = 1 << 21
_BYTES_PER_COMPONENT = 8
# If the product of two norms is below this limit, every integer partial sum is exact in float64.
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_MAX = np.iinfo(np.int64).max


def is_finite(vector: Column | str) -> Column:
    """Return whether all components are finite numbers, or null for a null vector."""
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``dim`` columns."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


class _Shard:
    """Candidate vectors, sorted by id, that are scored against successive batches of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self._vectors = ids, vectors
        self._doubles = np.asarray(vectors, float)
        self._norms = np.linalg.norm(self._doubles, axis=1)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        products = np.asarray(queries, float) @ self._doubles.T
        if queries.dtype.kind == "f":
            return np.nan_to_num(products, copy=False)
        norms = np.linalg.norm(queries, axis=1)
        if norms.max() * self._norms.max() < _FLOAT64_EXACT_LIMIT:
            return products.astype(np.int64)
        inexact = np.outer(norms, self._norms) >= _FLOAT64_EXACT_LIMIT
        scores = np.where(inexact, 0, products).astype(np.int64)
        for row in np.flatnonzero(inexact.any(axis=1)):
            exact_scores = self._vectors[inexact[row]].astype(object) @ queries[
                row
            ].astype(object)
            scores[row, inexact[row]] = exact_scores.clip(-_INT64_MAX, _INT64_MAX)
        return scores


def _top_k_mask(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top k allowed scores, without sorting. Lower indices win ties."""
    if scores.shape[1] <= k:
        return allowed
    scores = np.where(allowed, scores, scores.min())
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = allowed & (scores >= kth_score)
    rows_over_k = np.flatnonzero(mask.sum(axis=1) > k)
    tied = mask[rows_over_k] & (scores[rows_over_k] == kth_score[rows_over_k])
    remaining_slots = k - (mask[rows_over_k] & ~tied).sum(axis=1, keepdims=True)
    mask[rows_over_k] &= ~tied | (tied.cumsum(axis=1) <= remaining_slots)
    return mask


def _search_tile(tile: pa.Table, k: int, dim: int, exclude_self: bool) -> pa.Table:
    """Return a hit list per query. Scores are negated so an ascending sort puts the best first."""
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    if not len(candidates):
        queries = candidates
    shard = _Shard(
        candidates["id"].to_numpy(), _to_padded_matrix(candidates["vector"], dim)
    )
    query_ids = queries["id"].to_numpy()
    vectors = _to_padded_matrix(queries["vector"], dim)
    counts = [[0]]
    neg_scores = [np.empty(0, vectors.dtype)]
    hit_ids = [shard.ids[:0]]
    batch_size = max(_SCORES_PER_BATCH // max(len(candidates), 1), 1)
    for start in range(0, len(queries), batch_size):
        scores = shard.scores(vectors[start : start + batch_size])
        allowed = (query_ids[start : start + batch_size, None] != shard.ids) | (
            not exclude_self
        )
        rows, columns = np.nonzero(_top_k_mask(scores, allowed, k))
        counts.append(np.bincount(rows, minlength=len(scores)))
        neg_scores.append(-scores[rows, columns])
        hit_ids.append(shard.ids[columns])
    hits = pa.StructArray.from_arrays(
        map(np.concatenate, (neg_scores, hit_ids)), ["negated", "vec_id"]
    )
    hit_lists = pa.ListArray.from_arrays(np.concatenate(counts).cumsum(), hits)
    return pa.table(
        {"query_id": query_ids, "shard": queries["shard"], "hits": hit_lists}
    )


def _build_tiles(
    queries: DataFrame, candidates: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    """Replicate each query to every shard and each candidate to every block."""

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("id", "vector"), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    query_rows = queries.withColumns(
        {"is_query": lit(True), "block": hash_to_bucket(n_blocks)}
    )
    candidate_rows = candidates.withColumns(
        {"is_query": lit(False), "shard": hash_to_bucket(n_shards)}
    )
    return query_rows.withColumn("shard", explode_buckets(n_shards)).unionByName(
        candidate_rows.withColumn("block", explode_buckets(n_blocks))
    )


def _tree_merge(hit_lists: DataFrame, n_shards: int, k: int, fan_in: int) -> DataFrame:
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    merged = hit_lists.groupBy(
        "query_id", floor(col("shard") / fan_in).alias("shard")
    ).agg(top_k)
    if n_shards <= fan_in:
        return merged
    return _tree_merge(merged, math.ceil(n_shards / fan_in), k, fan_in)


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    tile_bytes: int = 32 << 20,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Integer vectors give exact long scores, clamped
    on overflow; other types give doubles. Ranks start at 1 and ties go to the smaller id. A query
    gets fewer hits if there are fewer candidates, and never its own id if ``exclude_self`` is set.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter
    vectors are zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by
    id, keeping the minimum vector. Each task holds about ``tile_bytes`` of vectors.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    spark = queries.sparkSession
    distribute_library(spark)
    dtypes = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    sql_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return df.filter(col("vec_id").isNotNull() & is_finite("embedding")).select(
            col("vec_id").cast("long").alias("id"),
            col("embedding").cast(f"array<{sql_type}>").alias("vector"),
        )

    queries, candidates = select_valid_vectors(queries), select_valid_vectors(
        candidates
    )
    (query_count, query_dim), (candidate_count, candidate_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    dim = max(query_dim or 1, candidate_dim or 1)
    rows_per_side = max(tile_bytes // (2 * _BYTES_PER_COMPONENT * dim), 1)
    parallelism = spark.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(query_count / rows_per_side), 1)
    n_shards = max(
        math.ceil(candidate_count / rows_per_side), math.ceil(parallelism / n_blocks)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, dim, exclude_self)

    distinct_queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    tiles = _build_tiles(distinct_queries, candidates, n_blocks, n_shards)
    # Tiles are compute-heavy for their size, so partition them evenly and avoid coalescing.
    n_tasks = min(n_blocks * n_shards, 16 * parallelism)
    task_id = ((col("block").cast("long") * n_shards + col("shard")) % n_tasks).cast(
        "int"
    )
    partitioned = tiles.withColumn("task", task_id).repartitionById(n_tasks, "task")
    hit_lists = partitioned.groupBy("task", "block", "shard").applyInArrow(
        search_tile,
        f"query_id long, shard int, hits array<struct<negated:{sql_type}, vec_id:long>>",
    )
    hits = _tree_merge(hit_lists, n_shards, k, fan_in).select(
        "query_id", posexplode("hits")
    )
    return hits.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-col("col.negated")).alias("score"),
    )
