"""Exact top-k inner product search with term-at-a-time scoring.

Queries are partitioned into blocks and the corpus into shards. Each task handles one block and one
shard, so nothing is broadcast and the cross join is never materialised. The task builds an inverted
index of its shard. For each tile of queries it iterates over their terms, accumulates the weighted
postings in a dense score array, and selects the top scores with a partial sort. A final shuffle
merges the per-shard results.

Vectors are sparse: an ``id``, with arrays of ``terms`` and integer ``weights``. An empty vector
scores 0 against everything. Ties go to the smaller id. Rows with a null id or array are dropped,
and rows are deduplicated by id, keeping the vector that sorts first. Scores are clamped to the
range of a long. Other columns are ignored, and the result is empty if either input is empty.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.batches import concat_ranges, run_start_mask
from linkflow.operators.columns import with_column_computed_once
from linkflow.operators.ranking import best_per, top_n_per_group
from linkflow.runtime import materialise

# A tile with this many scores fits in the CPU cache.
TILE_SCORES = 1 << 17
# Beyond this many (block, shard) pairs, a task processes several sequentially.
MAX_TASKS = 100_000
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class BlockConfig:
    """Approximate per-task limits on the number of corpus and query postings."""

    shard_postings: int = 2_000_000
    query_postings: int = 200_000


def quantise_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse ones with weights ``floor(scale * x)``, omitting zeros.

    Each component's index becomes its term. Vectors that are null or contain a null or non-finite
    component are dropped.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    dense = F.transform(vector, lambda x: F.floor(x * scale))
    vectors = df.where(is_finite).select(
        F.col(id_column).alias("id"), dense.alias("dense")
    )
    terms = F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    return with_column_computed_once(vectors, "dense").select(
        "id",
        F.array_compact(terms).alias("terms"),
        F.array_remove("dense", 0).alias("weights"),
    )


@dataclass(frozen=True)
class Postings:
    """An inverted index. The postings for ``terms[n]`` are at ``offsets[n]:offsets[n + 1]``."""

    terms: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table, dtype: type) -> "Postings":
        """Build the inverted index, summing the weights of duplicate terms within a vector."""
        row = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
        )
        term, weight = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
        )
        order = np.argsort(term, kind="stable")
        term = term[order]
        row = row[order]
        weight = weight[order].astype(dtype)
        pair_starts = np.flatnonzero(run_start_mask(term) | run_start_mask(row))
        term = term[pair_starts]
        row = row[pair_starts]
        weight = np.add.reduceat(weight, pair_starts, dtype=dtype)
        term_starts = np.flatnonzero(run_start_mask(term))
        return cls(term[term_starts], np.append(term_starts, len(term)), row, weight)

    def of_term(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[term_idx], self.offsets[term_idx + 1])
        return self.row[span], self.weight[span]

    def column(self, term_idx: int, num_rows: int) -> np.ndarray:
        """Return one term's weight in every vector as a dense array, including zeros."""
        column = np.zeros(num_rows, self.weight.dtype)
        row, weight = self.of_term(term_idx)
        column[row] = weight
        return column


def _score_dtype(queries: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest integer type in which no score can overflow."""

    def max_abs_weight(vectors: pa.Table) -> float:
        return np.abs(pc.list_flatten(vectors["weights"]).to_numpy().astype(float)).max(
            initial=1
        )

    def max_length(vectors: pa.Table) -> int:
        return max(pc.max(pc.list_value_length(vectors["terms"])).as_py(), 1)

    upper_bound = (
        max_abs_weight(queries)
        * max_abs_weight(shard)
        * max_length(queries)
        * max_length(shard)
    )
    return (
        np.int32 if upper_bound < 2**30 else np.int64 if upper_bound < 2**62 else object
    )


def _accumulate_scores(
    tile: Postings,
    index: Postings,
    dense_columns: dict[int, np.ndarray],
    scores: np.ndarray,
) -> None:
    _, tile_indices, shard_indices = np.intersect1d(
        tile.terms, index.terms, True, return_indices=True
    )
    for tile_term_idx, shard_term_idx in zip(tile_indices, shard_indices):
        if shard_term_idx in dense_columns:
            scores += np.multiply.outer(
                tile.column(tile_term_idx, len(scores)), dense_columns[shard_term_idx]
            )
        else:
            (query, query_weight), (row, weight) = tile.of_term(
                tile_term_idx
            ), index.of_term(shard_term_idx)
            scores[np.ix_(query, row)] += np.multiply.outer(query_weight, weight)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores. Ties go to the lower column."""
    kth = max(scores.shape[1] - k, 0)
    row, column = np.nonzero(scores >= np.partition(scores, kth)[:, [kth]])
    order = np.lexsort([-scores[row, column], row])
    candidate_counts = np.bincount(row)
    top_idx = order[
        concat_ranges(np.zeros_like(candidate_counts), candidate_counts) < k
    ]
    return row[top_idx], column[top_idx]


def search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return ``query_id``, ``id`` and ``score`` for each query's top ``k`` vectors in the shard."""
    column_names = ["query_id", "id", "score"]
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        shard, dtype = shard.sort_by("id"), _score_dtype(queries, shard)
        ids = shard["id"].to_numpy()
        index = Postings.of(shard, dtype)
        # Frequent terms are faster to accumulate as dense columns than as posting lists.
        frequent_idx = np.flatnonzero(np.diff(index.offsets) * 8 >= len(ids))
        dense_columns = {
            term_idx: index.column(term_idx, len(ids)) for term_idx in frequent_idx
        }
        tile_size = max(TILE_SCORES // len(ids), 1)
        for tile in (
            queries.slice(offset, tile_size)
            for offset in range(0, len(queries), tile_size)
        ):
            scores = np.zeros((len(tile), len(ids)), dtype)
            _accumulate_scores(Postings.of(tile, dtype), index, dense_columns, scores)
            if dtype is object:
                scores = scores.clip(-_LONG.max, _LONG.max).astype(np.int64)
            row, column = _best(scores, k)
            results.append(
                np.stack([tile["id"].to_numpy()[row], ids[column], scores[row, column]])
            )
    return pa.table(list(np.hstack(results)), column_names)


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and their posting count (at least one each)."""
    terms, weights = (
        F.col(name).cast("array<long>").alias(name) for name in ("terms", "weights")
    )
    vectors = vectors.select(F.col("id").cast("long"), terms, weights)
    has_no_nulls = F.forall(
        F.concat("terms", "weights"), lambda value: value.isNotNull()
    )
    is_valid = (
        F.col("id").isNotNull() & has_no_nulls & (F.size("terms") == F.size("weights"))
    )
    deduplicated = materialise(best_per(vectors.where(is_valid), ["id"], []))
    return deduplicated, deduplicated.agg(F.sum(F.size("terms") + 1)).first()[0] or 1


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for each query's top ``k``."""
    (queries, query_postings), (corpus, corpus_postings) = _materialize_vectors(
        queries
    ), _materialize_vectors(corpus)
    num_shards = ceil(corpus_postings / blocking.shard_postings)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(query_postings / blocking.query_postings), ceil(parallelism / num_shards)
    )

    def partition_and_replicate(
        vectors: DataFrame,
        partition_column: str,
        num_partitions: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        return vectors.select(
            "*",
            F.lit(partition_column == "block").alias("is_query"),
            F.pmod(F.hash("id"), F.lit(num_partitions)).alias(partition_column),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
                replica_column
            ),
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        is_query = cell["is_query"]
        return search_shard(
            cell.filter(is_query), cell.filter(pc.invert(is_query)), k + exclude_own_id
        )

    candidates = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .unionByName(
            partition_and_replicate(corpus, "shard", num_shards, "block", num_blocks)
        )
        .withColumn("cell", F.col("block") * num_shards + F.col("shard"))
        .repartitionById(min(num_blocks * num_shards, MAX_TASKS), "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, "query_id long, id long, score long")
    )
    if exclude_own_id:
        candidates = candidates.where("id <> query_id")
    ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "id", "score")
