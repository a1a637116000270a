"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of each vector are quantised independently, and the pair of centroids identifies its
cell (Babenko and Lempitsky, "The Inverted Multi-Index", 2012). A query probes cells from a heap in
order of summed distance, and the entries in those cells are reranked by exact inner product.

Cells are laid out contiguously and split into equal-sized shards, so a cell with many duplicates
spans several shards. Each query is routed only to the shards containing its cells, and hot shards
are replicated across several query buckets (the `lane` column). A task holds at most one shard and
one bucket of queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from logtally.llm.arrays import sizes_to_offsets, expand_runs
from logtally.operators.spreading import Lookup
from logtally.session import materialize
from logtally.sources.tables import empty_table

_ENTRIES_PER_CELL = 32
_FEWEST_CENTROIDS, _MOST_CENTROIDS = 8, 1024
_KMEANS_ITERATIONS = 12
_SHARDS_PER_CORE, _SMALLEST_SHARD = 3, 128
_QUERIES_PER_BUCKET = 2**12
_BLOCK_ROWS = 256

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, cell int, score double"
_PROBE_SCHEMA = "shard bigint, query_id bigint, vector array<double>, cells array<int>"
_NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first (`front`) and second (`back`) vector halves, one per row."""

    front: np.ndarray
    back: np.ndarray

    @property
    def dimensions(self) -> int:
        return 2 * self.front.shape[1]

    def cells_of(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's cell id, which encodes its pair of nearest centroids."""
        front, back = np.hsplit(_to_matrix(vectors, self.dimensions), 2)
        cells = _assign_to_centroids(front, self.front) * len(
            self.back
        ) + _assign_to_centroids(back, self.back)
        return pa.array(cells, pa.int32())

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by ascending distance: the negated inner products of both halves."""
        front, back = np.split(query, 2)
        front_dists = -(self.front @ front)
        back_dists = -(self.back @ back)
        rows = np.argsort(front_dists).tolist()
        columns = np.argsort(back_dists).tolist()
        front_dists = front_dists[rows].tolist()
        back_dists = back_dists[columns].tolist()
        heap = [(front_dists[0] + back_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (front_dists[row + 1] + back_dists[0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (front_dists[row] + back_dists[column + 1], row, column + 1)
                )


@dataclass(frozen=True)
class MultiIndex:
    """The indexed `entries` (`vec_id`, `vector`, `cell`, `shard`) and their lookup metadata.

    The entries of cell c occupy positions `starts[c]` to `starts[c + 1]`, and each block of
    `shard_size` positions forms a shard.
    """

    codebooks: Codebooks
    starts: np.ndarray
    shard_size: int
    entries: DataFrame


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the `vec_id` and double-precision `vector` of each valid `embedding`.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros or contain a
    null or non-finite component. Duplicate ids keep their lexicographically smallest vector.
    Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return materialize(by_id.agg(F.min(vector).alias("vector")))


def build_index(
    vectors: DataFrame, sample_size: int = 2**15, shard_size: int = 2**13
) -> MultiIndex:
    """Index the output of `get_valid_vectors`, fitting centroids on at most `sample_size` vectors.

    Shards hold about `shard_size` entries, or fewer if cores would otherwise be idle.
    """
    n_vectors, max_dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    target_shards = (
        _SHARDS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    shard_size = min(shard_size, max(n_vectors // target_shards + 1, _SMALLEST_SHARD))
    id_hash = xxhash64("vec_id")
    sampled_df = vectors.filter(pmod(id_hash, lit(n_vectors // sample_size + 1)) == 0)
    sample = sampled_df.orderBy(id_hash).limit(sample_size).toArrow()["vector"]
    halves = np.hsplit(_to_matrix(sample, 2 * math.ceil((max_dimensions or 1) / 2)), 2)
    n_centroids = min(
        max(math.isqrt(n_vectors // _ENTRIES_PER_CELL), _FEWEST_CENTROIDS),
        _MOST_CENTROIDS,
    )
    codebooks = Codebooks(*(_fit_kmeans(half, n_centroids) for half in halves))

    def assign_cells(vector: pa.Array) -> pa.Array:
        return codebooks.cells_of(vector)

    encoded = materialize(
        vectors.withColumn("cell", arrow_udf(assign_cells, "int")("vector"))
    )
    # Safe to collect: there are at most _MOST_CENTROIDS squared cells, regardless of input size.
    cell_counts = encoded.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.front) * len(codebooks.back), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    starts = sizes_to_offsets(cell_sizes)
    layout = cell_counts.append_column(
        "start", pa.array(starts[cell_counts["cell"].to_numpy()])
    )
    position = col("start") + pmod(id_hash, "count")
    entries = encoded.join(
        broadcast(vectors.sparkSession.createDataFrame(layout)), "cell"
    ).select("vec_id", "vector", "cell", floor(position / shard_size).alias("shard"))
    return MultiIndex(codebooks, starts, shard_size, entries)


def tune_probe_depth(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
) -> int:
    """Estimate how many cells a query must probe to reach the target `recall` at `k`.

    Ground truth is computed by brute force over all entries for up to `sample_size` distinct
    queries.
    """
    distinct_queries = queries.groupBy("vector").agg(F.min("vec_id").alias("query_id"))
    sample = distinct_queries.orderBy(xxhash64("query_id")).limit(sample_size).toArrow()
    dimensions = index.codebooks.dimensions
    candidates = index.entries.mapInArrow(
        partial(_scan, sample, dimensions, k), _CANDIDATE_SCHEMA
    )
    ground_truth = _top_k(candidates, k).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    depths = [1]
    query_vectors = _to_matrix(sample["vector"], dimensions)
    for query_id, query in zip(sample["query_id"].to_numpy(), query_vectors):
        remaining_cells = cells[query_ids == query_id].tolist()
        for depth, cell in enumerate(index.codebooks.traverse(query), start=1):
            if not remaining_cells:
                break
            depths += [depth] * remaining_cells.count(cell)
            remaining_cells = [other for other in remaining_cells if other != cell]
    return int(np.quantile(depths, recall, method="higher"))


def search(
    index: MultiIndex, queries: DataFrame, k: int, depth: int | None = None
) -> DataFrame:
    """Return each query's approximate top `k` entries by inner product, excluding its own id.

    `queries` must come from `get_valid_vectors`. Each query probes `depth` cells (by default from
    `tune_probe_depth`), then continues until it has `k` candidates or runs out of cells. The result
    has `query_id`, a one-based `rank`, `vec_id` and the exact `score`, with ties broken by the
    smaller id. It is empty if either the index or `queries` is empty.
    """
    if not index.starts[-1]:
        return empty_table(queries.sparkSession, _NEIGHBOURS_SCHEMA)
    depth = depth or tune_probe_depth(index, queries, k)
    probe_fn = partial(
        _probe, index.codebooks, index.starts, index.shard_size, depth, k
    )
    probes = materialize(queries.mapInArrow(probe_fn, _PROBE_SCHEMA))
    bucket_counts = probes.groupBy("shard").agg(
        ceil(count("*") / _QUERIES_PER_BUCKET).alias("lanes")
    )
    bucket_lookup = Lookup(materialize(bucket_counts), ["shard"])
    query_bucket = pmod(xxhash64("query_id"), "lanes").alias("lane")
    all_buckets = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    salted_probes = bucket_lookup.join(probes, spread=col("query_id")).select(
        *probes.columns, query_bucket
    )
    replicated_entries = bucket_lookup.join(index.entries, spread=None).select(
        *index.entries.columns, all_buckets
    )
    dimensions = index.codebooks.dimensions

    def rerank(bucket: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_rerank(bucket, shard, dimensions, k)))

    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        replicated_entries.groupBy("shard", "lane")
    )
    return _top_k(cogrouped.applyInArrow(rerank, _CANDIDATE_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dimensions`.

    Truncating a longer query is safe because its extra components would be multiplied by zeros.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    rows, columns = expand_runs(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), max(dimensions, columns.max(initial=0) + 1)))
    matrix[rows, columns] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [(half_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` centroids to the distinct points, or return the origin if empty."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _probe(
    codebooks: Codebooks,
    starts: np.ndarray,
    shard_size: int,
    depth: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed shard, listing the cells to probe in that shard."""
    cell_sizes = np.diff(starts).tolist()
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch["vector"], codebooks.dimensions)):
            probed_cells, n_candidates = [], 0
            for step, cell in enumerate(codebooks.traverse(query)):
                if step >= depth and n_candidates > k:
                    break
                if cell_sizes[cell]:
                    probed_cells.append(cell)
                    n_candidates += cell_sizes[cell]
            cells = np.sort(np.array(probed_cells, np.int32))
            first_shard = starts[cells] // shard_size
            last_shard = (starts[cells + 1] - 1) // shard_size
            cell_idx, shard_offset = expand_runs(last_shard - first_shard + 1)
            shards, counts = np.unique(
                first_shard[cell_idx] + shard_offset, return_counts=True
            )
            query_rows = batch.take(np.full(len(shards), row))
            shard_cells = pa.ListArray.from_arrays(
                sizes_to_offsets(counts), cells[cell_idx]
            )
            columns = [shards, query_rows["vec_id"], query_rows["vector"], shard_cells]
            yield pa.record_batch(columns, ["shard", "query_id", "vector", "cells"])


def _rerank(
    bucket: pa.Table, shard: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Score each cell in a shard against the queries that probe it, yielding each query's top k."""
    shard = shard.sort_by("cell")
    vectors = _to_matrix(shard["vector"], dimensions)
    cells, cell_sizes = np.unique(shard["cell"].to_numpy(), return_counts=True)
    offsets = sizes_to_offsets(cell_sizes)
    for batch in bucket.combine_chunks().to_batches(_BLOCK_ROWS):
        queries = _to_matrix(batch["vector"], dimensions)
        is_probed = np.array(
            [np.isin(cells, probed.values.to_numpy()) for probed in batch["cells"]]
        )
        products = np.full((len(queries), len(vectors)), -np.inf)
        for query_mask, start, end in zip(is_probed.T, offsets, offsets[1:]):
            products[query_mask, start:end] = queries[query_mask] @ vectors[start:end].T
        yield _best(batch["query_id"].to_numpy(), queries, shard, vectors, products, k)


def _scan(
    sample: pa.Table, dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` entries in each batch for each sampled query, by brute force."""
    query_ids = sample["query_id"].to_numpy()
    queries = _to_matrix(sample["vector"], dimensions)
    for batch in batches:
        vectors = _to_matrix(batch["vector"], dimensions)
        yield _best(query_ids, queries, batch, vectors, queries @ vectors.T, k)


def _best(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    products: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top `k` entries, given `products` that are -inf for unprobed entries.

    Matrix multiplication may round identical vectors differently, so all candidates above or near
    the k-th score are rescored by summing in component order, which makes ties exact.
    """
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    products[query_ids[:, None] == ids] = -np.inf
    kth_score = np.partition(products, -k)[:, -k] if len(ids) > k else -np.inf
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    row, column = np.nonzero(
        (products >= (kth_score - tolerance)[:, None]) & (products > -np.inf)
    )
    scores = sum(left[row] * right[column] for left, right in zip(queries.T, vectors.T))
    order = np.lexsort((ids[column], -scores, row))
    top_k = order[expand_runs(np.bincount(row))[1] < k]
    columns = [
        query_ids[row[top_k]],
        ids[column[top_k]],
        cells[column[top_k]],
        scores[top_k],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "cell", "score"])
