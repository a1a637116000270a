import math

import numpy as np
import pyarrow as pa

from logtally.llm.neighbours import (
    Codebooks,
    build_index,
    tune_probe_depth,
    search,
    get_valid_vectors,
)
from logtally.llm.queries import nearest_neighbours
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return get_valid_vectors(with_conflicting_columns(spark.createDataFrame(table)))


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    def to_scored_pairs(rows):
        return {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}

    return len(to_scored_pairs(actual) & to_scored_pairs(expected)) / len(expected)


def test_traverse_yields_all_cells_by_ascending_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(codebooks.front @ query[:3], codebooks.back @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_recall_on_sample(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    result = nearest_neighbours(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = collect_sorted(result)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_need_low_probe_depth_for_held_out_queries(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    points += 0.2 * rng.normal(size=points.shape)
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors = make_vectors_df(spark, rows)
    index = build_index(vectors, sample_size=2000, shard_size=500)
    depth = tune_probe_depth(index, vectors.filter("vec_id >= 200"), k=10)
    assert index.entries.count() == len(rows)
    assert depth < len(index.starts) / 4
    actual = collect_sorted(
        search(index, vectors.filter("vec_id < 200"), k=10, depth=depth)
    )
    assert recall(actual, brute_force_knn(rows, range(200), 10)) >= 0.9


def test_duplicate_vectors_spread_across_shards_and_ties_break_by_smallest_id(
    any_spark,
):
    rng = np.random.default_rng(3)
    duplicate = rng.normal(size=9).tolist()
    rows = [
        (n, duplicate if n % 2 else rng.normal(size=9).tolist()) for n in range(600)
    ]
    vectors = make_vectors_df(any_spark, rows)
    index = build_index(vectors, shard_size=50)
    assert (
        max(size for _, size in collect_sorted(index.entries.groupBy("shard").count()))
        < 100
    )
    result = search(index, vectors.filter("vec_id < 12"), k=7, depth=len(index.starts))
    assert collect_sorted(result) == brute_force_knn(rows, range(12), 7)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, -1.0, 5.0]),
        (None, [9.0]),
    ]
    vectors = make_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    result = search(
        build_index(vectors), vectors.filter("vec_id % 10 = 0"), k=20, depth=1
    )
    assert collect_sorted(result) == [(0, 1, 1, 3.0), (0, 2, 2, -3.0)]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    for entries, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert collect_sorted(search(build_index(entries), queries, k=3)) == []
