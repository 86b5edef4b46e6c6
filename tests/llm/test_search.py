"""Tests that KD-tree search matches a brute-force comparison of every query with every vector."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from skyledger.llm import jobs, kd_tree, statements
from skyledger.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, NO_NEIGHBOUR, KDTree
from skyledger.llm.search import quantize, top_k
from tests.llm import brute_force
from tests.llm.samples import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def squared_distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_job_matches_brute_force_and_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = sorted(connection.sql(statements.TOP_INNER_PRODUCTS_SQL).fetchall())
    vectors = {
        row["vec_id"]: brute_force.quantized(row["embedding"], 64)
        for row in table(sample_dir, "embeddings")
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert (
        collect_sorted_rows(jobs.best_inner_products(spark, sample_dir))
        == brute_force.top_k(queries, vectors, 20)
        == expected
    )


@pytest.mark.parametrize(
    ("metric", "score", "sign"),
    [(INNER_PRODUCT, math.sumprod, -1), (EUCLIDEAN, squared_distance, 1)],
)
def test_top_k_handles_many_shards_blocks_ties_and_skew(
    strained_spark, metric, score, sign
):
    points = np.random.default_rng(1).integers(-3, 4, (600, 3)).tolist()
    vectors = {
        vec_id - 300: [3, 3, 0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    df = strained_spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)

    result_df = top_k(
        df.where("vec_id % 10 = 0"),
        df,
        7,
        metric,
        shard_size=50,
        block_size=8,
        leaf_size=4,
    )

    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    assert collect_sorted_rows(result_df) == brute_force.top_k(
        queries, vectors, 7, score, sign
    )


def test_bounding_boxes_and_propagated_bound_prune_tree(monkeypatch):
    leaf_scans = []
    original_distances = kd_tree._distances
    monkeypatch.setattr(
        kd_tree,
        "_distances",
        lambda *args: leaf_scans.append(1) or original_distances(*args),
    )
    points = np.random.default_rng(2).integers(0, 1000, (4096, 2))
    tree = KDTree.build(np.arange(4096), points, leaf_size=8)
    query = np.array([[1100, 500]])

    nearest = tree.search(query, None, np.full((1, 2), NO_NEIGHBOUR), 3, EUCLIDEAN)
    assert (
        nearest[0, :, 0].tolist()
        == sorted(squared_distance(point, query[0]) for point in points)[:3]
    )
    assert 0 < len(leaf_scans) < 10

    leaf_scans.clear()
    tree.search(query, None, np.array([[100, 0]]), 3, EUCLIDEAN)
    assert not leaf_scans


def test_top_k_handles_invalid_duplicate_short_and_large_magnitude_vectors(spark):
    large = 2**29 + 1
    rows = [
        (1, [large, 1]),
        (1, [large, 1]),
        (1, [0, 0]),
        (2, [large]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [1, 1]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([*rows, (6, [2**33, 0])], VECTOR_SCHEMA),
        "rank",
        "shard",
        "query_id",
    )

    vectors = {1: [large, 1], 2: [large, 0], 3: [0, 0], 6: [2**33, 0]}
    assert collect_sorted_rows(top_k(df, df, 5)) == brute_force.top_k(
        vectors, vectors, 5
    )
    assert (
        collect_sorted_rows(top_k(df.limit(0), df, 5))
        == collect_sorted_rows(top_k(df, df.limit(0), 5))
        == []
    )


@pytest.mark.parametrize(
    ("metric", "score", "sign", "fitting"),
    [(INNER_PRODUCT, math.sumprod, -1, 4), (EUCLIDEAN, squared_distance, 1, 1)],
)
def test_scores_are_exact_within_int64_and_raise_on_overflow(
    spark, metric, score, sign, fitting
):
    vectors = {
        1: [2**62, 1 - 2**62],
        2: [2**31, 0],
        3: [-(2**63), 2**63 - 1],
        4: [2**59, 0],
        5: [-(2**62), 0],
    }
    vectors_df, query_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA)
        for rows in (list(vectors.items()), [(0, [5, 5])])
    )

    result_df = top_k(query_df, vectors_df, fitting, metric, leaf_size=2)
    assert collect_sorted_rows(result_df) == brute_force.top_k(
        {0: [5, 5]}, vectors, fitting, score, sign
    )
    with pytest.raises(
        PySparkException, match="query 0 and vector . does not fit 64 bits"
    ):
        top_k(query_df, vectors_df, fitting + 1, metric).collect()


@pytest.mark.parametrize("extreme", [-128, 128, -32_769])
def test_top_k_handles_components_at_integer_type_boundaries(spark, extreme):
    vectors = {1: [extreme, 127], 2: [extreme, extreme], 3: [1, -1]}
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    assert collect_sorted_rows(top_k(df, df, 2)) == brute_force.top_k(
        vectors, vectors, 2, math.sumprod, -1
    )


def test_quantize_rounds_down_nulls_non_finite_vectors_and_raises_on_overflow(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], [], [3e6]]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    expected = [[32, -1], None, None, None, None, [], [192_000_000]]
    assert [
        row[0] for row in df.select(quantize("embedding", 64)).collect()
    ] == expected
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        spark.sql("SELECT array(3e38) AS embedding").select(
            quantize("embedding", 64)
        ).collect()
