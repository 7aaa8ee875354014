"""Test the recall and exact scores of one-bit quantised nearest-neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from heliolake.llm import neighbours, queries
from heliolake.session import create_small_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    results: list, vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> float:
    """Return recall@k, asserting that scores are exact and results are ranked by descending score."""
    hits = 0
    for query_id in query_ids:
        exact_scores = {
            vec_id: vector @ vectors[query_id]
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: -row.score,
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert [row.score for row in top_k] == pytest.approx(
            [exact_scores[row.vec_id] for row in top_k], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in top_k}
            & set(sorted(exact_scores, key=exact_scores.get)[-k:])
        )
    return hits / (k * len(query_ids))


@pytest.fixture(scope="module")
def uneven() -> np.ndarray:
    rng = np.random.default_rng(1)
    return (rng.normal(size=(1500, 48)) + 0.3) * rng.lognormal(0, 0.4, size=(1500, 1))


def test_recall_across_blocks_with_varying_vector_norms(strained, uneven):
    vectors_df = create_small_dataframe(
        strained, list(enumerate(uneven.tolist())), VECTOR_SCHEMA
    )
    index = neighbours.build_index(vectors_df)
    results = neighbours.search(
        index, vectors_df.where("vec_id % 3 = 0"), k=5, block_values=48 * 300
    ).collect()
    assert recall(results, dict(enumerate(uneven)), list(range(0, 1500, 3)), 5) > 0.99


def test_error_bounds_hold_and_prune_most_vectors(spark, uneven):
    index = neighbours.build_index(
        create_small_dataframe(spark, list(enumerate(uneven.tolist())), VECTOR_SCHEMA)
    )
    entries = index.entries.toArrow().sort_by("id")
    assert {len(code) for code in entries["code"].to_pylist()} == {32}
    estimator = neighbours.InnerProductEstimator(
        entries, index.rotation.matrix(48), deviations=3
    )
    unit_vectors = uneven[:50] / np.linalg.norm(uneven[:50], axis=1, keepdims=True)
    estimates = estimator.estimates(unit_vectors)
    exact_scores = unit_vectors @ uneven.T
    assert (np.abs(estimates - exact_scores) <= estimator.errors).mean() > 0.995
    assert (
        estimates + estimator.errors >= np.sort(exact_scores)[:, [-10]]
    ).mean() < 0.1


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1e150, 1e-300]),
        (4, [1.0, 1.0, 1.0]),
        (5, [1.0, 2.0, 3.0]),
        (6, [7.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA).withColumns(
        {"id": lit(0), "score": lit("unrelated")}
    )
    result = neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.where("vec_id NOT IN (1, 2, 3, 5)"),
    )
    assert sorted(result.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1e150),
        (4, 1, 5, 6.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(0.1F, 0.7F, -0.3F) AS embedding"
    )
    index = neighbours.build_index(duplicates_df)
    query_df = duplicates_df.where("vec_id = 1")
    for exclude_own_id, expected in ((True, [0, 2, 3]), (False, [0, 1, 2])):
        result = neighbours.search(
            index, query_df, 3, exclude_own_id=exclude_own_id, block_values=1000
        )
        assert [row.vec_id for row in sorted(result.collect())] == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = create_small_dataframe(spark, [], VECTOR_SCHEMA)
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).collect() == []


def test_nearest_embeddings_query_recall(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    result = queries.nearest_embeddings(spark, data_dir)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        recall(
            result.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        > 0.99
    )
