import numpy as np
import pytest
from pyspark.sql.functions import lit

from gradeloom.llm import jobs
from gradeloom.llm.embedding_dedup import cosine_duplicates
from tests.llm import brute_force as plain
from tests.support import assert_same_rows, read_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
NAN, INFINITY = float("nan"), float("inf")


def expected_rows(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    roots = plain.components(ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency)))
    return [
        (vec_id, int(n) - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(1))
    ]


def test_embedding_groups_match_brute_force(spark, large):
    rows = read_rows(large, "embeddings")
    expected = expected_rows(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(
        collect_tuples(jobs.similar_embedding_groups(spark, large)), expected
    )


@pytest.mark.parametrize("size", [5, 48])
def test_groups_near_threshold_vectors_across_tiles(spark, as_if_huge, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(150, size))[np.minimum(rng.integers(220, size=900), 149)]
    vectors = (
        centres
        + rng.normal(size=centres.shape) * rng.choice([0, 0.1, 0.25, 0.3], (900, 1))
    ).round(6)
    ids = rng.permutation(900).tolist()
    df = spark.createDataFrame(
        list(zip(ids, vectors.tolist())), VECTOR_SCHEMA
    ).withColumn("copies", lit("extra"))
    assert_same_rows(
        collect_tuples(cosine_duplicates(df, tile_values=40 * size)),
        expected_rows(ids, vectors),
    )


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, NAN],
        [INFINITY, 1.0],
    ]
    singletons.append([3.0, 4.0, 0.0])
    duplicates = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
    ]
    actual = cosine_duplicates(
        spark.createDataFrame(
            [*enumerate(singletons), *duplicates, (None, [3.0, 4.0])], VECTOR_SCHEMA
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    assert_same_rows(collect_tuples(actual), expected)


def test_empty_input_returns_no_rows(spark):
    assert cosine_duplicates(spark.createDataFrame([], VECTOR_SCHEMA)).isEmpty()
