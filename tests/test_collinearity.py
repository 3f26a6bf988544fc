import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.operators import partials
from gradeloom.operators.moments import Moments, group_moments
from tests.support import collect_tuples


def compute_moments(spark, matrix):
    return group_moments(
        spark.createDataFrame(
            [(row,) for row in matrix.tolist()], "features array<double>"
        ),
        [],
    )


def make_collinear_matrix(n_rows: int) -> np.ndarray:
    """Build a matrix with nearly and exactly collinear columns, a rescaled copy, a zero column and a constant column."""
    rng = np.random.default_rng(n_rows)
    base = (
        rng.normal(size=(n_rows, 3)) @ rng.normal(size=(3, 10))
        + rng.normal(size=(n_rows, 10)) / 4
    )
    degenerate_columns = [
        base[:, 0] + base[:, 1],
        base[:, 5] * 1e6,
        np.zeros(n_rows),
        np.full(n_rows, 0.1),
    ]
    return np.column_stack(
        [*degenerate_columns, base, base[:, 7] + rng.normal(size=n_rows) * 1e-4]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=6))
def test_moments_are_independent_of_partitioning(sizes):
    matrix = make_collinear_matrix(sum(sizes))
    merged = Moments.total(map(Moments.of, np.split(matrix, np.cumsum(sizes)[:-1])))
    restored = Moments.decode(merged.n, merged.encode())
    column_norms = np.maximum(np.linalg.norm(matrix, axis=0), 1e-9)
    root = restored.uncentred_root / column_norms
    normalized = matrix / column_norms
    np.testing.assert_allclose(root.T @ root, normalized.T @ normalized, atol=1e-12)
    assert not restored.root[:, 2:4].any()
    assert len(restored.root) <= matrix.shape[1]


def test_moments_match_numpy_with_deep_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 2)
    matrix = make_collinear_matrix(200)
    ((n, state),) = collect_tuples(compute_moments(spark, matrix))
    np.testing.assert_allclose(
        Moments.decode(n, state).deviation, matrix.std(axis=0), atol=1e-12
    )
