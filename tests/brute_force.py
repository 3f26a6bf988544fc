"""Naive in-memory reference implementations of the numerical operators."""

import numpy as np
import pandas as pd

from gradeloom.operators.features import SCALAR_FEATURES
from gradeloom.plans.training_sets_sql import TRAINING_SETS
from tests.support import read_rows, run_sql


def read_archive(data_dir: str) -> pd.DataFrame:
    """Read the complete feature rows, adding `split` and `score` where a label exists."""
    labels = {
        label["essay_id"]: label for label in read_rows(data_dir, "feature_labels")
    }
    rows = []
    for row in read_rows(data_dir, "feature_rows"):
        features = np.array(
            [row[name] for name in SCALAR_FEATURES] + (row["vectorized"] or []),
            dtype=float,
        )
        if len(features) == 311 and np.isfinite(features).all():
            rows.append(
                {**row, "features": features, **labels.get(row["essay_id"], {})}
            )
    return pd.DataFrame(rows)


def read_labelled_archive(data_dir: str) -> pd.DataFrame:
    return read_archive(data_dir).dropna(subset="score")


def read_training_set(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(TRAINING_SETS, data_dir)
    df = pd.DataFrame(rows, columns=columns)
    return df.assign(essay_set=[int(features[0]) for features in df.features])


def filter_split(df: pd.DataFrame, split: str) -> pd.DataFrame:
    return df[df.split == split]


def feature_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.array(df.features.tolist())


def fit_ridge(df: pd.DataFrame, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Fit ridge regression by least squares on the centred design matrix, augmented with L2 penalty rows."""
    features = feature_matrix(df)
    scores = df.score.to_numpy()
    n_features = features.shape[1]
    design = np.vstack(
        [features - features.mean(axis=0), np.sqrt(alpha) * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        design, np.append(scores - scores.mean(), np.zeros(n_features))
    )[0]
    return float(scores.mean() - features.mean(axis=0) @ weights), weights


def fit_ridge_by_group(df: pd.DataFrame, keys: str | list[str]) -> dict:
    return {
        key: fit_ridge(group) for key, group in filter_split(df, "train").groupby(keys)
    }


def residuals(df: pd.DataFrame, intercept: float, weights) -> np.ndarray:
    return df.score.to_numpy() - feature_matrix(df) @ weights - intercept


def mse(df: pd.DataFrame, intercept: float, weights) -> float | None:
    return float(np.mean(residuals(df, intercept, weights) ** 2)) if len(df) else None


def mae(df: pd.DataFrame, intercept: float, weights) -> float | None:
    return (
        float(np.mean(np.abs(residuals(df, intercept, weights)))) if len(df) else None
    )


def kappa(ratings_a, ratings_b) -> float | None:
    """Compute quadratic weighted kappa from all pairwise squared differences."""
    squared_diffs = (
        np.subtract.outer(
            np.array(ratings_a, dtype=float), np.array(ratings_b, dtype=float)
        )
        ** 2
    )
    return (
        float(1 - squared_diffs.diagonal().mean() / squared_diffs.mean())
        if squared_diffs.any()
        else None
    )


def midpoint_error(train_df: pd.DataFrame) -> float:
    """Return the midpoint between the MSE of the least-squares fit and that of the mean baseline."""
    return (
        mse(train_df, *fit_ridge(train_df, alpha=0)) + train_df.score.var(ddof=0)
    ) / 2


def variance_inflation_factor(
    features: np.ndarray, column_index: int, centred: bool = False
) -> float | None:
    """Compute a column's VIF by regressing it on the other columns."""
    if not (
        np.ptp(features[:, column_index])
        if centred
        else features[:, column_index].any()
    ):
        return None
    features = features - features.mean(axis=0) * centred
    features = features / np.maximum(np.linalg.norm(features, axis=0), 1e-9)
    target = features[:, column_index]
    predictors = np.delete(features, column_index, axis=1)
    rss = np.sum((target - predictors @ np.linalg.lstsq(predictors, target)[0]) ** 2)
    return float(1 / rss) if rss > 1e-10 else np.inf


def svr_lower_bound(train_df: pd.DataFrame, c: float) -> float:
    """Return a tight lower bound on the SVR objective: the best dual objective found by a barrier method."""
    design = np.column_stack([feature_matrix(train_df), np.ones(len(train_df))])
    scores = train_df.score.to_numpy()
    weights = np.zeros(design.shape[1])
    dual = np.zeros(len(scores))
    pos_slack = np.maximum(scores, 0) + 1
    neg_slack = np.maximum(-scores, 0) + 1
    bound = 0.0
    for _ in range(100):
        upper_gap = 1 - dual
        lower_gap = 1 + dual
        residual = scores - design @ weights
        mu = 0.15 * (pos_slack @ upper_gap + neg_slack @ lower_gap) / (2 * len(scores))
        scaling = 1 / (pos_slack / upper_gap + neg_slack / lower_gap)
        rhs = residual - mu / upper_gap + mu / lower_gap
        normal_matrix = (
            design.T @ (design * scaling[:, None]) + np.eye(len(weights)) / c
        )
        weights_step = np.linalg.solve(
            normal_matrix, design.T @ (scaling * rhs + dual) - weights / c
        )
        dual_step = scaling * (rhs - design @ weights_step)
        pos_step = (mu + pos_slack * dual_step) / upper_gap - pos_slack
        neg_step = (mu - neg_slack * dual_step) / lower_gap - neg_slack
        step_size = 0.99 / max(
            0.99,
            np.max(
                [
                    dual_step / upper_gap,
                    -dual_step / lower_gap,
                    -pos_step / pos_slack,
                    -neg_step / neg_slack,
                ]
            ),
        )
        weights = weights + step_size * weights_step
        dual = dual + step_size * dual_step
        pos_slack = pos_slack + step_size * pos_step
        neg_slack = neg_slack + step_size * neg_step
        bound = max(bound, c * dual @ scores - np.sum((c * dual @ design) ** 2) / 2)
        if mu < 1e-8:
            break
    return bound


def normalize_rows(vectors) -> np.ndarray:
    matrix = np.array(list(vectors), dtype=float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairwise_cosines(vectors) -> np.ndarray:
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def neighbour_lift(vectors, groups) -> float:
    """Return the rate at which a row's nearest neighbour is in the same group, relative to a random baseline."""
    groups = np.array(list(groups))
    proportions = np.unique(groups, return_counts=True)[1] / len(groups)
    return float(
        np.mean(groups[pairwise_cosines(vectors).argmax(axis=1)] == groups)
        / (proportions @ proportions)
    )
