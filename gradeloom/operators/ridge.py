"""Ridge regression graders: least squares with an unscaled L2 penalty `alpha` and an unpenalized intercept.

Each model is a row of (keys, n_train, intercept, weights), solved in closed form from its group's moments, so
any number of models can be fitted in a single pass. The input must have `features` and `score` columns.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    inline,
    lit,
    pmod,
    var_pop,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from gradeloom.functions.batches import vectors_to_matrix
from gradeloom.operators.distribution import fits_broadcast, join_lookup
from gradeloom.operators.moments import (
    Moments,
    group_moments,
    map_moments,
    merge_moments,
)
from gradeloom.sources.storage import cut_lineage

ALPHA = 1.0


def solve_ridge(moments: Moments, alpha: float = ALPHA) -> tuple[float, np.ndarray]:
    """Return (intercept, weights), using the last column of `moments` as the target and the rest as features."""
    weights = np.zeros(len(moments.mean) - 1)
    nonconstant = np.flatnonzero(moments.root[:, :-1].any(axis=0))
    features = moments.root[:, nonconstant]
    target = moments.root[:, -1]
    if len(nonconstant) and target.any():
        # The weights lie in the row space, which has fewer dimensions than the feature space for a small group.
        basis = (
            np.linalg.qr(features.T).Q
            if len(features) < len(nonconstant)
            else np.eye(len(nonconstant))
        )
        n_dims = basis.shape[1]
        data = np.column_stack([features @ basis, target])
        penalty = np.sqrt(alpha) * np.eye(n_dims, n_dims + 1)
        r_factor = np.linalg.qr(np.vstack([data, penalty]), mode="r")[:n_dims]
        weights[nonconstant] = basis @ np.linalg.solve(
            r_factor[:, :-1], r_factor[:, -1]
        )
    return float(moments.mean[-1] - moments.mean[:-1] @ weights), weights


def mean_squared_error(
    moments: Moments, intercept: float, weights: np.ndarray
) -> float:
    """Compute a linear model's MSE on the rows summarized by `moments`."""
    residual_weights = np.append(-weights, 1)
    variance = np.sum((moments.root @ residual_weights) ** 2) / moments.n
    return float(variance + (moments.mean @ residual_weights - intercept) ** 2)


def models_from_moments(moments: DataFrame, alpha: float = ALPHA) -> DataFrame:
    def fit_group(group: Moments) -> Iterator[tuple]:
        yield group.n, *solve_ridge(group, alpha)

    return map_moments(
        moments, fit_group, "n_train bigint, intercept double, weights array<double>"
    )


def fit_ridge(df: DataFrame, keys: Sequence[str], alpha: float = ALPHA) -> DataFrame:
    """Fit one ridge model per group."""
    # Checkpoint the moments: merging and solving in the same task would need two Python workers.
    return models_from_moments(cut_lineage(group_moments(df, keys, "score")), alpha)


def topic_and_overall_moments(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute moments per embedding and topic, plus a per-embedding rollup with a null `essay_set`."""
    by_topic = group_moments(df, ["embedding", "essay_set", *extra_keys], "score")
    return merge_moments(
        by_topic.withColumn("essay_set", expr("explode(array(essay_set, NULL))"))
    )


def fit_univariate_ridge(
    df: DataFrame, keys: Sequence[str], feature_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Fit single-feature ridge models with built-in aggregates, returning (keys, split, n, slope, intercept, mse)."""
    statistics = df.groupBy(*keys, "split").agg(
        count("*").alias("n"),
        avg(feature_col).alias("mean_x"),
        avg("score").alias("mean_y"),
        var_pop(feature_col).alias("var_x"),
        var_pop("score").alias("var_y"),
        covar_pop(feature_col, "score").alias("cov"),
    )

    def get_train_value(expression: str) -> Column:
        return expr(f"max(if(split = 'train', {expression}, NULL))").over(
            Window.partitionBy(*keys)
        )

    variance = "greatest(var_y - 2 * slope * cov + slope * slope * var_x, 0)"
    bias = "mean_y - intercept - slope * mean_x"
    return (
        statistics.withColumn(
            "slope", get_train_value(f"n * cov / (n * var_x + double({alpha}))")
        )
        .withColumn("intercept", get_train_value("mean_y - slope * mean_x"))
        .where("slope IS NOT NULL")
        .selectExpr(
            *keys,
            "split",
            "n",
            "slope",
            "intercept",
            f"{variance} + pow({bias}, 2) AS mse",
        )
    )


def named_coefficients(models: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Explode each model into one (variable, weight) row per feature, plus an 'intercept' row."""
    variables = F.split(lit(",".join([*feature_names, "intercept"])), ",").alias(
        "variable"
    )
    coefficients = array_append("weights", col("intercept")).alias("weight")
    return models.select("*", inline(arrays_zip(variables, coefficients))).drop(
        "weights", "intercept"
    )


def predict(df: DataFrame, **outputs: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Replace `features` with one prediction column per `name=(models, keys)`, null where no model matches.

    The models should be materialized. If they fit the broadcast limit, their weights are broadcast once as a
    matrix and each row holds only a model index; otherwise they are joined. Dot products are computed on Arrow
    batches because Spark would interpret `zip_with` element by element.
    """
    passthrough = [field for field in df.schema if field.name != "features"]
    passthrough_cols = [field.name for field in passthrough]
    matrices = {}
    for name, (models, keys) in outputs.items():
        df, matrices[name] = _attach_models(df, models, keys, name)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = batch.select(passthrough_cols)
            for name, matrix in matrices.items():
                matched = batch.filter(batch[name].is_valid())
                predictions = np.full(batch.num_rows, np.nan)
                if matched.num_rows:
                    coefs = (
                        matrix.value[matched[name].to_numpy()]
                        if matrix
                        else vectors_to_matrix(matched[name])
                    )
                    dot_products = np.vecdot(
                        vectors_to_matrix(matched["features"]), coefs[:, :-1]
                    )
                    predictions[np.asarray(batch[name].is_valid())] = (
                        dot_products + coefs[:, -1]
                    )
                result = result.append_column(
                    name, pa.array(predictions, from_pandas=True)
                )
            yield result

    return df.mapInArrow(
        predict_batches,
        StructType(passthrough + [StructField(name, DoubleType()) for name in outputs]),
    )


def _attach_models(
    df: DataFrame, models: DataFrame, keys: Sequence[str], output_col: str
) -> tuple[DataFrame, Broadcast | None]:
    """Add `output_col`: an index into the returned broadcast matrix, or the coefficients if too large to broadcast."""
    coefficients = models.select(
        *keys, array_append("weights", col("intercept")).alias(output_col)
    )
    if not fits_broadcast(models):
        return join_lookup(df, coefficients, keys, df.columns, "left"), None
    spark = df.sparkSession
    table = coefficients.toArrow()
    model_indices = table.select(keys).append_column(
        output_col, [np.arange(table.num_rows)]
    )
    matrix = np.array(list(table[output_col].to_numpy()))
    joined = df.join(
        broadcast(spark.createDataFrame(model_indices)), list(keys), "left"
    )
    return joined, spark.sparkContext.broadcast(matrix)


def predict_overall_and_by_topic(df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute `overall_prediction` and `topic_prediction` using models fitted on `topic_and_overall_moments`."""
    overall = models.where("essay_set IS NULL"), ["embedding"]
    return predict(
        df,
        overall_prediction=overall,
        topic_prediction=(models, ["embedding", "essay_set"]),
    )


def regression_errors(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (keys, n, mse, mae) for `prediction` against `score`, skipping rows where either is null."""
    errors = predictions.selectExpr(*keys, "score - prediction AS error").where(
        "error IS NOT NULL"
    )
    metrics = ["count(*) AS n", "avg(error * error) AS mse", "avg(abs(error)) AS mae"]
    return errors.groupBy(*keys).agg(*map(expr, metrics))


def holdout_errors(
    moments: DataFrame,
    feature_groups: Mapping[str, Sequence[int]] | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit and evaluate a model for each group with training rows. The keys of `moments` must include `split`.

    `feature_groups` maps names to feature indices, with one model per entry. It defaults to a single group, 'all'.
    """

    def evaluate_group(by_split: dict[str, Moments]) -> Iterator[tuple]:
        if "train" not in by_split:
            return
        for name, indices in (
            feature_groups or {"all": range(len(by_split["train"].mean) - 1)}
        ).items():
            selected = {
                split: stats.select([*indices, -1]) for split, stats in by_split.items()
            }
            model = solve_ridge(selected["train"], alpha)
            errors = {
                split: (stats.n, mean_squared_error(stats, *model))
                for split, stats in selected.items()
            }
            yield name, len(indices), *errors["train"], *errors.get("test", (0, None))

    metrics_ddl = "n_train bigint, train_mse double, n_test bigint, test_mse double"
    return map_moments(
        moments,
        evaluate_group,
        f"feature_group string, n_features int, {metrics_ddl}",
        across="split",
    )


def cross_validate(
    df: DataFrame, keys: Sequence[str], alpha_exponents: Sequence[int], n_folds: int = 5
) -> DataFrame:
    """Return (keys, alpha_exponent, n, cv_mse, is_best) for each group with at least two non-empty folds.

    Rows are assigned to folds by `essay_id` modulo `n_folds`. Moments are computed once per fold and merged
    to form each training set without another pass. Ties are broken in favor of the larger penalty.
    """

    def cross_validate_group(by_fold: dict[int, Moments]) -> Iterator[tuple]:
        if len(by_fold) < 2:
            return
        n = sum(fold.n for fold in by_fold.values())
        errors = dict.fromkeys(alpha_exponents, 0.0)
        for held_out in by_fold.values():
            train = Moments.total(
                fold for fold in by_fold.values() if fold is not held_out
            )
            for exponent in alpha_exponents:
                errors[exponent] += (
                    mean_squared_error(held_out, *solve_ridge(train, 10.0**exponent))
                    * held_out.n
                )
        best_exponent = min(
            alpha_exponents, key=lambda exponent: (errors[exponent], -exponent)
        )
        yield from (
            (exponent, n, error / n, exponent == best_exponent)
            for exponent, error in errors.items()
        )

    moments = group_moments(
        df.withColumn("fold", pmod("essay_id", n_folds)), [*keys, "fold"], "score"
    )
    schema = "alpha_exponent int, n bigint, cv_mse double, is_best boolean"
    return map_moments(moments, cross_validate_group, schema, across="fold")
