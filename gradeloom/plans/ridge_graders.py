"""Ridge grading models trained on the archived features, and the length-only baseline they must outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gradeloom.functions.text import word_count
from gradeloom.operators import ridge
from gradeloom.operators.features import (
    EMBEDDINGS,
    FEATURES,
    PRETRAINED,
    SCALAR_FEATURES,
    TRAINED,
    VECTOR_FEATURES,
    count_excluded_rows,
    is_complete,
    labelled_rows,
    train_rows,
)
from gradeloom.operators.moments import group_moments
from gradeloom.operators.ordering import top_rows
from gradeloom.operators.score_log import ridge_name
from gradeloom.operators.scores import standardize
from gradeloom.operators.splits import exact_split
from gradeloom.plans.archive import (
    create_archive_workspace,
    read_archived_features,
    read_labelled_archive_rows,
    read_complete_archive_rows,
)
from gradeloom.plans.concurrency import side_by_side
from gradeloom.plans.labels import read_grades
from gradeloom.sources.formats import Csv
from gradeloom.sources.workspace import Workspace

FEATURE_GROUPS = {
    "length": ("nb_words",),
    "counts": SCALAR_FEATURES,
    "vector": VECTOR_FEATURES,
    "all": FEATURES,
}
ALPHA_EXPONENTS = range(-1, 6)
TIE_TOLERANCE = 1e-6


def length_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate word count as the sole predictor of each topic's z-scores on the train and test splits.

    One row per essay_set and split: n, slope, intercept, mse.
    """
    workspace = Workspace(spark, data_dir)
    grades = read_grades(workspace)
    essays = standardize(workspace.texts().filter("essay IS NOT NULL"), fit_on=grades)
    features = essays.withColumns(
        {"split": exact_split(grades), "nb_words": word_count("essay")}
    )
    return ridge.fit_univariate_ridge(features, ["essay_set"], "nb_words")


def ridge_weights(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save one model per embedding across all topics, and return its named coefficients.

    One row per embedding and variable: weight, n_train.
    """
    workspace = create_archive_workspace(spark, data_dir, work_dir)
    models = workspace.stage("overall_ridge_models").ensure(
        lambda: ridge.fit_ridge(
            train_rows(read_labelled_archive_rows(workspace)), ["embedding"]
        )
    )
    return ridge.named_coefficients(models, FEATURES).select(
        "embedding", "variable", "weight", "n_train"
    )


def ridge_weights_by_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and save a separate model for each embedding and topic.

    One row per embedding and essay_set: n_train, intercept, weights.
    """
    workspace = create_archive_workspace(spark, data_dir, work_dir)
    return workspace.stage("topic_ridge_models").ensure(
        lambda: ridge.fit_ridge(
            train_rows(read_labelled_archive_rows(workspace)),
            ["embedding", "essay_set"],
        )
    )


def ridge_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every archived essay, labelled or not, with both the overall and the per-topic model.

    One row per essay_id and embedding: split, score, overall_prediction, topic_prediction.
    """
    workspace = create_archive_workspace(spark, data_dir, work_dir)
    predictions = ridge.predict_overall_and_by_topic(
        read_complete_archive_rows(workspace), _get_all_models(workspace)
    )
    return predictions.join(
        workspace.table("feature_labels"), "essay_id", "left"
    ).select(
        "essay_id",
        "embedding",
        "split",
        "score",
        "overall_prediction",
        "topic_prediction",
    )


def compare_ridge_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the train and test errors of each embedding's overall and per-topic models.

    Also saves a CSV score log and a report of the rows excluded as incomplete or unlabelled.

    One row per model_name and split: n, mse, mae.
    """
    workspace = create_archive_workspace(spark, data_dir, work_dir)
    excluded_counts = count_excluded_rows(
        workspace.table("feature_rows"), workspace.table("feature_labels")
    )

    def evaluate() -> DataFrame:
        predictions = ridge.predict_overall_and_by_topic(
            read_labelled_archive_rows(workspace), _get_all_models(workspace)
        )
        unpivot_expr = "stack(2, NULL, overall_prediction, essay_set, topic_prediction) AS (essay_set, prediction)"
        model_predictions = predictions.selectExpr(
            "embedding", "split", "score", unpivot_expr
        ).select("*", ridge_name())
        return ridge.regression_errors(model_predictions, ["model_name", "split"])

    errors, _ = side_by_side(
        spark,
        lambda: workspace.stage("ridge_errors").ensure(evaluate),
        lambda: workspace.stage("rows_left_out", Csv()).save_once(
            lambda: excluded_counts
        ),
    )
    mse_by_split = (
        errors.groupBy("model_name").pivot("split", ["train", "test"]).max("mse")
    )
    score_log = mse_by_split.toDF("model_name", "train_error", "test_error")
    workspace.stage("ridge_score_log", Csv()).save_once(lambda: score_log)
    return errors


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each embedding's L2 penalty by five-fold cross-validation on the train split.

    One row per embedding and alpha_exponent: n, cv_mse, is_best.
    """
    train_df = train_rows(
        read_labelled_archive_rows(create_archive_workspace(spark, data_dir))
    )
    return ridge.cross_validate(train_df, ["embedding"], ALPHA_EXPONENTS)


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models that use only length, counts or the document vector with one that uses all features.

    One row per embedding and feature_group: n_features, train_mse, test_mse.
    """
    feature_indices = {
        group: [FEATURES.index(name) for name in names]
        for group, names in FEATURE_GROUPS.items()
    }
    labelled_df = read_labelled_archive_rows(create_archive_workspace(spark, data_dir))
    errors = ridge.holdout_errors(
        group_moments(labelled_df, ["embedding", "split"], "score"), feature_indices
    )
    return errors.select(
        "embedding", "feature_group", "n_features", "train_mse", "test_mse"
    )


def best_embedding_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the embedding with the lower test MSE for each topic, using only essays that have both.

    One row per essay_set: n_train, n_test, w2v_train_mse, w2v_test_mse, glove_train_mse, glove_test_mse,
    winner.
    """
    workspace = create_archive_workspace(spark, data_dir)
    features = read_archived_features(workspace).filter(
        col("embedding").isin(*EMBEDDINGS)
    )
    common_essays = (
        features.filter(is_complete())
        .groupBy("essay_id", "essay_set")
        .count()
        .filter("count = 2")
    )
    labelled_df = labelled_rows(
        features,
        workspace.table("feature_labels").join(common_essays, "essay_id", "left_semi"),
    )
    errors = ridge.holdout_errors(
        group_moments(labelled_df, ["embedding", "essay_set", "split"], "score")
    )
    mse_diff = col(f"{PRETRAINED}_test_mse") - col(f"{TRAINED}_test_mse")
    winner = (
        when(F.abs(mse_diff) < TIE_TOLERANCE, "tie")
        .when(mse_diff > 0, TRAINED)
        .otherwise(PRETRAINED)
    )
    return (
        errors.filter("n_test > 0")
        .groupBy("essay_set", "n_train", "n_test")
        .pivot("embedding", list(EMBEDDINGS))
        .agg(F.max("train_mse").alias("train_mse"), F.max("test_mse").alias("test_mse"))
        .withColumn("winner", winner)
    )


def essays_for_review(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    embedding: str = TRAINED,
    k: int = 10,
) -> DataFrame:
    """Return each topic's `k` test essays with the largest absolute residuals under that topic's model.

    One row per essay_set and place: essay_id, score, prediction, residual.
    """
    workspace = create_archive_workspace(spark, data_dir, work_dir)
    labelled_df = read_labelled_archive_rows(workspace).filter(
        col("embedding") == embedding
    )
    models = workspace.stage(f"{embedding}_topic_ridge_models").ensure(
        lambda: ridge.fit_ridge(train_rows(labelled_df), ["essay_set"])
    )
    predictions = ridge.predict(
        labelled_df.filter("split = 'test'"), prediction=(models, ["essay_set"])
    )
    residuals = predictions.filter("prediction IS NOT NULL").withColumn(
        "residual", expr("score - prediction")
    )
    largest_residuals = top_rows(
        residuals, ["essay_set"], [F.round(F.abs("residual"), 6).desc(), "essay_id"], k
    )
    return largest_residuals.select(
        "essay_set", "place", "essay_id", "score", "prediction", "residual"
    )


def _get_all_models(workspace: Workspace) -> DataFrame:
    """Load each embedding's overall and per-topic models, fitting and saving them first if needed."""
    moments = ridge.topic_and_overall_moments(
        train_rows(read_labelled_archive_rows(workspace))
    )
    return workspace.stage("ridge_models").ensure(
        lambda: ridge.models_from_moments(moments)
    )
