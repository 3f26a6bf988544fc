import numpy as np
import pandas as pd
import pytest

from gradeloom.operators import ridge
from gradeloom.operators.features import FEATURES
from gradeloom.plans import ridge_graders
from gradeloom.streaming import jobs
from tests import brute_force as plain
from tests.support import assert_same_rows, read_rows, collect_tuples

TOPIC_GROUP_KEYS = ["embedding", "essay_set"]


def test_fit_ridge_on_three_collinear_points(spark):
    df = spark.createDataFrame(
        [([0.0], 0.0), ([1.0], 1.0), ([2.0], 2.0)],
        "features array<double>, score double",
    )
    assert_same_rows(collect_tuples(ridge.fit_ridge(df, [])), [(3, 1 / 3, [2 / 3])])


def test_global_model_weights_match_reference(spark, data_dir):
    expected = []
    for embedding, train in plain.filter_split(
        plain.read_labelled_archive(data_dir), "train"
    ).groupby("embedding"):
        intercept, weights = plain.fit_ridge(train)
        coefficients = zip([*FEATURES, "intercept"], [*weights, intercept])
        expected += [
            (embedding, name, weight, len(train)) for name, weight in coefficients
        ]
    assert_same_rows(
        collect_tuples(ridge_graders.ridge_weights(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (ridge_graders.ridge_weights_by_topic, TOPIC_GROUP_KEYS),
        (jobs.stream_ridge_refresh, ["embedding"]),
    ],
)
def test_model_tables_match_reference(spark, data_dir, job, keys):
    expected = []
    for key, train in plain.filter_split(
        plain.read_labelled_archive(data_dir), "train"
    ).groupby(keys):
        intercept, weights = plain.fit_ridge(train)
        expected.append((*key, len(train), intercept, list(weights)))
    assert_same_rows(collect_tuples(job(spark, data_dir)), expected)


def test_constant_feature_or_label_gives_exactly_zero_weights(spark, awkward):
    for model in ridge_graders.ridge_weights_by_topic(spark, awkward).collect():
        assert model.weights[FEATURES.index("essay_set")] == 0
        if model.essay_set == 3:
            assert (model.intercept, set(model.weights)) == (0.3, {0})


def test_predictions_match_for_broadcast_and_joined_models(
    spark, awkward, tmp_path, request
):
    broadcast_predictions = collect_tuples(
        ridge_graders.ridge_predictions(spark, awkward, tmp_path)
    )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        collect_tuples(ridge_graders.ridge_predictions(spark, awkward, tmp_path)),
        broadcast_predictions,
    )


def test_predictions_match_reference(spark, data_dir):
    labelled = plain.read_labelled_archive(data_dir)
    models = plain.fit_ridge_by_group(labelled, "embedding") | plain.fit_ridge_by_group(
        labelled, TOPIC_GROUP_KEYS
    )

    def predict(key, features):
        return models[key][0] + features @ models[key][1] if key in models else None

    expected = [
        (row.essay_id, row.embedding, row.split, row.score)
        + (
            predict(row.embedding, row.features),
            predict((row.embedding, row.essay_set), row.features),
        )
        for row in plain.read_archive(data_dir)
        .replace({"split": {np.nan: None}, "score": {np.nan: None}})
        .itertuples()
    ]
    assert_same_rows(
        collect_tuples(ridge_graders.ridge_predictions(spark, data_dir)), expected
    )


def test_model_comparison_metrics_and_reports(spark, data_dir, tmp_path):
    labelled = plain.read_labelled_archive(data_dir)
    expected = []
    for keys in (["embedding"], TOPIC_GROUP_KEYS):
        models = plain.fit_ridge_by_group(labelled, keys)
        for (*key, split), eval_rows in labelled.groupby([*keys, "split"]):
            if model := models.get(tuple(key)):
                name = "_".join(["LR", *map(str, key)])
                expected.append(
                    (
                        name,
                        split,
                        len(eval_rows),
                        plain.mse(eval_rows, *model),
                        plain.mae(eval_rows, *model),
                    )
                )
    assert_same_rows(
        collect_tuples(ridge_graders.compare_ridge_models(spark, data_dir, tmp_path)),
        expected,
    )

    score_log = pd.concat(map(pd.read_csv, tmp_path.glob("ridge_score_log/*/*.csv")))
    assert list(score_log) == ["model_name", "train_error", "test_error"]
    assert sorted(score_log.model_name) == sorted({name for name, *_ in expected})
    excluded_counts = pd.concat(
        map(pd.read_csv, tmp_path.glob("rows_left_out/*/*.csv"))
    ).sum()
    assert excluded_counts.n_incomplete == len(
        read_rows(data_dir, "feature_rows")
    ) - len(plain.read_archive(data_dir))
    assert excluded_counts.n_unlabelled == len(plain.read_archive(data_dir)) - len(
        labelled
    )


def test_penalty_search_matches_reference(spark, data_dir):
    expected = []
    for embedding, train in plain.filter_split(
        plain.read_labelled_archive(data_dir), "train"
    ).groupby("embedding"):
        fold_masks = [train.essay_id % 5 == fold for fold in range(5)]
        cv_errors = {
            exponent: sum(
                plain.mse(train[mask], *plain.fit_ridge(train[~mask], 10.0**exponent))
                * mask.mean()
                for mask in fold_masks
            )
            for exponent in range(-1, 6)
        }
        best_exponent = min(cv_errors, key=cv_errors.get)
        expected += [
            (embedding, exponent, len(train), error, exponent == best_exponent)
            for exponent, error in cv_errors.items()
        ]
    assert_same_rows(
        collect_tuples(ridge_graders.ridge_penalty_search(spark, data_dir)), expected
    )


def test_penalty_search_prefers_larger_penalty_on_ties_and_requires_two_folds(spark):
    rows = [("flat", essay_id, [float(essay_id)], 0.7) for essay_id in range(9)]
    rows += [
        ("one fold", essay_id, [float(essay_id)], 0.1 * essay_id)
        for essay_id in (0, 5, 10)
    ]
    df = spark.createDataFrame(
        rows, "embedding string, essay_id long, features array<double>, score double"
    )
    best_penalties = ridge.cross_validate(df, ["embedding"], range(3)).where("is_best")
    assert collect_tuples(best_penalties) == [("flat", 2, 9, 0.0, True)]


def test_feature_group_ablation_matches_reference(spark, data_dir):
    feature_groups = {
        "length": slice(1, 2),
        "counts": slice(11),
        "vector": slice(11, None),
        "all": slice(None),
    }
    expected = []
    for embedding, rows in plain.read_labelled_archive(data_dir).groupby("embedding"):
        for name, feature_slice in feature_groups.items():
            ablated = rows.assign(
                features=list(plain.feature_matrix(rows)[:, feature_slice])
            )
            train = plain.filter_split(ablated, "train")
            test = plain.filter_split(ablated, "test")
            model = plain.fit_ridge(train)
            expected.append(
                (
                    embedding,
                    name,
                    len(model[1]),
                    plain.mse(train, *model),
                    plain.mse(test, *model),
                )
            )
    assert_same_rows(
        collect_tuples(ridge_graders.feature_group_ablation(spark, data_dir)), expected
    )


def test_best_embedding_by_topic_matches_reference(spark, data_dir):
    paired_rows = (
        plain.read_labelled_archive(data_dir)
        .groupby(["essay_id", "essay_set"])
        .filter(lambda group: len(group) == 2)
    )
    models = plain.fit_ridge_by_group(paired_rows, TOPIC_GROUP_KEYS)
    expected = []
    for topic, topic_rows in paired_rows.groupby("essay_set"):
        if topic_rows.split.nunique() == 2:
            errors = [
                plain.mse(
                    plain.filter_split(
                        topic_rows[topic_rows.embedding == embedding], split
                    ),
                    *models[embedding, topic],
                )
                for embedding in ("w2v", "glove")
                for split in ("train", "test")
            ]
            best_embedding = (
                "tie"
                if abs(errors[1] - errors[3]) < 1e-6
                else "w2v" if errors[1] < errors[3] else "glove"
            )
            split_sizes = topic_rows.split.value_counts() // 2
            expected.append(
                (
                    topic,
                    split_sizes["train"],
                    split_sizes["test"],
                    *errors,
                    best_embedding,
                )
            )
    assert_same_rows(
        collect_tuples(ridge_graders.best_embedding_by_topic(spark, data_dir)), expected
    )


def test_essays_for_review_have_largest_absolute_residuals(spark, data_dir):
    labelled = plain.read_labelled_archive(data_dir).query("embedding == 'w2v'")
    models = plain.fit_ridge_by_group(labelled, "essay_set")
    expected = []
    for topic, test in plain.filter_split(
        labelled[labelled.essay_set.isin(models)], "test"
    ).groupby("essay_set"):
        residual_rows = zip(
            test.essay_id, test.score, plain.residuals(test, *models[topic])
        )
        largest_residuals = sorted(
            residual_rows, key=lambda row: (-round(abs(row[2]), 6), row[0])
        )[:10]
        expected += [
            (topic, rank, essay_id, score, score - residual, residual)
            for rank, (essay_id, score, residual) in enumerate(largest_residuals, 1)
        ]
    assert_same_rows(
        collect_tuples(ridge_graders.essays_for_review(spark, data_dir)), expected
    )
