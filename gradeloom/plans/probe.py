"""Adversarial test of the grader, using text generated in the style of the top-scoring essays."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators.scores import exemplars
from gradeloom.operators.text_model import draw_passages, fit_ngrams, join_passages
from gradeloom.plans.concurrency import side_by_side
from gradeloom.plans.grading import featurize, grade, topic_graders
from gradeloom.sources.essay_files import essays_to_files, files_to_essays
from gradeloom.sources.formats import TextFiles
from gradeloom.sources.workspace import Workspace


def exemplar_text_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a trigram language model on the top-scoring essays of topic 1 and save it.

    One row per context_1, context_2 and next_token: n, probability.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.stage("text_model").ensure(
        lambda: fit_ngrams(exemplars(workspace.texts()))
    )


def generate_passages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deterministically generate ten passages in the style of topic 1's top-scoring essays.

    One row per passage_no: passage, n_tokens.
    """
    return draw_passages(exemplar_text_model(spark, data_dir, work_dir))


def generate_and_score_probe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Concatenate the generated passages into one essay and grade it as a submission to topic 1.

    The text model, essay file and features are each saved, and a rerun resumes from the last completed stage.

    One row per essay_id: essay_set, essay, nb_words, z_score, raw_score.
    """
    workspace = Workspace(spark, data_dir, work_dir)

    def generate_essay_file() -> DataFrame:
        return essays_to_files(
            join_passages(generate_passages(spark, data_dir, workspace.work_dir))
        )

    def build_featurized_essay() -> DataFrame:
        essay = files_to_essays(
            workspace.stage("probe_text", TextFiles()).ensure(generate_essay_file)
        )
        featurized = workspace.stage("probe_features").ensure(
            lambda: featurize(workspace, essay)
        )
        return essay.join(featurized, ["essay_id", "essay_set"])

    essay, graders = side_by_side(
        spark, build_featurized_essay, lambda: topic_graders(workspace)
    )
    graded = grade(essay, graders, keep=["essay_id", "essay", "nb_words"])
    return graded.select(
        "essay_id", "essay_set", "essay", "nb_words", "z_score", "raw_score"
    )
