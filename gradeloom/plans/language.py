"""Jobs that extract count features from raw essays and correct their spelling and grammar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradeloom.operators import correction
from gradeloom.operators.correction import COUNT_FEATURES
from gradeloom.operators.grammar import hits_by_topic
from gradeloom.operators.scores import score_table, filter_scored
from gradeloom.operators.spelling import list_misspellings
from gradeloom.operators.surface import (
    SURFACE_COUNTS,
    blank_markup,
    count_placeholders,
    with_surface_counts,
)
from gradeloom.plans.concurrency import side_by_side
from gradeloom.plans.intake import upsert_delivered_essays
from gradeloom.plans.labels import read_grades
from gradeloom.sources.stages import Stage
from gradeloom.sources.workspace import Workspace

CHECKER_TABLES = ("lexicon", "grammar_rules")
CORRECTED_COLUMNS = ("essay_id", "essay_set", "domain1_score", "essay", *COUNT_FEATURES)


def read_checker_tables(workspace: Workspace) -> list[DataFrame]:
    return [workspace.table(name) for name in CHECKER_TABLES]


def get_corrected_stage(workspace: Workspace) -> Stage:
    return workspace.stage("corrected_essays", reads=["essays", *CHECKER_TABLES])


def corrected_essays(workspace: Workspace) -> DataFrame:
    """Load or build the stage of scored essays with count features and corrected text, keeping all columns."""
    return get_corrected_stage(workspace).ensure(
        lambda: correction.correct_essays(
            filter_scored(workspace.texts(all_columns=True)),
            *read_checker_tables(workspace),
        )
    )


def surface_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and each type of anonymisation placeholder in every essay.

    One row per essay_id: nb_words, nb_organization, nb_caps, nb_person, nb_location, nb_money, nb_time,
    nb_date, nb_percent.
    """
    return with_surface_counts(Workspace(spark, data_dir).texts()).select(
        "essay_id", *SURFACE_COUNTS
    )


def placeholder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the placeholders for names, places, dates and figures by topic and tag.

    One row per essay_set and tag: n_mentions, n_essays, n_entities.
    """
    return count_placeholders(Workspace(spark, data_dir).texts())


def strip_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the brackets, slashes and placeholders in every essay with spaces.

    One row per essay_id: essay.
    """
    return blank_markup(Workspace(spark, data_dir).texts().select("essay_id", "essay"))


def language_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unknown words and grammar rule matches in every essay.

    One row per essay_id: n_unknown_words, n_rule_hits, nb_orth_error.
    """
    workspace = Workspace(spark, data_dir)
    errors = correction.count_errors(workspace.texts(), *read_checker_tables(workspace))
    return errors.select("essay_id", "n_unknown_words", "n_rule_hits", "nb_orth_error")


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the misspellings in the corpus with their frequency and best correction.

    One row per word: n, n_essays, n_candidates, suggestion.
    """
    workspace = Workspace(spark, data_dir)
    return list_misspellings(workspace.texts(), workspace.table("lexicon"))


def correct_essay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply spelling corrections and grammar rules to every essay.

    One row per essay_id: essay, n_replaced.
    """
    workspace = Workspace(spark, data_dir)
    corrected = correction.correct_text(
        workspace.texts().select("essay_id", "essay"), *read_checker_tables(workspace)
    )
    return corrected.select("essay_id", "essay", "n_replaced")


def proofread_essays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_edit: int = 2
) -> DataFrame:
    """Report every spelling and grammar issue with its position and a suggestion, and save the corrected texts.

    One row per essay_id, starts_at and issue: found, suggestion, n_edits.
    """
    workspace = Workspace(spark, data_dir, work_dir, reads=["essays", *CHECKER_TABLES])
    texts = workspace.texts().select("essay_id", "essay")
    issues, corrected = correction.proofread(
        texts, *read_checker_tables(workspace), max_edit=max_edit
    )
    workspace.stage(f"proofread_texts/max_edit_{max_edit}").save_once(
        lambda: corrected.drop("n_unknown_words")
    )
    return issues


def grammar_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each grammar rule's matches and affected essays by topic.

    One row per essay_set and rule_id: n_hits, n_essays, essay_share.
    """
    workspace = Workspace(spark, data_dir)
    return hits_by_topic(workspace.texts(), workspace.table("grammar_rules"))


def quintile_writing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize essay length and language error rate by topic and score quintile.

    One row per essay_set and rank_group: n, mean_score, mean_words, errors_per_100_words.
    """
    workspace = Workspace(spark, data_dir)
    texts = with_surface_counts(
        filter_scored(workspace.texts()).filter("essay IS NOT NULL")
    )
    errors = correction.count_errors(
        texts.select("essay_id", "essay", "nb_words"), *read_checker_tables(workspace)
    )
    return (
        errors.join(score_table(read_grades(workspace)), "essay_id")
        .groupBy("essay_set", "rank_group")
        .agg(
            expr("count(*) AS n"),
            expr("avg(domain1_score) AS mean_score"),
            expr("avg(nb_words) AS mean_words"),
            expr(
                "try_divide(100 * sum(nb_orth_error), sum(nb_words)) AS errors_per_100_words"
            ),
        )
    )


def build_corrected_essays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage the scored essays' ten count features and corrected, cleaned text for downstream jobs.

    One row per essay_id: essay_set, domain1_score, essay, the ten nb_ counts.
    """
    return corrected_essays(Workspace(spark, data_dir, work_dir)).select(
        *CORRECTED_COLUMNS
    )


def refresh_corrected_essays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the corrected essays from the deliveries, correcting only new or changed texts.

    Each refresh builds on the previous one; the first uses the stage written by `build_corrected_essays`.

    One row per essay_id: essay_set, domain1_score, essay, the ten nb_ counts, recomputed.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stage = workspace.stage("refreshed_essays", reads=CHECKER_TABLES)
    previous, merged = side_by_side(
        spark,
        lambda: stage.read() if stage.is_finished() else corrected_essays(workspace),
        lambda: upsert_delivered_essays(spark, data_dir, workspace.work_dir),
    )
    refreshed = correction.refresh_corrected(
        previous, filter_scored(merged).drop("outcome"), *read_checker_tables(workspace)
    )
    return stage.publish(refreshed).select(*CORRECTED_COLUMNS, "recomputed")
