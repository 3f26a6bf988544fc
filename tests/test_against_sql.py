"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from gradeloom.plans import (
    embeddings,
    embeddings_sql,
    intake,
    intake_sql,
    labels,
    labels_sql,
    language,
    language_sql,
    probe,
    probe_sql,
    ridge_graders,
    ridge_graders_sql,
    wording,
    wording_sql,
)
from gradeloom.streaming import jobs, jobs_sql
from tests.support import assert_matches_sql, write_tables

SQL_BY_JOB = {
    intake.ingest_essay_files: intake_sql.DELIVERED_ESSAYS,
    intake.delivery_audit: intake_sql.DELIVERY_AUDIT,
    intake.infer_delivery_schema: intake_sql.DELIVERY_SCHEMAS,
    intake.upsert_delivered_essays: intake_sql.MERGED_ESSAYS,
    intake.essays_from_text_files: intake_sql.LATEST_SUBMITTED_TEXTS,
    labels.build_score_table: labels_sql.SCORE_TABLE,
    labels.score_moments: labels_sql.SCORE_MOMENTS,
    labels.train_test_split: labels_sql.TRAIN_TEST_SPLIT,
    labels.standardize_on_train: labels_sql.STANDARDIZED_ON_TRAIN,
    labels.split_balance_report: labels_sql.SPLIT_BALANCE,
    language.surface_features: language_sql.SURFACE_FEATURES,
    language.placeholder_usage: language_sql.PLACEHOLDER_USAGE,
    language.strip_placeholders: language_sql.TEXTS_WITHOUT_PLACEHOLDERS,
    language.language_error_counts: language_sql.LANGUAGE_ERROR_COUNTS,
    language.spelling_suggestions: language_sql.SPELLING_SUGGESTIONS,
    language.correct_essay_text: language_sql.CORRECTED_TEXTS,
    language.grammar_rule_hits: language_sql.GRAMMAR_RULE_HITS,
    language.quintile_writing_profile: language_sql.QUINTILE_WRITING_PROFILE,
    language.build_corrected_essays: language_sql.CORRECTED_ESSAYS,
    language.refresh_corrected_essays: language_sql.REFRESHED_ESSAYS,
    wording.tokenize_essays: wording_sql.TOKENIZED_ESSAYS,
    wording.lemmatize_essays: wording_sql.LEMMATIZED_ESSAYS,
    wording.content_tokens: wording_sql.CONTENT_TOKENS,
    wording.training_vocabulary: wording_sql.TRAINING_VOCABULARY,
    wording.topic_word_clouds: wording_sql.TOP_TERMS,
    wording.top_collocations: wording_sql.COLLOCATIONS,
    embeddings.embed_essays_pretrained: embeddings_sql.SUMMED_ESSAY_VECTORS,
    embeddings.mean_pool_essays: embeddings_sql.MEAN_ESSAY_VECTORS,
    embeddings.nearest_words: embeddings_sql.NEAREST_TO_BIKE,
    embeddings.vector_coverage: embeddings_sql.VECTOR_COVERAGE,
    ridge_graders.length_baseline: ridge_graders_sql.LENGTH_BASELINE,
    probe.exemplar_text_model: probe_sql.EXEMPLAR_TRIGRAMS,
    jobs.stream_ingest_deliveries: jobs_sql.DELIVERED_ESSAYS_BY_FILE,
    jobs.stream_latest_revisions: jobs_sql.LATEST_REVISIONS,
    jobs.stream_daily_intake: jobs_sql.DAILY_INTAKE,
    jobs.stream_unknown_words: jobs_sql.UNKNOWN_WORDS,
    jobs.stream_grade_norms: jobs_sql.GRADE_NORMS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@pytest.mark.thorough
@parametrize_jobs
def test_matches_sql_on_sample(spark, sample, job):
    assert_matches_sql(job(spark, sample), SQL_BY_JOB[job], sample)


@parametrize_jobs
def test_matches_sql_on_edge_cases(spark, awkward, job):
    assert_matches_sql(job(spark, awkward), SQL_BY_JOB[job], awkward)


@pytest.mark.thorough
@parametrize_jobs
def test_matches_sql_without_broadcasts(spark, awkward, as_if_huge, job):
    assert_matches_sql(job(spark, awkward), SQL_BY_JOB[job], awkward)


@pytest.mark.thorough
@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
