"""Streams give the batch result whatever the batches, stops and arrival order."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradeloom.operators.distribution import create_local_dataframe
from gradeloom.session import temporary_settings
from gradeloom.sources.stages import Stage
from gradeloom.sources.workspace import Workspace
from gradeloom.streaming import arrivals, jobs, jobs_sql, streams
from gradeloom.streaming.upserts import UpsertTable
from tests import brute_force as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_tuples,
    write_table,
    write_tables,
)

STREAMS = {
    jobs.stream_ingest_deliveries: ("essay_lines", jobs_sql.DELIVERED_ESSAYS_BY_FILE),
    jobs.stream_latest_revisions: ("new_essays", jobs_sql.LATEST_REVISIONS),
    jobs.stream_daily_intake: ("new_essays", jobs_sql.DAILY_INTAKE),
    jobs.stream_unknown_words: ("new_essays", jobs_sql.UNKNOWN_WORDS),
    jobs.stream_grade_norms: ("essays", jobs_sql.GRADE_NORMS),
}


def append_input_file(
    source: str, folder, table: str, part: slice = slice(None)
) -> None:
    """Add some of a table's rows to its folder as one more file."""
    rows = [tuple(row.values()) for row in read_rows(source, table)][part]
    write_table(folder / f"{table}.parquet" / f"from-{part.start}.parquet", table, rows)


def assert_matches_batch_fit(models, data_dir: str) -> None:
    expected = plain.fit_ridge_by_group(
        plain.read_labelled_archive(data_dir), "embedding"
    )
    rows = [
        (embedding, intercept, list(weights))
        for embedding, (intercept, weights) in expected.items()
    ]
    assert_same_rows(collect_tuples(models.drop("n_train")), rows)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_rerun_takes_in_just_the_files_that_came_since(spark, awkward, tmp_path, job):
    (table, sql), data_dir = STREAMS[job], tmp_path / "data"
    append_input_file(awkward, data_dir, "lexicon")
    append_input_file(awkward, data_dir, table, slice(1, None, 2))
    assert not job(spark, data_dir, tmp_path / "work").isEmpty()
    append_input_file(awkward, data_dir, table, slice(0, None, 2))
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, tmp_path / "work"), sql, awkward)


@pytest.mark.parametrize(
    "job", [*list(STREAMS)[1:], jobs.stream_ridge_refresh], ids=lambda job: job.__name__
)
def test_a_batch_saved_but_not_committed_counts_once(
    spark, awkward, tmp_path, monkeypatch, job
):
    save = Stage.save

    def stop_after_second_batch(stage, rows, version=None):
        location = save(stage, rows, version)
        if version == 2:
            raise InterruptedError("stopped by the test")
        return location

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(Stage, "save", stop_after_second_batch)
        job(spark, awkward, tmp_path)
    resumed = job(spark, awkward, tmp_path)
    if job in STREAMS:
        assert_matches_sql(resumed, STREAMS[job][1], awkward)
    else:
        assert_matches_batch_fit(resumed, awkward)


def test_ridge_refresh_does_not_read_earlier_files_again(spark, awkward, tmp_path):
    data_dir = tmp_path / "data"
    append_input_file(awkward, data_dir, "feature_labels")
    append_input_file(awkward, data_dir, "feature_rows", slice(0, 700))
    jobs.stream_ridge_refresh(spark, data_dir, tmp_path / "work")
    # The first file is emptied, so its rows can only come from the saved moments.
    append_input_file(awkward, data_dir, "feature_rows", slice(0, 0))
    append_input_file(awkward, data_dir, "feature_rows", slice(700, None))
    assert_matches_batch_fit(
        jobs.stream_ridge_refresh(spark, data_dir, tmp_path / "work"), awkward
    )


def test_a_single_file_takes_several_batches_and_each_is_published(
    spark, sample, tmp_path
):
    jobs.stream_grade_norms(spark, sample, tmp_path)
    published = Stage(spark, str(tmp_path / "streams/norms/table"))
    totals = [
        published.read(version).agg(F.sum("n")).first()[0] for version in (1, 2, 3)
    ]
    assert totals == sorted(set(totals))


def test_batches_keep_to_the_byte_budget_and_state_to_the_submission_keys(
    spark, tmp_path
):
    write_table(tmp_path / "lexicon.parquet", "lexicon", [("the", 1)])
    for number in range(8):
        rows = [
            (essay_id, 1, 1, "the qq ww qq ee", None)
            for essay_id in range(10 * number, 10 * number + 20)
        ]
        write_table(
            tmp_path / f"new_essays.parquet/{number}.parquet", "new_essays", rows * 3
        )
    space = Workspace(spark, tmp_path)
    file_bytes = (tmp_path / "new_essays.parquet/0.parquet").stat().st_size
    with temporary_settings(
        spark, {arrivals.BATCH_BYTES_KEY: str(file_bytes * 3 // 2)}
    ):
        submissions = arrivals.read_table_stream(space, "new_essays")
    stream = streams.build_unknown_words_stream(
        submissions, space.table("lexicon"), space.path("words")
    )
    query = stream.start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [60] * 8
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [90]
    assert sorted(collect_tuples(stream.result())) == [
        ("ee", 90, 90, None),
        ("qq", 180, 90, None),
        ("ww", 90, 90, None),
    ]


def test_a_replaced_file_is_refused_rather_than_counted_twice(spark, tmp_path):
    essay = (1, 1, "text", 1, 1, 1)
    jobs.stream_grade_norms(
        spark, write_tables(tmp_path / "data", essays=[essay]), tmp_path / "work"
    )
    data_dir = write_tables(tmp_path / "data", essays=[essay, (2, *essay[1:])])
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_grade_norms(spark, data_dir, tmp_path / "work")


def test_days_are_utc_in_any_session_and_its_settings_are_left_alone(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, new_essays=[(1, 1, 1, "a b", datetime(2024, 3, 1, tzinfo=UTC))]
    )
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        before = spark.conf.getAll
        assert collect_tuples(jobs.stream_daily_intake(spark, data_dir)) == [
            (date(2024, 3, 1), 1, 1, 0, 2)
        ]
        assert spark.conf.getAll == before


def test_upserts_are_merged_into_few_parts(spark, tmp_path):
    table = UpsertTable(
        Stage(spark, str(tmp_path)),
        lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        table.upsert(
            create_local_dataframe(
                spark, [("all", 1), (str(batch_id), 1)], "key string, n long"
            ),
            batch_id,
        )
        expected = {"all": batch_id + 1} | {
            str(earlier): 1 for earlier in range(batch_id + 1)
        }
        assert dict(collect_tuples(table.read())) == expected
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
