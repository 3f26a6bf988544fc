"""Tests for stages, file formats and job outputs in the work directory. Inline file contents are synthetic."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from gradeloom.operators import correction
from gradeloom.operators.deliveries import FIELDS
from gradeloom.operators.distribution import create_local_dataframe
from gradeloom.plans import intake, intake_sql, language, language_sql
from gradeloom.session import temporary_settings
from gradeloom.sources.essay_files import (
    read_delimited,
    read_delivery_lines,
    read_essay_folder,
)
from gradeloom.sources.formats import Csv, Parquet
from gradeloom.sources.stages import Stage
from gradeloom.sources.storage import new_work_dir, get_checkpoint_dir
from gradeloom.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail,
    read_rows,
    run_sql,
    collect_tuples,
    write_table,
    write_tables,
)


def test_failed_write_is_not_committed_and_preserves_previous_version(spark, tmp_path):
    stage = Stage(spark, str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('stopped by the test'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        stage.ensure(lambda: failing_df)
    assert not stage.is_finished()
    assert stage.ensure(lambda: spark.range(3)).count() == 3
    with pytest.raises(Exception, match="stopped by the test"):
        stage.publish(failing_df)
    assert stage.ensure(fail).count() == 3
    assert stage.publish(spark.range(5)).count() == 5
    assert (stage.read().count(), stage.read(1).count(), stage.read_all().count()) == (
        5,
        3,
        8,
    )


@pytest.mark.parametrize(
    "file_format",
    [
        Parquet(),
        Parquet(("part",)),
        Csv(),
        Csv(header=False),
        Csv(compression="gzip", partition_by=("part",)),
    ],
)
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            ("07", ' a, "b"\nc\\ ', 0.1 + 0.2),
            ("a/b", "", float("inf")),
            ("07", None, None),
        ],
    ],
)
def test_file_formats_round_trip_schema_and_rows(spark, tmp_path, file_format, rows):
    df = create_local_dataframe(spark, rows, "part string, text string, number double")
    Stage(spark, str(tmp_path), file_format).save(df)
    restored = Stage(spark, str(tmp_path), file_format).read()
    assert restored.dtypes == df.dtypes
    assert_same_rows(collect_tuples(restored), rows, tolerance=0)


def test_stage_is_rebuilt_when_input_table_changes(spark, tmp_path):
    def make_stage():
        return Workspace(spark, tmp_path / "data", tmp_path / "work").stage(
            "result", reads=["lexicon"]
        )

    write_tables(tmp_path / "data")
    make_stage().ensure(lambda: spark.range(1))
    write_table(tmp_path / "data/stop_words.parquet", "stop_words", [("the",)])
    assert make_stage().ensure(fail).count() == 1
    write_table(tmp_path / "data/lexicon.parquet", "lexicon", [("bike", 1)])
    assert make_stage().is_outdated()
    assert (
        make_stage().ensure(lambda: spark.range(2)).count()
        == make_stage().ensure(fail).count()
        == 2
    )


def test_work_dir_uses_checkpoint_dir_and_cluster_requires_it(spark):
    assert new_work_dir(spark).startswith(get_checkpoint_dir(spark))
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=yarn_context, conf={"spark.checkpoint.dir": "/all/"}
            )
        )
        == "/all"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=yarn_context, conf={}))


@pytest.mark.parametrize(
    "schema", [None, "essay_id int, essay string, `grade.1` double"]
)
def test_read_delimited_decodes_windows_1252(spark, tmp_path, schema):
    (tmp_path / "essays.tsv").write_bytes(
        b'essay_id\tessay\tgrade.1\r\n1\t"\x93hi\x94\t""caf\xe9"" \x81"\t2.5\r\n'
    )
    df = read_delimited(spark, str(tmp_path), schema)
    assert df.dtypes == [
        ("essay_id", "int"),
        ("essay", "string"),
        ("grade.1", "double"),
    ]
    assert collect_tuples(df) == [(1, '“hi”\t"café" \ufffd', 2.5)]


def test_files_read_in_blocks_match_line_table_ingestion(spark, sample, tmp_path):
    source_rows = read_rows(sample, "essay_lines")
    lines = sorted(
        (f"é +{row['file_name']}", row["line_no"], row["line_bytes"])
        for row in source_rows
    )
    deliveries_dir = tmp_path / "deliveries"
    deliveries_dir.mkdir()
    for name, _, content in lines:
        with (deliveries_dir / name).open("ab") as file:
            file.write(content + b"\r\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert (
            sorted(
                collect_tuples(
                    read_delivery_lines(spark, str(deliveries_dir)).drop("delivered_at")
                )
            )
            == lines
        )
    assert_matches_sql(
        intake.ingest_essay_files(spark, tmp_path), intake_sql.DELIVERED_ESSAYS, sample
    )


def test_ingestion_is_incremental_and_quarantines_invalid_lines(
    spark, awkward, tmp_path
):
    lines = Workspace(spark, awkward).table("essay_lines")
    output_dir = str(tmp_path / "delivered_essays")
    intake.ingest_lines(lines.filter("line_no < 7"), output_dir)
    assert_matches_sql(
        intake.ingest_essay_files(spark, awkward, tmp_path),
        intake_sql.DELIVERED_ESSAYS,
        awkward,
    )

    quarantined = intake.ingest_lines(lines, output_dir).filter(
        "status = 'quarantined'"
    )
    invalid_lines_sql = f"""
        SELECT file_name, line_no, line_bytes, verdict AS problem
        FROM ({intake_sql.VALIDATED_LINES}) JOIN essay_lines USING (file_name, line_no)
        WHERE verdict NOT LIKE '%scored' AND line_bytes NOT IN ('', '  ')"""
    assert_matches_sql(
        quarantined.select("file_name", "line_no", "line_bytes", "problem"),
        invalid_lines_sql,
        awkward,
    )


def test_ingestion_preserves_bare_carriage_return_and_appends_redelivered_changes(
    spark, tmp_path
):
    (tmp_path / "deliveries").mkdir()
    unchanged_line = b'1\t1\t"one\rline"\t1\t1\t1\r\n'
    old_line = b"2\t1\told\t2\t2\t2\n"
    new_line = b"3\t1\tnew\t3\t3\t3"
    for lines, n_versions in [
        (unchanged_line + old_line, 1),
        (unchanged_line + new_line, 2),
        (unchanged_line + new_line, 2),
    ]:
        (tmp_path / "deliveries/monday.tsv").write_bytes(b"header\r\n" + lines)
        ingested = intake.ingest_essay_files(spark, tmp_path, tmp_path / "work")
        assert len(list(tmp_path.glob("work/delivered_essays/*"))) == n_versions
    assert dict(collect_tuples(ingested.select("essay_id", "essay"))) == {
        1: "one\rline",
        2: "old",
        3: "new",
    }
    assert "Union" not in ingested._jdf.queryExecution().toString()


def test_ingest_by_header_resolves_columns_per_file(spark, tmp_path, as_if_huge):
    files = {
        "wide.tsv": b"essay_id\tessay_set\tessay\tsize\tmean.score\tstatus\n"
        b'1\t2\t"a\t""b""\r\x80 "\t7\t3\tNA\n2\t2\n\n',
        "reordered.tsv": b"mean.score\tESSAY_SET\tessay_id\t\tsize\tsize\r\n"
        b"2.5\t4\t3\tx\t3000000000\tno\r\n1\tn/a\t4\t\t\t",
        "header only.tsv": b"essay_id\tunused\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    ingested = intake.ingest_by_header(
        spark, str(tmp_path / "in"), str(tmp_path / "table")
    )
    extra_columns = {
        "column_4": "string",
        "mean.score": "double",
        "size": "bigint",
        "status": "string",
        "unused": "string",
    }
    assert ingested.dtypes == [*FIELDS.items(), *extra_columns.items()]
    assert sorted(collect_tuples(ingested)) == [
        (1, 2, 'a\t"b"\r€ ', None, None, None, None, 3.0, 7, "NA", None),
        (3, 4, None, None, None, None, "x", 2.5, 3_000_000_000, None, None),
    ]
    quarantined = (
        Stage(spark, str(tmp_path / "table")).read().filter("status = 'quarantined'")
    )
    errors_by_file = dict(collect_tuples(quarantined.select("file_name", "problem")))
    assert errors_by_file == {"wide.tsv": "wrong_fields", "reordered.tsv": "bad_number"}


def test_writes_one_text_file_per_essay(spark, awkward, tmp_path):
    intake.essays_from_text_files(spark, awkward, tmp_path / "with space")
    expected = run_sql(intake_sql.LATEST_SUBMITTED_TEXTS, awkward)[1]
    assert {path.name: path.read_bytes() for path in tmp_path.rglob("*.txt")} == {
        f"{topic}_{essay_id}.txt": f"{essay}\n".encode()
        for essay_id, topic, essay, _ in expected
    }


def test_read_essay_folder_handles_externally_written_files(spark, tmp_path):
    (tmp_path / "3_14.txt").write_text("no line feed at the end")
    (tmp_path / "notes.txt").write_text("not an essay\n")
    assert collect_tuples(read_essay_folder(spark, str(tmp_path))) == [
        (14, 3, "no line feed at the end")
    ]


def test_completed_stage_preserves_extra_columns_and_refreshes_incrementally(
    spark, awkward, tmp_path, monkeypatch
):
    language.build_corrected_essays(spark, awkward, tmp_path)
    assert (
        "rater1_score"
        in language.corrected_essays(Workspace(spark, awkward, tmp_path)).columns
    )

    original_correct_essays = correction.correct_essays
    corrected_counts = []

    def correct_essays_spy(essays, *resources):
        corrected_counts.append(essays.count())
        return original_correct_essays(essays, *resources)

    monkeypatch.setattr(correction, "correct_essays", correct_essays_spy)
    reused = language.build_corrected_essays(spark, awkward, tmp_path)
    assert_matches_sql(reused, language_sql.CORRECTED_ESSAYS, awkward)
    refreshed = language.refresh_corrected_essays(spark, awkward, tmp_path)
    assert corrected_counts == [refreshed.filter("recomputed").count()]
    refreshed_again = language.refresh_corrected_essays(spark, awkward, tmp_path)
    assert_same_rows(
        collect_tuples(refreshed_again),
        collect_tuples(refreshed.withColumn("recomputed", lit(False))),
    )
