from pathlib import Path

import pytest

from gradeloom import __main__ as command_line
from tests.support import write_tables
from tests.test_against_sql import SQL_BY_JOB

JOBS = command_line.find_jobs()


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = command_line.build_parser().format_help()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


@pytest.mark.thorough
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job not in SQL_BY_JOB]
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
