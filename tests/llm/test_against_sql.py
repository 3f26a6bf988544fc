"""Compare jobs that have a SQL equivalent against DuckDB on edge-case data."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradeloom.llm import jobs, jobs_sql
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, read_rows, collect_tuples

SQL_BY_JOB = {
    jobs.similar_document_groups: jobs_sql.SIMILAR_DOCUMENT_GROUPS,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES,
    jobs.similar_embedding_groups: jobs_sql.SIMILAR_EMBEDDING_GROUPS,
}
VECTORS = [
    None,
    [0, 0],
    [1, None],
    [1, float("nan")],
    [1, 0],
    [1, 0],
    [4, 1],
    [2, 1],
    [0, 1],
    [-1, 0],
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, tmp_path, job):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(sample, "documents")[:30]),
        *EDGE_CASE_TEXTS,
    ]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "embeddings": pa.table(
            {
                "vec_id": range(len(VECTORS)),
                "embedding": pa.array(VECTORS, pa.list_(pa.float32())),
            }
        ),
    }
    with duckdb.connect() as connection:
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.register(name, table)
        expected = connection.sql(SQL_BY_JOB[job])
        actual = job(spark, str(tmp_path))
        assert actual.columns == expected.columns
        assert_same_rows(collect_tuples(actual), expected.fetchall())
