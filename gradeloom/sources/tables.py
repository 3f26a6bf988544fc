"""Schemas and readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "essays": (
        "essay_id bigint, essay_set int, essay string, rater1_score int, rater2_score int, domain1_score int"
    ),
    "essay_lines": "file_name string, line_no bigint, line_bytes binary, delivered_at timestamp",
    "new_essays": "essay_id bigint, revision bigint, essay_set int, essay string, submitted_at timestamp",
    "feature_rows": (
        "essay_id bigint, embedding string, essay_set int, nb_words int, nb_organization int, nb_caps int,"
        " nb_person int, nb_location int, nb_money int, nb_time int, nb_date int, nb_percent int,"
        " nb_orth_error int, vectorized array<float>"
    ),
    "feature_labels": "essay_id bigint, split string, score double",
    "lexicon": "word string, freq bigint",
    "grammar_rules": "rule_id bigint, match_regex string, replacement string",
    "lemmas": "form string, lemma string",
    "stop_words": "word string",
    "word_vectors": "word string, vector array<float>",
    "score_log": "model_name string, train_error double, test_error double",
}
CORPUS_TABLES = (
    "essays",
    "lexicon",
    "grammar_rules",
    "lemmas",
    "stop_words",
    "word_vectors",
)
ARCHIVE_TABLES = ("feature_rows", "feature_labels")
# Deduplication key for `new_essays`. Rows with the same key are exact duplicates.
SUBMISSION_KEY = ("essay_id", "revision")


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, path: str, table_name: str, all_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or with every stored column if `all_columns` is set."""
    reader = spark.read if all_columns else spark.read.schema(SCHEMAS[table_name])
    return reader.parquet(path)


def check_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate table schemas, raising a single error that lists all missing columns and type mismatches."""
    errors = []
    for table_name in table_names:
        actual_types = dict(
            read_table(
                spark, table_path(data_dir, table_name), table_name, all_columns=True
            ).dtypes
        )
        for field in StructType.fromDDL(SCHEMAS[table_name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{table_name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise ValueError("Unexpected input: " + "; ".join(errors))
