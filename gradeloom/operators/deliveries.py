"""Parse, validate and upsert graded essay files, read as rows of (file_name, line_no, line_bytes, delivered_at).

Files are tab-separated windows-1252 with a header in line 1. Each line is validated independently, so task
size does not depend on file size.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    decode,
    explode,
    expr,
    format_string,
    get,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from gradeloom.functions.delimited import (
    is_decimal_number,
    latin1_to_windows_1252,
    split_fields,
    parse_strict_integer,
)
from gradeloom.operators.distribution import broadcast_if_small, join_lookup
from gradeloom.operators.ordering import last_rows
from gradeloom.sources.storage import cut_lineage

# Declared schema of a line, in field order.
FIELDS = {
    "essay_id": "bigint",
    "essay_set": "int",
    "essay": "string",
    "rater1_score": "int",
    "rater2_score": "int",
    "domain1_score": "int",
}
PROBLEMS = ("wrong_fields", "missing_key", "bad_number")
LINE_CATEGORIES = (*PROBLEMS, "unscored", "scored")
INFERRED_TYPES = ("int", "bigint", "double", "string")
MAX_COLUMNS = 4_096
NOT_BLANK = "trim(decode(line_bytes, 'ISO-8859-1')) <> ''"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed `FIELDS` and add `problem`, the first of `PROBLEMS` that applies, if any."""
    raw_fields = {name: get("fields", index) for index, name in enumerate(FIELDS)}
    values, problem = _parse_fields(raw_fields, FIELDS, lit(len(FIELDS)))
    return (
        _with_fields(lines.filter("line_no <> 1"))
        .withColumns(values | {"problem": problem})
        .drop("fields")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each non-blank data line and set its `status` to 'accepted' or 'quarantined'.

    Accepted lines keep their typed fields; quarantined lines keep their `problem` and their raw bytes.
    """
    return _with_validation_status(parse_lines(lines.filter(NOT_BLANK)), FIELDS)


def validate_lines_by_header(lines: DataFrame) -> DataFrame:
    """Validate materialised lines like `validate_lines`, but for files with any column layout.

    Accepted values are returned in the `essay` struct. Columns are matched case-insensitively against each file's
    header. `FIELDS` come first, then extra columns sorted by name, each with the first of `INFERRED_TYPES` that
    fits its values across all files. Missing columns are null, unnamed columns are named by position, and the
    first occurrence of a duplicate name is used.
    """

    def normalise_name(field: Column, index: Column) -> Column:
        return coalesce(
            lower(latin1_to_windows_1252(field)), format_string("column_%d", index + 1)
        )

    names = transform("fields", normalise_name).alias("names")
    headers = cut_lineage(
        _with_fields(lines.filter("line_no = 1")).select("file_name", names)
    )
    header_cols = [
        name
        for (name,) in headers.select(explode("names")).distinct().take(MAX_COLUMNS + 1)
    ]
    if len(header_cols) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} different columns.")
    extra_cols = sorted(set(header_cols) - set(FIELDS))

    positions = array(
        *(
            array_position("names", name).cast("int") - 1
            for name in (*FIELDS, *extra_cols)
        )
    )
    layouts = headers.select(
        "file_name", size("names").alias("width"), positions.alias("places")
    )
    data_lines = lines.filter(f"line_no <> 1 AND {NOT_BLANK}")
    records = _with_fields(join_lookup(data_lines, layouts, ["file_name"], ["line_no"]))
    raw_fields = {
        name: get("fields", col("places")[index])
        for index, name in enumerate((*FIELDS, *extra_cols))
    }

    type_aggs = [
        F.max(when(raw_fields[name].isNotNull(), _narrowest_type(raw_fields[name])))
        for name in extra_cols
    ]
    type_indices = (
        records.filter("size(fields) = width").agg(*type_aggs).first()
        if extra_cols
        else ()
    )
    extra_types = {
        name: "string" if i is None else INFERRED_TYPES[i]
        for name, i in zip(extra_cols, type_indices)
    }
    values, problem = _parse_fields(raw_fields, FIELDS | extra_types, col("width"))
    essay = struct(*(value.alias(name) for name, value in values.items()))
    return _with_validation_status(
        records.select(*lines.columns, essay.alias("essay"), problem.alias("problem")),
        ["essay"],
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by category: one of `PROBLEMS`, unscored, or scored and usable for training."""
    categorised = parse_lines(lines).selectExpr(
        "file_name",
        "coalesce(problem, if(domain1_score IS NULL, 'unscored', 'scored')) AS verdict",
    )
    headers = lines.filter("line_no = 1").select("file_name")
    counts = [
        expr(f"count_if(verdict = '{name}') AS n_{name}") for name in LINE_CATEGORIES
    ]
    return (
        categorised.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(count("verdict").alias("n_lines"), *counts)
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each file's column types, choosing the first of `INFERRED_TYPES` that fits all of a column's values.

    Lines whose field count differs from the header's are ignored. Columns with no values default to string.
    """
    column_keys = ["file_name", "n_fields", "place"]

    def explode_fields(df: DataFrame) -> DataFrame:
        return _with_fields(df).selectExpr(
            "file_name",
            "size(fields) AS n_fields",
            "posexplode(fields) AS (place, value)",
        )

    value = col("value")
    # Pre-aggregate the values for each field count, so only a few rows per file are joined to the headers.
    column_stats = (
        explode_fields(lines.filter("line_no <> 1"))
        .filter(value.isNotNull())
        .groupBy(column_keys)
        .agg(F.max(_narrowest_type(value)).alias("kind"), count("*").alias("n_values"))
    )
    return (
        explode_fields(lines.filter("line_no = 1"))
        .join(column_stats, column_keys, "left")
        .select(
            "file_name",
            (col("place") + 1).alias("column_no"),
            latin1_to_windows_1252(coalesce(value, lit(""))).alias("column_name"),
            coalesce(get(lit(list(INFERRED_TYPES)), "kind"), lit("string")).alias(
                "inferred_type"
            ),
            coalesce("n_values", lit(0)).alias("n_values"),
        )
    )


def upsert_deliveries(essays: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert valid lines into the essays, setting `outcome` to 'inserted', 'updated' or 'unchanged'.

    Lines are deduplicated per essay, keeping the latest by delivery time, then file name, then line number. That
    line replaces the whole row, so the order in which files are applied doesn't matter. Essays with no incoming
    line are not shuffled as long as the incoming ids are small enough to broadcast.
    """
    order_cols = ["delivered_at", "file_name", "line_no"]
    valid_lines = (
        parse_lines(lines).filter("problem IS NULL").select(*FIELDS, *order_cols)
    )
    latest = cut_lineage(
        last_rows(valid_lines, ["essay_id"], order_cols).select(*FIELDS)
    )
    incoming_ids = broadcast_if_small(latest.select("essay_id"))

    existing = essays.join(incoming_ids, "essay_id", "left_semi").select(
        "essay_id", struct(*FIELDS).alias("stored")
    )
    outcome = (
        when(isnull("stored"), "inserted")
        .when(struct(*FIELDS).eqNullSafe(col("stored")), "unchanged")
        .otherwise("updated")
    )
    upserted = latest.join(existing, "essay_id", "left").select(
        *FIELDS, outcome.alias("outcome")
    )
    return upserted.union(
        essays.join(incoming_ids, "essay_id", "left_anti").select(
            *FIELDS, lit("unchanged")
        )
    )


def _parse_fields(
    fields: Mapping[str, Column], types: Mapping[str, str], n_expected: Column
) -> tuple[dict, Column]:
    """Return the typed values of a line's raw `fields` and its validation problem, expecting `n_expected` fields."""
    parsers = {
        "string": latin1_to_windows_1252,
        "double": lambda field: field.try_cast("double"),
    }
    values = {
        name: (
            parsers[dtype](fields[name])
            if dtype in parsers
            else parse_strict_integer(fields[name], dtype)
        )
        for name, dtype in types.items()
    }
    invalid = (
        fields[name].isNotNull() & values[name].isNull()
        for name, dtype in FIELDS.items()
        if dtype != "string"
    )
    problem = (
        when(array_size("fields") != n_expected, "wrong_fields")
        .when(fields["essay_id"].isNull() | fields["essay_set"].isNull(), "missing_key")
        .when(reduce(or_, invalid), "bad_number")
    )
    return values, problem


def _with_validation_status(parsed: DataFrame, value_cols: Iterable[str]) -> DataFrame:
    is_valid = col("problem").isNull()
    return parsed.withColumns(
        {
            **{name: when(is_valid, col(name)) for name in value_cols},
            "line_bytes": when(~is_valid, col("line_bytes")),
            "status": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index of the first type in `INFERRED_TYPES` that fits a non-null value."""
    return (
        when(parse_strict_integer(value, "int").isNotNull(), 0)
        .when(parse_strict_integer(value, "bigint").isNotNull(), 1)
        .when(is_decimal_number(value), 2)
        .otherwise(3)
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add `fields`, decoded as Latin-1, which is cheaper and matches windows-1252 for tabs, quotes and digits."""
    # Use a generator so each line is split only once; a plain column would be inlined into every downstream filter.
    return lines.withColumn(
        "fields", explode(array(split_fields(decode("line_bytes", "ISO-8859-1"))))
    )
