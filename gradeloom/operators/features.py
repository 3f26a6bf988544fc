"""Build the design matrix: one unscaled array per essay of its topic, ten count features and document vector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat, expr

from gradeloom.functions.numeric import is_valid_vector
from gradeloom.operators.correction import COUNT_FEATURES
from gradeloom.operators.pooling import VECTOR_SIZE

SCALAR_FEATURES = ("essay_set", *COUNT_FEATURES)
VECTOR_FEATURES = tuple(f"vec_{index}" for index in range(VECTOR_SIZE))
FEATURES = SCALAR_FEATURES + VECTOR_FEATURES

TRAINED = "w2v"
PRETRAINED = "glove"
EMBEDDINGS = (TRAINED, PRETRAINED)


def is_complete() -> Column:
    """Return whether all of a row's `FEATURES` are non-null and finite."""
    has_scalars = expr(" AND ".join(f"{name} IS NOT NULL" for name in SCALAR_FEATURES))
    return has_scalars & is_valid_vector("vectorized", VECTOR_SIZE)


def feature_array() -> Column:
    """Assemble the scalar columns and `vectorized` into one array, in `FEATURES` order."""
    return concat(
        to_double_array(SCALAR_FEATURES), expr("CAST(vectorized AS array<double>)")
    ).alias("features")


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return expr(f"array({', '.join(f'double({name})' for name in columns)})")


def expand_feature_columns(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Select `passthrough_cols` followed by `FEATURES`, expanding `vectorized` into one column per element."""
    vector_exprs = [
        f"get(vectorized, {index}) AS {name}"
        for index, name in enumerate(VECTOR_FEATURES)
    ]
    return df.selectExpr(*passthrough_cols, *SCALAR_FEATURES, *vector_exprs)


def design_rows(feature_rows: DataFrame) -> DataFrame:
    """Return (essay_id, embedding, essay_set, features) for rows with complete features."""
    return feature_rows.filter(is_complete()).select(
        "essay_id", "embedding", "essay_set", feature_array()
    )


def labelled_rows(feature_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the scored `design_rows` with their `split` and `score`, joined by id rather than by position."""
    # Cast the features to doubles after the join, so they are shuffled at their stored size.
    targets = labels.filter("score IS NOT NULL").select("essay_id", "split", "score")
    joined = feature_rows.filter(is_complete()).join(targets, "essay_id")
    return joined.select(
        "essay_id", "embedding", "essay_set", feature_array(), "split", "score"
    )


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def count_excluded_rows(feature_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the rows that `labelled_rows` excludes, by embedding and reason."""
    flagged = feature_rows.select(
        "essay_id", "embedding", is_complete().alias("complete")
    )
    return (
        flagged.join(labels, "essay_id", "left")
        .groupBy("embedding")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(NOT complete) AS n_incomplete"),
            expr("count_if(complete AND score IS NULL) AS n_unlabelled"),
            expr("count_if(complete AND score IS NOT NULL) AS n_used"),
        )
    )


def align_labels(feature_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """For each essay in either table, report its embeddings, its label and whether it is usable for training."""
    flag_cols = [f"has_{embedding}" for embedding in EMBEDDINGS]
    embedding_flags = feature_rows.groupBy("essay_id").agg(
        *[
            bool_or(col("embedding") == name).alias(flag)
            for name, flag in zip(EMBEDDINGS, flag_cols)
        ]
    )
    status = f"""CASE WHEN {flag_cols[0]} IS NULL THEN 'no_features'
                      WHEN split IS NULL THEN 'no_label'
                      WHEN score IS NULL THEN 'no_score'
                      ELSE 'paired' END AS status"""
    return embedding_flags.join(labels, "essay_id", "full").selectExpr(
        "essay_id",
        *[f"coalesce({flag}, false) AS {flag}" for flag in flag_cols],
        "split",
        "score",
        status,
    )
