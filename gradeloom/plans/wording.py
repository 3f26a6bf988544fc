"""Tokenisation, lemmatisation and corpus term statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloom.functions.text import shrink_whitespace, tokenize
from gradeloom.operators import terms
from gradeloom.operators.distribution import fan_out
from gradeloom.operators.tokens import with_content_words, with_lemmas
from gradeloom.plans.language import corrected_essays
from gradeloom.sources.formats import Parquet
from gradeloom.sources.workspace import Workspace


def extract_content_words(
    workspace: Workspace, essays: DataFrame, key: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Return `essays` with a lemmatised `tokens` column that excludes stop words."""
    return with_content_words(
        essays, workspace.table("lemmas"), workspace.table("stop_words"), key
    )


def tokenize_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the whitespace in each essay and split it into word and punctuation tokens.

    One row per essay_id: document, tokens.
    """
    essays = Workspace(spark, data_dir).texts()
    documents = essays.select("essay_id", shrink_whitespace("essay").alias("document"))
    return documents.withColumn("tokens", tokenize("document"))


def lemmatize_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and lemmatise the words of each essay.

    One row per essay_id: normalized, lemmatized.
    """
    workspace = Workspace(spark, data_dir)
    lemmatized = with_lemmas(workspace.texts(), workspace.table("lemmas"))
    return lemmatized.selectExpr("essay_id", "normalized", "tokens AS lemmatized")


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each essay's normalised, lemmatised tokens in order, with stop words removed.

    One row per essay_id: tokens, n_tokens.
    """
    workspace = Workspace(spark, data_dir)
    return extract_content_words(workspace, workspace.texts()).selectExpr(
        "essay_id", "tokens", "size(tokens) AS n_tokens"
    )


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indexed embedding vocabulary from content words that occur at least five times.

    One row per word: word_index, n, n_essays.
    """
    workspace = Workspace(spark, data_dir)
    return terms.number_vocabulary(extract_content_words(workspace, workspace.texts()))


def topic_word_clouds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute word cloud weights for the 200 most frequent content terms in each topic's corrected essays.

    One row per essay_set and term: n, place, weight.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    ignored_terms = terms.ignored_terms(workspace.table("stop_words"))
    return workspace.stage("top_terms", Parquet(partition_by=("essay_set",))).ensure(
        lambda: fan_out(
            terms.top_terms(
                terms.topic_terms(corrected_essays(workspace), ignored_terms)
            ),
            "essay_set",
        )
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's collocations: bigrams that occur far more often than expected by chance.

    One row per essay_set, word_1 and word_2: n, llr.
    """
    workspace = Workspace(spark, data_dir)
    return terms.collocations(
        workspace.texts(), terms.ignored_terms(workspace.table("stop_words"))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's most frequent terms with a sketch, for a fast word cloud of a very large corpus.

    One row per essay_set and term: n_estimate, n_tokens.
    """
    workspace = Workspace(spark, data_dir)
    ignored_terms = terms.ignored_terms(workspace.table("stop_words"))
    return terms.dominant_terms(terms.topic_terms(workspace.texts(), ignored_terms))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in each topic and in the whole corpus.

    One row per essay_set: n_tokens, n_distinct.
    """
    return terms.vocabulary_sizes(terms.topic_terms(Workspace(spark, data_dir).texts()))
