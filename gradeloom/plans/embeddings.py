"""Trained and pretrained word vectors, and the document embeddings pooled from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators.neighbours import all_neighbours, find_nearest_words
from gradeloom.operators.pooling import pool_vectors
from gradeloom.operators.skipgram import SHUFFLED_AS, fit_word_vectors
from gradeloom.operators.terms import coverage, topic_terms
from gradeloom.operators.tokens import with_lemmas
from gradeloom.plans.language import corrected_essays
from gradeloom.plans.wording import extract_content_words
from gradeloom.sources.workspace import Workspace

EMBEDDED_COLUMNS = ("essay_id", "essay_set", "n_tokens", "n_known", "vectorized")


def sum_pretrained_vectors(
    workspace: Workspace, essays: DataFrame, key: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Embed each corrected essay as the sum of its lemmas' pretrained vectors, including stop words."""
    lemmatized = with_lemmas(essays, workspace.table("lemmas"), key).drop("normalized")
    return pool_vectors(lemmatized, workspace.table("word_vectors"), key=key)


def pretrained_essays(workspace: Workspace) -> DataFrame:
    """Load or build the stage of corrected essays with their summed pretrained vectors."""
    return workspace.stage("pretrained_essays").ensure(
        lambda: sum_pretrained_vectors(workspace, corrected_essays(workspace))
    )


def trained_essays(workspace: Workspace) -> DataFrame:
    """Load or build the stage of corrected essays with mean-pooled trained vectors. Also saves the word vectors."""
    return workspace.stage("trained_essays").ensure(
        lambda: average_trained_vectors(workspace, corrected_essays(workspace))
    )


def average_trained_vectors(
    workspace: Workspace, essays: DataFrame, key: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Embed each corrected essay as the mean of its content words' vectors, trained on the scored corpus."""
    vectors = workspace.stage("corrected_word_vectors").ensure(
        lambda: fit_word_vectors(
            extract_content_words(workspace, corrected_essays(workspace))
        )
    )
    return pool_vectors(
        extract_content_words(workspace, essays, key),
        vectors,
        mean=True,
        key=key,
        precision=SHUFFLED_AS,
    )


def embed_essays_pretrained(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage an embedding for each scored essay: the sum of the pretrained vectors of its corrected lemmas.

    One row per essay_id: essay_set, n_tokens, n_known, vectorized.
    """
    return pretrained_essays(Workspace(spark, data_dir, work_dir)).select(
        *EMBEDDED_COLUMNS
    )


def embed_essays_trained(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage an embedding for each scored essay: the mean of word vectors trained on the corrected corpus.

    One row per essay_id: essay_set, n_tokens, n_known, vectorized.
    """
    return trained_essays(Workspace(spark, data_dir, work_dir)).select(
        *EMBEDDED_COLUMNS
    )


def train_word_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train 300-dimensional word vectors on the raw essays' content words and save them.

    One row per word: n, vector.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return workspace.stage("raw_word_vectors").ensure(
        lambda: fit_word_vectors(extract_content_words(workspace, workspace.texts()))
    )


def trained_synonyms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, word: str = "bike"
) -> DataFrame:
    """Return the five nearest neighbours of `word` in the trained word vectors.

    One row per place: word, cosine.
    """
    return find_nearest_words(train_word_vectors(spark, data_dir, work_dir), word)


def nearest_words(spark: SparkSession, data_dir: str, word: str = "bike") -> DataFrame:
    """Return the five nearest neighbours of `word` in the pretrained word vectors.

    One row per place: word, cosine.
    """
    return find_nearest_words(Workspace(spark, data_dir).table("word_vectors"), word)


def approx_word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for every word in the pretrained vectors.

    One row per word and place: neighbour, cosine.
    """
    return all_neighbours(Workspace(spark, data_dir).table("word_vectors"))


def mean_pool_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the vectors of each essay's content words, using the stored word vector table.

    One row per essay_id: n_tokens, vectorized.
    """
    workspace = Workspace(spark, data_dir)
    tokenized = extract_content_words(workspace, workspace.texts()).select(
        "essay_id", "tokens"
    )
    return pool_vectors(tokenized, workspace.table("word_vectors"), mean=True).drop(
        "n_known"
    )


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's pretrained vector coverage and its most frequent out-of-vocabulary word.

    One row per essay_set: n_tokens, n_known, coverage, n_distinct, n_distinct_known, top_missing.
    """
    workspace = Workspace(spark, data_dir)
    return coverage(
        topic_terms(workspace.texts()),
        workspace.table("lemmas"),
        workspace.table("word_vectors"),
    )
