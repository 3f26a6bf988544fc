"""Small corpora covering edge cases. All texts are synthetic test data."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradeloom.operators.distribution import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion sh wh".split(),
    "de": "sch ein ung keit heit ber ge ü ä ö ß ach lich pf tz".split(),
    "fr": "eau é è ê ou ai que eux ment ier elle ç aux oi tre".split(),
}
STOP_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "fr": ["le", "la", "et"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "two words",
    "42 -- 17 !!!",
    "É é ǅ İ ΟΔΟΣ. a b c\x1cd\x85e ́x é, nul\x00byte",
    "Don't e-mail 3.14, x., y..z it's. 'S <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>. ,",
    "привет κόσμε 你好世界 😀😀 " * 12,
    "x" * 3_000,
    "ab" * 700 + " spam" * 900,
]
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    size key row spans ids start length offset score lang_pred shard slot kept first words lines copies weight
    identity left n rank place stratum target held_out phase count digest virtual_slot sequence_id
    """.split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        return rng.choice(STOP_WORDS[lang]) if rng.random() < 0.25 else synthetic_word

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0]
        for _ in range(n_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choice(
            [[], [f"edit{rng.randrange(3)}"]]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, adding the `CONFLICTING_COLUMN_NAMES` columns."""
    df = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.repartition(n_partitions).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
