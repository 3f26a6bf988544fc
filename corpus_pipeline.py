"""Build packed training sequences from documents: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR [WORK_DIR]`.

Every stage takes (spark, docs, sf_dir) and reads only `docs`. All stages except the last preserve the input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm import jaccard_join, mixing, packing, substring_dedup
from gradeloom.llm.language_id import LanguageIdentifier
from gradeloom.llm.staging import use_small_batches
from gradeloom.operators.distribution import ensure_parallelism
from gradeloom.session import session_builder
from gradeloom.sources.workspace import Workspace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or aren't mostly in a language learned from the `lang` labels."""
    use_small_batches(spark)
    return LanguageIdentifier.fit(docs).accept(ensure_parallelism(docs, "doc_id"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by five-word shingle Jaccard similarity (>= 0.8), keeping the first of each group."""
    use_small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes, keeping each only in the first document that contains it."""
    use_small_batches(spark)
    return substring_dedup.remove_repeats(docs, substring_dedup.repeated_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so word counts per source follow the repeating weights 1, 2, 3. Copies keep their doc_id."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, mixing.cycling_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 4,096-token sequences, one row per chunk: doc_id, start, length, doc_tokens, ids, sequence_id, offset."""
    use_small_batches(spark)
    return packing.pack_pieces(packing.cut_pieces(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet.

    Pass the `work_dir` of an interrupted run over the same table to resume after the last completed stage.
    """
    workspace = Workspace(spark, sf_dir, work_dir, reads=["documents"])
    docs = workspace.table("documents", all_columns=True)
    for name, stage in STAGES:
        docs = workspace.stage(name).ensure(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the sequences")
    parser.add_argument(
        "work_dir", nargs="?", help="folder for the stages; reuse it to resume"
    )
    args = parser.parse_args()
    chunks_df = run(
        session_builder("corpus-pipeline").getOrCreate(), args.data_dir, args.work_dir
    )
    packing.assemble_sequences(chunks_df).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
