"""Jobs that run each operator with production settings on a full table in a data directory and report per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
)

from gradeloom.llm import (
    embedding_dedup,
    lm_scoring,
    mixing,
    packing,
    quality,
    sharding,
    substring_dedup,
)
from gradeloom.llm.jaccard_join import JaccardJoin
from gradeloom.llm.language_id import LanguageIdentifier
from gradeloom.llm.staging import use_small_batches
from gradeloom.llm.token_files import TokenStore
from gradeloom.operators.distribution import ensure_parallelism
from gradeloom.operators.ordering import number_rows
from gradeloom.sources.storage import new_work_dir
from gradeloom.sources.tables import table_path

N_SHARDS = 40


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions for text processing to use every core."""
    return ensure_parallelism(_read_documents(spark, data_dir), "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of doc_id assigns a document to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more.

    One row per document: doc_id, n_shingles, component_id.
    """
    return JaccardJoin(
        _texts(spark, data_dir), shingle_words=3, threshold=0.9
    ).components()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences of 4,096 tokens.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    pieces = packing.cut_pieces(_texts(spark, data_dir))
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(piece_metadata)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document.

    One row per document: doc_id, held_out, lang_pred, score.
    """
    held_out = _in_fold(2, 4)
    identifier = LanguageIdentifier.fit(
        _read_documents(spark, data_dir).filter(~held_out)
    )
    return identifier.label(_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document.

    One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    docs = _texts(spark, data_dir)
    deduped = substring_dedup.apply_span_cuts(
        docs, substring_dedup.repeated_spans(docs)
    )
    return deduped.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings that have a cosine similarity of 0.95 or more.

    One row per vector: vec_id, n_links, component_id, kept.
    """
    return embedding_dedup.cosine_duplicates(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def token_file_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files under `work_dir`, then read them back and return their index.

    One row per document: doc_id, start, n_tokens, ids_crc32.
    """
    token_store = TokenStore(spark, f"{work_dir or new_work_dir(spark)}/tokens")
    token_store.write(_read_documents(spark, data_dir))
    return token_store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of them, and with a word-frequency baseline.

    One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_subwords.
    """
    return lm_scoring.score_documents(_texts(spark, data_dir), held_out=_in_fold(1, 5))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 1, 2 and 3.

    One row per document: doc_id, size, source_size, target, taken, copies, source.
    """
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cycling_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules.

    One row per document: doc_id, five counts, base_failed (too short or repetitive), kept, failed_rules.
    """
    evaluated = quality.evaluate_quality(_texts(spark, data_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.signal for rule in quality.BASE_RULES])
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id",
        *quality.COUNTS,
        base_failed.alias("base_failed"),
        "kept",
        failed_rules,
    )


def shard_layout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, updating the slot map in `work_dir` if one exists.

    One row per document: doc_id, size, text_crc32, law (the balancing metric), shard, slot (position in the shard),
    grown_shard (null, because ids alone don't determine which rows move to a new shard), virtual_slot.
    """
    docs = _read_documents(spark, data_dir)
    slot_map_store = sharding.SlotMapStore(
        spark, f"{work_dir or new_work_dir(spark)}/slot_maps"
    )
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    records = docs.select(
        "doc_id", sharding.record_bytes().alias("size"), checksum.alias("text_crc32")
    )
    assigned = slot_map_store.assign(records, slot_map_store.rebalance(docs, N_SHARDS))
    return number_rows(
        assigned, ["shard"], ["virtual_slot", "doc_id", "text_crc32"], "place"
    ).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        (col("place") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
