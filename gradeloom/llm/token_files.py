"""Store a corpus as one stream of token ids, in grammar-compressed shards that support random access.

A store is a directory of two Parquet tables, so Spark commits it safely on any file system.

- `shards` has one row per shard of whole documents, in ascending doc_id order: the shard id, doc_ids, doc_lengths
  and the fields of its `Grammar`. The three binary fields hold 32-bit integers split into four byte planes, least
  significant first, so the mostly zero upper planes compress well in Parquet.
- `index` holds each shard's start offset in the stream and its n_tokens. It is written last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from gradeloom.functions.batches import to_batch
from gradeloom.llm.arrays import iter_blocks, lengths_to_offsets, pack
from gradeloom.llm.pair_grammar import Grammar, compress
from gradeloom.llm.subwords import Encoder, broadcast_encoder
from gradeloom.operators.distribution import broadcast_if_small
from gradeloom.operators.ordering import running_total

END_ID = 1
SHARD_TOKENS = 2**18
ROW_GROUP_SHARDS = 32
SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "n_terminals": pa.int64(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)


class TokenStore:
    """Reads and writes the token stream stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(
        self,
        docs: DataFrame,
        end_id: int = END_ID,
        tokenizer_path: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each row, append `end_id` and write the store. Fails if the store already exists.

        Null or empty text produces only `end_id`. Null doc_ids sort first, and rows with duplicate doc_ids are all
        kept, ordered by text. A shard ends with the document that brings it to at least `shard_tokens` tokens.
        """
        get_encoder, _ = broadcast_encoder(self.spark, tokenizer_path)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = _split_into_shards(
                _encode_documents(batches, get_encoder(), end_id), shard_tokens
            )
            for shard_id, (doc_ids, token_ids) in enumerate(
                shards, TaskContext.get().partitionId() << 32
            ):
                lengths, (n_terminals, *grammar_arrays) = list(
                    map(len, token_ids)
                ), compress(np.concatenate(token_ids))
                yield to_batch(
                    [
                        (
                            shard_id,
                            sum(lengths),
                            doc_ids,
                            lengths,
                            n_terminals,
                            *map(_to_byte_planes, grammar_arrays),
                        )
                    ],
                    SHARD_SCHEMA,
                )

        texts_df = docs.select(col("doc_id").cast("long"), "text")
        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        writer = sorted_df.mapInArrow(
            build_shards, from_arrow_schema(SHARD_SCHEMA)
        ).write
        writer = writer.option("parquet.block.row.count.limit", ROW_GROUP_SHARDS)
        writer.parquet(self._path("shards"), compression="zstd")

        offsets_df = running_total(
            self._shards().select("shard", "n_tokens"),
            [],
            ["shard"],
            col("n_tokens"),
            "stop",
        )
        offsets_df.selectExpr(
            "shard", "stop - n_tokens AS start", "n_tokens"
        ).write.parquet(self._path("index"))

    def documents(self) -> DataFrame:
        """Return one row per stored document: doc_id, start (stream offset), n_tokens, ids (little-endian 32-bit)."""

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                offsets = lengths_to_offsets(shard["doc_lengths"])
                doc_ids = pa.array(shard["doc_ids"], pa.int64())
                token_ids = pack(_decode_grammar(shard).expand(), offsets)
                columns = [
                    doc_ids,
                    shard["start"] + offsets[:-1],
                    np.diff(offsets),
                    token_ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

        shards_df = self._locate(self._shards(), self._index())
        return shards_df.mapInArrow(
            decode_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids in `[start, stop)` as one (start, ids) row per shard. Other shards are not decoded."""

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                token_ids = _decode_grammar(shard).expand(
                    start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {
                        "start": [max(start, shard["start"])],
                        "ids": [token_ids.tobytes()],
                    }
                )

        overlaps = greatest("start", lit(start)) < least(
            expr("start + n_tokens"), lit(stop)
        )
        overlapping_df = self._index().where(overlaps)
        # Literal bounds are pushed down to the scan, which prunes the other row groups using their statistics.
        min_shard, max_shard = overlapping_df.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards_df = self._locate(
            self._shards().where(col("shard").between(min_shard, max_shard)),
            overlapping_df,
        )
        return shards_df.mapInArrow(decode_shards, "start long, ids binary")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(
            self._path("shards")
        )

    def _index(self) -> DataFrame:
        return self.spark.read.schema("shard long, start long, n_tokens long").parquet(
            self._path("index")
        )

    @staticmethod
    def _locate(shards_df: DataFrame, index_df: DataFrame) -> DataFrame:
        return shards_df.join(
            broadcast_if_small(index_df.select("shard", "start")), "shard"
        )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple]:
    for block in iter_blocks(batches, "text"):
        token_ids, offsets = encoder.encode(block["text"], end_id)
        yield from zip(block["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]))


def _split_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple[list, list]]:
    doc_ids, buffer, n_tokens = [], [], 0
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        buffer.append(token_ids)
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield doc_ids, buffer
            doc_ids, buffer, n_tokens = [], [], 0
    if buffer:
        yield doc_ids, buffer


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_grammar(shard: dict) -> Grammar:
    rules, lengths, sequence = (
        _from_byte_planes(shard[name]) for name in ("rules", "lengths", "sequence")
    )
    return Grammar(shard["n_terminals"], rules.reshape(-1, 2), lengths, sequence)


def _to_byte_planes(numbers: np.ndarray) -> bytes:
    return numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
        .astype(np.int64)
    )
