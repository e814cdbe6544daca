"""Token id storage, bit-packed to the minimum width required by the vocabulary.

Directory layout:

- `blocks/`: one Parquet file per shard and one row per block. A block contains whole documents in ascending `doc_id`
  order and stores their ids and lengths, its `offset` within the shard, and the token ids as a bit-packed `payload`.
- `shards/`: the start offset of each shard in the global token sequence.
- `format.json`: the bit width and the end-of-document id. Written last.

Token `t` of the sequence is stored in the block whose range contains it, at bit `(t - block start) * width`.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    slices_within_budget,
    text_chunks,
)
from findaid.llm.bit_packing import pack, unpack, width_for
from findaid.llm.text_encoder import TextEncoder
from findaid.llm.workers import broadcast_model
from findaid.operators.relational import broadcast_below_limit
from findaid.sources import files
from findaid.sources.workspace import observe_metrics

BLOCK_TOKENS = 2**16

_BLOCK_SCHEMA = "shard INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, payload BINARY"
_SHARD_SCHEMA = "shard INT, shard_start BIGINT, shard_tokens BIGINT"
_SHARD_ROW_BYTES = 64
_ENCODE_BATCH_BYTES = 4 * 2**20
# By default, Parquet checks page and row group sizes only every 100 rows, which is too infrequent for rows this large.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a directory of bit-packed token ids."""

    spark: SparkSession
    folder: str
    width: int
    end_id: int
    shards: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        folder: str,
        block_tokens: int = BLOCK_TOKENS,
    ) -> Self:
        """Tokenize `docs (doc_id, text)`, append `end_id` to each document, and write them in ascending `doc_id` order.

        A null or empty text encodes to just the end id. A document longer than `block_tokens` gets its own block. All
        rows are written: null ids sort first, and duplicate ids are ordered by text hash. Other columns are
        ignored, and an empty input produces an empty sequence. Existing output is overwritten.
        """
        spark = docs.sparkSession
        width = width_for(max(encoder.vocabulary_size, end_id + 1))
        encoder_broadcast = broadcast_model(spark, encoder)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for chunk in text_chunks(batches, _ENCODE_BATCH_BYTES):
                lengths, ids = encoder_broadcast.value.encode(chunk["text"])
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield _pack_blocks(chunk, offset, lengths + 1, ids, width, block_tokens)
                offset += len(ids)

        sort_keys = ["doc_id", F.xxhash64("text")]
        rows = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        blocks = rows.withColumn("shard", F.spark_partition_id()).mapInArrow(
            encode_partition, _BLOCK_SCHEMA
        )
        blocks.write.options(**_PARQUET_OPTIONS).parquet(
            f"{folder}/blocks", mode="overwrite"
        )

        # There is only one row per file, so the running sum can use an unpartitioned window.
        stored_blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
        shard_sizes = stored_blocks.groupBy("shard").agg(F.expr("sum(n_tokens) AS n"))
        shard_starts = shard_sizes.selectExpr(
            "shard",
            "sum(n) OVER (ORDER BY shard) - n AS shard_start",
            "n AS shard_tokens",
        )
        shard_starts, observation = observe_metrics(shard_starts, shards="count(*)")
        shard_starts.write.parquet(f"{folder}/shards", mode="overwrite")
        files.write_json(
            spark,
            f"{folder}/format.json",
            {"width": width, "end_id": end_id, **observation.get},
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the token files written to `folder` by `write`."""
        return cls(spark, folder, **files.read_json(spark, f"{folder}/format.json"))

    def documents(self) -> DataFrame:
        """Return `(doc_id, start, ids)` for each stored document, where `start` is its global token offset."""
        width = self.width

        def unpack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_columns, lengths, ids in _unpack_blocks(batches, width):
                yield pa.record_batch(
                    {**doc_columns, "ids": to_list_array(lengths, ids.view(np.int32))}
                )

        return self._placed_blocks().mapInArrow(
            unpack_documents, "doc_id BIGINT, start BIGINT, ids ARRAY<INT>"
        )

    def checksums(self) -> DataFrame:
        """Return `(doc_id, start, n_tokens, ids_crc32)` per document, checksumming its ids as little-endian uint32."""
        width = self.width

        def compute_checksums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_columns, lengths, ids in _unpack_blocks(batches, width):
                crcs = [
                    zlib.crc32(document)
                    for document in np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])
                ]
                yield pa.record_batch(
                    {**doc_columns, "n_tokens": lengths, "ids_crc32": crcs}
                )

        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        return self._placed_blocks().mapInArrow(compute_checksums, schema)

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in `[start, stop)` as one `(start, ids)` row per block, pruning shards outside the range."""
        width = self.width

        def unpack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_pylist():
                    local_start = max(start - block["start"], 0)
                    local_stop = min(stop - block["start"], block["n_tokens"])
                    ids = unpack(block["payload"], width, local_start, local_stop).view(
                        np.int32
                    )
                    yield pa.record_batch(
                        {
                            "start": [block["start"] + local_start],
                            "ids": to_list_array([len(ids)], ids),
                        }
                    )

        overlapping_shards = self._shard_starts().filter(
            f"shard_start < {stop} AND shard_start + shard_tokens > {start}"
        )
        first_shard, last_shard = overlapping_shards.agg(
            F.min("shard"), F.max("shard")
        ).first()
        blocks = self._placed_blocks().filter(
            F.col("shard").between(first_shard, last_shard)
        )
        blocks = blocks.filter(
            f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        )
        return blocks.select("start", "n_tokens", "payload").mapInArrow(
            unpack_range, "start BIGINT, ids ARRAY<INT>"
        )

    def _shard_starts(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed_blocks(self) -> DataFrame:
        shard_starts = broadcast_below_limit(
            self._shard_starts(), self.shards * _SHARD_ROW_BYTES
        )
        blocks = (
            self.spark.read.schema(_BLOCK_SCHEMA)
            .parquet(f"{self.folder}/blocks")
            .join(shard_starts, "shard")
        )
        return blocks.selectExpr(
            "shard",
            "shard_start + offset AS start",
            "n_tokens",
            "doc_ids",
            "lengths",
            "payload",
        )


def _pack_blocks(
    chunk: pa.RecordBatch,
    offset: int,
    lengths: np.ndarray,
    ids: np.ndarray,
    width: int,
    block_tokens: int,
) -> pa.RecordBatch:
    """Split the encoded rows of `chunk` into bit-packed blocks. `offset` is the chunk's token offset in its shard."""
    docs_per_block = np.array(
        [
            doc_slice.stop - doc_slice.start
            for doc_slice in slices_within_budget(lengths, block_tokens)
        ]
    )
    doc_offsets = lengths_to_offsets(docs_per_block)
    token_offsets = lengths_to_offsets(lengths)[doc_offsets]
    return pa.record_batch(
        {
            "shard": chunk["shard"].take(doc_offsets[:-1]),
            "offset": offset + token_offsets[:-1],
            "n_tokens": np.diff(token_offsets),
            "doc_ids": to_list_array(docs_per_block, chunk["doc_id"]),
            "lengths": to_list_array(docs_per_block, lengths),
            "payload": pa.array(
                [pack(block, width) for block in np.split(ids, token_offsets[1:-1])],
                pa.binary(),
            ),
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each block's `doc_id` and `start` columns, document lengths, and flattened token ids."""
    for batch in batches:
        for row in range(len(batch)):
            lengths = batch["lengths"][row].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            doc_columns = {
                "doc_id": batch["doc_ids"][row].values,
                "start": batch["start"][row].as_py() + offsets[:-1],
            }
            yield doc_columns, lengths, unpack(
                batch["payload"][row].as_buffer(), width, 0, offsets[-1]
            )
