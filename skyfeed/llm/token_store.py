"""Token ids of a corpus in compressed files with access to single documents.

The files hold blocks of documents in ascending id order.  Every document is
one zstandard frame, compressed with a dictionary that all documents share, so
that short ones compress well on their own.  A block lists its documents with
the byte offset of each frame and the hash of the dictionary; reading one
document decompresses its frame alone.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfeed.llm.bpe import BpeEncoder, with_end
from skyfeed.llm.text import slices

BLOCK_SCHEMA = ("shard int, block int, first_id bigint, last_id bigint, tokens_before bigint, "
                "dictionary_hash string, doc_ids array<bigint>, n_tokens array<bigint>, "
                "offsets array<bigint>, frames binary")
#: Bytes of frames in a block, or one document.
BLOCK_BYTES = 256 * 1024
#: Parquet row groups stay small, as a block is one value.
_ROW_GROUP = {"parquet.block.size": str(8 * 1024 * 1024), "compression": "uncompressed"}


def train_dictionary(samples: list[bytes], size: int = 64 * 1024) -> bytes:
    """A zstandard dictionary for serialized id arrays; empty when the samples
    are too few to train one."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _codec_dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      dictionary_sample: int = 1000) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids below
    ``path``.

    The dictionary is trained on ``dictionary_sample`` documents at most.  A
    null or empty text has the end id only.  Documents with equal ids all stay,
    documents with a null id come first.  Other columns are not kept."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.col(text_col).cast("string").alias("text"))

    def sample_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder.of(tokenizer)
        for batch in slices(batches, "text"):
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            # Frames of up to 16 KB teach the dictionary as much as long ones.
            raw = [ids[a:min(b, a + 4096)].astype("<u4").tobytes()
                   for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_pydict({"ids": pa.array(raw, pa.binary())})

    samples = docs.limit(dictionary_sample).mapInArrow(sample_ids, "ids binary").collect()
    dictionary = train_dictionary([bytes(r.ids) for r in samples])
    digest = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder.of(tokenizer)
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_codec_dictionary(dictionary))
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        sizes: list[int] = []
        offsets: list[int] = [0]
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            known = [i for i in doc_ids if i is not None]
            row = {"shard": shard, "block": number, "first_id": min(known, default=None),
                   "last_id": max(known, default=None), "tokens_before": before,
                   "dictionary_hash": digest, "doc_ids": doc_ids, "n_tokens": sizes,
                   "offsets": offsets, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in slices(batches, "text"):
            ids, bounds = with_end(*encoder.encode(batch.column("text")), end_id)
            ids = ids.astype("<u4")
            for doc_id, a, b in zip(batch.column("id").to_pylist(), bounds[:-1].tolist(),
                                    bounds[1:].tolist()):
                frame = compressor.compress(ids[a:b].tobytes())
                doc_ids.append(doc_id)
                sizes.append(b - a)
                offsets.append(offsets[-1] + len(frame))
                frames.append(frame)
                if offsets[-1] >= BLOCK_BYTES:
                    yield block()
                    number, before = number + 1, before + sum(sizes)
                    doc_ids, sizes, offsets, frames = [], [], [0], []
        if doc_ids:
            yield block()

    spark.createDataFrame([(digest, bytearray(dictionary))],
                          "dictionary_hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    (docs.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(blocks, BLOCK_SCHEMA).write.options(**_ROW_GROUP).parquet(f"{path}/blocks"))


_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
    ("last_id", pa.int64()), ("tokens_before", pa.int64()), ("dictionary_hash", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r.dictionary_hash: bytes(r.dictionary)
            for r in spark.read.parquet(f"{path}/dictionary").collect()}


def _block_ids(row: dict, dictionaries: dict[str, bytes], wanted: set | None = None
               ) -> Iterator[tuple[int, int, np.ndarray]]:
    """Position in its block, id and token ids of each (wanted) document."""
    decompressor = zstandard.ZstdDecompressor(
        dict_data=_codec_dictionary(dictionaries[row["dictionary_hash"]]))
    frames, offsets = row["frames"], row["offsets"]
    for k, doc_id in enumerate(row["doc_ids"]):
        if wanted is None or doc_id in wanted:
            raw = decompressor.decompress(frames[offsets[k]:offsets[k + 1]])
            yield k, doc_id, np.frombuffer(raw, "<u4")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents (doc_id, ids): only blocks that can hold them
    are read and only their frames are decompressed."""
    dictionaries, wanted = _dictionaries(spark, path), set(doc_ids)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").where(
        F.exists(F.array(*[F.lit(i).cast("bigint") for i in wanted]),
                 lambda i: (i >= F.col("first_id")) & (i <= F.col("last_id"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(i, ids.tolist()) for _, i, ids in _block_ids(row, dictionaries, wanted)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i for i, _ in found], pa.int64()),
                         pa.array([x for _, x in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    return blocks.mapInArrow(pick, "doc_id bigint, ids array<bigint>")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit)."""
    dictionaries = _dictionaries(spark, path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row for each write task: their sums give where each shard starts.
    shards = (blocks.select("shard", F.aggregate("n_tokens", F.lit(0).cast("bigint"),
                                                 lambda a, n: a + n).alias("n"))
              .groupBy("shard").agg(F.sum("n").alias("n")).collect())
    starts, total = {}, 0
    for row in sorted(shards):
        starts[row.shard], total = total, total + row.n

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                sizes = np.array(row["n_tokens"], np.int64)
                first = starts[row["shard"]] + row["tokens_before"] + np.cumsum(sizes) - sizes
                read = [(len(ids), zlib.crc32(ids)) for _, _, ids in _block_ids(row, dictionaries)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(first),
                     pa.array([n for n, _ in read], pa.int64()),
                     pa.array([c for _, c in read], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(digests, T.StructType([
        T.StructField(n, T.LongType()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")]))
