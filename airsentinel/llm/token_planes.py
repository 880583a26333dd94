"""Token ids on disk as compressed byte planes, in document order.

Texts are tokenized in ascending order of document id; each shard of that order becomes
rows of a Parquet table, one row a chunk of whole documents. A chunk's ids (unsigned, 32
bits) are cut into blocks of fixed size; each block is transposed so that all first bytes
lie together, then all second bytes and so on, and each of these four planes is compressed
with zstandard on its own. High bytes are nearly constant, so they take next to no room.
A second table indexes the chunks: which documents a chunk holds and how many ids lie before
it, so that a reader can go straight to any document or position.

    <path>/ids     shard, chunk, doc_ids, doc_lengths, planes (four for each block)
    <path>/index   shard, chunk, first_doc_id, last_doc_id, start, n_ids

A null or empty text has only the end id. Documents with the same id keep one order, that
of their texts; a null id comes first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airsentinel.llm.chunks import ChunkIds
from airsentinel.session import ship_package, work_folder
from airsentinel.sources.tables import read_table

BLOCK = 65_536
CHUNK = 4 * BLOCK
_STORED = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                     ("doc_lengths", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary()))])
_READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed planes of little-endian 32-bit ids, four for each block."""
    press = zstandard.ZstdCompressor(level=3)
    blocks = (np.frombuffer(ids[at:at + 4 * BLOCK], np.uint8).reshape(-1, 4) for at in range(0, len(ids), 4 * BLOCK))
    return [press.compress(np.ascontiguousarray(plane)) for block in blocks for plane in block.T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that `to_planes` got."""
    expand = zstandard.ZstdDecompressor()
    whole = [np.frombuffer(expand.decompress(p), np.uint8) for p in planes]
    return b"".join(np.stack(whole[i:i + 4], axis=1).tobytes() for i in range(0, len(whole), 4))


_TOKENIZERS: dict[str, ChunkIds] = {}


def _chunk_ids(model) -> ChunkIds:
    """The worker process's tokenizer with the ids of chunks that it has met; another one replaces it."""
    key = model.value
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.encode_special_tokens = True  # the names of special tokens in a text are ordinary text
        _TOKENIZERS[key] = ChunkIds(lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
    return _TOKENIZERS[key]


def write_token_ids(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize the texts, append `end_id` to each, and write both tables under `path`."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, end = _chunk_ids(model), np.array([end_id], "<u4").tobytes()
        ids, doc_ids, held, chunk, shard = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "doc_ids": doc_ids, "doc_lengths": [len(i) // 4 for i in ids],
                "planes": to_planes(b"".join(ids))}], schema=_STORED)

        for batch in batches:
            for doc_id, text, shard in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(chunk_ids.of(text or "") + end)
                doc_ids.append(doc_id)
                held += len(ids[-1]) // 4
                if held >= CHUNK:
                    yield row()
                    ids, doc_ids, held, chunk = [], [], 0, chunk + 1
        if ids:
            yield row()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("shard", F.spark_partition_id()))
    ordered.mapInArrow(pack, "shard int, chunk int, doc_ids array<long>, doc_lengths array<int>, planes array<binary>") \
        .write.option("compression", "none").parquet(f"{path}/ids")

    chunks = spark.read.parquet(f"{path}/ids").select(
        "shard", "chunk", F.element_at("doc_ids", 1).alias("first_doc_id"),
        F.element_at("doc_ids", -1).alias("last_doc_id"),
        F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_ids"))
    # Shards are few; chunks are numbered within theirs.
    before = lambda window: F.coalesce(F.sum("n_ids").over(
        window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", before(Window.orderBy("shard")).alias("shard_start")))
    (chunks.join(shards, "shard")
     .withColumn("start", F.col("shard_start") + before(Window.partitionBy("shard").orderBy("chunk")))
     .select("shard", "chunk", "first_doc_id", "last_doc_id", "start", "n_ids")
     .write.parquet(f"{path}/index"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and `ids`,
    little-endian unsigned 32-bit integers, read from the files of `write_token_ids`."""
    ship_package(spark)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = from_planes(row["planes"]), np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array(row["doc_lengths"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())], schema=_READ)

    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", "start")
    return (spark.read.parquet(f"{path}/ids").join(index, ["shard", "chunk"])
            .select("doc_ids", "doc_lengths", "planes", "start")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every stored document's ids to new files and describe what they hold. The tokenizer
    is `byte_bpe_50k.json` in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    path = work_folder(spark, "token-ids")
    write_token_ids(read_table(spark, tables_dir, "documents"),
                    os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
