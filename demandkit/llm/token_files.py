"""Token-id files in bit-plane order.

Documents are encoded in ascending order of their id. Their ids are cut into blocks of
fixed size, and each block is transposed into its four byte planes: all lowest bytes,
then all second bytes, and so on. Planes hold like values side by side, so each
compresses well on its own with zstandard. A file row is a chunk: some whole documents,
their blocks, and an index of where each document starts. Any chunk can be read alone.

The files are Parquet tables written by Spark, so they can lie in any store it reaches,
and a lost task leaves no partial output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.llm.storage import scratch_path
from demandkit.llm.tokenizing import WordEncoder, process_wide, slices

BLOCK_IDS = 16_384
#: A chunk is closed after the document with which it reaches this many ids.
CHUNK_IDS = 1 << 18
END_ID = 0
CHUNKS = ("part long, chunk long, first_id long, n_ids long, doc_ids array<long>, starts array<long>, "
          "planes array<binary>")


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes, four for each block of BLOCK_IDS little-endian 32-bit ids."""
    coder, out = zstandard.ZstdCompressor(level=3), []
    table = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    for i in range(0, len(table), BLOCK_IDS):
        out += [coder.compress(plane.tobytes()) for plane in table[i:i + BLOCK_IDS].T]
    return out


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that to_planes was given."""
    coder = zstandard.ZstdDecompressor()
    blocks = []
    for i in range(0, len(planes), 4):
        block = [np.frombuffer(coder.decompress(p), np.uint8) for p in planes[i:i + 4]]
        blocks.append(np.stack(block, 1).tobytes())
    return b"".join(blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode text of docs (doc_id, text) with end_id after each document and write the files to path.

    Null texts count as empty; rows that repeat an id, or have none, are written
    one after another. path must not exist.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = process_wide(WordEncoder, tokenizer), end_id.to_bytes(4, "little")
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        names, starts, held, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            values = [part, chunk, first, size, names, starts, to_planes(b"".join(held))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], list(fields))

        for batch in batches:
            ids_of = chain.from_iterable(map(encoder.encode, slices(batch.column(1))))
            for name, ids in zip(batch.column(0).to_pylist(), ids_of):
                names.append(name)
                starts.append(size)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= CHUNK_IDS:
                    yield row()
                    first += size
                    chunk += 1
                    names, starts, held, size = [], [], [], 0
        if names:
            yield row()

    fields = ("part", "chunk", "first_id", "n_ids", "doc_ids", "starts", "planes")
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())]
    # planes are compressed already
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, CHUNKS).write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: doc_id, start (ids of all documents before it) and ids (binary)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    # one row for each file that was written
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in range(len(batch)):
                first, names, starts, planes = (batch.column(c)[chunk].as_py() for c in range(4))
                ids = from_planes(planes)
                ends = [*starts[1:], len(ids) // 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array([first + s for s in starts], pa.int64()),
                     pa.array([ids[4 * s:4 * e] for s, e in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    return (chunks.join(F.broadcast(before), "part")
            .select((F.col("first_id") + F.col("before")).alias("first"), "doc_ids", "starts", "planes")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def token_file_contents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and describe each document's ids.

    tokenizer defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
