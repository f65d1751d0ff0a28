"""Token-id files in patched frame-of-reference blocks.

A file holds segments: runs of consecutive documents with their token ids in
blocks of 256.  Each block stores its minimum and the differences to it,
packed at the width that a percentile of them needs; the few larger ones
keep their high part in an exception list.  Block starts are indexed, so a
reader can unpack one block without those before it.

Documents are sorted by id over range partitions, and each partition writes
its own segments, so a hot source or a long document never gathers in one
task.  Segments are rows of a Parquet table: Spark commits them atomically
on any file system, and a lost task is simply written again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.token_ids import SLICE_BYTES, encoder
from finlake.llm.word_blocks import text_slices

BLOCK = 256
WIDTH_PERCENTILE = 95
_PLANES = BLOCK // 8  # bytes that one bit of every id of a block takes


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def encode_blocks(ids: np.ndarray, percentile: float = WIDTH_PERCENTILE) -> dict[str, bytes]:
    """``ids`` as packed blocks: minima, widths, block starts, packed bits and exceptions."""
    padded = np.concatenate((ids, np.repeat(ids[-1:], -len(ids) % BLOCK))).astype(np.uint32)
    blocks = padded.reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    above = blocks - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = _bit_lengths(np.partition(above, rank, axis=1)[:, rank])
    starts = np.concatenate(([0], np.cumsum(widths * _PLANES)))
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        bits = np.stack([np.packbits((above[own] >> np.uint32(k) & 1).astype(bool), axis=1) for k in range(width)], axis=1)
        packed[starts[own][:, None] + np.arange(width * _PLANES)] = bits.reshape(len(own), -1)
    high = (above.astype(np.uint64) >> widths.astype(np.uint64)[:, None]).astype(np.uint32)
    patched = np.flatnonzero(high)
    return {
        "minima": low.astype("<u4").tobytes(),
        "widths": widths.astype(np.uint8).tobytes(),
        "block_starts": starts[:-1].astype("<u4").tobytes(),
        "packed": packed.tobytes(),
        "exception_at": patched.astype("<u4").tobytes(),
        "exception_high": high.ravel()[patched].astype("<u4").tobytes(),
    }


def decode_blocks(segment: dict[str, bytes], n: int) -> np.ndarray:
    """The first ``n`` ids of a segment's blocks."""

    def field(name: str, kind) -> np.ndarray:
        return np.frombuffer(segment[name], kind)

    widths, starts = field("widths", np.uint8).astype(np.int64), field("block_starts", "<u4").astype(np.int64)
    packed, above = field("packed", np.uint8), np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        bits = packed[starts[own][:, None] + np.arange(width * _PLANES)].reshape(len(own), width, _PLANES)
        total = np.zeros((len(own), BLOCK), np.uint32)
        for k in range(width):
            total |= np.unpackbits(bits[:, k], axis=1).astype(np.uint32) << np.uint32(k)
        above[own] = total
    at = field("exception_at", "<u4").astype(np.int64)
    above.ravel()[at] |= field("exception_high", "<u4") << widths[at // BLOCK].astype(np.uint32)
    return (above + field("minima", "<u4")[:, None]).ravel()[:n]


_BLOCK_FIELDS = ["minima", "widths", "block_starts", "packed", "exception_at", "exception_high"]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids to a new folder in ascending id order.

    A null or empty text is written as ``end_id`` alone.  Documents with a
    null id come first; repeated rows are all written.  An empty table writes
    no segment.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"shard int, first_token bigint, doc_ids array<{id_type}>, lengths array<bigint>, "
        + ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(tokenizer_path).encode(part["text"], end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int32()),
                        pa.array([before], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"]),
                        pa.array([np.diff(bounds)]),
                        *(pa.array([v], pa.binary()) for v in encode_blocks(ids).values()),
                    ],
                    ["shard", "first_token", "doc_ids", "lengths", *_BLOCK_FIELDS],
                )
                before += len(ids)

    ordered = (
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    ordered.mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document its id, ``start`` (ids of all documents before it) and ``token_ids`` as written.

    ``token_ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = files.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("size"))
    # One row per writing task, so the running total and the broadcast stay small at any corpus size.
    shards = sizes.select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("shard_start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                lengths = np.asarray(row["lengths"].flatten())
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                ids = decode_blocks({name: row[name][0].as_py() for name in _BLOCK_FIELDS}, int(bounds[-1]))
                offsets = pa.py_buffer((bounds * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].flatten(),
                        pa.array(bounds[:-1] + row["start"][0].as_py()),
                        pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    [id_col, "start", "token_ids"],
                )

    located = files.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("first_token"))
    return located.select("start", "doc_ids", "lengths", *_BLOCK_FIELDS).mapInArrow(
        read, f"`{id_col}` {id_type}, start bigint, token_ids binary"
    )
