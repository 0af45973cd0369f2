"""Token-id files: whole documents as compressed blocks of ids, in id order.

Ids are stored in patched frame-of-reference blocks of 512: each block keeps
its smallest id, the differences packed at a width that fits nineteen of
twenty, and a list of the exceptions.  Blocks are gathered in segments of whole
documents.  Each segment is one row of a Parquet dataset that Spark writes and
commits, so a retried task leaves no partial file; beside its payload it holds
where each block starts, and the ids and lengths of its documents.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, text_slices
from quarry.llm.tokens import encoder
from quarry.session import shared_root

BLOCK = 512
_LANES = BLOCK // 32
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
SEGMENT_SCHEMA = ("part int, first long, doc_ids array<long>, lengths array<long>, "
                  "block_starts array<long>, payload binary")


def pack_blocks(ids: np.ndarray, fitting: float = 0.95) -> tuple[bytes, np.ndarray]:
    """Pack ids into patched frame-of-reference blocks; also return where each block starts.

    The last block is padded with its smallest id; the reader is told the count.
    """
    n = -(-len(ids) // BLOCK)
    padded = np.full(n * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    padded = padded.reshape(n, BLOCK)
    least = padded.min(axis=1, initial=2**32 - 1)
    above = padded - least[:, None]
    typical = np.partition(above, int(BLOCK * fitting), axis=1)[:, int(BLOCK * fitting)]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    out: list[bytes] = [b""] * n
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        values = above[rows]
        too_wide = values >> np.uint32(width) if width < 32 else np.zeros_like(values)
        lanes = (values & np.uint32(2**width - 1)).reshape(len(rows), 32, _LANES)
        packed = np.zeros((len(rows), width, _LANES), np.uint32)
        for i in range(32 if width else 0):
            word, shift = divmod(i * width, 32)
            packed[:, word] |= lanes[:, i] << np.uint32(shift)
            if shift + width > 32:
                packed[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
        for row, body, over, value in zip(rows.tolist(), packed, too_wide, values):
            at = np.flatnonzero(over)
            head = np.array([(least[row], width, len(at))], _HEAD)
            out[row] = b"".join((head.tobytes(), body.tobytes(), at.astype("<u2").tobytes(), value[at].astype("<u4").tobytes()))
    starts = np.cumsum([0, *map(len, out)])[:-1]
    return b"".join(out), starts


def unpack_blocks(payload: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that begin at ``starts``."""
    starts = np.asarray(starts, np.int64)
    raw = np.frombuffer(payload, np.uint8)
    heads = (raw[starts[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD).ravel()
             if len(starts) else np.empty(0, _HEAD))
    out = np.empty((len(starts), 32, _LANES), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        rows = np.flatnonzero(heads["width"] == width)
        at = starts[rows] + _HEAD.itemsize
        packed = (raw[at[:, None] + np.arange(4 * width * _LANES)].copy().view("<u4")
                  .reshape(len(rows), width, _LANES))
        for i in range(32):
            if not width:
                out[rows, i] = 0
                continue
            word, shift = divmod(i * width, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | packed[:, word + 1] << np.uint32(32 - shift)
            out[rows, i] = value & np.uint32(2**width - 1)
    flat = out.reshape(len(starts), BLOCK)
    for row in np.flatnonzero(heads["exceptions"]).tolist():
        k, width = int(heads["exceptions"][row]), int(heads["width"][row])
        at = int(starts[row]) + _HEAD.itemsize + 4 * width * _LANES
        flat[row, np.frombuffer(payload, "<u2", k, at)] = np.frombuffer(payload, "<u4", k, at + 2 * k)
    flat += heads["least"][:, None]
    return flat.reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      segment_bytes: int = 4 << 20) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order to the new folder ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty.  ``end_id`` ends every document, so none is empty.
    Documents that repeat a ``doc_id`` are all written, one after the other.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, limit=segment_bytes):
            ids, bounds = encode(batch.column("text").to_pylist())
            ids = np.insert(ids, bounds[1:], end_id)
            payload, starts = pack_blocks(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())),
                pa.array([starts], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
                ["part", "first", "doc_ids", "lengths", "block_starts", "payload"])
            first += len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One total for each file's part: a short list, whatever the size of the corpus.
    totals = (segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)))
              .orderBy("part").collect())
    before, ahead = {}, 0
    for part, total in totals:
        before[part] = ahead
        ahead += total

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, doc_ids, lengths, starts, payload = (c[row] for c in batch.columns)
                lengths = np.asarray(lengths.values)
                ends = np.cumsum(lengths)
                ids = unpack_blocks(payload.as_py(), np.asarray(starts.values), int(ends[-1])).astype("<u4")
                offsets = np.concatenate(([0], 4 * ends)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(before[part.as_py()] + first.as_py() + ends - lengths),
                    pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())],
                    ["doc_id", "start", "ids"])

    return segments.select("part", "first", "doc_ids", "lengths", "block_starts", "payload").mapInArrow(
        documents, "doc_id long, start long, ids binary")


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold for each document.

    ``tokenizer`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``.
    """
    path = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
