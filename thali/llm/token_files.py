"""Token ids in compact binary pages: patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its smallest id and the other
ids' distance from it in as many bits as a chosen percentile of them needs;
the few that need more are kept whole in an exception list. A page holds the
ids of consecutive documents, and an index of where each block begins, so that
a reader can decode any stretch of it alone.

A page is a little-endian byte string::

    n_ids u32, block starts u32 for each block, then each block:
    smallest id u32, bits u8, exceptions u8, packed ids, positions u8..., distances u32...

Pages are rows of Parquet files, so Spark's writers commit them and any store
that Spark reads can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thali.llm.tokens import text_encoder

BLOCK = 128
PAGE_IDS = 1 << 16
_LANES = 4
_STEPS = BLOCK // _LANES
_HEAD = 6

_PAGE_SCHEMA = "shard int, page int, first_token long, n_tokens int, doc_ids array<long>, doc_tokens array<int>, ids binary"


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 128 values below ``2**bits`` as rows of ``16 * bits`` bytes: four lanes of 32 values each."""
    words = np.zeros((len(values), bits, _LANES), dtype="<u4")
    for step in range(_STEPS):
        lane = values[:, step * _LANES:(step + 1) * _LANES]
        word, shift = divmod(step * bits, 32)
        words[:, word] |= lane << np.uint32(shift)
        if shift + bits > 32:
            words[:, word + 1] |= lane >> np.uint32(32 - shift)
    return words.reshape(len(values), -1).view(np.uint8)


def _unpacked(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed).view("<u4").reshape(len(packed), bits, _LANES)
    values = np.zeros((len(packed), BLOCK), dtype="<u4")
    mask = np.uint32((1 << bits) - 1)
    for step in range(_STEPS):
        word, shift = divmod(step * bits, 32)
        lane = words[:, word] >> np.uint32(shift)
        if shift + bits > 32:
            lane = lane | (words[:, word + 1] << np.uint32(32 - shift))
        values[:, step * _LANES:(step + 1) * _LANES] = lane & mask
    return values


def pack_ids(ids: np.ndarray, percentile: float = 0.95) -> bytes:
    """One page holding ``ids`` (unsigned 32-bit). ``percentile`` of a block's ids fit its bit width."""
    n = len(ids)
    n_blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(1, dtype="<u4").tobytes()
    padded = np.full(n_blocks * BLOCK, ids[-1], dtype="<u4")
    padded[:n] = ids
    blocks = padded.reshape(n_blocks, BLOCK)
    least = blocks.min(axis=1)
    distance = blocks - least[:, None]
    fits = np.sort(distance, axis=1)[:, min(BLOCK - 1, int(percentile * BLOCK))]
    bits = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(np.int64)
    high = distance >= (np.uint64(1) << bits.astype(np.uint64))[:, None]
    n_high = high.sum(axis=1)
    sizes = _HEAD + 16 * bits + 5 * n_high
    starts = np.concatenate([[0], np.cumsum(sizes)])
    body = np.zeros(starts[-1], dtype=np.uint8)
    at = starts[:-1]
    body[at[:, None] + np.arange(4)] = least[:, None].view(np.uint8)
    body[at + 4], body[at + 5] = bits, n_high
    for width in np.unique(bits):
        if width:
            own = np.flatnonzero(bits == width)
            low = distance[own] & np.uint32((1 << int(width)) - 1)
            body[at[own][:, None] + _HEAD + np.arange(16 * width)] = _packed(low, int(width))
    block, position = np.nonzero(high)
    if len(block):
        rank = np.arange(len(block)) - np.repeat(np.cumsum(n_high) - n_high, n_high)
        lists = at[block] + _HEAD + 16 * bits[block]
        body[lists + rank] = position
        values = np.ascontiguousarray(distance[block, position])[:, None].view(np.uint8)
        body[(lists + n_high[block] + 4 * rank)[:, None] + np.arange(4)] = values
    return np.array([n, *at], dtype="<u4").tobytes() + body.tobytes()


def unpack_ids(page: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``end`` (exclusive; all by default) of a page; only their blocks are decoded."""
    n = int(np.frombuffer(page, dtype="<u4", count=1)[0])
    end = n if end is None else min(end, n)
    if first >= end:
        return np.zeros(0, dtype="<u4")
    n_blocks = -(-n // BLOCK)
    at = np.frombuffer(page, dtype="<u4", count=n_blocks, offset=4).astype(np.int64)[first // BLOCK:-(-end // BLOCK)]
    body = np.frombuffer(page, dtype=np.uint8, offset=4 + 4 * n_blocks)
    bits, n_high = body[at + 4].astype(np.int64), body[at + 5].astype(np.int64)
    distance = np.zeros((len(at), BLOCK), dtype="<u4")
    for width in np.unique(bits):
        if width:
            own = np.flatnonzero(bits == width)
            distance[own] = _unpacked(body[at[own][:, None] + _HEAD + np.arange(16 * width)], int(width))
    if n_high.any():
        block = np.repeat(np.arange(len(at)), n_high)
        rank = np.arange(len(block)) - np.repeat(np.cumsum(n_high) - n_high, n_high)
        lists = at[block] + _HEAD + 16 * bits[block]
        values = body[(lists + n_high[block] + 4 * rank)[:, None] + np.arange(4)]
        distance[block, body[lists + rank]] = np.ascontiguousarray(values).view("<u4")[:, 0]
    least = np.ascontiguousarray(body[at[:, None] + np.arange(4)]).view("<u4")
    skipped = first // BLOCK * BLOCK
    return (distance + least).reshape(-1)[first - skipped:end - skipped]


def _pages(tokenizer: str, end_id: int, page_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        docs, parts, held, page, first = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([page], pa.int32()), pa.array([first], pa.int64()),
                pa.array([len(ids)], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int32())), pa.array([pack_ids(ids)], pa.binary()),
            ], ["shard", "page", "first_token", "n_tokens", "doc_ids", "doc_tokens", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc_id)
                parts.append(encoder.encode_bytes(text.as_py()) + end)
                held += len(parts[-1]) // 4
                if held >= page_ids:
                    yield row()
                    page, first = page + 1, first + held
                    docs, parts, held = [], [], 0
        if docs:
            yield row()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, page_ids: int = PAGE_IDS) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order under ``path``.

    Each document's ids are followed by ``end_id``. A missing text counts as
    empty and still gets the end id; documents with equal ids keep a row each;
    missing ids come first; other columns are ignored. A page ends after the
    document that brings it to ``page_ids`` ids, so a document is never split.
    An empty table writes files without pages.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_pages(tokenizer, end_id, page_ids), _PAGE_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = unpack_ids(row["ids"]).tobytes()
            sizes = np.array(row["doc_tokens"], dtype=np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts + row["first_token"], pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
            ], ["shard", "doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``.

    ``start`` is the number of ids in all earlier documents, ``n_tokens``
    includes the end id, and ``ids`` holds little-endian 32-bit ids.
    """
    pages = spark.read.schema(_PAGE_SCHEMA).parquet(path)
    # One row per shard: its ids begin after those of all earlier shards.
    shards = (pages.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    rows = pages.select("shard", "first_token", "doc_ids", "doc_tokens", "ids").mapInArrow(
        _documents, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return (rows.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
