"""Packing documents into training windows with minimum bin slack.

Full windows are cut from each document first. What remains is a count per
length below the window size, a table no longer than the window. One pattern
after another is planned on that table: the longest remaining length opens a
window, and a subset-sum over the other lengths, kept as the bits of one
integer, finds the multiset that fills it closest to capacity. A pattern is
repeated as often as the counts allow, so the plan's size follows the window
size, not the corpus. Every piece then finds its window from its rank among
the pieces of its length, in parallel.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.llm.shared import shared_table
from thali.llm.tokens import text_encoder

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, shard int, local_rank long")


def fullest_set(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths with the largest sum up to ``capacity``: length to how many.

    Bit ``s`` of ``reached`` says that some multiset sums to ``s``. Counts are
    added in powers of two, and the steps are walked back to read off the choice.
    """
    reached, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left and not reached >> capacity & 1:
            take = min(times, left)
            steps.append((length, take, reached))
            reached |= reached << (length * take) & mask
            left, times = left - take, times * 2
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns that together use every counted piece once: (repetitions, length to how many)."""
    counts, plan = {k: v for k, v in counts.items() if v}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        pattern = fullest_set({k: v for k, v in rest.items() if v}, capacity - longest) if longest < capacity else {}
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in pattern.items())
        plan.append((times, pattern))
        for k, n in pattern.items():
            counts[k] -= times * n
            if not counts[k]:
                del counts[k]
    return plan


def _pieces(tokenizer: str, end_id: int, capacity: int, most_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer, most_words), TaskContext.get().partitionId()
        end, seen = np.array([end_id], dtype="<u4").tobytes(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode_bytes(text.as_py()) + end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), n, shard, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [x.split()[0] for x in _PIECE.split(", ")])
        encoder.forget()

    return run


def _placing(plan: list[tuple[int, dict[int, int]]]):
    """Looks up each (length, rank) in the plan: its window and its offset there."""
    used, first_window, slots = defaultdict(int), 0, []
    for times, pattern in plan:
        offset = 0
        for length, n in pattern.items():
            slots.append((length, used[length], n, first_window, offset))
            used[length] += times * n
            offset += length * n
        first_window += times
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)
    lengths, starts = np.unique(table[:, 0], return_index=True)
    ends = np.append(starts[1:], len(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            slot = np.zeros(len(rank), dtype=np.int64)
            for k, a, b in zip(lengths, starts, ends):
                own = np.flatnonzero(length == k)
                if len(own):
                    slot[own] = a + np.searchsorted(table[a:b, 1], rank[own], side="right") - 1
            _, low, n, window, offset = table[slot].T
            window = window + (rank - low) // np.maximum(n, 1)
            offset = offset + (rank - low) % np.maximum(n, 1) * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in range(5)), pa.array(window, pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   most_words: int = 1_000_000) -> DataFrame:
    """One row per piece of every document, with the window (``sequence_id``) and ``offset`` it takes.

    A document's ids are those of its whole text and ``end_id``; a missing or
    empty text is the end id alone. ``start`` and ``length`` place a piece in
    its document, ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit
    integers. Equal documents and equal or missing ``doc_id`` values each keep
    their own pieces; other columns are ignored; no documents give no rows.
    Windows are filled from offset 0 without gaps; only space at their end is
    padding. A task keeps the ids of at most ``most_words`` words at hand: fewer
    take less memory and more time.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = shared_table(texts.mapInArrow(_pieces(tokenizer, end_id, capacity, most_words), _PIECE), "pieces")
    # A piece's rank among all of its length: its rank in the shard that wrote it, after those of earlier shards.
    shards = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("shard")) - F.col("n")
    ranked = (pieces.join(shards.select("length", "shard", before.alias("before")), ["length", "shard"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("local_rank") + F.col("before")).alias("rank")))
    # At most one row per length up to the capacity.
    counts = {r["length"]: r["n"] for r in shards.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    return ranked.mapInArrow(
        _placing(plan_windows(counts, capacity)),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
