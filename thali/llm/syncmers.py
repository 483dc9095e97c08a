"""Fingerprints of whole texts from closed syncmers, and how alike two of them are.

A run of bytes is a closed syncmer if the smallest hash among the short runs
inside it belongs to the first or the last of them. That depends on the run
alone, not on what stands around it, so a passage gives the same anchors in any
text. A fingerprint keeps the anchors with the smallest hashes and where each
first stands; two fingerprints are alike as far as they share anchors that are
shifted by the same distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = 16
INNER = 5
# At least so many anchors are kept, and all whose 32-bit hash is lower than KEPT_BELOW: an eighth of a long text's.
ANCHORS = 64
KEPT_BELOW = 1 << 29
_ANCHOR_DIGITS = 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _run_codes(text: np.ndarray, size: int) -> np.ndarray:
    """A number for every run of ``size`` bytes."""
    n = len(text) - size + 1
    codes = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        codes *= np.uint64(0x100000001B3)
        codes += text[k:k + n]
    return codes


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of all closed syncmers; a text without any is its own only anchor."""
    data = np.frombuffer(text, dtype=np.uint8)
    at = _syncmers(data) if len(data) >= RUN else np.zeros(0, dtype=np.int64)
    if not len(at):
        whole = int.from_bytes(hashlib.sha256(text).digest()[:4], "big")
        return np.array([whole] if text else [], dtype=np.uint64), np.zeros(min(len(text), 1), dtype=np.int64)
    codes = np.zeros(len(at), dtype=np.uint64)
    for k in range(RUN):
        codes = codes * np.uint64(0x100000001B3) + data[at + k]
    return _mixed(codes) >> np.uint64(32), at


def _syncmers(data: np.ndarray) -> np.ndarray:
    """Where the closed syncmers of a text of at least one run begin."""
    inner = _mixed(_run_codes(data, INNER))
    span = RUN - INNER + 1
    least, width = inner, 1
    while width < span:  # minima of doubling width
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    n = len(least)
    return np.flatnonzero((inner[:n] == least) | (inner[span - 1:span - 1 + n] == least))


def fingerprint(text: bytes) -> str:
    """The anchors with the smallest hashes, 16 hex digits each: hash and first position. Empty for an empty text."""
    hashes, at = anchors(text)
    hashes, first = np.unique(hashes, return_index=True)
    kept = max(ANCHORS, int((hashes < KEPT_BELOW).sum()))
    pairs = hashes[:kept] << np.uint64(32) | np.minimum(at[first[:kept]], 0xFFFFFFFF).astype(np.uint64)
    return pairs.astype(">u8").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share (0 to 1) of anchors that two fingerprints have in common at one shift; 1 for equal fingerprints.

    Only anchors with hashes up to which both fingerprints are complete are compared.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=">u8").astype(np.uint64) for f in (a, b))
    hx, hy = x >> np.uint64(32), y >> np.uint64(32)
    top = min(2 ** 32 if len(h) < ANCHORS else max(int(h[-1]), KEPT_BELOW - 1) for h in (hx, hy))
    shared, i, j = np.intersect1d(hx, hy, assume_unique=True, return_indices=True)
    keep = shared <= top
    if not keep.any():
        return 0.0
    low = np.uint64(0xFFFFFFFF)
    shift = (x[i] & low).astype(np.int64)[keep] - (y[j] & low).astype(np.int64)[keep]
    # Small insertions move what follows them a little; anchors that moved much further match by chance.
    at_one_shift = int((np.abs(shift - np.median(shift)) <= 64).sum())
    return 2 * at_one_shift / int((hx <= top).sum() + (hy <= top).sum())


def _ranges(docs: DataFrame) -> tuple[list[int], list[int | None]]:
    """Where ranges of about equally many ``place`` values begin, and the largest of each.

    One value per shuffle partition comes to the driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = sorted({int(x) for x in docs.agg(F.percentile_approx(
        "place", [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0] or []})
    last = {r["range"]: r["last"] for r in docs.select("place", _range_of("place", starts).alias("range"))
            .groupBy("range").agg(F.max("place").alias("last")).collect()}
    return starts, [last.get(k) for k in range(len(starts) + 1)]


def _range_of(column: str, starts: list[int]):
    """How many of ``starts`` are at or below the value, by binary search; 0 for a missing value."""
    if not starts:
        return F.lit(0)
    table = F.lit(starts).cast("array<long>")
    halves = [1 << k for k in reversed(range(len(starts).bit_length()))]

    def step(found, half):
        here = found + half
        return F.when((here <= len(starts)) & (F.get(table, here - 1) <= F.col(column)), here).otherwise(found)

    return F.aggregate(F.lit(halves).cast("array<int>"), F.lit(0), step)


def _comparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before, before_print = "", ""
    for batch in batches:
        rows = []
        for doc_id, value, only_before in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = value.as_py() or ""
            own = fingerprint(text.encode())
            if not only_before:
                half = len(text) // 2
                edited = (text[:len(text) - half] + before[:half]).encode()
                edited_print = fingerprint(edited)
                rows.append((doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, edited_print,
                             likeness(own, edited_print), likeness(own, before_print)))
            before, before_print = text, own
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, to see how far edits move them.

    The edit replaces the last half of the code points (rounded down) by the
    first as many, or all, of the next document in descending ``doc_id`` order;
    the first document follows the last. ``near_edited`` and ``near_next`` are
    the likeness to the edited copy and to that next document. A missing text
    counts as empty, a missing ``doc_id`` as the smallest; among equal ones the
    text decides. A single document is its own next one.
    """
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select(doc_id.alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(doc_id, F.lit(-2 ** 63)).alias("place"))
    starts, last = _ranges(docs)
    filled = [k for k, doc_id in enumerate(last) if doc_id is not None]
    # A range also gets the document just below it; the first range gets the largest of all.
    following = dict(zip(filled, [*filled[1:], filled[0]])) if filled else {}
    own = _range_of("place", starts)
    ranges = docs.withColumn("range", own)
    is_last = F.col("place") == F.get(F.lit([x if x is not None else -1 for x in last]).cast("array<long>"), F.col("range"))
    to = F.get(F.lit([following.get(k, 0) for k in range(len(last))]).cast("array<int>"), F.col("range"))
    placed = F.array(F.struct(F.col("range"), F.lit(False).alias("before")))
    both = F.array(F.struct(F.col("range"), F.lit(False).alias("before")), F.struct(to.alias("range"), F.lit(True).alias("before")))
    rows = (ranges.withColumn("to", F.explode(F.when(is_last, both).otherwise(placed)))
            .select("doc_id", "text", "place", "to.before", "to.range"))
    # What comes just before a range's first document sorts first, even when it is the largest of all.
    met = rows.repartition("range").sortWithinPartitions("range", F.desc("before"), "place", "text")
    return met.select("doc_id", "text", "before").mapInArrow(_comparing, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
