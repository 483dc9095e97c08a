"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in a codebook.

The nearest entry is found by component sums. Two parts of d components whose
sums differ by g are at least g * g / d apart (squared), so entries are tried
outward from the part's own sum until no other can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import shared_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# No sum of a vector's components goes beyond this, so that squares of sums fit into 64 bits.
_MOST = 1 << 28


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry to each part (of equally near ones the lowest) and the squared distance, all in integers."""
    size = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    by_sum = entries[order]
    # A sum beyond every other at either end is never near enough to be tried.
    sums = np.concatenate([[-8 * _MOST], by_sum.sum(axis=1), [8 * _MOST]])
    number = np.full(len(parts), len(entries))
    best = np.full(len(parts), (16 * _MOST ** 2) // size)
    going, own = np.arange(len(parts)), parts.sum(axis=1)
    high = np.searchsorted(sums, own)
    low = high - 1
    while True:
        down, up = own - sums[low], sums[high] - own
        lower = down <= up
        near = np.minimum(down, up) ** 2 <= best[going] * size
        if not near.any():
            return number, best
        going, own, low, high, lower = (x[near] for x in (going, own, low, high, lower))
        tried = np.where(lower, low, high) - 1
        distance = ((parts[going] - by_sum[tried]) ** 2).sum(axis=1)
        better = (distance < best[going]) | ((distance == best[going]) & (order[tried] < number[going]))
        best[going[better]], number[going[better]] = distance[better], order[tried][better]
        low, high = low - lower, high + ~lower


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a vector of finite components, and those vectors with each component x as floor(256 * x)."""
    full = np.flatnonzero(column.is_valid())
    lists = column.take(pa.array(full))
    sizes = np.asarray(lists.value_lengths())
    if len(set(sizes.tolist())) > 1:
        raise ValueError("the vectors differ in length")
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(full), -1 if len(full) else 0)
    finite = np.isfinite(values).all(axis=1)
    values = values[finite]
    most = _MOST // max(1, values.shape[1])
    return full[finite], np.clip(np.floor(values * SCALE), -most, most).astype(np.int64)


def _cut(vectors: np.ndarray) -> np.ndarray:
    """Vectors by part position, row and component."""
    if vectors.shape[1] % PARTS:
        raise ValueError(f"a vector's length must be a multiple of {PARTS}")
    return vectors.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)


def _summing(codebooks: np.ndarray):
    """Adds up the parts that are nearest to each entry; a task gives one row for each entry at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros_like(codebooks)
        for batch in batches:
            rows, vectors = _integers(batch.column(0))
            for part, values in enumerate(_cut(vectors) if len(rows) else []):
                number, _ = nearest_entries(values, codebooks[part])
                counts[part] += np.bincount(number, minlength=len(counts[part]))
                np.add.at(sums[part], number, values)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    return run


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """A codebook for each of 16 part positions: by part, entry and component.

    Entries start as the parts of the 64 vectors with the smallest ``vec_id``
    (a missing one is the smallest; of equal ids the smaller vector goes first).
    Each round replaces every entry by the mean, rounded down, of all parts
    nearest to it; an entry without any stays. Fewer vectors give fewer entries.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _integers(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(list(found), pa.list_(pa.int64()))],
                                             ["vec_id", "vector"])

    first = (vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(read, "vec_id long, vector array<long>")
             .orderBy("vec_id", "vector").limit(ENTRIES).collect())
    if not first:
        return np.zeros((PARTS, 0, 0), dtype=np.int64)
    codebooks = _cut(np.array([row["vector"] for row in first], dtype=np.int64)).copy()
    for _ in range(rounds):
        found = vectors.select("embedding").mapInArrow(_summing(codebooks), "part long, entry long, n long, sums array<long>")
        sums = found.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[k]) for k in range(codebooks.shape[2]))).alias("sums"))
        for part, entry, n, total in sums.collect():
            codebooks[part, entry] = [x // n for x in total]
    return codebooks


def written_codebooks(codebooks: np.ndarray) -> str:
    """All components by part, entry and position, joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector that has only finite components.

    ``code`` holds the nearest entry's number for each part, two hex digits
    each; ``error`` sums the squared distances to those entries. Rows with a
    missing vector, or with a missing or non-finite component, are left out;
    repeated rows keep a row each. Components so large that squares would not
    fit into 64 bits count as the largest that do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _integers(batch.column(2))
            codes, errors = np.zeros((len(rows), PARTS), dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
            for part, values in enumerate(_cut(found) if len(rows) else []):
                number, distance = nearest_entries(values, codebooks[part])
                codes[:, part] = number
                errors += distance
            kept = pa.array(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), batch.column(1).take(kept),
                                              pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                                             ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return (vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
            .mapInArrow(run, f"vec_id long, label {label}, code string, error long"))


def code_report(vectors: DataFrame) -> DataFrame:
    """Train codebooks on ``vectors`` and return every vector's code and error.

    ``label_error`` sums the errors of all vectors with the same label (those
    without one together), and ``codebooks_sha256`` tells the codebooks apart.
    """
    codebooks = train_codebooks(vectors)
    coded = shared_table(encode_vectors(vectors, codebooks), "codes")
    # Both sides of the join are plain tables: a small one is broadcast by its size, and a label of many rows is split.
    totals = shared_table(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(written_codebooks(codebooks).encode()).hexdigest()
    return (coded.join(totals.withColumnRenamed("label", "own_label"), F.col("label").eqNullSafe(F.col("own_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
