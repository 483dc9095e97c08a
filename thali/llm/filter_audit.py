"""What each text filter removes in every order in which the filters could run.

A text fails a set of filters. Rows with the same set behave alike, so counts
per set are enough: a walk over all subsets of filters gives what each subset
lets through, and any order's steps are differences between two subsets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
LEAST_WORDS = 200
SIGNS = b"#$%&*|"
_UPPER = bytes(range(65, 91))
_INNER = bytes(range(128, 192))  # bytes inside a character of several
_COUNTS = ["n", "good", "toxic"]


def failed_filters(text: bytes) -> int:
    """Which filters a UTF-8 text fails by itself, as bits in the order of ``FILTERS``.

    A: under 200 words. B: under half of them different. C: more than 3% of the
    characters are A-Z. D: holds one of ``SIGNS``. The last filter, E, needs all
    texts. Words are what white space (space and U+0009 to U+000D) parts.
    """
    words = text.split()
    n_upper = len(text) - len(text.translate(None, _UPPER))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * n_upper > 3 * len(text.translate(None, _INNER))) << 2 | (len(text.translate(None, SIGNS)) < len(text)) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array([failed_filters(t) for t in texts], pa.int32()),
            pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["doc_id", "part", "failed", "text_hash"])


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of each ``part`` (value of ``lang``) by the set of filters ``failed``: ``n``, and those labelled ``good`` and ``toxic``.

    A row fails the last filter if another row with a smaller ``doc_id`` has the
    same text, whatever its part. A missing ``doc_id`` is the smallest and has no
    labels; rows with equal ids don't count as repeats of each other. A missing
    text is empty and a missing ``lang`` an empty string.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")),
                      F.col("text").cast("string").cast("binary"))
    own = own.mapInArrow(_judge, "doc_id long, part string, failed int, text_hash binary")
    # Rows without an id match no label; their texts' hashes spread them over the tasks.
    own = own.withColumn("spread", F.when(F.col("doc_id").isNull(), F.crc32("text_hash")).otherwise(F.lit(0).cast("long")))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marks = marks.withColumn("spread", F.lit(0).cast("long"))
    by_id = (own.join(marks, ["doc_id", "spread"], "left").groupBy("doc_id", "spread", "text_hash", "part", "failed")
             .agg(F.count("*").alias("n"), *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in _COUNTS[1:])))
    # However often a text occurs, each task sends one row of it for each part.
    texts = by_id.groupBy("text_hash", "part", "failed").agg(
        F.min(F.struct("doc_id", *_COUNTS)).alias("first"), *(F.sum(c).alias(c) for c in _COUNTS))
    earliest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("text_hash"))["doc_id"]
    texts = texts.withColumn("is_first", F.col("first.doc_id").eqNullSafe(earliest))
    kept = [F.when(F.col("is_first"), F.col(f"first.{c}")).otherwise(0) for c in _COUNTS]
    repeat = 1 << (len(FILTERS) - 1)
    cells = texts.select("part", F.explode(F.array(
        F.struct(F.col("failed"), *(k.alias(c) for k, c in zip(kept, _COUNTS))),
        F.struct((F.col("failed") + repeat).alias("failed"), *((F.col(c) - k).alias(c) for k, c in zip(kept, _COUNTS))))).alias("cell"))
    return cells.groupBy("part", "cell.failed").agg(*(F.sum(f"cell.{c}").alias(c) for c in _COUNTS))


def walk_subsets(cells: np.ndarray) -> np.ndarray:
    """What every subset of filters lets through, from the rows that fail each set: both indexed by the filters' bits.

    Neighbours in Gray code differ in one filter, so a step changes only the
    cells that fail it: each counts how many of the filters now on it fails, and
    leaves or joins the survivors when that count leaves or reaches zero.
    """
    sets = np.arange(len(cells))
    failures = np.zeros(len(cells), dtype=np.int64)
    survivors = cells.sum(axis=0)
    kept = np.zeros_like(cells)
    kept[0] = survivors
    on = 0
    for step in range(1, len(cells)):
        toggled = step & -step
        on ^= toggled
        touched = sets[(sets & toggled) > 0]
        if on & toggled:
            survivors = survivors - cells[touched[failures[touched] == 0]].sum(axis=0)
            failures[touched] += 1
        else:
            failures[touched] -= 1
            survivors = survivors + cells[touched[failures[touched] == 0]].sum(axis=0)
        kept[on] = survivors
    return kept


def order_steps(cells: np.ndarray) -> list[tuple]:
    """One row for each order of the filters and step in it, from one part's cells (rows, good, toxic)."""
    kept = walk_subsets(cells)
    n_filters = len(cells).bit_length() - 1
    sets = np.arange(len(cells))
    fails = [int(cells[(sets >> f & 1) > 0, 0].sum()) for f in range(n_filters)]
    rows, shares = [], [0] * n_filters
    for order in permutations(range(n_filters)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed, good, toxic = (kept[before] - kept[after]).tolist()
            shares[f] += removed
            rows.append((f, "".join(FILTERS[k] for k in order), step, int(kept[after, 0]), removed, fails[f] - removed,
                         int(cells[1 << f, 0]), good, toxic))
            before = after
    return [(*row[1:], shares[row[0]]) for row in rows]


_STEPS = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each ``part`` (value of ``lang``), order of the five filters, and step: what that step's filter does.

    ``kept`` rows are left after the step and ``removed`` go in it;
    ``redundant`` ones fail its filter but went before, and ``unique_fails``
    fail no other. ``good_lost`` and ``toxic_lost`` are removed rows with those
    labels. ``shapley`` is what the filter removes summed over all orders.
    Without documents there are no parts and no rows.
    """
    def steps(part: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << len(FILTERS), len(_COUNTS)), dtype=np.int64)
        cells[part["failed"]] = part[_COUNTS]
        out = pd.DataFrame(order_steps(cells), columns=_STEPS)
        out.insert(0, "part", part["part"].iloc[0])
        return out

    # A part has at most 32 rows here.
    return count_failures(docs, labels).groupBy("part").applyInPandas(steps, (
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long"))
