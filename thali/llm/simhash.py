"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.components import connected_components
from thali.llm.shared import shared_table

SEED = 42
_ROWS = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    Letters A-Z are lowered; words are what white space (space and U+0009 to
    U+000D) parts. Every run of ``shingle_words`` words, repeats included, is
    hashed with XXH64; fewer words make one shingle. A bit is set if it is set
    in more than half the hashes. A text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_digest, b" ".join
    shingles = zip(*(words[k:] for k in range(shingle_words)))
    hashes = np.frombuffer(b"".join([digest(join(s), SEED) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _ROWS):
        ones += np.unpackbits(hashes[start:start + _ROWS], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the SimHash of the whole text as a signed 64-bit integer ``fp``; a missing text counts as empty."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, fp long")


# Blocks of 16 bits, one of which is left out of a key when the allowed distance is odd.
_BLOCKS = [np.uint64(0xFFFF << (16 * b)) for b in range(4)]
_BITS = [np.uint64(1 << b) for b in range(64)]


def _balls(max_bits: int):
    """Every fingerprint's variants within half of ``max_bits``: block, key, and whether the key is unchanged."""
    blocks = _BLOCKS if max_bits % 2 else [np.uint64(0)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.asarray(batch.column(0)).view(np.uint64)
            for number, block in enumerate(blocks):
                flips = [np.uint64(0), *(b for b in _BITS if not b & block)] if max_bits > 1 else [np.uint64(0)]
                keys = np.concatenate([(fp ^ flip) & ~block for flip in flips])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(keys), number, dtype=np.int8)), pa.array(keys.view(np.int64)),
                    pa.array(np.tile(fp, len(flips)).view(np.int64))], ["block", "key", "fp"])

    return run


def _star(fp: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Pairs that link each fingerprint to the first one with the same keys."""
    order = np.lexsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    head = fp[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return np.stack([fp[order], head], axis=1)[~new & (fp[order] != head)]


def _repeated(block: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which rows, sorted by block and key, share both with a neighbour."""
    same = (key[1:] == key[:-1]) & (block[1:] == block[:-1])
    repeated = np.zeros(len(key), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    return repeated


def _links(block: np.ndarray, key: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """Links among fingerprints with equal keys that join all of them at ``max_bits`` or fewer differing bits.

    Two fingerprints with one key differ in at most two bits outside the block
    left out. With equal blocks, or blocks that differ in one bit, they are
    within three. What is left is three differing bits inside one block: for
    those the same search runs on the block itself.
    """
    again = _repeated(block, key)
    block, key, fp = block[again], key[again], fp[again]
    if max_bits % 2 == 0:
        return _star(fp, key)
    left_out = np.array(_BLOCKS, dtype=np.uint64)[block]
    shift = (16 * block).astype(np.uint64)
    found = [_star(fp, key, block, (fp & left_out) & ~(np.uint64(1 << bit) << shift)) for bit in range(16)]
    if max_bits == 3:
        own = fp & ~left_out == key
        fp, key, block, shift, part = fp[own], key[own], block[own], shift[own], (fp & left_out)[own]
        repeated = _repeated(block, key)
        fp, key, block, shift, part = (x[repeated] for x in (fp, key, block, shift, part))
        for open_bit in range(16) if len(fp) else ():
            flips = [np.uint64(0), *(np.uint64(1 << b) for b in range(16) if b != open_bit)]
            parts = np.concatenate([(part ^ (flip << shift)) & ~(np.uint64(1 << open_bit) << shift) for flip in flips])
            found.append(_star(*(np.tile(x, len(flips)) for x in (fp, key, block)), parts))
    return np.unique(np.concatenate(found), axis=0)


def _linking(max_bits: int):
    """Reads rows sorted by block and key, and links those with equal keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            pairs = _links(rows[0].astype(np.int64), rows[1], rows[2], max_bits)
            distance = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
            pairs = pairs[distance <= max_bits].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([np.asarray(batch.column(0)).astype(np.uint64),
                             *(np.asarray(batch.column(c)).view(np.uint64) for c in (1, 2))])
            # The last key's rows may go on in the next batch.
            differs = (rows[:2] != rows[:2, -1:]).any(axis=0)
            cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
            if cut or (held and (held[-1][:2, -1] != rows[:2, 0]).any()):
                yield links(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield links(np.concatenate(held, axis=1))

    return run


def near_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints that link all those at ``max_bits`` or fewer differing bits.

    Two fingerprints within an even distance have a variant in common that is
    half the distance from each, so every one emits all its variants within
    half the distance and equal variants meet in a shuffle. For an odd distance
    one block of 16 bits is left out of the key in turn and compared after. The
    pairs don't list every near pair: groups of close fingerprints are joined
    through one of them, so their number follows that of the fingerprints.
    """
    if max_bits not in (0, 1, 2, 3):
        raise ValueError("max_bits must be 0, 1, 2 or 3")
    if not max_bits:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where(F.lit(False))
    # Each row becomes up to 196, so the few rows there are now are dealt to many tasks first.
    parts = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = fps.select("fp").distinct().repartition(parts).mapInArrow(_balls(max_bits), "block byte, key long, fp long")
    met = keys.repartition("block", "key").sortWithinPartitions("block", "key")
    return met.mapInArrow(_linking(max_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked, and ``component_id`` is the smallest ``doc_id`` reachable over
    links. Texts without words (missing, empty, blank) share fingerprint 0 and
    are linked like any others. Repeated rows keep a row each. A missing
    ``doc_id`` is kept and names a component only if it has no other.
    """
    own = shared_table(fingerprints(docs, shingle_words), "fingerprints")
    classes = shared_table(own.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "classes")
    roots = connected_components(near_links(classes, max_bits))
    # Joins between plain tables: a large group, or a text with very many copies, is split over several tasks.
    rooted = shared_table(classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                          .withColumn("root", F.coalesce("root", "fp")), "rooted")
    smallest = shared_table(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "smallest")
    named = shared_table(rooted.join(smallest, "root").select("fp", "component_id"), "named")
    return own.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                        "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document and stay or go together. So do
    all rows without one: they go only if each is like some document with an id.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].cast("long").eqNullSafe(kept["kept_id"]), "left_semi")
