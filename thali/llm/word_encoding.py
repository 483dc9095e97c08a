"""BPE encoding and decoding of whole texts through a table of distinct words.

For tokenizers that lower-case, drop white space and part letters from signs,
every word has its own ids wherever it stands. Texts are split into words and
kept as word numbers; the distinct words of all texts meet by a hash of the
word, are encoded once each, and their ids go back to the places they came
from. Decoding joins ids to their pieces in the vocabulary.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import shared_table

# Signs that end a word, after an ASCII letter. The apostrophe is left out: it can open a contraction.
_LAST_SIGNS = re.compile(rb"(?<=[a-z])([!\"#$%&()*+,./:;<=>?@\\^_`{|}~-]+)(?!\S)")
_ROW = "chunk long, kind int, part int, data binary"
_NAMES = ["chunk", "kind", "part", "data"]
_KINDS = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
_WORDS, _ORDER, _TEXTS = 0, 1, 2
# Texts that are compressed together.
TEXTS_PER_ROW = 100
MOST_KNOWN = 500_000


def split_words(text: bytes, special: tuple[bytes, ...] = ()) -> list[bytes]:
    """Words of a UTF-8 text such that encoding them one by one gives the ids of the whole.

    ``special`` are the tokenizer's special tokens in lower case; a text that
    may hold one is parted at white space only and keeps its case.
    """
    low = text.lower()
    if any(s in low for s in special):
        return text.split()
    return _LAST_SIGNS.sub(rb" \1", low).split()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed by byte: the lowest bytes first, then the next. The count comes before them."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _texts_row(texts: list[tuple[int | None, np.ndarray]]) -> bytes:
    """Word numbers of several texts, after how many texts there are and each one's id and length."""
    heads = [(doc_id is None, (doc_id or 0) & 0xFFFFFFFF, (doc_id or 0) >> 32 & 0xFFFFFFFF, len(c)) for doc_id, c in texts]
    return _packed(np.concatenate([np.array([len(texts)]), np.array(heads, dtype=np.int64).ravel(), *(c for _, c in texts)]))


def _texts_of(values: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    n = int(values[0])
    heads, at = values[1:1 + 4 * n].reshape(n, 4).tolist(), 1 + 4 * n
    for missing, low, high, size in heads:
        yield None if missing else low + (high - (high >> 31 << 32) << 32), values[at:at + size]
        at += size


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_KINDS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS)], _NAMES)


def _splitting(special: tuple[bytes, ...], parts: int, chunk_words: int, chunk_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, length = TaskContext.get().partitionId(), 0, 0
        index: dict[bytes, int] = {}
        texts: list[tuple[int, np.ndarray]] = []

        def chunk() -> Iterator[pa.RecordBatch]:
            name = (task << 32) + number
            words = list(index)
            codes = np.concatenate([c for _, c in texts])
            # Frequent words get small numbers.
            rank = np.empty(len(words), dtype="<u4")
            rank[np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")] = np.arange(len(words))
            part = np.array([zlib.crc32(w) % parts for w in words], dtype=np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=parts)).tolist()
            yield _batch([(name, _WORDS, k, b"\n".join([words[i] for i in order[a:b]]))
                          for k, (a, b) in enumerate(zip([0, *ends], ends)) if b > a])
            yield _batch([(name, _ORDER, 0, _packed(rank[order]))])
            for start in range(0, len(texts), TEXTS_PER_ROW):
                yield _batch([(name, _TEXTS, 0, _texts_row([(i, rank[c]) for i, c in texts[start:start + TEXTS_PER_ROW]]))])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py() or b"", special)
                texts.append((doc_id, np.array([index.setdefault(w, len(index)) for w in words], dtype="<u4")))
                length += len(words)
                if len(index) >= chunk_words or length >= chunk_length:
                    yield from chunk()
                    index, texts, number, length = {}, [], number + 1, 0
        if texts:
            yield from chunk()

    return run


def _encoding(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        known: dict[bytes, list[int]] = {}
        last = None
        for batch in batches:
            for row in batch.to_pylist():
                # Words are forgotten now and then: encoding one again gives the same ids.
                if row["part"] != last or len(known) > MOST_KNOWN:
                    known, last = {}, row["part"]
                words = row["data"].split(b"\n")
                new = [w for w in words if w not in known]
                found = encoder.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                known.update(zip(new, (e.ids for e in found)))
                ids = [known[w] for w in words]
                counts = [len(i) for i in ids]
                data = _packed(np.array([len(ids), *counts, *(k for i in ids for k in i)], dtype=np.int64))
                yield _batch([(row["chunk"], _WORDS, row["part"], data)])

    return run


def _joining(pieces: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, rank = None, [], None
        for batch in batches:
            rows = []
            for at, kind, _, data in zip(*(c.to_pylist() for c in batch.columns)):
                if at != chunk:
                    chunk, parts, rank = at, [], None
                values = _unpacked(data).astype(np.int64)
                if kind == _WORDS:
                    parts.append(values)
                    continue
                if kind == _ORDER:
                    rank = values
                    counts = np.concatenate([p[1:1 + p[0]] for p in parts]) if parts else np.zeros(0, np.int64)
                    ids = np.concatenate([p[1 + p[0]:] for p in parts]) if parts else np.zeros(0, np.int64)
                    parts = []
                    ends = np.cumsum(counts)
                    first, size = np.empty_like(counts), np.empty_like(counts)
                    first[rank], size[rank] = ends - counts, counts
                    named = [pieces[i] for i in ids.tolist()]
                    texts = [" ".join(named[a:a + n]) for a, n in zip(first.tolist(), size.tolist())]
                    continue
                for doc_id, words in _texts_of(values):
                    n = size[words]
                    whole = ids[np.repeat(first[words] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype("<u4")
                    decoded = " ".join([texts[i] for i in (words if n.all() else words[n > 0]).tolist()])
                    rows.append((doc_id, len(whole), whole.tobytes(), decoded))
                yield _documents(rows)
                rows = []

    return run


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    digest = [[hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest() for x in columns[k]] for k in (2, 3)]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), *(pa.array(d, pa.string()) for d in digest),
         pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.string())],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"])


def encode_and_decode(docs: DataFrame, tokenizer: str, chunk_words: int = 400_000, chunk_length: int = 10_000_000) -> DataFrame:
    """Ids of every whole text and the text decoded from them, one row per document.

    ``ids`` are little-endian 32-bit integers, as ``encode(text,
    add_special_tokens=False)`` gives them, and ``decoded`` is what ``decode(ids,
    skip_special_tokens=False)`` makes of them for a tokenizer file without a
    decoder: its pieces with a space between. Both come with their SHA-256. A
    missing text counts as empty. Repeated rows keep a row each; other columns
    are ignored. A chunk of texts ends with the document that brings it to
    ``chunk_words`` distinct words, or ``chunk_length`` words in all, which bounds
    what a task holds.
    """
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer)
    special = tuple(t.content.lower().encode() for t in vocabulary.get_added_tokens_decoder().values())
    # One entry per id: as large as the tokenizer's file, whatever the texts.
    pieces = [vocabulary.id_to_token(i) or "" for i in range(vocabulary.get_vocab_size())]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    split = shared_table(texts.mapInArrow(_splitting(special, parts, chunk_words, chunk_length), _ROW), "words")
    encoded = (split.where(F.col("kind") == _WORDS).repartition("part").sortWithinPartitions("part")
               .mapInArrow(_encoding(tokenizer), _ROW))
    met = (encoded.union(split.where(F.col("kind") != _WORDS))
           .repartition("chunk").sortWithinPartitions("chunk", "kind", "part"))
    return met.mapInArrow(_joining(pieces), (
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary, decoded string"))
