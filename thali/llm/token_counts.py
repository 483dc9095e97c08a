"""Token counts per section of a text, from one encoding of the whole text.

Encoding sections one by one would give other tokens at their borders. Here the
whole text is encoded once, each token's place in the text follows from the
bytes it stands for, and tokens are joined to the sections whose intervals hold
them. A token that crosses a border goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.tokens import text_encoder

RULES = ("first", "last", "most")
_COLUMNS = "doc_id long, section long, start long, end long, n_tokens long, n_crossing long"


def count_by_section(sizes: np.ndarray, ends: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """Tokens given to each section, and how many of them cross a border.

    ``sizes`` are the tokens' lengths in bytes, in order; ``ends`` are where the
    sections end, the last at the end of the text. ``first`` gives a token to the
    section of its first byte, ``last`` to that of its last byte, and ``most`` to
    the one that holds most of its bytes, the earliest of equals.
    """
    stop = np.cumsum(sizes)
    start = stop - sizes
    first = np.searchsorted(ends, start, side="right")
    last = np.searchsorted(ends, np.maximum(stop - 1, start), side="right")
    owner = last if rule == "last" else first
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        owner = owner.copy()
        for token in crossing:
            edges = np.clip(np.append(ends[first[token]:last[token]], stop[token]), start[token], stop[token])
            owner[token] = first[token] + np.argmax(np.diff(edges, prepend=start[token]))
    return np.bincount(owner, minlength=len(ends)), np.bincount(owner[crossing], minlength=len(ends))


def _counting(tokenizer: str, separator: str, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        lengths = encoder.byte_lengths()
        for batch in batches:
            ids, parts = [], []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py() or ""
                sections = text.split(separator)
                sections[:-1] = [s + separator for s in sections[:-1]]
                ends = np.cumsum([len(s) for s in sections])
                in_bytes = ends if text.isascii() else np.cumsum([len(s.encode()) for s in sections])
                counts, crossing = count_by_section(lengths[encoder.encode(text)], in_bytes, rule)
                # A text that ends with the separator has no section after it.
                n = len(sections) - (len(sections) > 1 and not sections[-1])
                ids += [doc_id] * n
                parts.append(np.stack([np.arange(n), np.append(0, ends)[:n], ends[:n], counts[:n], crossing[:n]], axis=1))
            table = np.concatenate(parts).astype(np.int64) if parts else np.zeros((0, 5), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(c) for c in table.T)],
                                             [c.split()[0] for c in _COLUMNS.split(", ")])
        encoder.forget()

    return run


def section_token_counts(docs: DataFrame, tokenizer: str, separator: str = "\n", rule: str = "first") -> DataFrame:
    """One row per section of every whole text: its place in code points and its tokens.

    Sections end after each ``separator``, so they cover the text and their
    ``n_tokens`` add up to the tokens of the text as a whole. ``n_crossing``
    counts those of them that reach into another section; ``rule`` says who gets
    them (see ``count_by_section``). A missing or empty text has one empty
    section. Repeated rows keep their own sections; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    if not separator:
        raise ValueError("separator must not be empty")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_counting(tokenizer, separator, rule), _COLUMNS)
