"""Finding license notices in texts by MinHash over overlapping windows, checked by exact shingle containment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# A notice lies whole in a window of at most four times its shingles, so it makes up a fifth of the window or more
# (four fifths of it, a sixth). 40 bands of one hash miss such a window with probability (5/6)**40, under 0.1%.
BANDS = 40
_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def _brief(*names: str, identifiers: Sequence[str] = ()) -> list[str]:
    """The ways in which texts briefly say that they are under a license with one of these names."""
    return [*(f"{before} {name}" for name in names for before in ("under", "under the", "under a", "under an", "terms of the")),
            *(f"SPDX-License-Identifier: {name}" for name in identifiers)]


# Customary notices of common licenses, some in several wordings.
NOTICES: dict[str, str | list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", *_brief(
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", identifiers=["Apache-2.0"])],
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "MIT": ["Released under the MIT License.", "Licensed under MIT", "The MIT License (MIT)", "MIT License Copyright",
            *_brief("MIT License", identifiers=["MIT"])],
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", *_brief(
        "GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPL v3",
        "GNU GPLv3", "GPL version 3", "GPL v3", "GPLv3", "GPL 3.0", identifiers=["GPL-3.0"])],
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", *_brief(
        "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", identifiers=["CC-BY-NC-4.0"])],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", *_brief(
        "CC BY 4.0", "Creative Commons Attribution 4.0", identifiers=["CC-BY-4.0"])],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        *_brief("BSD License", "BSD 3-Clause", "BSD 2-Clause", "3-Clause BSD", "2-Clause BSD", "New BSD License",
                "Simplified BSD License", identifiers=["BSD-3-Clause", "BSD-2-Clause"])],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", *_brief(
        "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0",
        identifiers=["MPL-2.0"])],
    "All rights reserved": ["All rights reserved.", "All rights are reserved.", "Alle Rechte vorbehalten.",
                            "Tous droits réservés.", "Todos los derechos reservados."],
}


def notice_words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text; ASCII signs part words, and "licence" is spelled "license"."""
    return text.translate(_PLAIN).lower().replace(b"licence", b"license").split()


def _mixed(codes: np.ndarray) -> np.ndarray:
    """A row of 64-bit hashes for each band."""
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = codes.astype(np.uint64)[None, :] ^ seeds
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Spans (first word, end word, share) in order, those that overlap as one with the largest share."""
    out: list[tuple[int, int, float]] = []
    for first, end, share in sorted(spans):
        if out and first < out[-1][1]:
            first, end, share = out[-1][0], max(end, out[-1][1]), max(share, out.pop()[2])
        out.append((first, end, share))
    return out


class NoticeFinder:
    """Looks for the templates in ``notices``: name to text, or to several wordings.

    A wording shorter than a shingle counts as one shingle of its own length, so it is found only whole.
    """

    def __init__(self, notices: Mapping[str, str | Sequence[str]], least_share: float = 0.8):
        wordings = [(name, notice_words(text.encode())) for name, texts in notices.items()
                    for text in ([texts] if isinstance(texts, str) else texts)]
        if empty := [name for name, ws in wordings if not ws]:
            raise ValueError(f"no words: {', '.join(empty)}")
        self.index = {w: k for k, w in enumerate(sorted({w for _, ws in wordings for w in ws}), 1)}
        self.least_share = least_share
        self.prefixes = self._prefixes([self._ids(ws) for _, ws in wordings])
        self.templates = []
        self.phrases: dict[tuple[int, int], set[str]] = defaultdict(set)
        for name, ws in wordings:
            codes = np.unique(self._codes(self._ids(ws), min(len(ws), SHINGLE_WORDS))[0])
            if len(ws) < SHINGLE_WORDS:
                self.phrases[len(ws), int(codes[0])].add(name)
            else:
                self.templates.append((name, codes, _mixed(codes).min(axis=1), 1 << (len(ws) - SHINGLE_WORDS).bit_length()))
        self.shingles = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *(own for _, own, _, _ in self.templates)]))
        self.phrase_codes = {size: np.array(sorted(code for n, code in self.phrases if n == size), dtype=np.int64)
                             for size in sorted({n for n, _ in self.phrases})}

    def _prefixes(self, wordings: list[np.ndarray]) -> list[np.ndarray]:
        """All beginnings of the runs of up to five words in the templates, by length from two words on.

        A beginning is written as the place of the one a word shorter in its
        list and the word that follows, which fits into 64 bits for any templates.
        """
        heads = wordings
        found = []
        for k in range(1, SHINGLE_WORDS):
            keys = [head[:len(ws) - k] * (len(self.index) + 1) + ws[k:] for head, ws in zip(heads, wordings)]
            found.append(np.unique(np.concatenate([np.zeros(1, dtype=np.int64), *keys])))  # no run has number 0
            heads = [np.searchsorted(found[-1], key) + 1 for key in keys]
        return found

    def _ids(self, words: list[bytes]) -> np.ndarray:
        """A number for each word, 0 for one that no template has."""
        get = self.index.get
        return np.array([get(w, 0) for w in words], dtype=np.int64)

    def _codes(self, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for each run of ``size`` template words, and the word it starts at.

        Runs that a template has get exact numbers from 1 up. All others are only
        hashed, into negative numbers: they fill windows but never match.
        """
        n = len(ids) - size + 1
        if n < 1:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        known = np.cumsum(np.append(0, ids > 0))
        at = np.flatnonzero(known[size:] - known[:n] == size)
        codes = ids[at]
        for k in range(1, size):
            following, prefixes = ids[at + k], self.prefixes[k - 1]
            key = codes * (len(self.index) + 1) + following
            place = np.minimum(np.searchsorted(prefixes, key), len(prefixes) - 1)
            other = ((codes * -0x61C8864680B583EB) ^ following) | np.int64(-2 ** 63)
            codes = np.where((codes > 0) & (prefixes[place] == key), place + 1, other)
        return codes, at

    def find(self, text: bytes | None) -> list[tuple[str, int, int, float]]:
        """Notices in a text: name, first word, end word, and the share of the template's shingles found."""
        ids = self._ids(notice_words(text or b""))
        spans: dict[str, list[tuple[int, int, float]]] = defaultdict(list)
        for size, wanted in self.phrase_codes.items():
            codes, at = self._codes(ids, size)
            for k in np.flatnonzero(np.isin(codes, wanted)).tolist():
                for name in self.phrases[size, int(codes[k])]:
                    spans[name].append((int(at[k]), int(at[k]) + size, 1.0))
        codes, at = self._codes(ids, SHINGLE_WORDS)
        # Most texts share no shingle with any template, and the others with few.
        shared = codes[np.isin(codes, self.shingles)]
        if len(shared):
            hashes = _mixed(codes)
        for name, own, signature, step in self.templates if len(shared) else []:
            if not np.isin(own, shared).any():
                continue
            # Windows of two steps begin at every step, so one of them holds any run of a step's length.
            for window in np.unique(np.concatenate([at // step, np.maximum(at // step - 1, 0)])).tolist():
                a, b = np.searchsorted(at, [window * step, (window + 2) * step])
                if a == b or not (hashes[:, a:b].min(axis=1) == signature).any():
                    continue
                hit = np.isin(codes[a:b], own)
                share = len(np.unique(codes[a:b][hit])) / len(own)
                if share >= self.least_share:
                    spans[name].append((int(at[a:b][hit][0]), int(at[a:b][hit][-1]) + SHINGLE_WORDS, share))
        return [(name, *span) for name, found in spans.items() for span in _joined(found)]


def find_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, least_share: float = 0.8) -> DataFrame:
    """One row per notice found in a whole text: ``license``, ``first_word``, ``end_word`` and the ``share`` of it.

    A notice counts as found if a window of the text holds at least
    ``least_share`` of its five-word shingles; one under five words must be there
    whole. Wordings of the same notice that overlap are one find, and a notice
    that contains another is reported beside it. Texts without one, missing and empty texts give no row;
    repeated rows are searched each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, least_share)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for hit in finder.find(text.as_py())]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "license", "first_word", "end_word", "share"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, license string, first_word long, end_word long, share double")
