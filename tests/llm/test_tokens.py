"""Encoding, token files, packing, section counts and word encoding against the tokenizers library."""

from __future__ import annotations

import bisect
import hashlib
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up_texts import ODD_TEXTS, SCHEMA, clashing, odd_documents, tokenizer

from thali.llm import packing, token_counts, token_files, word_encoding
from thali.llm.shared import shared_folder
from thali.llm.tokens import text_encoder

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "\n", "\t", "a", "b", "'s", "'", "1", "é", "\u0301", ".", "!", "\xa0", "\x1d", "😀", "Ab"]),
                max_size=40).map("".join))
def test_encoding_word_by_word_gives_the_ids_of_the_whole(text):
    encoder, whole = text_encoder(tokenizer(BYTE)), library(BYTE)
    ids = encoder.encode(text)
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encoder.byte_lengths()[ids].sum() == len(text.encode())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 300), max_size=700), st.integers(0, 700), st.integers(0, 700))
def test_packed_ids_read_back_whole_and_in_part(ids, first, end):
    ids = np.array(ids, dtype="<u4")
    page = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(page) == ids).all() and len(token_files.unpack_ids(page)) == len(ids)
    assert token_files.unpack_ids(page, first, end).tolist() == ids[first:end].tolist()


def test_token_files_hold_every_document_in_order(spark):
    path, whole = shared_folder(spark, "token-files"), library(BYTE)
    docs = clashing(odd_documents(spark))
    token_files.write_token_files(docs, path, tokenizer(BYTE), end_id=2, page_ids=500)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    start = 0
    for row in rows:
        ids = [*whole.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        start += len(ids)


def test_no_documents_make_empty_token_files_and_windows(spark):
    none, path = spark.createDataFrame([], SCHEMA), shared_folder(spark, "token-files")
    token_files.write_token_files(none, path, tokenizer(BYTE), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(none, tokenizer(BYTE), end_id=1).count() == 0


def test_fullest_set_matches_trying_all_sets():
    rng = np.random.default_rng(5)
    for _ in range(60):
        counts = {int(k): int(rng.integers(1, 4)) for k in rng.integers(2, 40, 5)}
        capacity, sums = int(rng.integers(1, 120)), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest_set(counts, capacity)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= capacity)


def test_packing_places_each_id_once_without_gaps(spark):
    docs, capacity = clashing(odd_documents(spark)), 64
    pieces, whole = packing.pack_documents(docs, tokenizer(BYTE), end_id=1, capacity=capacity).collect(), library(BYTE)
    windows, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.array([*whole.encode(ODD_TEXTS[p.doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        windows[p.sequence_id].append((p.offset, p.length))
        parts[p.doc_id].append((p.start, p.length, p.doc_tokens))
    assert sorted(windows) == list(range(len(windows)))
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= capacity
    for doc_id, own in parts.items():
        copies = 2 if doc_id == 13 else 1
        assert sum(length for _, length, _ in own) == copies * own[0][2]
    assert sum(p.length for p in pieces) > 0.98 * capacity * len(windows)


def test_section_counts_match_token_offsets(spark):
    whole, by_doc = library(BYTE), defaultdict(list)
    docs = clashing(odd_documents(spark)).dropDuplicates(["doc_id"])
    for row in token_counts.section_token_counts(docs, tokenizer(BYTE)).collect():
        by_doc[row.doc_id].append(row)
    assert len(by_doc) == len(ODD_TEXTS)
    for doc_id, rows in by_doc.items():
        rows.sort(key=lambda r: r.section)
        ends, counts = [r.end for r in rows], [0] * len(rows)
        for start, _ in whole.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).offsets:
            counts[bisect.bisect_right(ends, start)] += 1
        assert counts == [r.n_tokens for r in rows] and ends[-1] == len(ODD_TEXTS[doc_id] or "")


def test_a_crossing_token_goes_where_the_rule_says():
    sizes, ends = np.array([2, 5, 1]), np.array([3, 4, 8])
    assert [token_counts.count_by_section(sizes, ends, r)[0].tolist() for r in token_counts.RULES] == [[2, 0, 1], [1, 0, 2], [1, 0, 2]]
    assert token_counts.count_by_section(sizes, ends)[1].tolist() == [1, 0, 0]


def test_missing_ids_keep_a_row_for_every_text(spark):
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in ((None, "one two"), (None, None), (5, "three\nfour"), (None, "one two"))], SCHEMA)
    ids = {t: library(BYTE).encode(t, add_special_tokens=False).ids for t in ("", "one two", "three\nfour")}
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer(BYTE), end_id=2)
    written = [(r.doc_id, r.ids) for r in token_files.read_token_files(spark, path).orderBy("start").collect()]
    expected = [(i, np.array([*ids[t], 2], dtype="<u4").tobytes()) for i, t in ((None, ""), (None, "one two"), (None, "one two"), (5, "three\nfour"))]
    assert sorted(written, key=str) == sorted(expected, key=str) and written[-1][0] == 5
    pieces = packing.pack_documents(docs, tokenizer(BYTE), end_id=1, capacity=64).collect()
    assert sorted((p.doc_id or 0, p.length) for p in pieces) == sorted((i or 0, len(x) // 4) for i, x in expected)
    sections = token_counts.section_token_counts(docs, tokenizer(BYTE)).collect()
    assert sum(r.n_tokens for r in sections) == sum(len(x) // 4 - 1 for _, x in expected)
    assert token_counts.section_token_counts(docs.limit(0), tokenizer(BYTE)).count() == 0
    words = word_encoding.encode_and_decode(docs, tokenizer(WORD)).collect()
    decoded = {t: library(WORD).decode(library(WORD).encode(t, add_special_tokens=False).ids, skip_special_tokens=False) for t in ids}
    assert sorted((r.doc_id or 0, r.decoded) for r in words) == [(0, ""), *[(0, decoded["one two"])] * 2, (5, decoded["three\nfour"])]


def test_word_encoding_matches_the_library(spark):
    whole = library(WORD)
    odd = clashing(odd_documents(spark))
    for docs, *limits in ((odd, 20), (odd, 1000, 30), (spark.createDataFrame([], SCHEMA), 20)):
        rows = word_encoding.encode_and_decode(docs, tokenizer(WORD), *limits).collect()
        assert len(rows) == docs.count()
        for row in rows:
            ids = whole.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids and row.n_tokens == len(ids)
            assert row.decoded == whole.decode(ids, skip_special_tokens=False)
            assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()
