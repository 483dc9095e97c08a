"""Benchmark leaks, filter orders and vector codes on made-up rows, against plain versions of what they compute."""

from __future__ import annotations

import math
import random
from itertools import permutations

import numpy as np
from made_up_texts import ODD_TEXTS, SCHEMA, clashing, odd_documents, sentences
from pyspark.sql import functions as F

from thali.llm import benchmark_leaks, filter_audit, vector_codes

ITEMS = "item_id long, text string"


def shared_with(text: str, items: list[tuple[str, str]], window: int) -> tuple:
    """Words, hit words, items and longest match of a text, by trying every place of every item."""
    own, hit, names, best = benchmark_leaks.plain_words(text.encode()), set(), set(), None
    for name, item in items:
        words = benchmark_leaks.plain_words(item.encode())
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if words else []:
            for p in range(len(own) - size + 1):
                if own[p:p + size] == words[i:i + size]:
                    n = size
                    while own[p + n:p + n + 1] == words[i + n:i + n + 1] != []:
                        n += 1
                    hit |= set(range(p, p + size))
                    names.add(name)
                    best = min(filter(None, [best, (-n, p, name, i)]))
    return len(own), len(hit), sorted(names), best


def as_tuple(row) -> tuple:
    longest = row["longest"] and (-row["longest"]["n_words"], *(row["longest"][c] for c in ("first_word", "item_id", "item_word")))
    return row["n_words"], sum(s["end_word"] - s["first_word"] for s in row["spans"]), list(row["items"]), longest


def test_suffix_arrays_find_what_trying_every_place_finds():
    rng = random.Random(1)
    for _ in range(150):
        n_words, window = rng.choice([2, 8, 300]), rng.choice([1, 4, 10])

        def text(lengths):
            return " ".join(f"w{rng.randrange(n_words)}" for _ in range(rng.choice(lengths)))

        items = [(f"i{rng.randrange(6)}", text([0, 1, 3, 12, 40])) for _ in range(6)]
        texts = [text([0, 1, 20, 60]) for _ in range(6)]
        texts += [texts[0], f"zz {items[0][1]} w1 {items[1][1]}", items[2][1] * 2]
        suffixes = benchmark_leaks.ItemSuffixes([(name, item.encode()) for name, item in items], window)
        found = benchmark_leaks.Shard([t.encode() for t in texts], suffixes).search()
        assert [as_tuple(row) for row in found] == [shared_with(t, items, window) for t in texts]


def test_leaks_of_odd_documents_in_one_block_of_items_and_in_several(spark, monkeypatch):
    items = [(3, sentences(20, 2)), (20, "Seven BIRDS!"), (None, sentences(1)), (4, ""), (5, None), (3, sentences(2, 1)), (7, "日本語")]
    benchmark = spark.createDataFrame(items, ITEMS)
    docs = clashing(odd_documents(spark).union(spark.createDataFrame(
        [(None, f"x {sentences(20, 1)} seven-birds", "en", "s", 0), (None, None, None, None, None)], SCHEMA)))
    named = [("" if i is None else str(i), t or "") for i, t in items]
    expected = sorted((shared_with(r.text or "", named, 10) for r in docs.select("text").collect()), key=str)
    clean = sum(not row[2] for row in expected)
    assert 0 < clean < len(expected)
    for size in (benchmark_leaks.BLOCK_BYTES, 100):
        monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", size)
        found = benchmark_leaks.find_leaks(docs, benchmark).collect()
        assert sorted(map(as_tuple, found), key=str) == expected
        assert all(r.n_hit == as_tuple(r)[1] for r in found) or size == 100
        kept = benchmark_leaks.drop_leaks(docs, benchmark)
        assert kept.columns == docs.columns and kept.count() == clean
    assert benchmark_leaks.find_leaks(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in benchmark_leaks.find_leaks(docs, benchmark.limit(0)).collect()} == {0}


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Every order of the filters applied one after the other. Rows are (doc_id, text, part)."""
    def fails(letter: str, doc_id, text: str) -> bool:
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        if letter == "E":
            return doc_id is not None and any(t == text and (i is None or i < doc_id) for i, t, _ in rows)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": any(c in text for c in "#$%&*|"),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)}[letter]

    failed = [{f for f in "ABCDE" if fails(f, i, t)} for i, t, _ in rows]
    out = {}
    for part in {p for _, _, p in rows}:
        own = [(f, labels.get(i, (0, 0))) for f, (i, _, p) in zip(failed, rows) if p == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                removed[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for f, _ in own) - len(gone), sum(f == {letter} for f, _ in own),
                    sum(mark[0] for _, mark in gone), sum(mark[1] for _, mark in gone), letter]
        for key in out:
            if key[0] == part:
                out[key][-1] = removed[out[key][-1]]
    return {key: tuple(values) for key, values in out.items()}


def test_filter_orders_match_running_the_filters_one_after_the_other(spark):
    rng, rows = random.Random(3), [(i, t, "en") for i, t in enumerate(ODD_TEXTS)]
    long = [sentences(k, 20) for k in range(4)] + [" ".join(f"w{i}" for i in range(250)), " ".join(f"W{i} |" for i in range(250))]
    rows += [(100 + i, rng.choice(long), rng.choice(["en", "fr", None, ""])) for i in range(60)]
    rows += [(None, long[4], "fr"), (None, long[4], "fr"), (None, sentences(77), None), (130, long[5], "fr"), (99, long[4], "en"), (99, long[4], "en")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([(i, t, p, "s", 0) for i, t, p in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1), (2, None, None), (4, 0, 0)],
                                  "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(clashing(docs), marks).collect()}
    assert found == plain_audit([(i, t or "", p or "") for i, t, p in rows], labels)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(docs, marks.limit(0)).count() == len(found)


def test_nearest_entries_match_trying_all():
    rng = np.random.default_rng(0)
    for _ in range(200):
        size, most = int(rng.integers(1, 6)), int(rng.choice([1, 3, 100, 1 << 22]))
        parts, entries = rng.integers(-most, most + 1, (30, size)), rng.integers(-most, most + 1, (int(rng.integers(1, 65)), size))
        number, distance = vector_codes.nearest_entries(parts, entries)
        every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_codes(rows: list[tuple]) -> tuple[list[tuple], list]:
    """Codes and codebooks by trying every entry, in whole numbers."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // 16
    cut = lambda v: [tuple(v[k * size:(k + 1) * size]) for k in range(16)]
    first = sorted(kept, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:64]
    books = [[cut(v)[k] for _, v, _ in first] for k in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(2):
        for k, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[nearest(cut(v)[k], book)[1]].append(cut(v)[k])
            books[k] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else entry for entry, m in zip(book, members)]
    out = []
    for i, v, label in kept:
        near = [nearest(part, book) for part, book in zip(cut(v), books)]
        out.append((i, "".join(f"{n:02x}" for _, n in near), sum(d for d, _ in near), label))
    return out, books


def test_vector_codes_match_plain_whole_number_arithmetic(spark):
    rng = random.Random(6)
    vector = lambda: [float(np.float32(rng.gauss(0, 0.2))) for _ in range(32)]
    rows = [(i, vector(), rng.choice([1, 2, None])) for i in range(150)]
    rows += [rows[70], (3, vector(), 1), (None, vector(), 5), (200, None, 1), (201, [None] + vector()[1:], 1),
             (202, [float("nan")] + vector()[1:], 2), (203, [float("-inf")] + vector()[1:], 9)]
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame(rows, schema)
    clash = table.select("*", F.lit("x").alias("code"), F.lit("x").alias("error"), F.lit("x").alias("own_label"))
    expected, books = plain_codes(rows)
    found = vector_codes.code_report(clash).collect()
    totals = {label: sum(e for _, _, e, own in expected if own == label) for *_, label in expected}
    assert sorted((r.vec_id or -1, r.code, r.error, r.label_error) for r in found) == sorted(
        (i or -1, code, error, totals[label]) for i, code, error, label in expected)
    assert vector_codes.train_codebooks(table).tolist() == [[list(e) for e in book] for book in books]
    few = table.where("vec_id < 5")
    assert {r.error for r in vector_codes.code_report(few.where("vec_id < 2")).collect()} == {0}
    for none in (table.limit(0), table.where("vec_id between 200 and 203")):
        assert vector_codes.code_report(none).count() == 0
