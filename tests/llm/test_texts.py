"""Near-duplicates, models, scans and fingerprints on made-up texts, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import xxhash
from made_up_texts import ODD_TEXTS, SCHEMA, TOXIC, clashing, odd_documents, sentences
from pyspark.sql import functions as F

from thali.llm import license_scan, line_quality, secret_scan, simhash, syncmers, toxicity
from thali.llm.components import connected_components



def holders():
    """Who counts as a text's repository and owner."""
    return F.concat_ws("/", "source", "lang"), F.col("source")


def components(values: list[int], near) -> set[frozenset]:
    left, found = set(values), set()
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            group.add(x := todo.pop())
            close = {y for y in left if near(x, y)}
            left -= close
            todo += close
        found.add(frozenset(group))
    return found


def test_near_links_join_all_fingerprints_within_the_distance(spark):
    rng, fps = random.Random(4), []
    for _ in range(60):
        fps.append(rng.getrandbits(64))
        for _ in range(rng.choice([0, 1, 8])):
            near = rng.choice(fps[-6:])
            for _ in range(rng.choice([1, 2, 3, 3, 4])):
                near ^= 1 << rng.choice([rng.randrange(64), rng.randrange(16)])
            fps.append(near)
    fps = sorted(set(fps))
    table = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)),) for x in fps], "fp long")
    for max_bits in (1, 2, 3):
        groups: dict[int, set] = {}
        for row in connected_components(simhash.near_links(table, max_bits)).collect():
            groups.setdefault(row.root, {row.root % 2 ** 64}).add(row.node % 2 ** 64)
        expected = components(fps, lambda x, y: (x ^ y).bit_count() <= max_bits)
        assert {frozenset(g) for g in groups.values()} == {g for g in expected if len(g) > 1}


def test_near_duplicate_groups_of_odd_documents(spark):
    def plain(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    docs = clashing(odd_documents(spark))
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    fps = {i: plain(t) for i, t in enumerate(ODD_TEXTS)}
    first = {i: min(g) for g in components(list(fps), lambda x, y: (fps[x] ^ fps[y]).bit_count() <= 3) for i in g}
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{fps[i]:016x}", first[i]) for i in fps}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(first.values())
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_text_with_very_many_copies_is_joined_by_several_tasks(spark):
    docs = spark.range(30_000).select("id", F.when(F.col("id") % 10 > 0, "the same few words").otherwise(F.concat(F.lit("other "), "id")).alias("text"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "1k"}
    earlier = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        groups = simhash.near_duplicate_groups(docs.withColumnRenamed("id", "doc_id"), 3, 3)
        assert len(groups.collect()) == 30_000
        assert "skew=true" in groups._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)


def test_toxicity_is_learned_and_held_out_texts_are_told_apart(spark):
    rng, rows = random.Random(8), []
    for i in range(300):
        words = sentences(i).split(" ")
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC))
        rows.append((i, " ".join(words), "en", "s", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels.where(~toxicity.held_out()))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(clashing(docs), model).where(toxicity.held_out()).collect()}
    assert len(scores) > 30 and all((s >= 0.5) == (i % 3 == 0) for i, s in scores.items())
    odd = odd_documents(spark)
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.drop_toxic(clashing(odd), model).count() == odd.count()
    untrained = toxicity.train_toxicity(docs, labels.where("false"))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(odd, untrained).collect()} == {True}


def test_scores_sum_the_weights_of_character_ngrams():
    def number(gram: str) -> int:
        h = len(gram)
        for c in gram:
            h = h * 0x01000193 % 2 ** 32 ^ ord(c)
        return h * 0x9E3779B1 % 2 ** 32 >> 32 - toxicity.HASH_BITS

    weights = np.random.default_rng(1).normal(size=1 << toxicity.HASH_BITS)
    scorer = toxicity.Scorer(toxicity.ToxicityModel(np.arange(1 << toxicity.HASH_BITS), weights, -0.3))
    for text in ("", "a", "Ça va, ÇA VA ?", "Привет мир привет", "日本語 😀😀😀", "one two two three"):
        words = {f" {w} " for w in text.lower().split()}
        grams = [w[i:i + n] for w in words for n in toxicity.SIZES for i in range(len(w) - n + 1)]
        odds = -0.3 + sum(weights[number(g)] for g in grams)
        assert np.isclose(scorer.score(text), 1 / (1 + np.exp(-odds)))
    assert scorer.score("ÉTÉ") == scorer.score("été")


def test_toxicity_is_learned_in_other_scripts(spark):
    rng = random.Random(3)
    words = ["река", "камень", "зима", "сад", "птица", "лодка", "дорога", "лампа", "город", "бумага"]
    rows = [(i, " ".join([*rng.choices(words, k=12), *(["ЖУБЛЯК" if i % 4 else "жубляк"] if i % 2 else [])]), "ru", "s", 0) for i in range(160)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    only_toxic = toxicity.train_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic")))
    assert {r.score > 0.5 for r in toxicity.score_toxicity(docs, only_toxic).collect()} == {True}


def test_counts_of_a_text():
    def repeated(words):
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)})

    rng = random.Random(2)
    for size in (3, 4, 30):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyzABCD"[:size]) for _ in range(200)]
        assert line_quality.repeated_words([w.encode() for w in words]) == repeated(words)
    many = [str(i).encode() for i in range(7000)]
    assert line_quality.repeated_words(many + many[10:17]) == 14
    counts = line_quality.count_text("é a*\n\n é a*\né a*\n \né a*".encode())
    assert counts == (8, 12, 4, 2, 8)


def test_line_labels_tell_tables_from_sentences(spark):
    def table(i):
        return "\n".join(" | ".join(line.split()) + " |" for line in sentences(i).split("\n"))

    docs = spark.createDataFrame([(i, sentences(i) if i % 2 else table(i), "en", "s", 0) for i in range(200)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = line_quality.train_lines(docs, labels.where("doc_id < 150"))
    found = line_quality.judge_quality(clashing(docs), model).where("doc_id >= 150").collect()
    assert all(r.kept == (r.doc_id % 2 == 1) for r in found)
    pages = [(sentences(k) + "\n" + table(k + 1) + "\n" + sentences(k + 2)).encode() for k in range(900, 930, 3)]
    for labels in line_quality.label_lines([line_quality.line_features(page)[0] for page in pages] + [[]], model)[:-1]:
        assert labels.tolist() == [1] * 4 + [0] * 4 + [1] * 4
    assert line_quality.judge_quality(docs.limit(0), model).count() == 0
    odd = line_quality.judge_quality(odd_documents(spark), model).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and {r.base_failed for r in odd if r.doc_id < 8} == {True}
    assert line_quality.drop_bad_texts(clashing(odd_documents(spark)), model).count() == sum(r.kept for r in odd)


def test_line_labels_are_the_likeliest_of_all_sequences():
    rng = np.random.default_rng(4)
    for _ in range(30):
        model = line_quality.LineModel(rng.normal(size=line_quality.N_FEATURES), rng.normal(size=(2, 2)))
        texts = [rng.normal(size=(int(rng.integers(0, 8)), line_quality.N_FEATURES)) for _ in range(6)]

        def score(text: np.ndarray, labels: tuple) -> float:
            return sum(label * (line @ model.weights) for line, label in zip(text, labels)) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))

        for text, found in zip(texts, line_quality.label_lines([list(map(tuple, t)) for t in texts], model)):
            assert tuple(found) == max(itertools.product((0, 1), repeat=len(text)), key=lambda labels: score(text, labels))


def test_training_sequences_use_every_line_and_change_labels():
    texts = [np.arange(k, k + n)[:, None] for k, n in ((0, 7), (100, 2), (200, 0), (300, 3), (400, 30))]
    sequences, labels = line_quality.joined_pieces(texts, np.array([1, 0, 1, 0, 1]))
    found = {(int(line[0]), int(label)) for s, ls in zip(sequences, labels) for line, label in zip(s, ls)}
    assert found == {(int(line[0]), int(k % 2 == 0)) for k, t in enumerate(texts) for line in t}
    assert all(set(ls.tolist()) == {0, 1} for ls in labels)
    assert line_quality.joined_pieces(texts[:1], np.array([1]))[1][0].tolist() == [1, 1, 1]


# The credentials below are made up for this test.
SECRETS = ["token = 'abcd1234efgh' and AKIAABCDEFGHIJKL12", "secret: token: abcdefghij 😀 Password=\"" + "0f" * 20 + "\"",
           "key zzzzzzzz-1111-YYYYYYYY-2222 once", "api_key=shared-example-value", "AKIA123 passwd=short"]


def test_secrets_match_plain_regular_expressions(spark):
    rows = [(i, t, "en", f"s{i}", 0) for i, t in enumerate(SECRETS)]
    rows += [(10 + i, SECRETS[3], "en", f"s{i}", 0) for i in range(4)] + [(20, None, None, None, None), (21, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in secret_scan.secret_report(secret_scan.find_secrets(clashing(docs), *holders())).collect()}
    assert len(found) == len(rows)
    patterns = [(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
                (r"(AKIA[A-Z0-9]+)", 16), (r"([0-9a-f]+)", 32)]
    for doc_id, text, *_ in rows:
        spans = sorted((m.start(), k, m.end()) for k, (p, n) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[1]) >= n)
        written = ",".join(f"{secret_scan.KINDS[k][0]}:{a}:{b}" for a, k, b in spans)
        assert found[doc_id].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(found[doc_id].spans.split(","))
    assert found[2].n_owned == 1 and found[3].n_live == 0
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(clashing(docs), *holders()).collect()}
    assert masked[0] == "token = '[secret]' and [secret]" and masked[3] == SECRETS[3] and masked[20] is None


def test_owners_and_repositories_of_a_secret_match_plain_counts(spark):
    # The credentials are made up for this test.
    rng, rows = random.Random(7), []
    for i in range(120):
        values = [f"value-{rng.choice([0, 0, 0, 1, 2, i])}-made-up" for _ in range(rng.randrange(3))]
        rows.append((i, " and ".join(f"password={v}" for v in values), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "d", None]), 0))
    owners, repositories = {}, {}
    for _, text, lang, source, _ in rows:
        for value in re.findall(r"password=(\S+)", text):
            owners.setdefault(value, set()).update({source} - {None})
            repositories.setdefault(value, set()).add("/".join(filter(None, [source, lang])))
    docs = spark.createDataFrame(rows, SCHEMA)
    spans = secret_scan.find_secrets(docs, *holders()).select(F.explode("spans").alias("s")).select("s.*").where("kind = 0").collect()
    assert {(r.value, r.owners, r.repositories, r.live) for r in spans} == {
        (v, len(o), len(repositories[v]), len(o) < secret_scan.EXAMPLE_OWNERS) for v, o in owners.items()}
    assert secret_scan.find_secrets(docs.limit(0), *holders()).count() == 0
    assert secret_scan.mask_secrets(docs.limit(0), *holders()).count() == 0


def test_secrets_are_masked_by_each_rows_own_text(spark):
    # The credentials are made up for this test.
    texts = ["token = 'abcd1234efgh'", "a longer start, then password=zyxw9876vuts and more", "nothing to hide in this text at all", None]
    masked = ["token = '[secret]'", "a longer start, then password=[secret] and more", *texts[2:]]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i in (None, 7) for t in [*texts, texts[0]]], SCHEMA)
    rows = [(r.doc_id, r.text) for r in secret_scan.mask_secrets(clashing(docs), *holders()).collect()]
    assert sorted(rows, key=str) == sorted(((i, t) for i in (None, 7) for t in [*masked, masked[0]]), key=str)


def test_license_notices_are_found_whole_and_slightly_changed(spark):
    long = license_scan.NOTICES["MIT permission"]
    texts = [sentences(1, 40) + "\n" + long + "\n" + sentences(2, 40), long.replace("documentation", "manual"), sentences(3),
             "Released under the MIT License.", " ".join(long.split()[:12]), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.license): r.share for r in license_scan.find_notices(clashing(docs)).collect()}
    assert set(found) == {(0, "MIT permission"), (1, "MIT permission"), (3, "MIT")}
    runs = lambda text: {tuple(w[i:i + 5]) for w in [re.findall("[a-z]+", text.lower())] for i in range(len(w) - 4)}
    assert found[1, "MIT permission"] == len(runs(long) & runs(texts[1])) / len(runs(long)) < 1
    assert license_scan.find_notices(docs.limit(0)).count() == 0


def test_license_templates_may_hold_any_number_of_words():
    long = " ".join(f"w{i}" for i in range(9000))
    find = license_scan.NoticeFinder({"long": long, "short": "w1 w2 w3", **license_scan.NOTICES}).find
    assert find(f"x {long} y".encode()) == [("short", 2, 5, 1.0), ("long", 1, 9001, 1.0)]
    assert find(long[:len(long) // 2].encode()) == [("short", 1, 4, 1.0)]
    assert license_scan.NoticeFinder({"one": "word"}).find(b"a word of five or more words") == [("one", 1, 2, 1.0)]


def test_shares_of_random_templates_match_counting_runs():
    rng = random.Random(9)
    text = lambda n, words: " ".join(rng.choice(words) for _ in range(n))
    for _ in range(40):
        words = [f"w{i}" for i in range(rng.choice([3, 40]))]
        template = text(rng.choice([5, 12, 30]), words)
        own = template.split()
        runs = {tuple(own[i:i + 5]) for i in range(len(own) - 4)}
        cut = own[:rng.randrange(len(own) + 1)]
        page = [*text(20, ["x", "y"]).split(), *cut, *text(20, ["x", "y"]).split()]
        share = len(runs & {tuple(page[i:i + 5]) for i in range(len(page) - 4)}) / len(runs)
        found = license_scan.NoticeFinder({"t": template}).find(" ".join(page).encode())
        assert [hit[3] for hit in found] == ([share] if share >= 0.8 else [])


def test_short_license_notices_are_found_in_their_customary_wordings():
    find = license_scan.NoticeFinder(license_scan.NOTICES).find
    wordings = {
        "All rights reserved.": "All rights reserved", "© 2020 Someone. ALL RIGHTS RESERVED": "All rights reserved",
        "Distributed under the MIT License.": "MIT", "available under the terms of the MIT licence": "MIT",
        "Released under the MIT License.": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "Distributed under the Apache License, Version 2.0.": "Apache-2.0", "This text is under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Code is available under the GPLv3.": "GPL-3.0", "Published under the 3-clause BSD license": "BSD"}
    for text, name in wordings.items():
        assert [hit[0] for hit in find(text.encode())] == [name], text
        assert [hit[0] for hit in find(f"{sentences(1, 40)}\n{text}\n{sentences(2, 40)}".encode())] == [name], text
    assert find(b"Released under the MIT License.") == [("MIT", 0, 5, 1.0)]
    assert find(b"All rights reserved. All rights reserved.") == [("All rights reserved", 0, 3, 1.0), ("All rights reserved", 3, 6, 1.0)]
    assert find(b"all rights were reserved; he studied under MIT teachers") == []


def test_fingerprints_follow_edits(spark):
    docs = odd_documents(spark).dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in syncmers.fingerprint_with_edits(clashing(docs)).collect()}
    order = sorted(rows, reverse=True)
    assert len(order) == len(ODD_TEXTS)
    for doc_id, after in zip(order, [*order[1:], order[0]]):
        text, half = ODD_TEXTS[doc_id] or "", len(ODD_TEXTS[doc_id] or "") // 2
        edited = text[:len(text) - half] + (ODD_TEXTS[after] or "")[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc_id].fingerprint == syncmers.fingerprint(text.encode())
    assert rows[14].near_next == 1.0 and rows[13].fingerprint == rows[14].fingerprint
    assert 0.2 < rows[15].near_edited < 0.8
    assert syncmers.fingerprint_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_missing_ids_come_before_all_others_in_the_fingerprint_order(spark):
    texts = {None: ["zz " + sentences(5), sentences(6)], 1: [sentences(7)], -5: [sentences(8)], 9: [None]}
    order = [t or "" for i in (9, 1, -5, None) for t in sorted(texts[i], key=str, reverse=True)]
    for ids in ([9, 1, -5, None], [None]):
        docs = spark.createDataFrame([(i, t, "en", "s", 0) for i in ids for t in texts[i]], SCHEMA)
        own = order if len(ids) > 1 else order[-2:]
        expected = sorted(hashlib.sha256((t[:len(t) - len(t) // 2] + after[:len(t) // 2]).encode()).hexdigest()
                          for t, after in zip(own, [*own[1:], own[0]]))
        assert sorted(r.edited_sha256 for r in syncmers.fingerprint_with_edits(docs).collect()) == expected


def test_anchors_are_the_runs_whose_least_inner_run_is_at_an_end():
    rng = random.Random(2)
    for size in (16, 17, 40, 300):
        text = bytes(rng.choices(b"abcd ", k=size))
        inner = syncmers._mixed(syncmers._run_codes(np.frombuffer(text, dtype=np.uint8), syncmers.INNER)).tolist()
        last = syncmers.RUN - syncmers.INNER
        chosen = [i for i in range(size - syncmers.RUN + 1) if min(inner[i:i + last + 1]) in (inner[i], inner[i + last])]
        assert syncmers.anchors(text)[1].tolist() == (chosen or [0])


def test_likeness_is_the_share_of_common_anchors():
    a, b = sentences(31, 5).encode(), sentences(32, 5).encode()
    sets = [set(syncmers.anchors(t)[0].tolist()) for t in (a, a[:200] + b[200:])]
    # Few enough anchors for every one to be kept.
    assert all(len(s) < syncmers.ANCHORS for s in sets)
    got = syncmers.likeness(*(syncmers.fingerprint(t) for t in (a, a[:200] + b[200:])))
    assert np.isclose(got, 2 * len(sets[0] & sets[1]) / sum(map(len, sets)), atol=0.05)


def test_anchors_do_not_depend_on_what_stands_around_them():
    passage = sentences(7).encode()
    hashes = set(syncmers.anchors(passage)[0].tolist())
    assert len(hashes) > 20 and hashes <= set(syncmers.anchors(b"before it " + passage + b" after it")[0].tolist())


def test_short_texts_without_syncmers_are_told_apart():
    rng = random.Random(5)
    for size in range(14, 28):
        prints = [syncmers.fingerprint(bytes(rng.choices(range(97, 123), k=size))) for _ in range(20)]
        assert all(prints) and {syncmers.likeness(prints[0], other) for other in prints[1:]} == {0.0}
    assert syncmers.fingerprint(b"") == ""


def test_long_texts_that_share_a_passage_have_common_anchors():
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n))
    for _ in range(10):
        passage = words(50)
        a, b = (syncmers.fingerprint(f"{words(2700)} {passage} {words(2700)}".encode()) for _ in range(2))
        assert 0 < syncmers.likeness(a, b) < 0.1
