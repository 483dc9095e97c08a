"""The stages of the corpus pipeline on made-up documents: what each keeps, and that later stages see it."""

from __future__ import annotations

import os

from made_up_texts import SCHEMA, TOXIC, clashing, sentences, tokenizer

import corpus_pipeline


def test_stages_drop_mask_and_pack_what_they_should(spark, scratch_dir):
    tokenizer("byte_bpe_50k.json")
    good = {i: sentences(i, 6) for i in range(60)}
    poor = {100 + i: "\n".join(" | ".join(line.split()) + " |" for line in sentences(300 + i, 6).split("\n")) for i in range(40)}
    toxic = {200 + i: sentences(400 + i, 6).replace(" the ", f" {TOXIC[i % 2]} ", 2) + f" {TOXIC[i % 2]} {TOXIC[0]}" for i in range(40)}
    copies = {300 + i: good[i] for i in range(5)}
    # The credential is made up for this test.
    secret = {400: sentences(900, 6) + "\npassword=made-up-9876", 401: None, 402: ""}
    texts = good | poor | toxic | copies | secret
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    marks = [(i, int(i not in poor), int(i in toxic)) for i in texts if i < 300]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))

    kept, left = clashing(docs), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = kept.columns
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == columns, name
        left.append({r.doc_id: r.text for r in kept.select("doc_id", "text").collect()})
    assert set(left[0]) == set(good | toxic | copies) | {400}
    assert set(left[1]) == set(good | copies) | {400}
    assert set(left[2]) == set(good) | {400}
    assert left[3] == left[2] | {400: secret[400].replace("made-up-9876", "[secret]")}

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == set(left[3])
    assert corpus_pipeline.near_dedup(spark, docs.limit(0), scratch_dir).count() == 0
