"""Small tables of documents for the tests. All texts, and the credentials in them, are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = ["blorgface", "zutwit"]


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def sentences(seed: int, n_lines: int = 4) -> str:
    rng = random.Random(seed)
    words = ["river", "stone", "walks", "under", "bright", "lamp", "quiet", "road", "winter", "garden", "seven", "birds",
             "carry", "paper", "boats", "across", "old", "harbour", "while", "children", "sing", "and", "the", "of"]
    return "\n".join(" ".join(rng.choice(words) for _ in range(12)).capitalize() + "." for _ in range(n_lines))


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", " a", "Two  spaces and a\ttab\n\n  here ", "It's 's ''S don't, l'été. x² 12.5!? <|endoftext|> b",
    "é́ é. ́ a b　c \x1c d e", "ΣΑΣ Σ. İI ﬁ ½", "word.*** of||the (end)", "日本語 😀😀", "x" * 3000,
    sentences(1), sentences(1), sentences(2, 300),
]


def odd_documents(spark):
    """Missing, empty, blank, repeated and long texts, and a row that occurs twice."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[13]], SCHEMA)


def clashing(docs):
    """The same documents with further columns named like those the operators add."""
    from pyspark.sql import functions as F

    names = ["score", "kept", "kept_id", "masked_id", "places", "spans", "fp", "range", "component_id", "row", "start", "ids"]
    return docs.select("*", *(F.lit("x").alias(n) for n in names))
