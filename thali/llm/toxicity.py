"""A toxicity score for whole texts: a linear model over character n-grams scaled by naive Bayes log-count ratios.

An n-gram lies inside one word, whose ends count as characters. Each feature's
value is the log ratio of the shares of toxic and clean training texts that
hold it; n-grams that are about as common in both are left out. A logistic
regression then weighs the scaled features. A text's log-odds are the sum over
its distinct words, so words are scored once and long texts cost little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import shared_table

SIZES = (3, 4, 5, 6)
HASH_BITS = 20
LEAST_RATIO = 1.2
LEAST_TEXTS = 3
_CHUNK = 20_000


class ToxicityModel(NamedTuple):
    """Feature numbers with their weights, and the log-odds of a text that has none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every n-gram of characters in ``words``, and the index of the word each came from."""
    text = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32)
    gaps = np.cumsum(text == 32)
    features, owners = [], []
    for size in SIZES:
        n = len(text) - size + 1
        if n < 1:
            continue
        hashed = np.full(n, size, dtype=np.uint32)
        for k in range(size):
            hashed = hashed * np.uint32(0x01000193) ^ text[k:k + n]
        # A gap may be the first or the last character, but not lie between two words.
        inside = gaps[size - 2:size - 2 + n] == gaps[:n]
        features.append((hashed * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS))[inside])
        owners.append(gaps[:n][inside] - 1)
    return np.concatenate(features).astype(np.int64), np.concatenate(owners)


def distinct_words(text: str | None) -> set[str]:
    """Different words of a text in lower case, letters of all scripts included."""
    return set(text.lower().split()) if text else set()


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different features of a text's distinct words, and in how many places each is."""
    found = [np.zeros(0, dtype=np.int64)]
    words = list(distinct_words(text))
    for start in range(0, len(words), _CHUNK):
        found.append(word_ngrams(words[start:start + _CHUNK])[0])
    return np.unique(np.concatenate(found), return_counts=True)


def fit_model(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, features: np.ndarray, ratios: np.ndarray,
              steps: int = 200, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on texts given as the ``features`` they have, by position in it, and how often; ``ratios`` scales each feature."""
    toxic = np.asarray(toxic, dtype=bool)
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    prior = _prior(n_toxic, n_clean)
    if not len(features):
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), prior)
    owners = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    columns = np.concatenate([f for f, _ in rows])
    values = ratios[columns] * np.concatenate([n for _, n in rows])
    weights = np.append(np.zeros(len(features)), prior)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(toxic, math.sqrt(n_clean / n_toxic), 1.0)
    share /= share.sum()
    for step in range(1, steps + 1):  # Adam on the penalised log loss
        odds = np.bincount(owners, values * weights[columns], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * share
        slope = np.append(np.bincount(columns, values * error[owners], len(features)) + penalty * weights[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(features, weights[:-1] * ratios, float(weights[-1]))


def _prior(n_toxic: int, n_clean: int) -> float:
    return math.log((n_toxic + 0.5) / (n_clean + 1))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_features(text.as_py()) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array([f[k].astype(np.uint32).tobytes() for f in found], pa.binary())
                                                            for k in (0, 1))], ["toxic", "features", "counts"])


def _counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each feature is; a task gives one row for each feature at most."""
    having = np.zeros((2, 1 << HASH_BITS), dtype=np.int64)
    for batch in batches:
        for toxic, features in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            having[toxic, np.frombuffer(features, dtype=np.uint32)] += 1
    found = np.flatnonzero(having.any(axis=0))
    for start in range(0, len(found), _CHUNK):
        part = found[start:start + _CHUNK]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(having[0, part]), pa.array(having[1, part])], ["feature", "clean", "toxic"])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, taken by a hash of their ``doc_id``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). Rows with a missing
    label, or whose document is missing, are left out. Features are counted by
    all tasks; the one that fits gets only those that tell toxic from clean
    texts, so long texts don't fill it. Without texts of both kinds the model
    only knows their share.
    """
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")))
    sample = shared_table(sample.mapInArrow(_sampled, "toxic int, features binary, counts binary"), "toxicity-sample")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), _prior(n_toxic, n_clean))
    having = (sample.select("toxic", "features").mapInArrow(_counting, "feature long, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    ratio = F.log((F.col("toxic") + 1) / F.lit(n_toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(n_clean + 2))
    # At most one row for each of the 2 ** HASH_BITS feature numbers, and far fewer that differ between the labels.
    telling = (having.withColumn("ratio", ratio).where((F.abs("ratio") >= LEAST_RATIO) & (F.col("clean") + F.col("toxic") >= LEAST_TEXTS))
               .select("feature", "ratio").toPandas().sort_values("feature"))
    features, ratios = telling.feature.to_numpy(dtype=np.int64), telling.ratio.to_numpy(dtype=np.float64)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for found, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = np.frombuffer(found, dtype=np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(features, found), max(0, len(features) - 1))
                kept = features[at] == found if len(features) else np.zeros(len(found), dtype=bool)
                own.append((at[kept].astype(np.uint32).tobytes(), np.frombuffer(counts, dtype=np.uint32)[kept].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([o[k] for o in own], pa.binary()) for k in (0, 1))],
                                             ["toxic", "features", "counts"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in any order; the fit should not depend on it.
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        texts = [tuple(np.frombuffer(x, dtype=np.uint32).astype(np.int64) for x in row[1:]) for row in rows]
        model = fit_model(texts, np.array([row[0] for row in rows]), features, ratios)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *model.features.tolist()], pa.int64()),
                                          pa.array([model.bias, *model.weights.tolist()], pa.float64())], ["feature", "weight"])

    rows = (sample.mapInArrow(reduced, "toxic int, features binary, counts binary").repartition(1)
            .mapInArrow(fit, "feature long, weight double").toPandas())
    bias = rows.weight[rows.feature < 0]
    rows = rows[rows.feature >= 0].sort_values("feature")
    return ToxicityModel(rows.feature.to_numpy(), rows.weight.to_numpy(), float(bias.iloc[0]))


class Scorer:
    """Scores texts; a word's part in the log-odds is computed when the word is first seen."""

    LIMIT = 500_000

    def __init__(self, model: ToxicityModel):
        self.bias, self.weights, self.known = model.bias, np.zeros(1 << HASH_BITS), {}
        self.weights[model.features] = model.weights

    def score(self, text: str | None) -> float:
        words, known = distinct_words(text), self.known
        if len(known) > self.LIMIT:
            known.clear()
        new = [w for w in words if w not in known]
        for start in range(0, len(new), _CHUNK):
            part = new[start:start + _CHUNK]
            features, owners = word_ngrams(part)
            known.update(zip(part, np.bincount(owners, self.weights[features], len(part)).tolist()))
        # An exact sum: the order of a set must not show.
        odds = self.bias + math.fsum(map(known.__getitem__, words))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _scoring(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [scorer.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every whole text.

    Missing and empty texts get the score of a text without known n-grams.
    Repeated rows keep a row each, equal texts get equal scores, and other
    columns are not looked at.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_scoring(model), "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            texts = batch.column(at).cast(pa.string())
            yield batch.filter(pa.array([scorer.score(text.as_py()) < threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is one of the fifth kept from training to measure the model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0
