"""Quality rules for whole texts, and a line labeller that tells content from boilerplate.

Counts of words, symbols and repeats reject the plainly bad. For the rest, a
linear-chain conditional random field labels the lines of a text, and the share
of words in content lines decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_DIGITS = b"0123456789"
N_FEATURES = 9
PIECE_LINES = 3


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of five that occurs twice or more, its first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words], dtype=np.int64)
    size = len(index)
    if size ** WINDOW < 1 << 63:
        runs = ids[:n].copy()
        for k in range(1, WINDOW):
            runs = runs * size + ids[k:k + n]
    else:  # too many different words for one number: number the pairs, then the fours
        pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)[1]
        fours = np.unique(pairs[:-2] * len(pairs) + pairs[2:], return_inverse=True)[1]
        runs = fours[:n] * size + ids[4:]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(WINDOW):
        covered[k:k + n] |= twice
    return int(covered.sum())


def count_text(text: bytes) -> TextCounts:
    """Counts over a whole UTF-8 text; words are what white space (space and U+0009 to U+000D) parts."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
                      len(lines) - len(set(lines)), repeated_words(words))


def breaks_rules(counts: TextCounts) -> bool:
    """Fewer than ten words, or more than a fifth of them repeated."""
    return counts.n_words < 10 or 100 * counts.n_repeat_words > 20 * counts.n_words


def line_features(text: bytes) -> tuple[list[tuple[float, ...]], list[int]]:
    """Features and word count of every line that has a word."""
    features, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        joined = b"".join(words)
        n = len(joined)
        plain = len(joined.translate(None, SYMBOLS))
        signs = n - len(joined.translate(None, _SIGNS))
        features.append((
            1.0, (n - plain) / n, (signs - n + plain) / n, len(joined.translate(None, _NOT_UPPER)) / n,
            (n - len(joined.translate(None, _DIGITS))) / n, 1 - len(set(words)) / len(words), float(line in seen),
            float(joined[-1] in b".!?"), min(len(words), 50) / 50))
        seen.add(line)
        sizes.append(len(words))
    return features, sizes


class LineModel(NamedTuple):
    """What a feature adds to a line's score as content, and what a change from label to label adds (0 boilerplate, 1 content)."""

    weights: np.ndarray
    steps: np.ndarray


def _by_position(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Texts from most lines to fewest, and how many have a line at each position."""
    order = np.argsort(-lengths, kind="stable")
    return order, [int(n) for n in np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]] if len(lengths) else []


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def joined_pieces(texts: list[np.ndarray], good: np.ndarray, lines: int = PIECE_LINES) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Training sequences that change from content to boilerplate or back, and the label of each of their lines.

    Labels are known for whole texts only. So texts are cut into pieces of a few
    lines, and each piece of a good text is joined to one of a bad text, in
    either order. Pieces of the rarer kind are used more than once.
    """
    rng = np.random.default_rng(0)
    pieces = [[t[k:k + lines] for t, g in zip(texts, good) if g == label for k in range(0, len(t), lines)] for label in (0, 1)]
    if not all(pieces):
        alone = [(piece, label) for label in (0, 1) for piece in pieces[label]]
        return [piece for piece, _ in alone], [np.full(len(piece), label) for piece, label in alone]
    sequences, labels = [], []
    orders = [rng.permutation(len(found)) for found in pieces]
    for number in range(max(map(len, pieces))):
        parts = [(pieces[label][orders[label][number % len(pieces[label])]], label) for label in ((0, 1) if number % 2 else (1, 0))]
        sequences.append(np.concatenate([piece for piece, _ in parts]))
        labels.append(np.concatenate([np.full(len(piece), label) for piece, label in parts]))
    return sequences, labels


def fit_lines(sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 80) -> LineModel:
    """Fit the field on sequences given as their lines' features, none empty, with a label for each line."""
    if not sequences:
        return LineModel(np.eye(1, N_FEATURES)[0], np.zeros((2, 2)))
    lengths = np.array([len(t) for t in sequences])
    first = np.cumsum(lengths) - lengths
    features, label = np.concatenate(sequences), np.concatenate(labels)
    seen = np.zeros((2, 2))
    for own in labels:
        np.add.at(seen, (own[:-1], own[1:]), 1)
    order, active = _by_position(lengths)
    first = first[order]
    weights, steps = np.zeros(N_FEATURES), np.zeros((2, 2))
    moments = np.zeros((2, N_FEATURES + 4))
    n = len(label)
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros(n), features @ weights], axis=1)
        forward, backward = score.copy(), np.zeros((n, 2))
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            forward[at] += _sum_exp(forward[at - 1][:, :, None] + steps, 1)
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            backward[at - 1] = _sum_exp(steps + (score[at] + backward[at])[:, None, :], 2)
        total = _sum_exp(forward + backward, 1)
        likely = np.exp(forward + backward - total[:, None])
        changes = np.zeros((2, 2))
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            joint = forward[at - 1][:, :, None] + steps + (score[at] + backward[at])[:, None, :]
            changes += np.exp(joint - total[at][:, None, None]).sum(axis=0)
        slope = np.concatenate([features.T @ (likely[:, 1] - label), (changes - seen).ravel()]) / n
        slope += 1e-3 * np.concatenate([weights, steps.ravel()])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        change = 0.2 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, steps = weights - change[:N_FEATURES], steps - change[N_FEATURES:].reshape(2, 2)
    return LineModel(weights, steps)


def label_lines(texts: list[list[tuple[float, ...]]], model: LineModel) -> list[np.ndarray]:
    """The likeliest labels of each text's lines (1 content, 0 boilerplate), by Viterbi decoding of all texts at once."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    if not lengths.sum():
        return [np.zeros(0, dtype=np.int64) for _ in texts]
    order, active = _by_position(lengths)
    starts = np.cumsum(lengths) - lengths
    first = starts[order]
    best = np.stack([np.zeros(lengths.sum()), np.array([f for t in texts for f in t]) @ model.weights], axis=1)
    came = np.zeros(best.shape, dtype=np.int64)
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        ways = best[at - 1][:, :, None] + model.steps
        came[at] = ways.argmax(axis=1)
        best[at] += ways.max(axis=1)
    labels = best.argmax(axis=1)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        labels[at - 1] = came[at, labels[at]]
    return np.split(labels, starts[1:])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.array(line_features(t.as_py() or b"")[0], dtype=np.float32).tobytes() for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "good"])


def train_lines(docs: DataFrame, labels: DataFrame, sample_rows: int = 3_000) -> LineModel:
    """Fit on at most ``sample_rows`` documents with a ``quality`` label (1 good, 0 bad), taken by a hash of ``doc_id``.

    Rows with a missing label, or whose document is missing, are left out. Only
    the features of the texts' lines come together in the task that fits.
    """
    chosen = (labels.where("quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
              .mapInArrow(_features, "features binary, good int"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in any order; the fit should not depend on it.
        rows = sorted((found, good) for batch in batches for found, good in zip(*(c.to_pylist() for c in batch.columns)))
        texts = [np.frombuffer(found, dtype=np.float32).reshape(-1, N_FEATURES) for found, _ in rows]
        model = fit_lines(*joined_pieces(texts, np.array([good for _, good in rows])))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tolist()]), pa.array([model.steps.ravel().tolist()])],
                                         ["weights", "steps"])

    row = sample.repartition(1).mapInArrow(fit, "weights array<double>, steps array<double>").first()
    if row is None:
        return fit_lines([], [])
    return LineModel(np.array(row["weights"]), np.array(row["steps"]).reshape(2, 2))


class Verdict(NamedTuple):
    counts: TextCounts
    base_failed: bool
    content_share: float
    kept: bool


def judge_texts(texts: list[bytes], model: LineModel, least_content: float = 0.5) -> list[Verdict]:
    """Count each text, label its lines, and decide."""
    counts = [count_text(t) for t in texts]
    lines = [line_features(t) for t in texts]
    verdicts = []
    for count, label, (_, sizes) in zip(counts, label_lines([f for f, _ in lines], model), lines):
        failed = breaks_rules(count)
        share = float(np.dot(label, sizes) / sum(sizes)) if sizes else 0.0
        verdicts.append(Verdict(count, failed, share, not failed and share >= least_content))
    return verdicts


def _judging(model: LineModel, least_content: float):
    names = ["doc_id", *TextCounts._fields, "base_failed", "content_share", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = judge_texts([t.as_py() or b"" for t in batch.column(1)], model, least_content)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *(pa.array([v.counts[k] for v in found], pa.int64()) for k in range(len(TextCounts._fields))),
                pa.array([v.base_failed for v in found], pa.bool_()), pa.array([v.content_share for v in found], pa.float64()),
                pa.array([v.kept for v in found], pa.bool_())], names)

    return run


def judge_quality(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``content_share`` and whether it is ``kept``.

    ``base_failed`` says that it breaks the count rules. Any other text is kept
    if at least ``least_content`` of its words are in lines labelled content.
    Missing, empty and blank texts count no words and fail. Repeated rows keep
    a row each; other columns are not looked at.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(_judging(model, least_content), (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean"))


def drop_bad_texts(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that ``judge_quality`` would keep."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(at).cast(pa.binary())]
            yield batch.filter(pa.array([v.kept for v in judge_texts(texts, model, least_content)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
