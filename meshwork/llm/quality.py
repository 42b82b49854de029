"""Quality filter: fixed text rules, then a calibrated classifier over hashed n-grams.

The rules reject very short texts and texts that mostly repeat themselves.  The classifier is a
logistic regression on the relative frequencies of hashed words, word pairs and four-byte
character n-grams.  It is trained on labelled documents, its scores are calibrated to
probabilities on labelled documents kept aside, and texts are scored in Arrow batches with NumPy
against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Texts whose probability of being good is below this are rejected.
LEAST_PROBABILITY = 0.15

# Labelled documents used for training and calibration, at most (chosen by hash of doc_id).
TRAINING_ROWS = 2_000
BUCKETS = 1 << 16

# Bytes handled at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


class TextBlock:
    """Words of several texts, found and hashed together with array operations."""

    def __init__(self, texts: list[bytes]):
        # Every text ends with a line break, so no word crosses into the next text.
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        self.starts = np.concatenate(([0], self.ends[:-1]))
        space = _SPACE[self.data]
        edges = np.diff(space.astype(np.int8), prepend=np.int8(1))
        self.word_starts, word_ends = np.nonzero(edges == -1)[0], np.nonzero(edges == 1)[0]
        self.visible = ~space
        self.text_of_word = np.searchsorted(self.ends, self.word_starts, side="right")
        # Hash of a word: a polynomial over its bytes, mixed with its length.
        lengths = word_ends - self.word_starts
        longest = int(lengths.max()) if len(lengths) else 0
        powers = np.cumprod(np.full(longest + 1, _FACTOR | np.uint64(1)))
        inside = np.nonzero(self.visible)[0]
        place = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        terms = (self.data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
        sums = np.add.reduceat(terms, np.cumsum(lengths) - lengths) if len(lengths) else terms
        self.words = _mix(sums + lengths.astype(np.uint64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        return np.add.reduceat(flags, self.starts, dtype=np.int64)

    def repeated_words(self) -> np.ndarray:
        """Per text, the words inside ``WINDOW``-word windows found at least twice in it."""
        texts, n = self.text_of_word, len(self.words)
        covered = np.zeros(n + 1, np.int64)
        if n >= WINDOW:
            key = texts[: n - WINDOW + 1].astype(np.uint64)
            for i in range(WINDOW):
                key = _mix(key + self.words[i : n - WINDOW + 1 + i])
            places = np.nonzero(texts[: n - WINDOW + 1] == texts[WINDOW - 1 :])[0]
            order = places[np.argsort(key[places], kind="stable")]
            same = key[order][1:] == key[order][:-1]
            found = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
            np.add.at(covered, found, 1)
            np.add.at(covered, found + WINDOW, -1)
        return np.bincount(texts, weights=np.cumsum(covered[:-1]) > 0, minlength=len(self.ends)).astype(np.int64)

    def features(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Hashed n-grams by family: (feature, its text, n-grams of the family per text)."""
        grams = np.ndarray(max(0, len(self.data) - 3), "<u4", self.data, strides=(1,))
        chars = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
        owner = np.repeat(np.arange(len(self.ends)), self.ends - self.starts)[: len(grams)]
        pairs = np.nonzero(self.text_of_word[1:] == self.text_of_word[:-1])[0]
        families = [
            (chars, owner),
            ((self.words >> np.uint64(48)).astype(np.int64) + BUCKETS, self.text_of_word),
            ((_mix(self.words[pairs] + _mix(self.words[pairs + 1])) >> np.uint64(48)).astype(np.int64) + 2 * BUCKETS, self.text_of_word[pairs]),
        ]
        return [(f, t, np.maximum(1, np.bincount(t, minlength=len(self.ends)))) for f, t in families]


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@dataclass
class QualityModel:
    """Weights of the hashed features and the calibration of their sum."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(3 * BUCKETS, np.float32))
    slope: float = 0.0
    offset: float = 50.0

    def score(self, block: TextBlock) -> np.ndarray:
        total = np.zeros(len(block.ends))
        for feature, text, n in block.features():
            total += np.bincount(text, weights=self.weights[feature], minlength=len(n)) / n
        return total

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50)))


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Adam over all rows, on features scaled to unit root mean square."""
    index = np.concatenate([r[0] for r in rows])
    value = np.concatenate([r[1] for r in rows]).astype(np.float32)
    starts = np.cumsum([0, *(len(r[0]) for r in rows[:-1])])
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[0]) for r in rows])
    used = np.unique(index)
    column = np.searchsorted(used, index).astype(np.int32)
    scale = (1 / np.sqrt(np.bincount(column, weights=value**2) / len(rows) + 1e-8)).astype(np.float32)
    value *= scale[column]
    w, m, v = (np.zeros(len(used), np.float32) for _ in range(3))
    bias = 0.0
    for step in range(1, 61):
        p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(value * w[column], starts) + bias, -30, 30)))
        error = (p - labels) / len(rows)
        slope = np.bincount(column, weights=value * error[row].astype(np.float32)).astype(np.float32) + 1e-4 * w
        bias -= 2 * error.sum()
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(3 * BUCKETS, np.float32)
    weights[used] = w * scale
    return weights


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt's method, Newton steps)."""
    spread = scores.std() or 1.0
    x = np.stack([(scores - scores.mean()) / spread, np.ones(len(scores))])
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    t = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(t @ x, -30, 30)))
        t -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * t)
    return float(t[0] / spread), float(t[1] - t[0] * scores.mean() / spread)


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit and calibrate on at most ``rows`` documents with a ``quality`` label (1 good, 0 bad).

    Rows with a NULL label are ignored.  Without both classes the model accepts every text.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .filter("quality IS NOT NULL")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {"feature": [], "value": []}
            for text in batch.column("text").to_pylist():
                found = TextBlock([(text or "").encode()]).features()
                share = np.concatenate([np.full(len(f), 1 / n[0]) for f, _, n in found])
                feature, column = np.unique(np.concatenate([f for f, _, _ in found]), return_inverse=True)
                columns["feature"].append(feature)
                columns["value"].append(np.bincount(column, weights=share, minlength=len(feature)))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "quality": batch.column("quality"),
                    "feature": pa.array(columns["feature"], pa.list_(pa.int32())),
                    "value": pa.array(columns["value"], pa.list_(pa.float32())),
                }
            )

    # The chosen labels are at most ``rows`` rows of two numbers.
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = "doc_id long, quality int, feature array<int>, value array<float>"
    sample = labelled.select("doc_id", "text", F.col("quality").cast("int")).mapInArrow(extract, schema).toArrow()
    sample = sample.sort_by("doc_id")
    target = sample.column("quality").to_numpy().astype(float)
    data = [(np.asarray(f.values), np.asarray(v.values)) for f, v in zip(sample.column("feature"), sample.column("value"))]
    data = [(f, v) if len(f) else (np.zeros(1, np.int32), np.zeros(1, np.float32)) for f, v in data]
    held_out = np.random.default_rng(7).random(len(data)) < 0.25
    if len(set(target[~held_out])) < 2 or len(set(target[held_out])) < 2:
        return QualityModel()
    weights = _fit([d for d, h in zip(data, held_out) if not h], target[~held_out])
    scores = np.array([weights[f] @ v for (f, v), h in zip(data, held_out) if h])
    return QualityModel(weights, *_calibrate(scores, target[held_out]))


MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "probability": pa.float64(),
}


def measure(texts: list[str | None], model: QualityModel) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for each text; NULL has no words."""
    parts = []
    for texts_of_block in _blocks([(t or "").encode() for t in texts]):
        block = TextBlock(texts_of_block)
        n_words = np.bincount(block.text_of_word, minlength=len(block.ends))
        repeated = block.repeated_words()
        failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
        probability = model.probability(model.score(block))
        parts.append(
            [
                n_words,
                block.per_text(block.visible & ((block.data & 0xC0) != 0x80)),
                block.per_text(_SYMBOL[block.data]),
                np.array([_repeated_lines(t) for t in texts_of_block]),
                repeated,
                failed,
                ~failed & (probability >= LEAST_PROBABILITY),
                probability,
            ]
        )
    return {name: np.concatenate([p[i] for p in parts]) for i, name in enumerate(MEASURES)} if parts else {}


def rate_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` with word counts, repetition, ``base_failed`` (the rules), ``kept`` (rules and
    classifier) and ``probability``, for every row of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = measure(part.column("text").to_pylist(), shared.value)
            columns = {name: pa.array(found[name], kind) for name, kind in MEASURES.items()}
            yield pa.record_batch({"doc_id": part.column("doc_id")} | columns)

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return documents.select("doc_id", "text").mapInArrow(
        rate, schema + ", base_failed boolean, kept boolean, probability double"
    )


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that pass the rules and the classifier, all columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield part.filter(pa.array(measure(part.column(text).to_pylist(), shared.value)["kept"]))

    return documents.mapInArrow(keep, documents.schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield batch.slice(at, 1024)
