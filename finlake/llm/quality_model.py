"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen
statistics of each text.  A ridge regression on them is fitted from its
normal equations, which each partition sums over its own rows, so no row
leaves its task.  Isotonic regression on rows kept apart turns the scores
into probabilities.

The texts are read once; statistics are small and are stored for both
fitting and scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.word_blocks import WordBlock, repeated, text_slices

MAX_TRAINING_ROWS = 500_000  # bound on the labelled rows that a fit uses
FIT_PARTITIONS = 16
FEATURES = 384
BANDWIDTH = 3.0  # of the kernel, in standard deviations of a statistic
RIDGE = 1e-3
SCORE_BINS = 500
THRESHOLD = 0.3


def _bytes(chars: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(chars.encode())] = True
    return mask


_CLASSES = {
    "upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digit": _bytes("0123456789"),
    "symbol": _bytes("#*$%&<>@^~=+_\\/{}[]"),
    "bar": _bytes("|"),
    "shout": _bytes("!?"),
    "stop": _bytes(".,;:"),
    "line": _bytes("\n"),
}
STATISTICS = 6 + len(_CLASSES)  # per text


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics per text: length, word shape, character classes and repetition."""
    block = WordBlock(texts)
    words = np.maximum(block.sums(), 1)
    chars = np.maximum(block.sums(block.chars), 1)
    key = block.text_keys[block.text]
    _, seen = repeated(block.hashes ^ key)
    at, runs = block.grams(3)
    every, _ = repeated(runs ^ key[at])
    per_word = {"bar", "line", "stop"}
    return np.column_stack(
        [
            np.log1p(block.sums()),
            chars / words,
            np.sqrt(block.sums(block.chars**2) / words),
            block.sums(block.chars <= 3) / words,
            np.sqrt(block.sums(seen) / words),
            np.sqrt(block.sums(block.covered(at[every], 3)) / words),
            *(
                np.sqrt(block.per_text(mask[block.data]) / (words if name in per_word else chars))
                for name, mask in _CLASSES.items()
            ),
        ]
    )


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id and ``statistics`` (array of doubles), over the whole text; null is empty."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values = text_statistics(part["text"])
                offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], [id_col, "statistics"]
                )

    selected = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return selected.mapInArrow(measure, f"`{id_col}` {id_type}, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier; ``score`` maps statistics to the probability of a good document."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # raw scores ...
    levels: np.ndarray  # ... and the calibrated probabilities there

    def features(self, rows: np.ndarray) -> np.ndarray:
        standard = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(rows)), standard, waves])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, weight, length = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += length
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _rows(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["statistics"].to_numpy()).astype(float)


def fit_quality_model(stats: DataFrame, label: Column, calibrate: Column, seed: int = 7) -> QualityModel:
    """Fit on the rows of ``stats`` (``statistics``) where ``label`` is 0 or 1.

    Rows where ``calibrate`` holds calibrate the scores; the others fit the
    regression.  Of more than MAX_TRAINING_ROWS labelled rows, a random
    sample of about that many is used.  Without labelled rows every document
    scores one half.
    """
    rows = stats.select("statistics", label.cast("double").alias("label"), calibrate.alias("calibrate"))
    rows = rows.where("label is not null")
    count = rows.count()
    if count > MAX_TRAINING_ROWS:
        rows = rows.sample(MAX_TRAINING_ROWS / count, seed=seed)
    rows = rows.repartition(FIT_PARTITIONS).persist()
    width = STATISTICS

    def sums_of(values) -> np.ndarray:
        """Total of one matrix per partition; there are FIT_PARTITIONS of them at any input size."""

        def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum((values(frame) for frame in frames if len(frame)), np.zeros(1))
            if total.size > 1:
                yield pd.DataFrame({"total": [total.tobytes()]})

        parts = rows.mapInPandas(partial, "total binary").collect()
        return sum(np.frombuffer(part["total"]) for part in parts)

    random = np.random.default_rng(seed)
    directions = random.normal(size=(width, FEATURES)) / BANDWIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    plain = QualityModel(
        np.zeros(width), np.ones(width), directions, phases, np.zeros(1 + width + FEATURES), np.array([0.0]), np.array([0.5])
    )
    if not count:
        return plain

    def moments(frame: pd.DataFrame) -> np.ndarray:
        x = _rows(frame)
        return np.concatenate(([len(x)], x.sum(0), (x * x).sum(0)))

    total = sums_of(moments)
    mean = total[1 : width + 1] / total[0]
    scale = np.sqrt(np.maximum(total[width + 1 :] / total[0] - mean**2, 1e-6))
    model = QualityModel(mean, scale, directions, phases, plain.weights, plain.steps, plain.levels)

    def equations(frame: pd.DataFrame) -> np.ndarray:
        fit = frame[~frame["calibrate"].astype(bool)]
        if not len(fit):
            return np.zeros(len(plain.weights) * (len(plain.weights) + 1))
        z = model.features(_rows(fit))
        return np.concatenate(((z.T @ z).ravel(), z.T @ fit["label"].to_numpy()))

    total = sums_of(equations)
    size = len(plain.weights)
    squares, target = total[: size * size].reshape(size, size), total[size * size :]
    ridge = RIDGE * max(np.trace(squares) / size, 1e-9) * np.eye(size)
    model = QualityModel(mean, scale, directions, phases, np.linalg.solve(squares + ridge, target), plain.steps, plain.levels)

    def histogram(frame: pd.DataFrame) -> np.ndarray:
        own = frame[frame["calibrate"].astype(bool)]
        if not len(own):
            return np.zeros(2 * SCORE_BINS)
        place = np.clip((model.raw(_rows(own)) + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(int)
        good = np.bincount(place, own["label"], SCORE_BINS)
        return np.concatenate((good, np.bincount(place, minlength=SCORE_BINS).astype(float)))

    good, seen = np.split(sums_of(histogram), 2)
    rows.unpersist()
    used = np.flatnonzero(seen)
    if not len(used):  # nothing to calibrate with: the regression's own scores, cut to 0..1
        return QualityModel(mean, scale, directions, phases, model.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    levels = isotonic(good[used] / seen[used], seen[used])
    steps = (used + 0.5) / SCORE_BINS * 2 - 0.5
    return QualityModel(mean, scale, directions, phases, model.weights, steps, levels)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with ``score`` (probability of a good document) in place of ``statistics``."""
    kept = [field for field in stats.schema.fields if field.name not in ("statistics", "score")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = np.asarray(batch["statistics"].flatten()).reshape(len(batch), -1)
                columns = [batch[f.name] for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(model.score(values))], [*(f.name for f in kept), "score"])

    return stats.select(*(f.name for f in kept), "statistics").mapInArrow(score, schema)
