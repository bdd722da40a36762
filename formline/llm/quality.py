"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Random cosines of the standardised statistics approximate a Gaussian kernel, so
a linear model on them separates what no single statistic can.  Its normal
equations are sums over rows: each task adds up its own, and the cluster adds up
the tasks'.  A monotone step function then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import written
from formline.llm.text import by_slice, distinct_in_owner, mixed, text_bytes, words_of

# Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 40_000
COSINES = 256
# Width of the Gaussian kernel, in standard deviations of the statistics.
WIDTH = 4.0
RIDGE = 1.0
CALIBRATION_BINS = 200
SEED = 7

STATISTICS = (
    "log_bytes", "letters", "capitals", "digits", "signs", "marks", "lines", "other_alphabet", "log_words", "word_length",
    "distinct_words", "repeated_next", "distinct_pairs", "short_words", "sign_ends", "long_words",
)


def _kinds() -> np.ndarray:
    """Flags by byte: letter, capital, digit, sign, sentence mark, line feed, part of a non-ASCII letter."""
    b = np.arange(256)
    capital, small = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122)
    digit, mark = (b >= 48) & (b <= 57), np.isin(b, [33, 44, 46, 58, 59, 63])
    sign = (b > 32) & (b < 127) & ~(capital | small | digit | mark)
    return np.array([capital | small, capital, digit, sign, mark, b == 10, b >= 128])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words has zeros for its shares."""
    raw, offsets = text_bytes(texts)
    words = words_of(raw, offsets)
    n, size, count = len(offsets) - 1, np.diff(offsets), words.counts()
    owner, length = words.owners(), words.end - words.start

    def shares(flags: np.ndarray, at: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[at[1:]] - total[at[:-1]]) / np.maximum(of, 1)

    kinds = _kinds()
    columns = [np.log1p(size), *(shares(k[raw], offsets, size) for k in kinds)]
    h = words.hashes
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    pairs = h.copy()
    pairs[1:] = mixed(h[1:] * np.uint64(3) + h[:-1])
    distinct = [np.bincount(distinct_in_owner(x, owner)[1], minlength=n) / np.maximum(count, 1) for x in (h, pairs)]
    last = kinds[3][raw[words.end - 1]] if len(h) else np.zeros(0, bool)
    at = words.first
    columns += [np.log1p(count), shares(length, at, count), distinct[0], shares(same, at, count), distinct[1]]
    columns += [shares(length <= 3, at, count), shares(last, at, count), shares(length > 20, at, count)]
    return np.column_stack(columns)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def cosines(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of the statistics, and a constant."""
        random = np.random.default_rng(SEED)
        directions = random.normal(size=(x.shape[1], COSINES)) / WIDTH
        phase = random.uniform(0, 2 * np.pi, COSINES)
        angle = np.tile(phase, (len(x), 1))
        # Added one statistic at a time: a matrix product may round a row differently in another batch.
        for column, direction in zip(np.clip((x - self.mean) / self.scale, -8, 8).T, directions):
            angle += column[:, None] * direction
        return np.column_stack((np.cos(angle) * np.sqrt(2 / COSINES), np.ones(len(x))))

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return (self.cosines(x) * self.weights).sum(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(x), self.raw, self.probability)


def monotone(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(n, v) for v, _, n in blocks])


def _statistic_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    x = statistics(batch.column("text"))
    flat = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays([flat, batch.column("good")], names=["x", "good"])


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.array(batch.column("x").flatten()).reshape(batch.num_rows, -1), batch.column("good").to_numpy(zero_copy_only=False)


def _equations(model: QualityModel):
    """Each task's part of the normal equations: one row per feature, its products with the others and the label."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            x, good = _matrix(batch)
            z = model.cosines(x)
            total += z.T @ np.column_stack((z, good))
        yield pa.RecordBatch.from_pydict({"feature": pa.array(range(len(total)), pa.int32()), "products": pa.array(total.tolist())})

    return add, "feature int, products array<double>"


def _raw_scores(model: QualityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, good = _matrix(batch)
            yield pa.RecordBatch.from_arrays([pa.array(model.raw_scores(x)), pa.array(good)], names=["raw", "good"])

    return score, "raw double, good double"


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit on at most ``training_rows`` rows of ``labels``, chosen by a hash of their id.

    Rows with a null id or label are left out; null texts count as empty.
    Without any labelled document every score is 0.5.
    """
    chosen = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).cast("double").alias("good")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    train = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    train = train.select("text", "good").mapInArrow(by_slice("text", _statistic_rows), "x array<double>, good double")
    train = written(train, "quality-training")
    summary = Summarizer.metrics("count", "mean", "std").summary(array_to_vector("x")).alias("s")
    s = train.agg(summary).select("s.*").first()
    width = len(STATISTICS)
    if not s or not s["count"]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(COSINES + 1), np.array([0.0]), np.array([0.5]))
    scale = s["std"].toArray()
    model = QualityModel(s["mean"].toArray(), np.where(scale > 1e-9, scale, 1.0), np.zeros(COSINES + 1), np.zeros(1), np.zeros(1))
    rows = train.mapInArrow(*_equations(model)).groupBy("feature")
    rows = rows.agg(vector_to_array(Summarizer.sum(array_to_vector("products"))).alias("products")).orderBy("feature").collect()
    total = np.array([r["products"] for r in rows])
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(COSINES + 1), total[:, -1])

    raw = written(train.mapInArrow(*_raw_scores(model)), "quality-scores")
    cuts = raw.approxQuantile("raw", np.linspace(0, 1, CALIBRATION_BINS + 1)[1:-1].tolist(), 0.001)
    place = sum(((F.col("raw") > c).cast("int") for c in sorted(set(cuts))), F.lit(0))
    bins = raw.groupBy(place.alias("bin")).agg(F.avg("raw").alias("raw"), F.avg("good").alias("good"), F.count("*").alias("n"))
    bins = bins.orderBy("raw").toPandas()
    model.raw, model.probability = bins["raw"].to_numpy(), monotone(bins["good"].to_numpy(), bins["n"].to_numpy())
    return model


def quality_scores(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a probability that the text is good; null and empty texts are scored alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
        parts = []

        def add(part):
            parts.append(shared.value.scores(statistics(part.column("text"))))

        list(by_slice("text", add)([batch]))
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_column, score(F.coalesce(F.col(text_column), F.lit(""))))
