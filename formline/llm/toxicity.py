"""Toxicity scores from a weighted lexicon of word beginnings, learnt from labelled documents.

Texts are folded first, so that look-alike letters and digits written for
letters read as the letters they stand for.  One Aho-Corasick pass then finds
every lexicon entry; a longer exception phrase that starts at or before an entry
silences it.  The summed weights are normalised by the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import written

# Labelled documents that the lexicon is learnt from, at most.
TRAINING_ROWS = 20_000
# An entry needs this many toxic documents with different neighbouring words, so that copies count once.
SUPPORT = 8
# Least log ratio of an entry's share among toxic documents to its share among others.
LEAST_WEIGHT = 3.0
ENTRY_LENGTHS = range(4, 10)
MAX_ENTRIES = 20_000

# Letters of other alphabets and signs that look like Latin letters.
LOOKALIKES = dict(
    zip(
        "авекмнорстухіјѕԁɡһԛԝαεικνορτυχ0134579@$€",
        "abekmhopctyxijsdghqwaeikvoptuxoieastgase",
        strict=True,
    )
)


@lru_cache(maxsize=1)
def _fold_table() -> np.ndarray:
    """Folded code point of each code point: 32 for all but letters, 0 for signs without width."""
    table = np.full(0x20000, 32, np.uint32)
    for c in range(0x20000):
        char = chr(c)
        kind = unicodedata.category(char)
        if kind in ("Mn", "Cf"):
            table[c] = 0
            continue
        char = unicodedata.normalize("NFKC", char).lower()[:1]
        char = LOOKALIKES.get(char, char)
        if char.isalpha():
            table[c] = ord("l" if char == "i" else char)  # i, l and 1 are drawn alike
    return table


def folded(text: str) -> str:
    """``text`` in folded letters, every other sign a space, with a space in front."""
    table = _fold_table()
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    out = table[np.minimum(codes, len(table) - 1)]
    return " " + out[out != 0].tobytes().decode("utf-32-le")


@dataclass
class Lexicon:
    """Weights of folded word beginnings; an entry of weight 0 is an exception."""

    weights: dict[str, float]
    threshold: float = 0.0
    slope: float = 1.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.weights, self.threshold, self.slope

    def __setstate__(self, state):
        self.weights, self.threshold, self.slope = state
        self._automaton = None

    def hits(self, text: str) -> Iterator[str]:
        """Longest entries in ``text``, from left to right."""
        if not self.weights:
            return iter(())
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in self.weights:
                self._automaton.add_word(" " + entry, entry)
            self._automaton.make_automaton()
        return (entry for _, entry in self._automaton.iter_long(text))

    def density(self, text: str | None) -> float:
        """Summed weights of the entries in ``text`` over the square root of its length in words."""
        text = folded(text or "")
        total = sum(self.weights[entry] for entry in self.hits(text))
        return total / math.sqrt(1 + len(text.split())) if total else 0.0

    def score(self, text: str | None) -> float:
        """Between 0 and 1, and at least 0.5 from the threshold on."""
        return 1.0 / (1.0 + math.exp(min(700.0, self.slope * (self.threshold - self.density(text)))))


def _entry_rows(lexicon: Lexicon | None):
    """Per task: toxic and other documents that hold an entry, or word beginnings with a neighbour."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                text = folded(text or "")
                if lexicon is not None:
                    found[int(toxic)].update(set(lexicon.hits(text)))
                elif toxic:
                    words = text.split()
                    found[1].update({(w, p) for w, p in zip(words, ["", *words])})
            keys = list(found[0].keys() | found[1].keys())
            entry, near = (keys, [""] * len(keys)) if lexicon is not None else ([k[0] for k in keys], [k[1] for k in keys])
            yield pa.RecordBatch.from_pydict(
                {
                    "entry": pa.array(entry, pa.string()),
                    "near": pa.array(near, pa.string()),
                    "toxic": pa.array([found[1][k] for k in keys], pa.int64()),
                    "other": pa.array([found[0][k] for k in keys], pa.int64()),
                }
            )

    return count, "entry string, near string, toxic bigint, other bigint"


def _counts(train: DataFrame, lexicon: Lexicon) -> list:
    rows = train.mapInArrow(*_entry_rows(lexicon)).groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    return rows.collect()


def _word_rows(lexicon: Lexicon):
    """Whole words that start with an entry, counted in toxic and other documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = {n for n in map(len, lexicon.weights)}
        for batch in batches:
            found: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(folded(text or "").split())
                found[int(toxic)].update(w for w in words if any(w[:n] in lexicon.weights for n in starts))
            keys = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_pydict(
                {
                    "entry": pa.array(keys, pa.string()),
                    "toxic": pa.array([found[1][k] for k in keys], pa.int64()),
                    "other": pa.array([found[0][k] for k in keys], pa.int64()),
                }
            )

    return count, "entry string, toxic bigint, other bigint"


def _density_rows(lexicon: Lexicon):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            density = [lexicon.density(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(density, pa.float64()), batch.column("toxic")], names=["density", "toxic"])

    return score, "density double, toxic boolean"


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = TRAINING_ROWS,
    exceptions: Sequence[str] = (),
) -> Lexicon:
    """Learn entries, weights and threshold from at most ``training_rows`` rows of ``labels``.

    The rows are chosen by a hash of their id; rows with a null id or label
    are left out.  ``exceptions`` are phrases that never count, besides those learnt.
    Without toxic or without other documents the lexicon is empty and every score is below 0.5.
    """
    chosen = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("toxic")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    train = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    train = written(train.select("text", "toxic"), "toxicity-training")
    sizes = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not other:
        return Lexicon({}, threshold=1.0)

    words = train.mapInArrow(*_entry_rows(None)).select("entry", "near").distinct()
    beginnings = F.explode(F.transform(F.array(*map(F.lit, ENTRY_LENGTHS)), lambda n: F.substring("entry", F.lit(1), n)))
    near = words.select(beginnings.alias("start"), "near").where(F.length("start") >= min(ENTRY_LENGTHS))
    support = near.distinct().groupBy("start").count().where(F.col("count") >= SUPPORT)
    likely = support.orderBy(F.desc("count"), "start").limit(10 * MAX_ENTRIES).collect()
    weights = {}
    # A long entry hides the shorter ones at the same place, so each length is counted on its own.
    for n in ENTRY_LENGTHS:
        own = Lexicon({r["start"]: 1.0 for r in likely if len(r["start"]) == n})
        for r in _counts(train, own) if own.weights else ():
            weight = math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["other"] + 0.5) / (other + 1))
            if weight >= LEAST_WEIGHT and r["toxic"] >= SUPPORT:
                weights[r["entry"]] = weight
    weights = dict(sorted(weights.items(), key=lambda x: (-x[1], x[0]))[:MAX_ENTRIES])
    found = train.mapInArrow(*_word_rows(Lexicon(weights))).groupBy("entry").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    harmless = found.where((F.col("o") >= 2) & (F.col("o") * toxic > F.col("t") * other)).orderBy(F.desc("o"), "entry").limit(MAX_ENTRIES)
    weights |= {r["entry"]: 0.0 for r in harmless.collect()}
    weights |= {" ".join(folded(phrase).split()): 0.0 for phrase in exceptions}
    return _with_threshold(Lexicon(weights), train)


def _with_threshold(lexicon: Lexicon, train: DataFrame) -> Lexicon:
    """Set the density from which more training documents are toxic than not."""
    step = 0.02
    bins = train.mapInArrow(*_density_rows(lexicon)).groupBy(F.least(F.floor(F.col("density") / step), F.lit(5000)).alias("bin"))
    rows = bins.agg(F.sum(F.col("toxic").cast("int")).alias("t"), F.count("*").alias("n")).orderBy("bin").collect()
    # Errors of both kinds for a threshold at the start of each bin; the middle of the best stretch is taken.
    missed, false = 0, sum(r["n"] - r["t"] for r in rows)
    best, low, high, previous = math.inf, 0.0, 0.0, 0.0
    for r in rows:
        start = r["bin"] * step
        if missed + false < best and r["bin"] > 0:
            best, low, high = missed + false, previous, start
        missed, false, previous = missed + r["t"], false - (r["n"] - r["t"]), start + step
    lexicon.threshold = max((low + high) / 2, step / 2) if best < math.inf else 1.0
    lexicon.slope = 4.0 / lexicon.threshold
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a score between 0 and 1; null and empty texts score lowest."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(shared.value.score)

    return docs.withColumn(score_column, score(F.coalesce(F.col(text_column), F.lit(""))))
