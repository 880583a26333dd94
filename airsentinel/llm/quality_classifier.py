"""Quality score of a text by a support vector machine on naive Bayes features.

A text is described by which n-grams it has: words and pairs of words (small letters), shapes of
words and pairs of shapes (letters and digits written as a, A and 9, runs of them as one), and
a word said two, three or four times in a row, whatever it is. Each n-gram has a number below
2**BITS by its hash. The model is fitted on a bounded sample of the labelled documents. The value of an
n-gram is the log of the ratio of its shares among the good and the bad ones; a text's values are
brought to length 1. On them a linear model with hinge loss is fitted by dual coordinate descent,
its weights drawn towards their mean size. A fifth of the sample is left out to turn margins into
probabilities.

A null or empty text has only the constant n-gram that all have, and a score that follows from
it. Null ids stay null; repeated rows are scored alike. Labels other than 0 and 1 are left out;
without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.llm.shingles import Words, hash_words, mix, pieces
from airsentinel.session import ship_package
from airsentinel.sources.tables import read_table

BITS = 18
_SHAPES = bytes(97 if 97 <= b < 123 or b >= 128 else 65 if 65 <= b < 91 else 57 if 48 <= b < 58 else b
                for b in range(256))
_IN_RUNS = np.isin(np.arange(256), [97, 65, 57])


def shape(text: str | None) -> str:
    """The text with its letters and digits as a, A and 9, runs of each as one."""
    chars = np.frombuffer((text or "").encode().translate(_SHAPES), np.uint8)
    new = np.ones(len(chars), bool)
    new[1:] = (chars[1:] != chars[:-1]) | ~_IN_RUNS[chars[1:]]
    return chars[new].tobytes().decode()


def _grams(part: Words, kind: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, hash) of single words and of pairs; `kind` keeps them apart from others."""
    found = [part.runs(size) for size in (1, 2)]
    return [(text + part.index.start, runs ^ np.uint64(kind + size)) for size, (text, runs) in enumerate(found)]


def indicators(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of all texts, sorted and distinct; n-gram 0 is in every text."""
    n = len(texts)
    found = [(np.arange(n), np.zeros(n, np.uint64))]
    for part in hash_words(texts, lower=True):
        found += _grams(part, 0)
        owner = np.repeat(np.arange(len(part.index)), np.diff(part.first))
        again = (part.words[1:] == part.words[:-1]) & (owner[1:] == owner[:-1])
        for times in (2, 3, 4):
            ends = np.flatnonzero(again) + 1
            found.append((owner[ends] + part.index.start, np.full(len(ends), 1000 + times, np.uint64)))
            again = again[1:] & again[:-1] if len(again) else again
            owner = owner[1:]
    for part in hash_words([shape(t) for t in texts]):
        found += _grams(part, 10)
    text = np.concatenate([t for t, _ in found]).astype(np.int64)
    gram = np.concatenate([mix(g) >> np.uint64(64 - BITS) for _, g in found]).astype(np.int64)
    both = np.sort(text << BITS | gram)
    both = both[np.diff(both, prepend=-1) != 0]
    return both >> BITS, both & ((1 << BITS) - 1)


def parts(texts: list[str | None]) -> Iterator[range]:
    """Ranges of texts of about a million characters, so that few n-grams are held at once."""
    yield from pieces([len(t or "") for t in texts], 1 << 20)


def log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log of the share of good documents with each n-gram over that of bad ones, smoothed by 1."""
    shares = (counts + 1) / (totals[:, None] + 2)
    return np.log(shares[1] / shares[0])


def hinge_weights(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, cost: np.ndarray, dims: int,
                  passes: int = 20, seed: int = 12) -> np.ndarray:
    """Weights of least size and hinge loss, by dual coordinate descent over the rows.

    A row is (places, values) with values of length 1; `cost` bounds its dual variable.
    """
    weights, dual = np.zeros(dims), np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    active = np.arange(len(rows))
    for _ in range(passes):
        rng.shuffle(active)
        moved = 0.0
        for i in active:
            at, x = rows[i]
            y = sign[i]
            new = min(max(dual[i] + 1 - y * (weights[at] @ x), 0.0), cost[i])
            step = new - dual[i]
            if step:
                weights[at] += step * y * x
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights


def calibrate(margins: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through labelled margins, by Newton's method."""
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * curve
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        curve -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def _values(ratios: np.ndarray, grams: np.ndarray) -> np.ndarray:
    values = ratios[grams]
    return (values / max(float(np.sqrt(values @ values)), 1e-12)).astype(np.float32)


@dataclass
class QualityModel:
    """Value of each n-gram, its weight, and the curve from margins to probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def score(self, texts: list[str | None]) -> np.ndarray:
        margins = np.zeros(len(texts))
        for part in parts(texts):
            text, gram = indicators(texts[part.start:part.stop])
            values = self.ratios[gram]
            length = np.sqrt(np.bincount(text, values * values, len(part)))
            margins[part.start:part.stop] = np.bincount(text, values * self.weights[gram], len(part)) / np.maximum(length, 1e-12)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, mean_share: float = 0.75,
                cost: float = 1.0) -> QualityModel:
    """Learn from labelled documents: `docs` has doc_id and text, `labels` doc_id and quality.

    Of all labelled ids the `max_rows` with the lowest hash are taken, and one task fits the model
    on their texts; each takes it about 5 kB. `mean_share` is how far weights are drawn towards
    their mean size. Both classes weigh alike.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    fitted = sample.repartition(1).mapInArrow(
        lambda batches: _fit(batches, mean_share, cost),
        "ratios binary, weights binary, slope double, offset double").collect()
    if not fitted:
        return QualityModel(np.zeros(1 << BITS), np.zeros(1 << BITS))
    return QualityModel(np.frombuffer(fitted[0]["ratios"]), np.frombuffer(fitted[0]["weights"]),
                        fitted[0]["slope"], fitted[0]["offset"])


def _fit(batches: Iterator[pa.RecordBatch], mean_share: float, cost: float) -> Iterator[pa.RecordBatch]:
    """The model of the sample, which comes in any order."""
    found = []
    for batch in batches:
        texts, label = batch["text"].to_pylist(), batch["label"].to_pylist()
        for part in parts(texts):
            text, gram = indicators(texts[part.start:part.stop])
            grams = np.split(gram.astype(np.int32), np.flatnonzero(np.diff(text)) + 1)
            found += [(batch["doc_id"][i].as_py(), label[i], g.copy()) for i, g in zip(part, grams)]
    found.sort(key=lambda row: (row[0], len(row[2])))
    label = np.array([row[1] for row in found], np.int64)
    apart = np.arange(len(found)) % 5 == 0
    train = np.flatnonzero(~apart)
    totals = np.bincount(label[train], minlength=2)
    if totals.min() == 0 or len(np.unique(label[apart])) < 2:
        return
    counts = np.stack([np.bincount(np.concatenate([found[i][2] for i in train if label[i] == k]), minlength=1 << BITS)
                       for k in (0, 1)])
    ratios = log_count_ratios(counts, totals)
    rows = [(grams, _values(ratios, grams)) for _, _, grams in found]
    costs = cost * len(train) / (2 * totals[label[train]])
    weights = hinge_weights([rows[i] for i in train], 2.0 * label[train] - 1, costs, 1 << BITS)
    weights = mean_share * np.abs(weights).mean() + (1 - mean_share) * weights
    slope, offset = calibrate(np.array([weights[at] @ x for at, x in (rows[i] for i in np.flatnonzero(apart))]), label[apart])
    yield pa.RecordBatch.from_pydict({"ratios": [ratios.tobytes()], "weights": [weights.tobytes()], "slope": [slope],
                                      "offset": [offset]})


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add `score_col`, the probability of a good text; only the text decides it."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t if isinstance(t, str) else None for t in texts]), dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the ids that fitting leaves out, by the checksum of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality_scores(spark: SparkSession, tables_dir: str, good_from: float = 0.7) -> DataFrame:
    """Every stored document scored by a model learned without the held-out labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= good_from).cast("int").alias("predicted"))
