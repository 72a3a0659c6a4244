"""A quality classifier from trusted good texts and unlabelled web text.

Positive-unlabelled learning: with the share of good texts in the web (the class prior) known, the
loss on bad texts can be written through unlabelled and good ones. Its estimate is kept from turning
negative, which would reward memorising the good texts. Features describe form, not topic: how kinds of
characters follow each other, and how much a text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import word_windows as ww
from pitwall.llm.samples import drawn, in_fold, one_batch

#: Texts that the model is fitted on, at most: trusted good ones, and unlabelled ones.
FIT_GOOD = 6_000
FIT_UNLABELLED = 12_000
MIN_SCORE = 0.3

_KINDS = np.full(256, 22, np.int64)  # other ASCII characters
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 0
for _kind, _characters in enumerate((" \t\r\x0b\x0c", "\n", ".", ",", "!", "?", "'\"`", "-_", ":;", "()[]{}", "/\\", "|", "#", "*",
                                     "$", "%", "&", "<>", "=+~^@"), 3):
    _KINDS[[ord(c) for c in _characters]] = _kind
_N_KINDS = 23


def form_features(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of character-kind pairs, then sizes and repetition."""
    rows = [np.zeros((0, _N_KINDS**2 + 6), np.float32)]
    for words in ww.words_of(texts, ww.FOLDED):
        docs, sizes = len(words.counts), np.maximum(words.counts, 1)
        owners = np.repeat(np.arange(docs), np.diff(words.offsets))
        kinds = _KINDS[words.data]
        pairs = (kinds[:-1] * _N_KINDS + kinds[1:])[owners[:-1] == owners[1:]]
        inside = owners[:-1][owners[:-1] == owners[1:]]
        shares = np.bincount(inside * _N_KINDS**2 + pairs, minlength=docs * _N_KINDS**2).reshape(docs, -1)
        shares = np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))
        found = [np.log1p(words.counts), np.bincount(np.repeat(np.arange(docs), words.counts), words.ends - words.starts, docs) / sizes]
        for width in (1, 3):
            hashes, of, _ = ww.document_windows(words, width)
            order = np.lexsort((hashes, of))
            same = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
            found.append(np.bincount(of[order][1:][same], minlength=docs) / sizes)
        found += [found[-1] > 0.3, words.counts < 10]
        rows.append(np.column_stack((shares, *found)).astype(np.float32))
    return np.concatenate(rows)


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    means: np.ndarray
    scales: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.means) / self.scales) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.01,
        decay: float = 1e-3) -> Model:
    """Minimises the non-negative unbiased risk of a linear model with logistic loss, by Adam."""
    if not len(good) or not len(unlabelled):
        return Model(np.zeros(good.shape[1]), float(np.log(prior / (1 - prior))), np.zeros(good.shape[1]), np.ones(good.shape[1]))
    means, scales = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.02
    good, unlabelled = ((np.column_stack(((x - means) / scales, np.ones(len(x))))).clip(-8, 8) for x in (good, unlabelled))
    rng = np.random.default_rng(11)
    theta = np.zeros(good.shape[1])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    squash = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), 512)], unlabelled[rng.integers(0, len(unlabelled), 1024)]
        zp, zu = p @ theta, u @ theta
        as_bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope_bad = u.T @ squash(zu) / len(u) - prior * p.T @ squash(zp) / len(p)
        slope_good = -prior * p.T @ squash(-zp) / len(p)
        slope = slope_good + slope_bad if as_bad >= 0 else -slope_bad
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(theta[:-1], float(theta[-1]), means, scales)


def learn(docs: DataFrame, labels: DataFrame, fit_good: int = FIT_GOOD, fit_unlabelled: int = FIT_UNLABELLED) -> Model:
    """Fits the model on bounded samples of ``docs``.

    The class prior is the share of good ones among all labelled documents; bad labels serve nothing else.
    Without labels it is one half. Documents with several labels count as good if all of them say so.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known, good = labels.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    prior = min(max((good + 1) / (known + 2), 0.01), 0.99)
    trusted = labels.where(F.col("quality") == 1).where(drawn("doc_id", good, fit_good)).select("doc_id", F.lit(1).alias("trusted"))
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    unlabelled = docs.where(drawn("doc_id", docs.count(), fit_unlabelled, salt=1)).withColumn("trusted", F.lit(0))
    sample = docs.join(F.broadcast(trusted), "doc_id").unionByName(unlabelled)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = form_features(batch.column("text")).astype(np.float16)
            yield pa.record_batch([batch.column("trusted"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["trusted", "row"])

    table = sample.select("trusted", "text").mapInArrow(describe, "trusted int, row binary").toArrow()
    rows = [np.frombuffer(r, np.float16) for r in one_batch(table, "row").to_pylist()]
    features = np.array(rows, np.float32).reshape(len(rows), -1 if rows else _N_KINDS**2 + 6)
    trusted = table.column("trusted").to_numpy() == 1
    return fit(features[trusted], features[~trusted], prior)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: how likely the text is good. Null texts score as empty ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(form_features(batch.column("text"))), pa.float64())],
                                  names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from four of five folds."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    return score_quality(docs, learn(docs.where(~held_out), labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
