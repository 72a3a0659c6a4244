"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A trigram binds its letters' vectors, rotated by their
place, into one vector; a text bundles (adds) the vectors of its trigrams, and a language bundles its
texts. A text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.samples import drawn, in_fold

DIMENSIONS = 1024
#: Documents that the prototypes are learned from, at most; drawn by a hash of their id.
FIT_DOCS = 20_000
UNKNOWN = "und"

#: Trigrams whose vectors are remembered; others are bound again for each slice of texts, a block at a time.
MAX_TRIGRAMS = 16_384

_BLOCK = 4_096
_SLICE_CHARS = 400_000
_LETTER_SLOTS = 256


class TrigramSpace:
    """Vectors of the first trigrams met. Letters are hashed to 255 vectors; slot 0 is a word's edge."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        signs = np.random.default_rng(7).integers(0, 2, (_LETTER_SLOTS, dimensions), np.int8) * 2 - 1
        self.letters = [np.roll(signs, place, axis=1) for place in range(3)]
        self.rows = np.full(_LETTER_SLOTS**3, -1, np.int32)
        self.vectors = np.zeros((0, dimensions), np.float32)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        a, b, c = trigrams >> 16, (trigrams >> 8) & 255, trigrams & 255
        return (self.letters[2][a] * self.letters[1][b] * self.letters[0][c]).astype(np.float32)

    def place(self, trigrams: np.ndarray) -> np.ndarray:
        """The row of each trigram's vector. New ones are added while there is room; others get -1."""
        new = np.unique(trigrams[self.rows[trigrams] < 0])[:MAX_TRIGRAMS - len(self.vectors)]
        if len(new):
            self.rows[new] = np.arange(len(new)) + len(self.vectors)
            self.vectors = np.concatenate((self.vectors, self.bind(new)))
        return self.rows[trigrams]

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One vector for each text; zero for a text without letters."""
        lowered = [t.lower() for t in texts]
        chars = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "replace"), np.uint32)
        owners = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
        present = np.flatnonzero(np.bincount(chars))
        slots = np.zeros(present[-1] + 1, np.int32)
        for char in present:
            if chr(char).isalpha():
                slots[char] = 1 + (char * 2654435761 >> 7) % (_LETTER_SLOTS - 1)
        codes = slots[chars]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0  # one edge after each word is enough
        codes, owners = np.concatenate(([0], codes[keep])), np.concatenate(([0], owners[keep]))
        inner = codes[1:-1] > 0
        trigrams = ((codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:])[inner]
        owners = owners[1:-1][inner]
        rows = self.place(trigrams)
        known = rows >= 0
        total = _counts(owners[known], rows[known], len(texts), len(self.vectors)) @ self.vectors
        others, places = np.unique(trigrams[~known], return_inverse=True)
        for start in range(0, len(others), _BLOCK):
            inside = (places >= start) & (places < start + _BLOCK)
            block = others[start:start + _BLOCK]
            total += _counts(owners[~known][inside], places[inside] - start, len(texts), len(block)) @ self.bind(block)
        return total


def _counts(rows: np.ndarray, columns: np.ndarray, height: int, width: int) -> np.ndarray:
    """How often each pair of a row and a column comes."""
    return np.bincount(rows * width + columns, minlength=height * width).reshape(height, width).astype(np.float32)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``_SLICE_CHARS`` together, at most 256 of them."""
    first, part, size = 0, [], 0
    for row, text in enumerate(texts.to_pylist()):
        part.append(text or "")
        size += len(part[-1])
        if size >= _SLICE_CHARS or len(part) == 256:
            yield first, part
            first, part, size = row + 1, [], 0
    if part:
        yield first, part


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the texts' unit vectors for each language, over a whole partition."""
    space, totals = TrigramSpace(), {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in _slices(batch.column("text")):
            vectors = space.bundle(texts)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for lang, vector in zip(langs[first:first + len(texts)], vectors, strict=True):
                totals[lang] = totals.get(lang, 0) + vector
    if totals:
        yield pa.record_batch([pa.array(list(totals)), pa.array([v.astype(np.float32).tolist() for v in totals.values()],
                                                                pa.list_(pa.float32()))], names=["lang", "vector"])


def learn_prototypes(docs: DataFrame, fit_docs: int = FIT_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes, from ``text`` and ``lang`` of about ``fit_docs`` rows.

    Every language gives the same number of rows, or all it has. Without any, there are no prototypes.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null")
    sizes = known.groupBy("lang").count().collect()
    chosen = [(F.col("lang") == r.lang) & drawn("doc_id", r["count"], fit_docs // len(sizes)) for r in sizes]
    sample = known.where(reduce(Column.__or__, chosen, F.lit(False))).select("text", "lang")
    parts = sample.mapInArrow(_profile, "lang string, vector array<float>")
    sums = parts.select("lang", F.posexplode("vector").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v")).orderBy("lang").select("lang", "v.x").collect()
    vectors = np.array([r[1] for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    return [r[0] for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, langs: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; the score is the cosine, 0 at least.

    A text that is null or has no letter gets ``und`` and 0, as does every text when no language is known.
    Ties go to the first language in alphabetical order. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = TrigramSpace()
        for batch in batches:
            names, scores = [], []
            for _, texts in _slices(batch.column("text")):
                vectors = space.bundle(texts)
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ prototypes.T / np.maximum(norms, 1e-9)[:, None] if langs else np.zeros((len(texts), 1))
                best = cosines.argmax(axis=1)
                known = np.array([any(map(str.isalpha, t)) for t in texts]) & bool(langs)
                names += [langs[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                scores += np.where(known, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0).tolist()
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    langs, prototypes = learn_prototypes(docs.where(~in_fold("doc_id", 5, 0)))
    return identify(docs, langs, prototypes).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
