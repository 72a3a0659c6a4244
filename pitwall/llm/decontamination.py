"""Documents that hold benchmark passages, found with spaced seeds.

A seed mask fixes which words of a short span must agree and ignores the others, so that a
passage is still found after some of its words were replaced. Masked spans of benchmark items
are hashed once; every document position is hashed with the same masks and looked up. Around
each hit the two texts are aligned and compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import word_windows as ww

#: 1: the word must agree; 0: it is ignored. A verified stretch has more than two equal words for each replaced one,
#: counted from its begin up to any of its words. So at most one of its first six words is replaced, and none of the
#: first three: one of these masks fits every stretch where it begins.
MASKS = ("111011", "111101", "11111")
MIN_WORDS = 13
#: Shorter items are never sought: such phrases also occur by chance.
MIN_ITEM_WORDS = 7
#: A shorter item counts as leaked when this share of its words is found.
MIN_SHARE = 0.8
MISMATCH_COST = 2
#: Benchmark text that goes to the executors at a time; more is searched for in several blocks.
BLOCK_BYTES = 8_000_000

_FILTER_BITS = 22


@dataclass
class Index:
    """Hashed seeds of a block of benchmark items, per mask: sorted hashes with the item and word of each."""

    items: list[np.ndarray]
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked span that begins at each word."""
    size = len(words) - len(mask) + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for place, care in enumerate(mask):
        if care == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + size]
    return ww.mix(total)


def build_index(texts: list[str | None], masks: tuple[str, ...] = MASKS) -> Index:
    items = [w.hashes[a:b] for w in ww.words_of(pa.array(texts, pa.string()), ww.FOLDED)
             for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
    seeds = []
    for mask in masks:
        hashes = [seed_hashes(x if len(x) >= MIN_ITEM_WORDS else x[:0], mask) for x in items]
        owners = np.repeat(np.arange(len(items)), [len(x) for x in hashes])
        places = np.concatenate([np.arange(len(x)) for x in hashes] or [np.zeros(0, np.int64)])
        values = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[values >> np.uint64(64 - _FILTER_BITS)] = True
        seeds.append((values[order], owners[order], places[order], maybe))
    return Index(items, seeds)


def _best_segment(equal: np.ndarray) -> tuple[int, int, int]:
    """Begin, end and equal words of the stretch with the best score."""
    scores = np.concatenate(([0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))))
    rises = scores - np.minimum.accumulate(scores)
    end = int(np.argmax(rises))
    begin = int(np.flatnonzero(scores[:end + 1] == scores[:end + 1].min())[-1])
    return begin, end, int(equal[begin:end].sum())


def overlaps(texts: pa.Array, index: Index, masks: tuple[str, ...] = MASKS,
             min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, int, int, int]]:
    """``(row, item, first word, words, equal words)``: the longest verified overlap of a text and an item."""
    for words in ww.words_of(texts, ww.FOLDED):
        hits = set()
        for mask, (values, owners, places, maybe) in zip(masks, index.seeds, strict=True):
            hashes = seed_hashes(words.hashes, mask)
            at = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
            first, last = (np.searchsorted(values, hashes[at], side) for side in ("left", "right"))
            counts = last - first
            at, first, counts = at[counts > 0], first[counts > 0], counts[counts > 0]
            entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            where = np.repeat(at, counts)
            row = np.searchsorted(words.bounds, where, side="right") - 1
            hits.update(zip(row.tolist(), owners[entry].tolist(), (where - places[entry]).tolist(), strict=True))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, begin in hits:
            sought = index.items[item]
            a, b = max(begin, words.bounds[row]), min(begin + len(sought), words.bounds[row + 1])
            if a >= b:
                continue
            first, last, equal = _best_segment(words.hashes[a:b] == sought[a - begin:b - begin])
            if equal >= min(min_words, int(np.ceil(MIN_SHARE * len(sought)))):
                found = (equal, int(a + first - words.bounds[row]), last - first)
                best[row, item] = max(best.get((row, item), found), found)
        for (row, item), (equal, first, size) in sorted(best.items()):
            yield words.first + row, item, first, size, equal


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of the benchmark, in blocks of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // block_bytes
    for block in range(count):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).select("item_id", "text").collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def _over_batches(index: Index, found: Callable) -> Callable:
    return lambda batches: (found(batch, list(overlaps(batch.column("text"), index))) for batch in batches)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Returns ``doc_id, item_id, first_word, n_words, n_equal``: where the longest common stretch begins in
    the document, its length, and how many of its words are equal. Null and blank texts on either side match
    nothing, items of fewer than seven words are never found, and repeated rows give repeated results.
    Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = None
    for ids, texts in _blocks(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text"), block_bytes):
        def describe(batch: pa.RecordBatch, found: list, ids: list = ids) -> pa.RecordBatch:
            rows, items, first, size, equal = zip(*found, strict=True) if found else ((),) * 5
            return pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array([ids[i] for i in items], pa.int64()),
                 *(pa.array(x, pa.int64()) for x in (first, size, equal))],
                names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        part = docs.mapInArrow(_over_batches(build_index(texts), describe),
                               "doc_id long, item_id long, first_word long, n_words long, n_equal long")
        result = part if result is None else result.unionByName(part)
    return result


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that share no passage with any benchmark item, with all their columns."""
    for _, texts in _blocks(benchmark, block_bytes):
        def clean(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, *_ in found]] = False
            return batch.filter(pa.array(keep))

        docs = docs.mapInArrow(_over_batches(build_index(texts), clean), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return benchmark_overlaps(spark.read.parquet(f"{source_dir}/documents.parquet"),
                              spark.read.parquet(f"{source_dir}/benchmark.parquet"))
