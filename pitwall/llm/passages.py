"""Removal of passages that repeat across documents.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Windows are dealt
to hash ranges, each range finds the smallest ``doc_id`` that holds each window, and
every later document loses the words which such a window covers, so that overlapping
windows merge into maximal removal intervals.

A batch of documents sends each distinct window once, for its smallest ``doc_id``; the
other holders in the batch are known to be repeats already. A passage in a third of all
documents thus reaches its range once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from pitwall.llm import word_windows as ww

WINDOW_WORDS = 50
#: Text whose windows one task compares, and text that a task hashes and sorts at a time. Either takes about
#: thirty times as much memory. Larger executors may take larger ranges, which means fewer messages.
RANGE_BYTES = 8_000_000
SORT_BYTES = 8_000_000

_MESSAGE = pa.schema([("part", pa.int64()), ("hashes", pa.binary()), ("docs", pa.binary()),
                      ("places", pa.binary())])
_REPEATS = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary())])
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def range_count(docs: DataFrame, text: str = "text", range_bytes: int = RANGE_BYTES) -> int:
    """How many hash ranges keep the windows of one range in a task's memory."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + size // range_bytes


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin, with the end appended."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by hash, and which entries in it have a smaller holder of the same window."""
    order = np.argsort(hashes)
    runs = run_bounds(hashes[order])
    owners = docs[order]
    least = np.minimum.reduceat(owners, runs[:-1])
    return order, owners > np.repeat(least, np.diff(runs))


def _deal(width: int, ranges: int):
    limits = (np.arange(1, ranges, dtype=object) * 2**64 // ranges).astype(np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in ww.text_slices(batch, SORT_BYTES)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [(h, ids[w.first + o], p) for w in ww.words_of(batch.column(1))
                     for h, o, p in [ww.document_windows(w, width)] if len(h)]
            if not found:
                continue
            hashes, docs, places = (np.concatenate(x) for x in zip(*found, strict=True))
            del found
            order, repeated = _repeats(hashes, docs)
            hashes, docs, places = hashes[order], docs[order], places[order].astype(np.uint32)
            firsts = [x[~repeated] for x in (hashes, docs, places)]
            known = [x[repeated] for x in (hashes, docs, places)]
            del hashes, docs, places
            for part, a, b in cuts(firsts[0], limits):
                yield pa.record_batch([[part], *([ww.pack(x[a:b])] for x in firsts)], schema=_MESSAGE)
            for part, own in document_ranges(known[1], ranges):
                yield pa.record_batch([[-1 - part], *([ww.pack(x[own])] for x in known)], schema=_MESSAGE)

    return deal


def cuts(hashes: np.ndarray, limits: np.ndarray) -> list[tuple[int, int, int]]:
    edges = [0, *np.searchsorted(hashes, limits), len(hashes)]
    return [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]


def document_ranges(docs: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Entries by document range: the range, and which entries belong to it."""
    if len(docs):
        order = np.argsort(docs % ranges, kind="stable")
        runs = run_bounds(docs[order] % ranges)
        for a, b in zip(runs[:-1], runs[1:], strict=True):
            yield int(docs[order[a]] % ranges), order[a:b]


def unpacked(table: pa.Table, **kinds: type) -> list[np.ndarray]:
    """The packed columns of all rows, each in one piece."""
    return [np.concatenate([ww.unpack(x.as_py(), kind) for x in table.column(name)]) for name, kind in kinds.items()]


def _judge(ranges: int):
    """The repeats of one hash range, dealt to document ranges. Parts below 0 hold known repeats."""
    def judge(table: pa.Table) -> pa.Table:
        hashes, docs, places = unpacked(table, hashes=np.uint64, docs=np.int64, places=np.uint32)
        if table.column("part")[0].as_py() >= 0:
            order, repeated = _repeats(hashes, docs)
            order = order[repeated]
            hashes, docs, places = hashes[order], docs[order], places[order]
        rows = [[part, *(ww.pack(x[own]) for x in (hashes, docs, places))] for part, own in document_ranges(docs, ranges)]
        return pa.table([list(x) for x in zip(*rows, strict=True)] or [[]] * 4, schema=_MESSAGE)

    return judge


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a range, with all its repeats."""
    hashes, docs, places = unpacked(table, hashes=np.uint64, docs=np.int64, places=np.uint32)
    order = np.argsort(docs, kind="stable")
    hashes, docs, places = hashes[order], docs[order], places[order]
    runs = run_bounds(docs)
    cut = list(zip(runs[:-1], runs[1:], strict=True))
    return pa.table([docs[runs[:-1]], pa.array([hashes[a:b].tobytes() for a, b in cut], pa.binary()),
                     pa.array([places[a:b].tobytes() for a, b in cut], pa.binary())], schema=_REPEATS)


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in a form that moves through a shuffle at less than half of their size."""
    writer = ZstdCompressor()
    for batch in (part for batch in batches for part in ww.text_slices(batch, SORT_BYTES)):
        packed = [writer.compress((text or "").encode()) for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def _keep(width: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ZstdDecompressor()
        for batch in (part for batch in batches for part in ww.text_slices(batch, SORT_BYTES // 4, "packed")):
            repeats = zip(batch.column("hashes").to_pylist(), batch.column("places").to_pylist(), strict=True)
            packed = batch.column("packed")
            totals, removed, kept = [], [], []
            for row, (hashes, places) in enumerate(repeats):
                text = reader.decompress(packed[row].as_py())
                words = text.split()
                totals.append(len(words))
                if hashes:
                    gone = _covered(pa.array([text]).cast(pa.string()), hashes, places, width, len(words))
                    words = [w for w, g in zip(words, gone, strict=True) if not g]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()),
                                   pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept_text"])

    return keep


def _covered(text: pa.Array, repeats: bytes, begins: bytes, width: int, size: int) -> np.ndarray:
    """Which words a repeated window covers. Rows that share a ``doc_id`` share their repeats; a window counts
    only where this text has it."""
    hashes, places = np.frombuffer(repeats, np.uint64), np.frombuffer(begins, np.uint32).astype(np.int64)
    own = np.concatenate([ww.document_windows(w, width)[0] for w in ww.words_of(text)])
    inside = places < len(own)
    places = places[inside][own[places[inside]] == hashes[inside]]
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + width, -1)
    return np.cumsum(steps)[:size] > 0


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of windows that a document with a smaller ``doc_id`` also has.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns ``doc_id, n_words, n_removed,
    kept_text`` (kept words joined by one space), one row per input row. A null or blank text has no words;
    texts under ``width`` words and rows without a ``doc_id`` lose nothing; rows with the same ``doc_id``
    never count as repeats of each other. Windows are judged on the input, not on what is left of it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = range_count(docs)
    message = "part long, hashes binary, docs binary, places binary"
    repeats = (docs.where("doc_id is not null and text is not null").mapInArrow(_deal(width, ranges), message)
               .groupBy("part").applyInArrow(_judge(ranges), message)
               .groupBy("part").applyInArrow(_gather, "doc_id long, hashes binary, places binary"))
    packed = docs.mapInArrow(_shrink, "doc_id long, packed binary")
    return packed.join(repeats, "doc_id", "left").mapInArrow(_keep(width), _KEPT)


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2("kept_text", 256).alias("kept_sha256"))
