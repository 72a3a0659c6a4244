"""Finds stretches of text that repeat with a fixed period, and shortens them to one period.

A run is a stretch of words that equals itself moved by ``period`` words, at least twice as long as that, which
no neighbouring word extends. Periods are searched octave by octave. Long documents are exploded into tiles that
overlap by two periods of the octave, so every run shows in at least one of them; tiles are solved on their own,
wherever they land, and the pieces that they find are shuffled by document and period and stitched together.

In a tile, a run holds some boundary between blocks of half the octave's least period, whose block comes again one
period later. From there the Z function (how far the text after the boundary equals the text after another
place), and the same backwards, tell where the run begins and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from pitwall.llm import word_windows as ww

MIN_RUN_WORDS = 12
#: Words of a tile: a power of two, twice the shortest run at least. Shorter documents are one tile for all periods.
TILE_WORDS = 1 << 18
TEXT_BYTES = 4_000_000

_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_103_515_245, 1_566_083_941)
_CELLS = 4_000_000
_ID = ("doc_id", "digest")
_PIECE = "doc_id long, digest long, period long, start long, end long"


class ZFunction:
    """How far the words after (or before) two places are equal, from prefix sums of two polynomial hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.tables = []
        for prime, base, shift in zip(_PRIMES, _BASES, (0, 32), strict=True):
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)))
            codes = (words >> np.uint64(shift)) % np.uint64(prime) * powers[:len(words)] % np.uint64(prime)
            self.tables.append((np.uint64(prime), powers, np.concatenate(([np.uint64(0)], np.cumsum(codes, dtype=np.uint64)))))

    def _same(self, first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
        equal = np.ones(len(first), bool)
        for prime, powers, sums in self.tables:
            moved = (sums[first + size] - sums[first]) % prime * powers[second - first] % prime
            equal &= moved == (sums[second + size] - sums[second]) % prime
        return equal

    def reach(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray, way: int = 1) -> np.ndarray:
        """Equal words from two places on (``way`` 1) or before them (-1), ``limit`` at most; ``first < second``."""
        done = np.zeros(len(first), np.int64)
        size = 1 << int(limit.max(initial=0)).bit_length()
        while size := size >> 1:
            open_ = np.flatnonzero(done + size <= limit)
            step = done[open_] if way > 0 else -done[open_] - size
            done[open_[self._same(first[open_] + step, second[open_] + step, size)]] += size
        return done


def _short_periods(words: np.ndarray, ends: np.ndarray, period: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all pieces with one short period, by comparing every word."""
    equal = np.zeros(len(words) + 2, bool)
    if len(words) > period:
        equal[1:-1 - period] = (words[period:] == words[:-period]) & (ends[:-period] == ends[period:])
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    starts, stops = edges[::2], edges[1::2] + period
    long = stops - starts >= max(min_words, 2 * period)
    return starts[long], stops[long]


def pieces_of_runs(words: np.ndarray, bounds: np.ndarray, low: int, high: int, min_words: int = MIN_RUN_WORDS) -> np.ndarray:
    """Rows ``start, end, period`` of all runs, as far as they show in tiles, with periods from ``low`` to below ``high``.

    ``words[bounds[i]:bounds[i + 1]]`` are the word hashes of a tile. A stretch comes once, with its smallest period.
    """
    sizes = np.diff(bounds)
    if not len(words):
        return np.zeros((0, 3), np.int64)
    ends = np.repeat(bounds[1:], sizes)
    found = [np.column_stack((*pair, np.full(len(pair[0]), period)))
             for period in range(low, min(high, 8)) for pair in [_short_periods(words, ends, period, min_words)]]
    z_function = None
    block, level = 1, words
    while 2 * block < min(high, int(sizes.max()) // 2 + 1):
        # ``level`` has a hash of every block of ``block`` words.
        least = 2 * block
        if least >= max(low, 8):
            starts, heads = _heads(level, bounds, block)
            if len(starts):
                z_function = z_function or ZFunction(words)
                limit = ends[starts]
                after = z_function.reach(starts, starts + heads, limit - starts - heads)
                before = z_function.reach(starts, starts + heads, starts - (limit - sizes[np.searchsorted(bounds, starts, side="right") - 1]), -1)
                long = after + before + heads >= np.maximum(2 * heads, min_words)
                found.append(np.column_stack((starts - before, starts + heads + after, heads))[long])
        level = ww.mix(level[:-block] * np.uint64(0x9FB21C651E98DF25) + level[block:]) if len(level) > block else level[:0]
        block *= 2
    rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[fresh]


def _heads(level: np.ndarray, bounds: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries whose next block comes again after ``period`` words, and those periods, from 2 to below 4 blocks.

    Of boundaries that follow each other with the same period only the first is given.
    """
    least = 2 * block
    counts = np.maximum((np.diff(bounds) - least - block) // block + 1, 0)
    tiles = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[tiles] + (np.arange(len(tiles)) - np.repeat(np.cumsum(counts) - counts, counts)) * block
    views = np.lib.stride_tricks.sliding_window_view(np.concatenate((level, np.zeros(2 * least, np.uint64))), least)
    rows, periods, step = [], [], max(1, _CELLS // least)
    for a in range(0, len(starts), step):
        row, period = np.nonzero(views[starts[a:a + step] + least] == level[starts[a:a + step], None])
        inside = starts[a + row] + period + least + block <= bounds[tiles[a + row] + 1]
        rows.append(a + row[inside])
        periods.append(period[inside])
    rows, periods = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, periods))
    keys = rows * least + periods
    place = np.searchsorted(keys, keys - least)
    follows = (keys[place] == keys - least) & (tiles[rows] == tiles[rows - 1]) if len(keys) else np.zeros(0, bool)
    return starts[rows[~follows]], periods[~follows] + least


def tiles_of(size: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Tiles ``begin, end, low, high`` of a document; tiles of an octave overlap by two of its longest periods."""
    low, high, width = 1, max(tile_words // 4, 2), tile_words
    while True:
        for begin in range(0, max(size - width // 2, 1), width // 2):
            yield begin, min(begin + width, size), low, high if width < size else size
        if width >= size:
            return
        low, high, width = high, 2 * high, 2 * width


def _rows(ids: pa.Array, digests: pa.Array, found: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([ids, digests, *map(pa.array, (found[:, 2], found[:, 0], found[:, 1]))],
                           names=["doc_id", "digest", "period", "start", "end"])


def _solve_documents(min_words: int) -> Callable:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in ww.words_of(batch.column("text")):
                found = pieces_of_runs(words.hashes, words.bounds, 1, len(words.hashes) + 1, min_words)
                owners = np.searchsorted(words.bounds, found[:, 0], side="right") - 1
                found[:, :2] -= words.bounds[owners, None]
                own = pa.array(owners + words.first)
                yield _rows(batch.column("doc_id").take(own), batch.column("digest").take(own), found)

    return solve


def _cut_tiles(tile_words: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = np.concatenate([w.hashes for w in ww.words_of(batch.column("text").slice(row, 1))])
                codes = np.unique(hashes, return_inverse=True)[1].astype(np.uint32)
                for begin, end, low, high in tiles_of(len(codes), tile_words):
                    yield pa.record_batch([*(batch.column(c).slice(row, 1) for c in _ID), [begin], [low], [high], [codes[begin:end].tobytes()]],
                                          names=[*_ID, "begin", "low", "high", "codes"])

    return cut


def _solve_tiles(min_words: int) -> Callable:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile = batch.slice(row, 1)
                begin, low, high = (tile.column(c)[0].as_py() for c in ("begin", "low", "high"))
                words = ww.mix(np.frombuffer(tile.column("codes")[0].as_py(), np.uint32).astype(np.uint64) + np.uint64(1))
                found = pieces_of_runs(words, np.array([0, len(words)]), low, high, min_words) + [begin, begin, 0]
                own = pa.array(np.zeros(len(found), np.int64))
                yield _rows(tile.column("doc_id").take(own), tile.column("digest").take(own), found)

    return solve


def stitch(pieces: DataFrame) -> DataFrame:
    """``doc_id, digest, start, end, period``: whole runs from the pieces that tiles have found.

    Pieces of one period belong to one run if they share at least a period. What also repeats with a smaller
    period shows as a run of that one.
    """
    order = Window.partitionBy(*_ID, "period").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (pieces.withColumn("opens", F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_ID, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return runs.groupBy(*_ID, "start", "end").agg(F.min("period").alias("period"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in a form that moves through a shuffle at less than half of their size."""
    writer = ZstdCompressor()
    for batch in (part for batch in batches for part in ww.text_slices(batch, TEXT_BYTES)):
        packed = [writer.compress((text or "").encode()) for text in batch.column("text").to_pylist()]
        yield pa.record_batch([*(batch.column(c) for c in _ID), pa.array(packed, pa.binary())], names=[*_ID, "packed"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that a run repeats."""
    reader = ZstdDecompressor()
    for batch in (part for batch in batches for part in ww.text_slices(batch, TEXT_BYTES // 4, "packed")):
        kept = []
        for packed, runs in zip(batch.column("packed"), batch.column("runs"), strict=True):
            words = reader.decompress(packed.as_py()).split()
            if len(runs):
                starts, lengths, periods = (runs.values.field(i).to_numpy() for i in range(3))
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, starts + periods, 1)
                np.add.at(steps, starts + lengths, -1)
                words = [w for w, repeated in zip(words, np.cumsum(steps), strict=False) if not repeated]
            kept.append(b" ".join(words).decode())
        yield pa.record_batch([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.string())], names=["doc_id", "runs", "kept_text"])


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS, tile_words: int = TILE_WORDS) -> DataFrame:
    """``doc_id, runs, kept_text`` for every row: its runs of at least ``min_words`` words, and what is left without repeats.

    ``runs`` is an array of ``start, length, period`` in words, in this order. A word goes if some run holds it after
    its first period; the others are joined by one space. A null or blank text has no runs. Repeated rows, rows that
    share a ``doc_id`` and rows without one each get their own result; columns beyond ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("digest"), "text")
    long = F.octet_length("text") > 2 * tile_words  # a word and its space take two bytes at least
    tiles = docs.where(long).mapInArrow(_cut_tiles(tile_words), "doc_id long, digest long, begin long, low long, high long, codes binary")
    pieces = (docs.where(~long).mapInArrow(_solve_documents(min_words), _PIECE)
              .unionByName(tiles.repartition(*_ID, "begin", "low").mapInArrow(_solve_tiles(min_words), _PIECE)))
    runs = (stitch(pieces).groupBy(*_ID)
            .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))).alias("runs"))
            .select(F.col("doc_id").alias("run_doc"), F.col("digest").alias("run_digest"), "runs"))
    packed = docs.mapInArrow(_pack, "doc_id long, digest long, packed binary")
    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("digest") == F.col("run_digest"))
    kind = "array<struct<start:long,length:long,period:long>>"
    return (packed.join(runs, same, "left").select("doc_id", "packed", F.coalesce("runs", F.array().cast(kind)).alias("runs"))
            .mapInArrow(_collapse, f"doc_id long, runs {kind}, kept_text string"))
