"""Near-duplicate groups: an exact Jaccard join of documents on their word shingles.

Jaccard distance is a metric, so pivots and the triangle inequality can bound it. Texts
without common shingles all lie at distance 1, where no pivot tells them apart; the space
is therefore first cut into regions that cannot reach each other:

1. Equal shingle sets become one set, held by its smallest document.
2. A set's shingles are ordered by how many documents hold them. Two sets that link share
   one of their first ``n - ceil(threshold * n) + 1`` shingles, so sets without such a common
   shingle never meet. What is connected through them forms a region around its smallest
   document, the region's pivot.
3. Inside a region every pivot links the sets within the threshold. Sets that the triangle
   inequality keeps away from all unlinked ones leave; the rest is joined again around the next
   pivot, until nothing is left.
4. A region too large for one task is dealt into blocks: sets linked to its pivot form one
   component already, so only unlinked sets are copied to every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import word_windows as ww
from pitwall.llm.components import connected_components
from pitwall.llm.passages import SORT_BYTES, cuts, document_ranges, range_count, run_bounds, unpacked

SHINGLE_WORDS = 5
THRESHOLD_PCT = 80
#: Shingles in more documents than this count as equally common.
COMMON = 64
#: Sets that one task joins at a time.
REGION_SETS = 4_000

_SETS = "doc_id long, n_shingles long, key_a long, key_b long"
_PACKED = [("part", pa.int64()), ("shingles", pa.binary()), ("docs", pa.binary())]
#: ``common`` marks entries that stand for all holders of a common shingle.
_MESSAGE = pa.schema([*_PACKED, ("common", pa.binary())])
_COUNTED = pa.schema([*_PACKED, ("holders", pa.binary())])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, shingles, bounds)`` for slices of the texts: each row's distinct shingles, ascending.
    A text with fewer words than ``width`` has its whole word sequence as one shingle."""
    for words in ww.words_of(texts, ww.FOLDED):
        shingles, owners, _ = ww.document_windows(words, width)
        parts, rows = [shingles], [owners]
        for size in range(1, width):
            short = np.flatnonzero(words.counts == size)
            if len(short):
                starts = words.bounds[short]
                parts.append(np.array([ww.window_hashes(words.hashes[a:a + size], size)[0] for a in starts])
                             + np.uint64(size))
                rows.append(short)
        shingles, owners = np.concatenate(parts), np.concatenate(rows)
        order = np.lexsort((shingles, owners))
        shingles, owners = shingles[order], owners[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
        shingles, owners = shingles[new], owners[new]
        yield words.first, shingles, np.searchsorted(owners, np.arange(len(words.counts) + 1))


def _keys(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys of each set."""
    totals = [np.concatenate(([np.uint64(0)], np.cumsum(x)))
              for x in (ww.mix(shingles), ww.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
    return tuple((t[bounds[1:]] - t[bounds[:-1]]).view(np.int64) for t in totals)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column(1), width):
                sizes = np.diff(bounds)
                yield pa.record_batch([batch.column(0).slice(first, len(sizes)), pa.array(sizes),
                                       *map(pa.array, _keys(shingles, bounds))],
                                      names=["doc_id", "n_shingles", "key_a", "key_b"])

    return describe


def _deal(width: int, ranges: int):
    limits = (np.arange(1, ranges, dtype=object) * 2**64 // ranges).astype(np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in ww.text_slices(batch, SORT_BYTES)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            seen: dict[tuple, int] = {}
            sets = []
            for first, shingles, bounds in shingle_sets(batch.column(1), width):
                for row, key in enumerate(zip(*_keys(shingles, bounds), strict=True)):
                    if bounds[row] < bounds[row + 1]:
                        at = seen.setdefault(key, len(sets))
                        entry = (ids[first + row], shingles[bounds[row]:bounds[row + 1]])
                        if at == len(sets):
                            sets.append(entry)
                        elif entry[0] < sets[at][0]:
                            sets[at] = entry
            if not sets:
                continue
            shingles = np.concatenate([x for _, x in sets])
            docs = np.repeat(np.array([i for i, _ in sets], np.int64), [len(x) for _, x in sets])
            order = np.argsort(shingles)
            shingles, docs = shingles[order], docs[order]
            runs = run_bounds(shingles)
            common = np.repeat(np.diff(runs) >= COMMON, np.diff(runs))
            if common.any():  # their holders are told here, and one marked entry stands for them all
                for part, own in document_ranges(docs[common], ranges):
                    yield pa.record_batch([[-1 - part], [ww.pack(shingles[common][own])], [ww.pack(docs[common][own])],
                                           [ww.pack(np.zeros(len(own), bool))]], schema=_MESSAGE)
                leads = np.zeros(len(shingles), bool)
                leads[runs[:-1]] = True
                left = ~common | leads
                shingles, docs, common = shingles[left], docs[left], common[left]
            for part, a, b in cuts(shingles, limits):
                yield pa.record_batch([[part], *([ww.pack(x[a:b])] for x in (shingles, docs, common))], schema=_MESSAGE)

    return deal


def _count(ranges: int):
    """The shingles of one range that several documents hold, with the number of holders, dealt to document ranges."""
    def count(table: pa.Table) -> pa.Table:
        shingles, docs, common = unpacked(table, shingles=np.uint64, docs=np.int64, common=bool)
        holders = np.full(len(docs), COMMON, np.uint8)
        if table.column("part")[0].as_py() >= 0:
            order = np.argsort(shingles)
            shingles, docs, common = shingles[order], docs[order], common[order]
            runs = run_bounds(shingles)
            counts = np.where(np.logical_or.reduceat(common, runs[:-1]), COMMON, np.minimum(np.diff(runs), COMMON))
            holders = np.repeat(counts, np.diff(runs)).astype(np.uint8)
            shared = (holders > 1) & ~common
            shingles, docs, holders = shingles[shared], docs[shared], holders[shared]
        rows = [[part, *(ww.pack(x[own]) for x in (shingles, docs, holders))] for part, own in document_ranges(docs, ranges)]
        return pa.table([list(x) for x in zip(*rows, strict=True)] or [[]] * 4, schema=_COUNTED)

    return count


def _leading(threshold: int):
    """The shared shingles among each set's first ones: those with the fewest holders first, after the shingles
    that it alone holds. Takes the shared shingles and the set sizes of one document range."""
    def leading(table: pa.Table, sizes: pa.Table) -> pa.Table:
        names, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if table.num_rows and sizes.num_rows:
            shingles, docs, holders = unpacked(table, shingles=np.uint64, docs=np.int64, holders=np.uint8)
            order = np.lexsort((shingles, holders, docs))
            shingles, docs = shingles[order].view(np.int64), docs[order]
            ids = sizes.column("doc_id").to_numpy()
            begins, ends = (np.searchsorted(docs, ids, side) for side in ("left", "right"))
            for doc, size, begin, end in zip(ids, sizes.column("n_shingles").to_pylist(), begins, ends, strict=True):
                first = end - begin - -(-threshold * size // 100) + 1
                if first > 0:
                    found.append(shingles[begin:min(begin + first, end)])
                    names.append(np.full(len(found[-1]), doc, np.int64))
        return pa.table({"shingle": np.concatenate(found), "doc_id": np.concatenate(names)})

    return leading


def _as_sets(width: int):
    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, bounds in shingle_sets(batch.column(2), width):
                yield pa.record_batch([batch.column(i).slice(first, len(bounds) - 1) for i in (0, 1)] + [
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(shingles.view(np.int64)))],
                    names=["region", "doc_id", "shingles"])

    return as_sets


def _join_region(threshold: int):
    """Links of one region, as ``(a, b)`` pairs that connect what the threshold connects."""
    reach = 1 - threshold / 100

    def join(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        _, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        rows = np.repeat(np.arange(len(docs)), sizes)
        order = np.argsort(codes, kind="stable")
        holders, limits = rows[order], np.searchsorted(codes[order], np.arange(len(codes) and codes.max() + 2))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        group, active = np.arange(len(docs)), np.ones(len(docs), bool)
        for pivot in np.argsort(docs, kind="stable"):
            if not active[pivot]:
                continue
            own = codes[bounds[pivot]:bounds[pivot + 1]]
            common = np.bincount(np.concatenate([holders[limits[c]:limits[c + 1]] for c in own]),
                                 minlength=len(docs))
            union = sizes + sizes[pivot] - common
            linked = (100 * common >= threshold * union) | (docs == docs[pivot])
            group[np.isin(group, np.unique(group[linked]))] = group[pivot]
            far = 1 - common / union
            apart = active & (group != group[pivot])
            nearest = far[apart].min(initial=2.0)
            active[(group == group[pivot]) & (far < nearest - reach - 1e-9)] = False
            active[pivot] = False
        heads = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(heads, group, docs)
        return pa.table({"a": docs, "b": heads[group]})

    return join


def _blocks(members: DataFrame, threshold: int, region_sets: int) -> DataFrame:
    """Regions as ``(block, doc_id, shingles)``: small ones whole, large ones cut around their pivot."""
    sized = members.join(members.groupBy("region").agg(F.count("*").alias("sets")), "region")
    small = sized.where(F.col("sets") <= region_sets).select(
        F.struct("region", F.lit(0).alias("i"), F.lit(0).alias("j")).alias("block"), "doc_id", "shingles")
    large = sized.where(F.col("sets") > region_sets)
    pivots = large.where("doc_id = region").groupBy("region").agg(F.first("shingles").alias("pivot"))
    both = F.size(F.array_intersect("shingles", "pivot"))
    large = (large.join(pivots, "region").withColumn("both", both)
             .withColumn("either", F.size("shingles") + F.size("pivot") - F.col("both"))
             .withColumn("linked", 100 * F.col("both") >= threshold * F.col("either"))
             .withColumn("far", 1 - F.col("both") / F.col("either")))
    apart = large.groupBy("region").agg(
        F.count_if(~F.col("linked")).alias("n_apart"), F.min(F.when(~F.col("linked"), F.col("far"))).alias("nearest"))
    half = region_sets // 2
    large = (large.join(apart, "region")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_apart") / half) + 1))
             .withColumn("any", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.col("sets") / half))))
    # A linked set can reach an unlinked one only if it is this far from the pivot; others keep their link alone.
    near = (F.col("far") >= F.coalesce(F.col("nearest"), F.lit(2.0)) - (1 - threshold / 100) - 1e-9)
    rows = F.sequence(F.lit(0), F.ceil(F.col("n_apart") / half))
    as_any = large.where(~F.col("linked") | near).select(
        "region", F.explode(rows).alias("i"), F.col("any").alias("j"), "doc_id", "shingles")
    as_own = large.where(~F.col("linked")).select(
        "region", F.col("own").alias("i"), F.explode(F.sequence(F.lit(0), F.ceil(F.col("sets") / half) - 1)).alias("j"),
        "doc_id", "shingles")
    cut = as_any.unionByName(as_own).dropDuplicates(["region", "i", "j", "doc_id"])
    links = large.where("linked").select(F.col("doc_id").alias("a"), F.col("region").alias("b"))
    return small.unionByName(cut.select(F.struct("region", F.col("i").cast("int").alias("i"),
                                                 F.col("j").cast("int").alias("j")).alias("block"),
                                        "doc_id", "shingles")), links


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, threshold: int = THRESHOLD_PCT,
                          region_sets: int = REGION_SETS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: groups of documents linked by similar texts.

    Two documents link when their sets of ``width``-word shingles (A-Z lower-cased) overlap by at least
    ``threshold`` percent of their union; ``component_id`` is the smallest ``doc_id`` that links reach. Null
    and blank texts have no shingles and stay alone. Rows with the same ``doc_id`` are one document; rows
    without one stay alone with a null component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = docs.mapInArrow(_describe(width), _SETS).checkpoint()
    known = sets.where("doc_id is not null and n_shingles > 0")
    first = known.groupBy("n_shingles", "key_a", "key_b").agg(F.min("doc_id").alias("head"))
    heads = first.select(F.col("head").alias("doc_id"), "n_shingles").distinct()

    ranges = range_count(docs)
    shared = (docs.where("doc_id is not null and text is not null")
              .mapInArrow(_deal(width, ranges), "part long, shingles binary, docs binary, common binary")
              .groupBy("part").applyInArrow(_count(ranges), "part long, shingles binary, docs binary, holders binary")
              .groupBy("part"))
    sizes = heads.withColumn("part", F.pmod("doc_id", F.lit(ranges).cast("long"))).groupBy("part")
    leading = shared.cogroup(sizes).applyInArrow(_leading(threshold), "shingle long, doc_id long").checkpoint()
    least = leading.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("top > b")
    regions = connected_components(leading.join(least, "shingle").select(F.col("doc_id").alias("a"), "b"))

    members = (docs.join(regions, docs.doc_id == regions.node).select(F.col("component").alias("region"), "doc_id", "text")
               .mapInArrow(_as_sets(width), "region long, doc_id long, shingles array<long>").checkpoint())
    blocks, links = _blocks(members, threshold, region_sets)
    links = links.unionByName(blocks.groupBy("block").applyInArrow(_join_region(threshold), "a long, b long"))
    copies = known.join(first, ["n_shingles", "key_a", "key_b"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    found = connected_components(links.unionByName(copies))
    return sets.join(found, sets.doc_id == found.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest ``doc_id`` of its near-duplicate group.

    Of rows with the same ``doc_id`` and text one stays. Rows without a ``doc_id`` belong to no group: of those
    with the same text one stays, whatever the other rows hold.
    """
    later = near_duplicate_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
