"""Groups spelling variants of words by one inserted, deleted or replaced letter.

Every word is a point: how often it has each letter. One edit moves a point by at most two steps: a replaced letter
takes one count down and another one up, an inserted letter takes one up. K-d trees over these points, one for each
word length, are cut at their top into cells that are searched in separate tasks. A word visits only the boxes that
such steps can reach, among words of its own length and words one letter longer; whoever it meets there is compared
letter by letter. Only counts and the best neighbour of each word leave a cell, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.samples import drawn
from pitwall.session import checkpoint_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent a neighbour must be to count as the right form.
FORM_FACTOR = 5
#: Words of a cell, about; words that the cuts between cells rest on, and cells of one length, at most.
CELL_WORDS = 20_000
SAMPLE_WORDS = 60_000
MAX_CELLS = 4_000
LEAF_WORDS = 48

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MEMBER, _SAME_LENGTH, _SHORTER = 0, 1, 2
_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for all runs of letters that are long and frequent enough, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letter_matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters (Latin-1 codes)."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each of the 256 letters."""
    cells = np.arange(len(letters))[:, None] * 256 + letters
    return np.bincount(cells.ravel(), minlength=len(letters) * 256).reshape(-1, 256).astype(np.uint16)


class Tree:
    """A k-d tree over letter counts. ``leaves`` holds the row numbers of each leaf."""

    def __init__(self, counts: np.ndarray, leaf_words: int) -> None:
        self.leaves: list[np.ndarray] = []
        self.top = self._grow(counts, np.arange(len(counts)), leaf_words)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_words: int) -> tuple | int:
        own = counts[rows]
        if len(rows) > leaf_words:
            middle = np.median(own, axis=0).astype(np.int64)
            tries = [(np.abs(np.mean(own > cut, axis=0) - 0.5), cut) for cut in (middle, middle - 1)]
            balance, cut = min(tries, key=lambda x: x[0].min())
            letter = int(balance.argmin())
            if balance[letter] < 0.5:
                more = own[:, letter] > cut[letter]
                return (letter, int(cut[letter]), self._grow(counts, rows[~more], leaf_words), self._grow(counts, rows[more], leaf_words))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def visit(self, counts: np.ndarray, ups: int, downs: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf, with the rows of ``counts`` that reach its box by raising ``ups`` and lowering ``downs`` counts by one."""
        start = np.arange(len(counts)), np.full(len(counts), ups), np.full(len(counts), downs)
        todo = [(self.top, *start)]
        while todo:
            node, rows, up, down = todo.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            letter, cut, fewer, more = node
            own = counts[rows, letter].astype(np.int64)
            lowered, raised = (own == cut + 1) & (down > 0), (own == cut) & (up > 0)
            left, right = (own <= cut) | lowered, (own > cut) | raised
            todo.append((fewer, rows[left], up[left], (down - lowered)[left]))
            todo.append((more, rows[right], (up - raised)[right], down[right]))


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` differ from which rows of ``b`` in exactly one place."""
    wrong = np.zeros((len(a), len(b)), np.uint16)
    for place in range(a.shape[1]):
        wrong += a[:, place, None] != b[None, :, place]
    return wrong == 1


def _one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become which rows of ``b``, one letter longer, by one more letter."""
    before = np.ones((len(a), len(b)), bool)  # all letters so far stand in the same place
    after = np.zeros_like(before)  # or they do but for one more letter
    for place in range(b.shape[1]):
        if place:
            after &= a[:, place - 1, None] == b[None, :, place]
        after |= before
        if place < a.shape[1]:
            before &= a[:, place, None] == b[None, :, place]
    return after


def _best(counts: np.ndarray, order: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``near``: how many it has, and the first of them in ``order`` (places in a ranking)."""
    return near.sum(axis=1), np.where(near, order[None, :], len(counts)).min(axis=1)


def _search(cell: pa.Table) -> pa.Table:
    """What the words of a cell and its visitors find in each other."""
    role, words = cell.column("role").to_numpy(), np.array(cell.column("word").to_pylist(), object)
    n = cell.column("n").to_numpy()
    # A word's place among all by falling count, then by letters: the smallest place is the best neighbour.
    ranking = np.lexsort((words.astype("U"), -n))
    place = np.empty(len(words), np.int64)
    place[ranking] = np.arange(len(words))
    total, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    members = np.flatnonzero(role == _MEMBER)
    if len(members):
        letters = letter_matrix(words[members].tolist())
        tree = Tree(letter_counts(letters), LEAF_WORDS)
        for kind, near, downs in ((_SAME_LENGTH, _one_replaced, 1), (_SHORTER, _one_inserted, 0)):
            visitors = np.flatnonzero(role == kind)
            for part in np.array_split(visitors, 1 + len(visitors) // CELL_WORDS):
                if not len(part):
                    continue
                own = letter_matrix(words[part].tolist())
                for leaf, rows in tree.visit(letter_counts(own), 1, downs):
                    inside = members[tree.leaves[leaf]]
                    met = near(own[rows], letters[tree.leaves[leaf]])
                    sides = [(part[rows], inside, met)] + ([(inside, part[rows], met.T)] if kind == _SHORTER else [])
                    for these, those, pairs in sides:
                        some = pairs.any(axis=1)
                        if some.any():
                            found, first = _best(words, place[those], pairs[some])
                            total[these[some]] += found
                            best[these[some]] = np.minimum(best[these[some]], first)
    rows = np.flatnonzero(total)
    near = ranking[best[rows]]
    return pa.table([words[rows], total[rows], n[near], words[near]], schema=_FOUND)


def _cell_trees(words: DataFrame, cell_words: int) -> dict[int, Tree]:
    """The upper part of the tree of every length that has more words than a cell takes."""
    sizes = {r.letters: r.n for r in words.groupBy(F.length("word").alias("letters")).agg(F.count("*").alias("n"))
             .where(F.col("n") > cell_words).collect()}
    total = sum(sizes.values())
    if not total:
        return {}
    large = words.where(F.length("word").isin(list(sizes))).where(drawn("word", total, SAMPLE_WORDS))
    sample: dict[int, list[str]] = {}
    for row in large.select("word").toLocalIterator():
        sample.setdefault(len(row.word), []).append(row.word)
    trees = {}
    for length, own in sample.items():
        cells = min(MAX_CELLS, 1 + sizes[length] // cell_words)
        trees[length] = Tree(letter_counts(letter_matrix(sorted(own))), max(1, len(own) // cells))
        trees[length].leaves = []  # only the cuts are needed
    return trees


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, n_near, near_n, near`` for each of the distinct ``word, n`` that has near words: how many, and the most
    frequent one (ties: the smallest). Takes words of ``LETTERS`` only."""
    trees = _cell_trees(words, cell_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(w) for w in batch.column("word").to_pylist()])
            for size in np.unique(sizes).tolist():
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                counts = letter_counts(letter_matrix(own.column("word").to_pylist()))
                for role, length, ups, downs in ((_MEMBER, size, 0, 0), (_SAME_LENGTH, size, 1, 1), (_SHORTER, size + 1, 1, 0)):
                    visits = trees[length].visit(counts, ups, downs) if length in trees else [(0, np.arange(len(counts)))]
                    for cell, rows in visits:
                        there = own.take(pa.array(rows))
                        yield pa.record_batch([np.full(len(rows), length << 32 | cell), np.full(len(rows), role, np.int32), *there.columns],
                                              names=["cell", "role", "word", "n"])

    found = (words.select("word", "n").mapInArrow(deal, "cell long, role int, word string, n long")
             .groupBy("cell").applyInArrow(_search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near")))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root``: the last form that can be reached from each word with a form. Every step doubles the way."""
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def variant_groups(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    ``form`` is the most frequent word one edit away, if it is ``FORM_FACTOR`` times as frequent; ``root`` is where
    following the forms ends, the word itself if it has none. Takes ``text`` and ignores other columns. Null and empty
    texts have no words; a text that comes twice counts twice.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_letters, min_count).checkpoint()
    wins = F.col("near_n") >= FORM_FACTOR * F.col("n")
    forms = words.join(near_words(words, cell_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(wins, F.col("near")).alias("form"), F.when(wins, F.col("near_n")).alias("form_n")).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 1
    chain = math.log(max(most / min_count, 1), FORM_FACTOR) + 1  # counts grow by the factor from form to form
    return (forms.join(_roots(forms, math.ceil(math.log2(chain + 1))), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
