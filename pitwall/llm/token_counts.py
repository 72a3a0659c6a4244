"""Token counts of byte-level byte-pair tokenizers, without building the tokens.

Texts are split into pre-tokens as the tokenizer does. The distinct pre-tokens of a batch lie end to end in one
array of symbols, their bytes at first. In every round each of them joins its lowest-ranked pair, wherever the
pair stands in it, all pre-tokens at once; those without a pair left are done, and their symbols are counted.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_NAME = "byte_bpe_50k.json"
MAX_TOKENS = 512
#: Pre-tokens that are held at a time, and characters of a long text that are split at a time.
HELD_TOKENS = 1_000_000
PIECE_CHARS = 1_000_000

_NO_PAIR = np.iinfo(np.int32).max
_CUT = re.compile(r"\S\s")


def byte_letters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in the vocabulary: printable ones for themselves, then from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def unshared_letters(model: str) -> str:
    """Letters and digits that ``regex`` knows and the tokenizer takes for signs, as it knows an older Unicode."""
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(model).pre_tokenizer.pre_tokenize_str
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    unshared = ""
    for kind, mate in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        known = regex.findall(kind, everything)
        whole = {start for _, (start, end) in split("".join(f"{mate}{c}\n" for c in known)) if end - start == 2}
        unshared += "".join(c for i, c in enumerate(known) if 3 * i not in whole)
    return unshared


class Splitter:
    """Cuts texts into pre-tokens as the tokenizer does."""

    def __init__(self, unshared: str) -> None:
        self.unshared = frozenset(unshared)
        self.plain = regex.compile(PATTERN).findall
        signs = f"[{regex.escape(unshared)}]"
        self.exact = regex.compile(PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|{signs})")
                                   .replace(r"?\p{L}", rf"?(?:(?!{signs})\p{{L}})").replace(r"?\p{N}", rf"?(?:(?!{signs})\p{{N}})")).findall

    def __call__(self, text: str) -> list[str]:
        return (self.plain if text.isascii() or self.unshared.isdisjoint(text) else self.exact)(text)


class Merges:
    """The ranked pairs of a byte-level vocabulary as sorted arrays."""

    def __init__(self, model: str) -> None:
        source = json.loads(model)
        vocabulary, letters = source["model"]["vocab"], byte_letters()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in source["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.bytes = np.zeros(256, np.int64)
        self.bytes[list(letters.values())] = [vocabulary[c] for c in letters]
        #: Which byte may follow which inside a token. Nothing is ever joined across other neighbours.
        self.neighbours = np.zeros((256, 256), bool)
        for token in {a + b for a, b in pairs}:
            inside = [letters[c] for c in token]
            self.neighbours[inside[:-1], inside[1:]] = True
        self.special = [t["content"] for t in source["added_tokens"]]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.order[place], _NO_PAIR)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of every pre-token ``data[offsets[i]:offsets[i + 1]]``; none of them is empty."""
        opens = np.ones(len(data), bool)
        opens[1:] = ~self.neighbours[data[:-1], data[1:]]
        opens[offsets[:-1]] = True
        starts = np.flatnonzero(opens)
        owners = np.searchsorted(offsets, starts, side="right") - 1
        counts = np.zeros(len(offsets) - 1, np.int64)
        sizes, symbols = np.diff(starts, append=len(data)), self.bytes[data]
        ranks = np.full(len(data), _NO_PAIR, np.int32)
        inner = np.flatnonzero(~opens) - 1
        ranks[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(sizes):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            done = lowest == _NO_PAIR
            counts += np.bincount(owners[done], sizes[done], len(counts)).astype(np.int64)
            going = np.repeat(~done, sizes)
            symbols, ranks = symbols[going], ranks[going]
            owners, sizes, lowest = owners[~done], sizes[~done], lowest[~done]
            if len(sizes):
                symbols, ranks, sizes = self._join(symbols, ranks, sizes, np.flatnonzero(ranks == np.repeat(lowest, sizes)))
        return counts

    def _join(self, symbols: np.ndarray, ranks: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Joins the symbols at the given places with their right neighbours. Of pairs that overlap, every second stays."""
        place = np.arange(len(at))
        opens = np.diff(at, prepend=-2) > 1
        at = at[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
        last = np.cumsum(sizes) - 1
        symbols[at] = self.joined[ranks[at]]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        ends = np.zeros(len(symbols), bool)
        ends[last] = True
        ends[at] |= ends[at + 1]
        sizes = sizes - np.bincount(np.searchsorted(last, at), minlength=len(sizes))
        at = at - np.arange(len(at))  # where the joined symbols stand once the gaps are closed
        symbols, ranks, ends = symbols[kept], ranks[kept], ends[kept]
        ranks[at] = _NO_PAIR
        before = at[at > 0] - 1
        changed = np.concatenate((at, before))
        changed = changed[~ends[changed]]
        ranks[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return symbols, ranks, sizes


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """A long text in pieces, cut where white space follows another character: there a pre-token always begins."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


class Counter:
    def __init__(self, model: str, unshared: str) -> None:
        self.merges = Merges(model)
        self.split = Splitter(unshared)
        self.special = re.compile("|".join(map(re.escape, sorted(self.merges.special, key=len, reverse=True))) or r"(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; null counts as empty. A special token's string in a text is that one token."""
        totals = np.zeros(len(texts), np.int64)
        tokens: list[str] = []
        parts: list[tuple[int, int]] = []
        for row, text in enumerate(texts):
            plain = self.special.split(text.as_py() or "")
            totals[row] += len(plain) - 1
            for piece in (piece for part in plain for piece in pieces(part)):
                found = self.split(piece)
                tokens += found
                parts.append((row, len(found)))
                if len(tokens) >= HELD_TOKENS:
                    self._add(tokens, parts, totals)
                    tokens, parts = [], []
        self._add(tokens, parts, totals)
        return totals

    def _add(self, tokens: list[str], parts: list[tuple[int, int]], totals: np.ndarray) -> None:
        if tokens:
            coded = pa.array(tokens, pa.large_string()).dictionary_encode()
            _, offsets, data = coded.dictionary.buffers()
            offsets = np.frombuffer(offsets, np.int64)[:len(coded.dictionary) + 1]
            counts = self.merges.count(np.frombuffer(data, np.uint8)[:offsets[-1]], offsets)
            rows, sizes = np.array(parts).T
            np.add.at(totals, np.repeat(rows, sizes), counts[coded.indices.to_numpy()])


def read_model(path: str | None = None) -> str:
    """The tokenizer file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)).read_text("utf-8")


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row, repeated ones too; other columns are ignored.

    ``model`` is the content of a byte-level BPE tokenizer file. Counts equal those of the ``tokenizers`` library
    without begin and end tokens. Null and empty texts have no bytes and no tokens.
    """
    unshared = unshared_letters(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(model, unshared)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(batch.column("text")))],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, sized.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 512."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, read_model()).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
