"""SentencePiece encoding and decoding with public byte-pair vocabularies.

A forward pass over a word keeps, for each of its prefixes, the last piece of that prefix's encoding.
Byte-pair encodings have exactly one such piece: the one that merging leaves next to the piece before it.
The pass over a prefix is thus the same for every word that begins with it, so the distinct words of a batch
are sorted, which is the order of a depth-first walk of their trie, and each word continues from the state
that it shares with the word before.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.word_windows import text_slices

SPACE = "▁"
MODEL_NAME = "piece_bpe_32k.model"
#: Remembered answers on pairs of pieces, and remembered words, at most: about 100 MB together, dropped with the task.
MAX_PAIRS = 250_000
MAX_WORDS = 600_000
#: Text that is encoded at a time, and rows that are decoded at a time.
BATCH_BYTES = 8_000_000
DECODE_ROWS = 500

_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


def marked_words(text: str | None) -> list[str]:
    """The text with marks for spaces and one before it, cut where no piece can reach across."""
    if not text:
        return []
    if text[0] == " " or "  " in text or SPACE in text:
        return _WORD.findall(SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")


class Vocabulary:
    """Pieces of a SentencePiece model of the byte-pair kind, with byte fallback."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.output: list[bytes] = []
        for i in range(source.vocab_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.output.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, source.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
        sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            for end in {piece[-2:], piece[-3:]}:
                sizes.setdefault(end, set()).add(len(piece))
        for end in sizes:
            if len(end) == 3:  # with those of the pieces that are shorter than the end
                sizes[end] |= {size for size in (2, 1) if end[-size:] in self.ids}
        #: Lengths of the pieces that end with two or three given characters.
        self.sizes = {end: tuple(sorted(found | {1}, reverse=True)) for end, found in sizes.items()}
        joined = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.apart = "".join(c for c in self.ids if len(c) == 1 and c != SPACE and not c.isalnum() and c not in joined)
        self.growth: dict[str, tuple[list, list]] = {}
        self.forget()

    def forget(self) -> None:
        """Drops the remembered words and pairs, and with them most of the memory."""
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.last: list[str] = [""]
        self.word = ""

    def grown(self, piece: str) -> tuple[list, list] | None:
        """How merging builds a piece, seen from its two ends: the part at the left and at the right end after each
        merge that changes it, latest first, with the merge's cost. None if merging does not build the piece."""
        if piece not in self.growth:
            parts = list(piece)
            left, right = [(-math.inf, parts[0])], [(-math.inf, parts[-1])]
            while len(parts) > 1:
                joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                if not joined:
                    break
                cost, i = min(joined)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                # Costs of later merges may be lower; what counts is when a merge can happen.
                if i == 0:
                    left.append((max(cost, left[-1][0]), parts[0]))
                if i == len(parts) - 1:
                    right.append((max(cost, right[-1][0]), parts[-1]))
            self.growth[piece] = (left[::-1], right[::-1]) if len(parts) == 1 else None
        return self.growth[piece]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces apart, and whole."""
        found = self.pairs.get((before, piece))
        if found is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            found = self.pairs[before, piece] = self._apart(before, piece)
        return found

    def _apart(self, before: str, piece: str) -> bool:
        """Goes back through the merges that change the parts beside the border, to see whether those ever join."""
        own = self.grown(piece)
        if not before or own is None:
            return own is not None
        other = self.grown(before)
        if other is None:
            return False
        i, j, limit, tie = 0, 0, math.inf, False
        while True:
            (a, left), (b, right) = other[1][i], own[0][j]
            cost = -self.scores.get(left + right, -math.inf)
            if cost < limit or (tie and cost == limit < math.inf):
                return False
            if a == b == -math.inf:
                return True
            # Of equal merges the left one comes first: one in the piece before, then the border, then one in the piece.
            if a > b:
                i, limit, tie = i + 1, a, False
            else:
                j, limit, tie = j + 1, b, True

    def walk(self, word: str) -> list[int]:
        """Ids of one word; continues from the longest prefix that it shares with the word before."""
        last, scores, pairs, sizes, old = self.last, self.scores, self.pairs, self.sizes, self.word
        same, limit = 0, min(len(word), len(old))
        while same < limit and word[same] == old[same]:
            same += 1
        del last[same + 1:]
        for end in range(same + 1, len(word) + 1):
            ending = word[end - 3:end] if end > 2 else word[:end]
            for size in sizes.get(ending) or sizes.get(ending[-2:], (1,)):
                if size <= end and (piece := word[end - size:end]) in scores:
                    before = last[end - size]
                    known = pairs.get((before, piece))
                    if known or (known is None and self.follows(before, piece)):
                        break
            else:
                piece = word[end - 1]  # not in the vocabulary: written as bytes
            last.append(piece)
        self.word = word
        result, end = [], len(word)
        while end:
            piece = last[end]
            known = self.ids.get(piece)
            result += [known] if known is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return result[::-1]

    def tail(self, word: str) -> int:
        """Where the signs after a word's last letter begin, if no piece joins them to a letter; else its end."""
        end = len(word.rstrip(self.apart))
        return end if end and word[end - 1].isalpha() else len(word)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        table, new = self.words, set()
        for text in texts:
            new.update(marked_words(text))
        new.difference_update(table)
        ends = {word: self.tail(word) for word in new}
        parts = {part for word, end in ends.items() for part in (word[:end], word[end:])}
        for part in sorted(parts.difference(table)):
            table[part] = array("i", self.walk(part)).tobytes()
        for word, end in ends.items():
            table[word] = table[word[:end]] + table[word[end:]]
        return [np.frombuffer(b"".join(map(table.__getitem__, marked_words(text))), np.int32) for text in texts]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _token_lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)).read_bytes()


def encode_texts(docs: DataFrame, model: bytes, keep_text: bool = False, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Every row with ``token_ids`` instead of ``text``. Null and empty texts have no tokens.

    With ``keep_text``, ``text`` comes last: what the tokens decode to, as ``decode_tokens`` gives it, without another
    pass over them; a null text thus becomes an empty one. Repeated rows stay; a column named ``token_ids`` is replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "token_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            for part in text_slices(batch, batch_bytes):
                ids = vocabulary.encode(part.column("text").to_pylist())
                columns = [*(part.column(c) for c in rest), _token_lists(ids)]
                if keep_text:
                    columns.append(pa.array([vocabulary.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.record_batch(columns, names=names)
        vocabulary.forget()

    names = [*rest, "token_ids", *["text"] * keep_text]
    kinds = docs.select(*rest, F.array().cast("array<int>").alias("token_ids"), F.lit("").alias("text")).select(*names).schema
    return docs.select(*rest, "text").mapInArrow(encode, kinds)


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """Every row with the ``text`` of its ``token_ids`` added; a column of that name is replaced. Null and empty lists
    give empty texts. The vocabulary's mark for a space reads as a space."""
    rest = [c for c in encoded.columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for part in (batch.slice(i, DECODE_ROWS) for batch in batches for i in range(0, batch.num_rows, DECODE_ROWS)):
            texts = [vocabulary.decode(ids or ()) for ids in (x.as_py() for x in part.column("token_ids"))]
            yield pa.record_batch([*(part.column(c) for c in rest), pa.array(texts, pa.string())], names=[*rest, "text"])

    return encoded.select(*rest).mapInArrow(decode, encoded.select(*rest, F.lit("").alias("text")).schema)


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of every document, and the text that they decode to."""
    model = read_model()
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model, keep_text=True).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "text")
