"""Bounded samples and fixed splits of documents, for fitting models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000_007


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in a fold of the split by the CRC-32 of its id; false without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)) == fold, F.lit(False))


def drawn(doc_id: str, total: int, wanted: int, salt: int = 0) -> Column:
    """Draws about ``wanted`` of ``total`` documents by a hash of their id, the same ones every time."""
    share = min(1.0, wanted / max(total, 1))
    return F.pmod(F.xxhash64(F.col(doc_id), F.lit(salt)), F.lit(_STEPS)) < int(share * _STEPS) + (share == 1)


def one_batch(table: pa.Table, column: str) -> pa.Array:
    """A column of a collected table, in one piece."""
    chunks = table.column(column).combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else chunks.chunk(0)
