"""Questions that blocks of texts put to the whole corpus.

A corpus-wide count or minimum per n-gram needs no row per n-gram.  Texts are dealt into
blocks of a few megabytes; each block sends the hashes it holds to *fragments*, which cut
the space of hashes into equal ranges.  A fragment sees every occurrence of its hashes and
answers each block.  Rows carry packed arrays, blocks and fragments have a bounded size at
any scale, and a hash that occurs everywhere takes one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
FRAGMENT_BYTES = 12 << 20
CODE_BITS = 48


def text_bytes(documents: DataFrame, text: str) -> int:
    """Bytes of all texts."""
    return documents.agg(F.sum(F.octet_length(text))).first()[0] or 0


def pieces(total: int, size: int) -> int:
    """Number of pieces of about ``size`` that hold ``total``."""
    return max(1, -(-int(total) // size))


def block_of(key: Column, blocks: int) -> Column:
    """The block that a row is dealt to by its key."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def packed(values: np.ndarray) -> bytes:
    return values.tobytes()


def unpacked(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Arrays from a column of packed values, one per row; null gives an empty one."""
    return [np.frombuffer(x.as_py() or b"", dtype) for x in column]


def fragment_of(codes: np.ndarray, fragments: int) -> np.ndarray:
    """Cut the 48-bit code space into equal ranges by its upper 16 bits and lower ones."""
    return ((codes >> np.uint64(16)) * np.uint64(fragments) >> np.uint64(CODE_BITS - 16)).astype(np.int64)


def cut(codes: np.ndarray, fragments: int) -> list[slice]:
    """The slice of sorted codes that falls in each fragment."""
    at = np.searchsorted(fragment_of(codes, fragments), np.arange(fragments + 1))
    return [slice(a, b) for a, b in zip(at[:-1], at[1:], strict=True)]
