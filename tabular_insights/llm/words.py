"""Words of many texts at once, as numpy arrays over Arrow's own text buffers.

A word is a run of bytes other than the ASCII blanks (space and 0x09-0x0D).  Words and
runs of words are named by hashes taken from prefix sums, so every rolling window of a
chunk of texts costs a few array operations, whatever its width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 19
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One fixed random 64-bit value per byte, so that hashes agree between processes.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_231)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """At least the first ``n`` powers of an odd number, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        grown = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each half-open span of a sequence of 64-bit values; equal spans agree wherever they stand."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, n + 1)[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """The words of a chunk of texts, in order."""

    rows: slice  # the chunk's texts within the array they came from
    data: np.ndarray  # the texts' bytes
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # per text, plus one: index of its first word
    hashes: np.ndarray  # per word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def prefixes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` characters of each word, or of a shorter word whole."""
        characters = np.flatnonzero((self.data & 0xC0) != 0x80)
        after = np.searchsorted(characters, self.starts) + size
        ends = np.append(characters, np.full(size + 1, len(self.data)))[after]
        return hash_spans(_BYTE_VALUES[self.data], self.starts, np.minimum(ends, self.ends))

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``width`` words within one text: first word, text and hash."""
        text = self.text_of
        start = np.flatnonzero(np.arange(len(text)) + width <= self.first[1:][text])
        return start, text[start], hash_spans(self.hashes, start, start + width)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of ``width`` words, or a shorter text's whole sequence: text and hash."""
        _, text, hashes = self.runs(width)
        short = np.flatnonzero((self.counts > 0) & (self.counts < width))
        whole = hash_spans(self.hashes, self.first[short], self.first[short + 1])
        return np.concatenate([text, short]), np.concatenate([hashes, whole])


def result_type(ddl: str, rows: DataFrame) -> StructType:
    """Columns of an Arrow function's result; rows that carry a column give it back with their ``text``."""
    schema = StructType.fromDDL(ddl)
    return schema.add("text", "string").add(rows.schema["carried"]) if "carried" in rows.columns else schema


def passed_on(rows: pa.RecordBatch | pa.Table, result: dict, text: pa.Array | None = None) -> dict:
    """A result's columns, with those that the rows carry."""
    if "carried" not in rows.schema.names:
        return result
    return result | {"text": rows.column("text") if text is None else text, "carried": rows.column("carried")}


def text_buffers(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an array of texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts into slices of about ``size`` bytes and at most 65,536 texts; a text is never cut."""
    at = 0
    while at < len(offsets) - 1:
        to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
        to = min(max(to, at + 1), at + 65_536, len(offsets) - 1)
        yield slice(at, to)
        at = to


def words(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of all texts, chunk by chunk; ``lower`` folds A-Z only."""
    data, offsets = text_buffers(texts)
    for rows in chunks(offsets):
        bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        part = data[offsets[rows.start] : offsets[rows.stop]]
        if lower:
            part = _LOWER[part]
        inside = np.concatenate([[False], ~_BLANK[part], [False]])
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(part))]
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(rows, part, starts, ends, np.searchsorted(starts, bounds), hash_spans(_BYTE_VALUES[part], starts, ends))
