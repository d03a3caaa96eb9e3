"""Document fingerprints: every word-shingle hash below a fixed fraction of the hash range.

The sketch grows with the document, so a short document can be compared with a much longer
one that holds it, and sketches of parts merge by union.  The few smallest hashes are kept
even above the fraction, which makes the sketch of a short text complete.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.words import words

WIDTH = 5
FRACTION = 1 / 16
AT_LEAST = 16
_TOP = 1 << b.CODE_BITS


def sketches(texts: pa.ChunkedArray | pa.Array, width: int = WIDTH, fraction: float = FRACTION) -> list[np.ndarray]:
    """Sorted sketch of each text: shingle hashes below the fraction, and the smallest ones in any case."""
    found = []
    for part in words(texts, lower=True):
        text, hashes = part.shingles(width)
        codes = hashes >> np.uint64(64 - b.CODE_BITS)
        keys = np.sort(text.astype(np.uint64) << np.uint64(b.CODE_BITS) | codes)
        ends = np.searchsorted(keys, np.arange(1, len(part.first)).astype(np.uint64) << np.uint64(b.CODE_BITS))
        for own in np.split(keys, ends[:-1]) if len(ends) else ():
            own = own & np.uint64(_TOP - 1)
            own = own[np.append(True, own[1:] != own[:-1])[: len(own)]]
            found.append(own[: max(AT_LEAST, int(np.searchsorted(own, np.uint64(int(fraction * _TOP)))))])
    return found


def compare(one: np.ndarray, other: np.ndarray, fraction: float = FRACTION) -> tuple[float, float]:
    """Estimated Jaccard similarity, and the share of the smaller set that lies in the other.

    Both sketches are complete up to a limit of their own; hashes up to the lower limit count.
    Two empty sketches are alike.
    """
    limit = min(_TOP if len(x) < AT_LEAST else max(int(fraction * _TOP) - 1, int(x[-1])) for x in (one, other))
    one, other = (x[: np.searchsorted(x, np.uint64(limit), "right")] for x in (one, other))
    if not len(one) or not len(other):
        return (1.0, 1.0) if len(one) == len(other) else (0.0, 0.0)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both), both / min(len(one), len(other))


def as_text(sketch: np.ndarray) -> str:
    """The sketch as hexadecimal digits, twelve for each hash."""
    return sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def _fingerprint(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([as_text(x) for x in sketches(batch.column(1))], pa.string())], ["id", "fingerprint"])


def fingerprint(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every text; null texts and texts without words have an empty one."""
    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_fingerprint, "id long, fingerprint string")


def _deal(bounds: np.ndarray):
    """Deal rows to ranges of ids; the last row of each range also goes to the next one, as a guest."""

    def deal(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            place = np.searchsorted(bounds, ids)
            guests = np.flatnonzero(bounds[place] == ids)
            rows = np.concatenate([np.arange(len(ids)), guests])
            ranges = np.concatenate([place, (place[guests] + 1) % len(bounds)])
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), pa.array(rows.size * [False] if not len(guests) else np.arange(len(rows)) >= len(ids)), *taken.columns], ["range", "guest", "id", "text"])

    return deal


def _against_next(table: pa.Table) -> pa.Table:
    """Compare each text with the next one by descending id, and with a text edited by it."""
    guest = table["guest"].to_numpy()
    ids, texts = table["id"].to_numpy(), [x or "" for x in table["text"].to_pylist()]
    own = sorted(np.flatnonzero(~guest), key=lambda i: (ids[i], texts[i]), reverse=True)
    following = max(np.flatnonzero(guest), key=lambda i: (ids[i], texts[i]))
    edited = []
    for i, j in zip(own, [*own[1:], following], strict=True):
        half = len(texts[i]) // 2
        edited.append(texts[i][: len(texts[i]) - half] + texts[j][:half])
    plain, changed = sketches(pa.array([*(texts[i] for i in own), texts[following]], pa.large_string())), sketches(pa.array(edited, pa.large_string()))
    near, after = [compare(x, y) for x, y in zip(plain, changed, strict=False)], [compare(x, y) for x, y in zip(plain, plain[1:], strict=False)]
    return pa.table({
        "id": pa.array(ids[own]), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": [as_text(x) for x in plain[:-1]], "edited_fingerprint": [as_text(x) for x in changed],
        "near_edited": pa.array([x for x, _ in near], pa.float64()), "near_next": pa.array([x for x, _ in after], pa.float64()),
        "held_by_edited": pa.array([x for _, x in near], pa.float64()), "held_by_next": pa.array([x for _, x in after], pa.float64()),
    })


def edit_sensitivity(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints respond to edits: each text against one whose second half is replaced.

    The last half of the characters gives way to as many first characters of the next document
    by descending id (after the last, the first).  Returns the fingerprints of both texts and
    the likeness of the document's fingerprint to the edited text's and to the next document's:
    ``near_*`` estimates the Jaccard similarity, ``held_by_*`` the share of the smaller set of
    shingles that the other holds.  Null texts count as empty and null ids as the smallest id;
    rows that repeat an id follow each other by text.  An empty table gives an empty result.
    """
    smallest = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(smallest)).alias("id"), F.col(text_col).alias("text"))
    ranges = b.pieces(b.text_bytes(rows, "text"), b.BLOCK_BYTES)
    cuts, last = rows.agg(F.percentile_approx("id", [(i + 1) / ranges for i in range(ranges)], 100 * ranges), F.max("id")).first()
    bounds = np.array(sorted({*(cuts or ()), last if last is not None else 0}), np.int64)
    dealt = rows.mapInArrow(_deal(bounds), "range int, guest boolean, id long, text string")
    result = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, held_by_edited double, held_by_next double"
    return dealt.groupBy("range").applyInArrow(_against_next, result).withColumn("id", F.nullif("id", F.lit(smallest)))


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_sensitivity(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
