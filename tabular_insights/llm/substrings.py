"""Remove passages that an earlier document already holds, found through fixed-block anchors.

A repeat of ``width`` words covers at least one whole aligned block of about half that
length in the document it is compared with.  So non-overlapping blocks of every document
form the index, and every rolling window of every document probes it.  Only around hits are
repeats extended: runs of the full width there are compared exactly, over the whole corpus,
and overlapping runs add up to the maximal repeats that are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.words import Words, passed_on, result_type, words

WIDTH = 13
_LAST = np.iinfo(np.int64).max
_CODE_SHIFT = np.uint64(64 - b.CODE_BITS)
_ANSWER = "block int, fragment int, codes binary"


def _ids(documents: pa.Table) -> np.ndarray:
    return documents["id"].combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)


def _smallest(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, sorted, and the smallest id that comes with each."""
    order = np.lexsort((ids, codes))
    codes, ids = codes[order], ids[order]
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    return codes[new], ids[new]


def _probe(anchor: int, fragments: int):
    """Send the codes of all windows of anchor length; mark index blocks and codes of several documents."""

    def ask(documents: pa.Table) -> pa.Table:
        codes, marks = [], []
        for part in words(documents["text"]):
            start, text, hashes = part.runs(anchor)
            keys = hashes >> _CODE_SHIFT
            order = np.lexsort((text, keys))
            keys, text, aligned = keys[order], text[order], ((start - part.first[text]) % anchor == 0)[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            at = np.flatnonzero(new)
            if len(at):
                codes.append(keys[at])
                several = text[np.append(at[1:], len(text)) - 1] != text[at]
                marks.append(np.logical_or.reduceat(aligned, at).astype(np.uint8) | several.astype(np.uint8) << 1)
        codes, marks = _merged(codes, marks)
        cuts = [(f, s) for f, s in enumerate(b.cut(codes, fragments)) if s.start < s.stop]
        return pa.table({
            "fragment": pa.array([f for f, _ in cuts], pa.int32()), "block": pa.array([documents["block"][0].as_py()] * len(cuts), pa.int32()),
            "codes": pa.array([b.packed(codes[s].astype(np.uint32)) for _, s in cuts], pa.binary()),
            "marks": pa.array([b.packed(marks[s]) for _, s in cuts], pa.binary()),
        })

    return ask


def _merged(codes: list[np.ndarray], marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of several sorted lists; marks are united, and bit 1 tells of codes in more than one list."""
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    codes, marks = np.concatenate(codes), np.concatenate(marks)
    order = np.argsort(codes, kind="stable")
    codes, marks = codes[order], marks[order]
    at = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    if not len(at):
        return codes, marks
    repeated = np.diff(np.append(at, len(codes))) > 1
    return codes[at], np.bitwise_or.reduceat(marks, at) | repeated.astype(np.uint8) << 1


def _hits(asked: pa.Table) -> pa.Table:
    """Tell each block which of its windows are an index block and stand in several documents."""
    codes = b.unpacked(asked["codes"], np.uint32)
    every, marks = _merged(codes, b.unpacked(asked["marks"], np.uint8))
    live = every[marks == 3]
    return pa.table({"block": asked["block"], "fragment": asked["fragment"], "codes": pa.array([b.packed(x[_found(x, live)]) for x in codes], pa.binary())})


def _found(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _extend(width: int, anchor: int, fragments: int):
    """Send the runs of full width around hits, with the smallest document of this block that holds each."""

    def ask(documents: pa.Table, told: pa.Table) -> pa.Table:
        hits = [np.uint64(f) << np.uint64(32) | x for f, x in zip(told["fragment"].to_pylist(), b.unpacked(told["codes"], np.uint32), strict=True)]
        hits = np.sort(np.concatenate(hits)) if hits else np.zeros(0, np.uint64)
        ids, codes, holders = _ids(documents), [], []
        for part in words(documents["text"]):
            start, _, hashes = part.runs(anchor)
            keys = hashes >> _CODE_SHIFT
            keys = b.fragment_of(keys, fragments).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)
            before = np.zeros(len(part.starts) + 1, np.int64)
            before[start[_found(keys, hits)] + 1] = 1
            before = np.cumsum(before)
            start, text, hashes = part.runs(width)
            near = before[start + width - anchor + 1] > before[start]
            codes.append(hashes[near])
            holders.append(ids[part.rows][text[near]])
        codes, holders = _smallest(np.concatenate(codes), np.concatenate(holders)) if codes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        cuts = [(f, s) for f, s in enumerate(b.cut(codes >> _CODE_SHIFT, fragments)) if s.start < s.stop]
        block = documents["block"] if len(documents) else told["block"]
        return pa.table({
            "fragment": pa.array([f for f, _ in cuts], pa.int32()), "block": pa.array([block[0].as_py()] * len(cuts), pa.int32()),
            "codes": pa.array([b.packed(codes[s]) for _, s in cuts], pa.binary()), "holders": pa.array([b.packed(holders[s]) for _, s in cuts], pa.binary()),
        })

    return ask


def _earlier(asked: pa.Table) -> pa.Table:
    """Tell each block which of its runs stand in a document before all of its own that hold them."""
    codes, holders = b.unpacked(asked["codes"], np.uint64), b.unpacked(asked["holders"], np.int64)
    every, first = _smallest(np.concatenate(codes), np.concatenate(holders))
    taken = [x[first[np.searchsorted(every, x)] < h] for x, h in zip(codes, holders, strict=True)]
    return pa.table({"block": asked["block"], "fragment": asked["fragment"], "codes": pa.array([b.packed(x) for x in taken], pa.binary())})


def _kept_text(part: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, joined by one space, and the number of bytes of each text."""
    last = np.zeros(len(keep), bool)
    kept = np.flatnonzero(keep)
    text = part.text_of[kept]
    last[kept[np.append(text[1:] != text[:-1], True)[: len(kept)]]] = True
    change = np.zeros(len(part.data) + 2, np.int8)
    stop = part.ends + (keep & ~last)
    np.add.at(change, part.starts[keep], 1)
    np.add.at(change, stop[keep], -1)
    mask = np.cumsum(change[: len(part.data)], dtype=np.int8) > 0
    data = part.data.copy()
    data[part.ends[keep & ~last]] = 0x20
    sizes = np.bincount(text, (stop - part.starts)[kept], minlength=len(part.first) - 1).astype(np.int64)
    return data[mask], sizes


def _remove(width: int):
    def remove(documents: pa.Table, told: pa.Table) -> pa.Table:
        taken = np.sort(np.concatenate([np.zeros(0, np.uint64), *b.unpacked(told["codes"], np.uint64)]))
        ids, parts = _ids(documents), list(words(documents["text"]))
        runs = [part.runs(width) for part in parts]
        holders = [ids[part.rows][text] for part, (_, text, _) in zip(parts, runs, strict=True)]
        every, first = _smallest(np.concatenate([h for *_, h in runs]), np.concatenate(holders)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        counts, removed, data, sizes = [], [], [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
        for part, (start, _, hashes), holder in zip(parts, runs, holders, strict=True):
            repeated = start[(first[np.searchsorted(every, hashes)] < holder) | _found(hashes, taken)]
            change = np.zeros(len(part.starts) + 1, np.int64)
            change[repeated] += 1
            change[repeated + width] -= 1
            keep = np.cumsum(change[:-1]) == 0
            counts.append(part.counts)
            removed.append(np.bincount(part.text_of[~keep], minlength=len(part.first) - 1))
            text, size = _kept_text(part, keep)
            data.append(text)
            sizes.append(size)
        offsets = np.cumsum(np.concatenate(sizes))
        text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(data)))
        whole = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64())
        n_removed, text = whole(removed), text.cast(pa.string())
        result = {"id": documents["id"], "n_words": whole(counts), "n_removed": n_removed, "kept_text": text}
        left = pa.compute.if_else(pa.compute.greater(n_removed, 0), text, documents["text"].combine_chunks()) if "carried" in documents.column_names else None
        return pa.table(passed_on(documents, result, left))

    return remove


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, carry: Column | None = None) -> DataFrame:
    """Remove every run of ``width`` words that also stands in a document with a smaller id.

    Words are split at ASCII blanks and compared unchanged.  All runs are judged on the input
    texts.  Returns ``id`` (long), ``n_words``, ``n_removed`` and ``kept_text`` (the kept words
    joined by one space), one row per input row.  Null texts and texts without words give an
    empty text.  Rows with the same id don't remove each other's passages; a null id counts as
    the largest.  Other columns are ignored, and an empty table gives an empty result.  A column
    to ``carry`` comes back as ``carried``, with ``text``: the kept text, or the whole one as it
    was if nothing is removed.
    """
    anchor = (width + 1) // 2
    carried = [] if carry is None else [carry.alias("carried")]
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *carried)
    size = b.text_bytes(texts, "text")
    blocks, fragments = b.pieces(size, b.BLOCK_BYTES), min(b.pieces(size, b.FRAGMENT_BYTES), 1 << 16)
    dealt = texts.select(b.block_of(F.col("id"), blocks).alias("block"), *texts.columns).groupBy("block")
    hits = dealt.applyInArrow(_probe(anchor, fragments), "fragment int, block int, codes binary, marks binary").groupBy("fragment").applyInArrow(_hits, _ANSWER)
    runs = dealt.cogroup(hits.groupBy("block")).applyInArrow(_extend(width, anchor, fragments), "fragment int, block int, codes binary, holders binary")
    taken = runs.groupBy("fragment").applyInArrow(_earlier, _ANSWER)
    return dealt.cogroup(taken.groupBy("block")).applyInArrow(_remove(width), result_type("id long, n_words long, n_removed long, kept_text string", texts))


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Word counts and digest of every document after its repeated passages are removed."""
    kept = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
