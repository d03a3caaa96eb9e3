"""Pack tokenized documents into sequences of a fixed length with little padding.

Documents longer than a sequence are cut.  Shortest-pack-first packing works on the histogram
of piece lengths alone: it places lengths from the longest on, each into the emptiest pattern
of lengths that still fits, for as many packs at once as there are.  The driver therefore holds
one number per length; pieces then find their place in the patterns by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.words import hash_spans, text_buffers, words
from tabular_insights.session import ensure_checkpoint_dir

LENGTH = 2048
END = 1
RANKED = 50_000
# Texts that a task encodes together: their words share calls, and their ids are in memory at once.
TEXTS_AT_ONCE = 4000
# Words whose letters stay single letters when the tokenizer lower-cases and composes them.
_PLAIN = re.compile("[a-zà-öø-ÿ]+")


def _encode_words(tokenizer, texts: list[str], closing: np.ndarray) -> list[np.ndarray]:
    """Ids of each text; plain words share calls, as each of them ends with its only closing token."""
    plain = [i for i, x in enumerate(texts) if _PLAIN.fullmatch(x)]
    found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
    groups = [plain[k : k + 1000] for k in range(0, len(plain), 1000)]
    for group, encoded in zip(groups, tokenizer.encode_batch_fast([" ".join(texts[i] for i in g) for g in groups], add_special_tokens=False), strict=True):
        ids = np.array(encoded.ids, np.uint32)
        for i, own in zip(group, np.split(ids, np.flatnonzero(closing[ids])[:-1] + 1), strict=True):
            found[i] = own
    other = sorted(set(range(len(texts))) - set(plain))
    for i, encoded in zip(other, tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False), strict=True):
        found[i] = np.array(encoded.ids, np.uint32)
    return found


def token_ids(texts: pa.ChunkedArray | pa.Array, tokenizer, closing: np.ndarray, special: re.Pattern):
    """Ids of each text, as the tokenizer gives for the whole text.

    The tokenizer never joins characters across blanks and folds case, so each distinct word of
    the texts is encoded once.  Texts that spell out a special token, in any case, are encoded whole.
    """
    parts, spans, distinct = [], [], [np.zeros(0, np.uint64)]
    for part in words(texts, lower=True):
        last, before = part.data[part.ends - 1], part.data[np.maximum(part.ends - 2, 0)]
        stop = ((last == 0x2E) | (last == 0x2C)) & (part.ends - part.starts > 1) & (before >= 97) & (before <= 122)
        starts, ends = np.concatenate([part.starts, part.ends[stop] - 1]), np.concatenate([part.ends - stop, part.ends[stop]])
        text = np.concatenate([part.text_of, part.text_of[stop]])
        order = np.argsort(starts, kind="stable")
        starts, ends, text = starts[order], ends[order], text[order]
        hashes = hash_spans(part.data.astype(np.uint64) + np.uint64(1), starts, ends)
        every, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        parts.append((part.rows, word, text, len(part.first) - 1))
        distinct.append(every)
        spans.append((part.data, starts[first], ends[first]))
    _, first, place = np.unique(np.concatenate(distinct), return_index=True, return_inverse=True)
    chunk_at = np.cumsum([0, *(len(x) for _, x, _ in spans)])
    chunk = np.searchsorted(chunk_at, first, "right") - 1
    spelled = [spans[c][0][spans[c][1][k] : spans[c][2][k]].tobytes().decode() for c, k in zip(chunk.tolist(), (first - chunk_at[chunk]).tolist(), strict=True)]
    encoded = _encode_words(tokenizer, spelled, closing)
    sizes = np.array([len(x) for x in encoded], np.int64)
    flat, begins = np.concatenate([np.zeros(0, np.uint32), *encoded]), np.cumsum(sizes) - sizes
    whole = {i: x for i, x in enumerate(texts.to_pylist()) if x and special.search(x)} if _holds(texts, b"<|") else {}
    for (rows, word, text, n), begin in zip(parts, chunk_at, strict=False):
        at = place[begin + word]
        count = sizes[at]
        ids = flat[np.repeat(begins[at] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        ends = np.cumsum(np.bincount(text, count, n)).astype(np.int64)
        for i, x in enumerate(np.split(ids, ends[:-1])):
            i += rows.start
            yield np.array(tokenizer.encode(whole[i], add_special_tokens=False).ids, np.uint32) if i in whole else x


def _holds(texts: pa.ChunkedArray | pa.Array, mark: bytes) -> bool:
    return mark in text_buffers(texts)[0].tobytes()


def _cut(tokenizer_json: str, length: int, end: int):
    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = tokenizer.get_vocab()
        closing = np.zeros(max(vocabulary.values()) + 1, bool)
        closing[[i for x, i in vocabulary.items() if x.endswith("</w>")]] = True
        special = re.compile("|".join(re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()) or "(?!)", re.IGNORECASE)
        for batch in (whole.slice(k, TEXTS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for row, ids in enumerate(token_ids(batch.column("text"), tokenizer, closing, special)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                rows += [(row, k, min(length, len(ids) - k), zlib.crc32(ids[k : k + length].tobytes()), len(ids)) for k in range(0, len(ids), length)]
            row, *columns = zip(*rows, strict=True) if rows else [()] * 5
            ids = batch.column("id").take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def pack_histogram(histogram: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns: how many packs hold which lengths.

    Lengths come longest first; each goes to the packs with the most room left, else to new ones.
    """
    room: dict[int, Counter] = {}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        placed: list[tuple[int, tuple[int, ...], int]] = []
        while left:
            most = max(room, default=-1)
            if most < size:
                placed.append((length - size, (size,), left))
                break
            pattern, count = next(iter(room[most].items()))
            used = min(left, count)
            room[most][pattern] -= used
            if not room[most][pattern]:
                del room[most][pattern]
            if not room[most]:
                del room[most]
            left -= used
            rest, pattern = most - size, (*pattern, size)
            if rest >= size and left:
                room.setdefault(rest, Counter())[pattern] += used
            else:
                placed.append((rest, pattern, used))
        for rest, pattern, count in placed:
            room.setdefault(rest, Counter())[pattern] += count
    return [(count, pattern) for rest in sorted(room) for pattern, count in sorted(room[rest].items())]


def _place(patterns: list[tuple[int, tuple[int, ...]]], length: int):
    """Give each piece its sequence and offset by its length and rank."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    first = 0
    for count, pattern in patterns:
        offset = 0
        for size in pattern:
            slots.setdefault(size, []).append((count, first, offset))
            offset += size
        first += count
    table = {}
    for size, rows in slots.items():
        counts, sequences, offsets = np.array(rows, np.int64).T
        table[size] = (np.cumsum(counts) - counts, sequences, offsets)

    def place(batches):
        for batch in batches:
            sizes, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                begins, sequences, offsets = table[int(size)]
                at = np.searchsorted(begins, ranks[own], "right") - 1
                sequence[own], offset[own] = sequences[at] + ranks[own] - begins[at], offsets[at]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    return place


def pack(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that splits at blanks, folds case and closes
    words with ``</w>``; the driver reads it.  Each document is its text's ids, then ``end``;
    a null text has only the latter.  Returns one row per piece: ``id``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Repeated rows are packed each time, null ids
    too; other columns are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = texts.mapInArrow(_cut(content, length, end), schema).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = b.pieces(sum(histogram.values()), RANKED)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
    before = pieces.groupBy("length", "group").count().withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).drop("count")
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("id", "start", "ids_crc32")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("within"))
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*columns, "rank").mapInArrow(_place(pack_histogram(histogram, length), length), f"{schema}, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer()).withColumnRenamed("id", "doc_id")
