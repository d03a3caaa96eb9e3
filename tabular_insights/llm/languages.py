"""Language identification with one character trigram model per language.

Letters fold to 127 symbols and everything else is a gap, so a trigram is a 21-bit hash and
a model holds at most 2**21 of them however large the training texts are.  Each language's
interpolated Kneser-Ney probabilities stand in arrays sorted by hash.  The language with the
lowest cross-entropy per character wins; part of the training sample calibrates the score
and the cross-entropy above which a text counts as none of the languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.words import chunks, text_buffers

SAMPLE_TEXTS = 20_000
TUNING_TEXTS = 500
SYMBOLS = 128
UNKNOWN = "und"


@cache
def _symbols() -> np.ndarray:
    """The symbol of each Unicode character: a-z have one each, other letters share 101, the rest is 0."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        if chr(i).isalpha():
            c = ord(chr(i).lower()[0])
            table[i] = c - 96 if 97 <= c <= 122 else 27 + c * 40_503 % 101
    return table


def trigrams(texts: pa.ChunkedArray | pa.Array):
    """Per chunk of texts: its rows, the text and hash of each trigram, and the letters of each text."""
    data, offsets = text_buffers(texts)
    for rows in chunks(offsets):
        part = data[offsets[rows.start] : offsets[rows.stop]]
        symbols = _symbols()[np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        characters = np.append(0, np.cumsum((part & 0xC0) != 0x80))[offsets[rows.start : rows.stop + 1] - offsets[rows.start]]
        text = np.repeat(np.arange(len(characters) - 1), np.diff(characters))
        first = np.zeros(len(symbols) + 1, bool)
        first[characters[:-1]] = True
        before = np.where(first[:-1], 0, np.append(0, symbols)[:-1])
        used = (symbols > 0) | (before > 0)
        text, symbols = text[used], symbols[used].astype(np.int32)
        one, two = np.append(0, symbols)[:-1], np.append([0, 0], symbols)[:-2]
        one[1:][text[1:] != text[:-1]] = 0
        two[2:][text[2:] != text[:-2]] = 0
        if len(two) > 1:
            two[1] = 0
        yield rows, text, (two * SYMBOLS + one) * SYMBOLS + symbols, np.bincount(text, symbols > 0, minlength=len(characters) - 1)


@dataclass
class Model:
    """Kneser-Ney trigram probabilities (natural logarithms) of one language."""

    codes: np.ndarray  # trigrams seen, sorted
    logs: np.ndarray
    backoff: np.ndarray  # per pair before the character
    pairs: np.ndarray  # probability of a character after one other

    def score(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), max(len(self.codes) - 1, 0))
        other = np.log(self.backoff[codes // SYMBOLS] * self.pairs.ravel()[codes % SYMBOLS**2])
        return np.where(self.codes[at] == codes, self.logs[at], other) if len(self.codes) else other


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> Model:
    """Interpolated Kneser-Ney model from distinct, sorted trigrams and their counts."""
    discount = lambda n: max(0.1, (n == 1).sum() / max((n == 1).sum() + 2 * (n == 2).sum(), 1))
    before, last = codes // SYMBOLS, codes % SYMBOLS**2
    pairs = np.bincount(last, minlength=SYMBOLS**2).reshape(SYMBOLS, SYMBOLS).astype(float)
    single = (pairs > 0).sum(0)
    single = (single + 1 / SYMBOLS) / (single.sum() + 1)
    d, total = discount(pairs[pairs > 0]), pairs.sum(1, keepdims=True)
    rest = np.where(total > 0, d * (pairs > 0).sum(1, keepdims=True) / np.maximum(total, 1), 1)
    pairs = np.maximum(pairs - d, 0) / np.maximum(total, 1) + rest * single
    d, total = discount(counts), np.bincount(before, counts, SYMBOLS**2)
    backoff = np.where(total > 0, d * np.bincount(before, minlength=SYMBOLS**2) / np.maximum(total, 1), 1)
    logs = np.log(np.maximum(counts - d, 0) / total[before] + backoff[before] * pairs.ravel()[last])
    return Model(codes, logs, backoff, pairs)


def _count_trigrams(batches):
    for batch in batches:
        for rows, text, codes, _ in trigrams(batch.column("text")):
            names = batch.column("lang").slice(rows.start, rows.stop - rows.start).to_numpy(zero_copy_only=False)
            for name in sorted(set(names)):
                found, counts = np.unique(codes[(names == name)[text]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([b.packed(found.astype(np.int32))], pa.binary()), pa.array([b.packed(counts)], pa.binary())], ["lang", "codes", "counts"])


def _sum_counts(rows: pa.Table) -> pa.Table:
    codes, inverse = np.unique(np.concatenate(b.unpacked(rows["codes"], np.int32)), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(b.unpacked(rows["counts"], np.int64)), minlength=len(codes)).astype(np.int64)
    return pa.table({"lang": rows["lang"][:1], "codes": pa.array([b.packed(codes)], pa.binary()), "counts": pa.array([b.packed(counts)], pa.binary())})


def _entropies(texts: pa.ChunkedArray | pa.Array, models: list[Model]):
    """Per chunk: cross-entropy per character of each text under each model, its trigrams and its letters."""
    slots = np.zeros(SYMBOLS**3, np.int32)
    for _, text, codes, letters in trigrams(texts):
        n = np.bincount(text, minlength=len(letters))
        seen = np.flatnonzero(np.bincount(codes, minlength=len(slots)))
        slots[seen] = np.arange(len(seen))
        at = slots[codes]
        yield np.stack([-np.bincount(text, m.score(seen)[at], len(letters)) / np.maximum(n, 1) for m in models], 1), n, letters


def _chances(entropy: np.ndarray, n: np.ndarray, sharpness: float) -> np.ndarray:
    """Chance of each language; longer texts give more evidence, up to a point."""
    logits = -(entropy - entropy.min(1, keepdims=True)) * (sharpness * np.sqrt(np.minimum(n, 400)))[:, None]
    chances = np.exp(logits)
    return chances / chances.sum(1, keepdims=True)


def identify(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Predict the language of every text, learning from rows where ``learn`` is true.

    Training takes about ``sample_texts`` of these rows per language, chosen by a hash of the
    id, or all that a rarer language has; up to a tenth of them, about ``TUNING_TEXTS`` at
    most, calibrates if there are 20 or more.  Returns per input row ``id``,
    ``lang_pred``, ``score`` (0 to 1, chance that the prediction is right) and ``accepted``
    (false if the text is less like its language than nearly all calibration texts).  A text
    that is null or has no letter, or any text if there is nothing to learn from, gives
    ``und`` with score 0.  Repeated rows and other columns do no harm.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.coalesce(learn, F.lit(False)).alias("learn"))
    labelled = texts.where("learn and lang is not null and text is not null")
    sizes = [(r.lang, min(1.0, sample_texts / r.n), min(0.1, TUNING_TEXTS / max(min(r.n, sample_texts), 1)) if r.n >= 20 else 0.0) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    shares = documents.sparkSession.createDataFrame(sizes, "lang string, share double, tuning double")
    draw = lambda *key: F.pmod(F.xxhash64("id", *map(F.lit, key)), F.lit(1_000_003)) / 1_000_003
    sample = labelled.join(F.broadcast(shares), "lang").where(draw() < F.col("share"))
    tuning = draw("tuning") < F.col("tuning")
    rows = sample.where(~tuning).select("text", "lang").mapInArrow(_count_trigrams, "lang string, codes binary, counts binary").groupBy("lang").applyInArrow(_sum_counts, "lang string, codes binary, counts binary").orderBy("lang").collect()
    names = [r.lang for r in rows]
    models = [kneser_ney(np.frombuffer(r.codes, np.int32), np.frombuffer(r.counts, np.int64)) for r in rows]
    sharpness, limits = 2.0, np.full(len(names), np.inf)

    def measure(batches):
        for batch in batches:
            found = list(_entropies(batch.column("text"), models))
            if found:
                entropy, n = np.concatenate([e for e, *_ in found]), np.concatenate([n for _, n, _ in found])
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(n), pa.array(list(entropy), pa.list_(pa.float64()))], ["lang", "n", "entropy"])

    tuned = sample.where(tuning).select("text", "lang").mapInArrow(measure, "lang string, n long, entropy array<double>").where(F.col("lang").isin(names) & (F.col("n") > 0)).collect() if names else []
    if tuned:
        entropy, n, truth = np.array([r.entropy for r in tuned]), np.array([r.n for r in tuned]), np.array([names.index(r.lang) for r in tuned])
        own = np.arange(len(truth))
        loss = lambda s: -np.log(np.maximum(_chances(entropy, n, s)[own, truth], 1e-6)).mean()
        sharpness = min((0.25 * 2**k for k in range(8)), key=loss)
        limits = np.array([np.quantile(x, 0.995) * 1.1 if len(x := entropy[truth == k, k]) else np.inf for k in range(len(names))])

    def predict(batches):
        for batch in batches:
            langs, scores, accepted = [], [], []
            for entropy, n, letters in _entropies(batch.column("text"), models) if models else ():
                best, some = entropy.argmin(1), letters > 0
                langs += np.where(some, np.array(names, object)[best], UNKNOWN).tolist()
                scores.append(np.where(some, _chances(entropy, n, sharpness).max(1), 0))
                accepted.append(some & (entropy.min(1) <= limits[best]))
            size = batch.num_rows
            columns = [pa.array(langs), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))] if langs else [pa.array([UNKNOWN] * size, pa.string()), pa.array(np.zeros(size)), pa.array(np.zeros(size, bool))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "lang_pred", "score", "accepted"])

    return texts.select("id", "text").mapInArrow(predict, "id long, lang_pred string, score double, accepted boolean")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
