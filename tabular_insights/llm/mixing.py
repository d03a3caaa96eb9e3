"""Mix a corpus towards target shares of its sources, languages and topics.

Iterative proportional fitting rakes the expected tokens of every combination of the three
until each marginal meets its target; a document's chance of being kept follows from its
combination.  No chance exceeds one, so what a category lacks is left to the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.words import passed_on, result_type, words
from tabular_insights.session import ensure_checkpoint_dir

TOPICS = 8
_BINS = 512
_UNIT = 65_535
BROADCAST_ROWS = 100_000
MARGINS = ("source", "lang", "topic")


def _word_profiles(texts) -> tuple[np.ndarray, np.ndarray]:
    """Profile of hashed words of each text, of length ``_UNIT``, and its number of words.

    Whole numbers make sums and products exact, so clusters don't depend on how rows are dealt.
    """
    profiles, sizes = [np.zeros((0, _BINS), np.uint16)], [np.zeros(0, np.int64)]
    for part in words(texts, lower=True):
        n = len(part.first) - 1
        bins = (part.hashes >> np.uint64(55)).astype(np.int64)
        for at in range(0, n, 4096):
            own = slice(part.first[at], part.first[min(at + 4096, n)])
            rows = min(4096, n - at)
            counts = np.sqrt(np.bincount((part.text_of[own] - at) * _BINS + bins[own], minlength=rows * _BINS).reshape(rows, _BINS))
            profiles.append(_scaled(counts).astype(np.uint16))
        sizes.append(part.counts)
    return np.concatenate(profiles), np.concatenate(sizes)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return np.rint(vectors * (_UNIT / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)))


def _describe(batches):
    for batch in batches:
        profiles, sizes = _word_profiles(batch.column("text"))
        profiles = profiles[sizes > 0]
        yield pa.RecordBatch.from_arrays([pa.array([len(profiles)], pa.int64()), pa.array([pa.compress(profiles.tobytes(), "zstd", asbytes=True)], pa.binary())], ["n", "profiles"])


def _stored(batches):
    """Profiles that ``_describe`` packed, some thousand at a time."""
    for batch in batches:
        for n, data in zip(batch.column("n").to_pylist(), batch.column("profiles"), strict=True):
            if n:
                profiles = np.frombuffer(pa.decompress(data.as_buffer(), n * _BINS * 2, "zstd"), np.uint16).reshape(n, _BINS)
                yield from (profiles[at : at + 4096] for at in range(0, n, 4096))


def _farthest(centres: np.ndarray):
    """The profile of each task that is least like its nearest centre."""

    def find(batches):
        best = None
        for profiles in _stored(batches):
            near = (profiles.astype(float) @ centres.T).max(1, initial=0)
            least = near.min()
            if best is None or least <= best[0]:
                found = (float(least), min(x.tobytes() for x in np.unique(profiles[near == least], axis=0)))
                best = min(best or found, found)
        if best:
            yield pa.RecordBatch.from_arrays([pa.array([best[0]]), pa.array([best[1]], pa.binary())], ["near", "profile"])

    return find


def _sum_profiles(centres: np.ndarray):
    """Per task, the sum of the profiles nearest to each centre."""

    def add(batches):
        sums = np.zeros(centres.shape, np.int64)
        for profiles in _stored(batches):
            profiles = profiles.astype(float)
            nearest = (profiles @ centres.T).argmax(1)
            sums += ((nearest == np.arange(len(centres))[:, None]).astype(float) @ profiles).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array([b.packed(x) for x in sums], pa.binary())], ["centre", "sums"])

    return add


def _add(rows: pa.Table) -> pa.Table:
    return pa.table({"centre": rows["centre"][:1], "sums": pa.array([b.packed(sum(b.unpacked(rows["sums"], np.int64)))], pa.binary())})


def _centres(profiles: DataFrame, topics: int, rounds: int = 15) -> np.ndarray:
    """Cluster centres of all profiles; each first centre lies far from those before it."""
    centres = np.zeros((0, _BINS))
    while len(centres) < topics:
        found = profiles.mapInArrow(_farthest(centres), "near double, profile binary").orderBy("near", "profile").first()
        new = found and np.frombuffer(found.profile, np.uint16).astype(float)
        if new is None or (centres == new).all(1).any():
            break
        centres = np.concatenate([centres, [new]])
    for _ in range(rounds if len(centres) else 0):
        rows = profiles.mapInArrow(_sum_profiles(centres), "centre int, sums binary").groupBy("centre").applyInArrow(_add, "centre int, sums binary").orderBy("centre").collect()
        sums = np.stack([np.frombuffer(r.sums, np.int64) for r in rows]).astype(float)
        before, centres = centres, np.where(sums.any(1, keepdims=True), _scaled(sums), centres)
        if (centres == before).all():
            break
    return centres


def with_topics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", topics: int = TOPICS, carry: Column | None = None) -> DataFrame:
    """``id``, ``topic`` (a cluster of word use) and ``n_tokens`` (words) of every text.

    All texts set the clusters; their profiles are stored once, with the checkpoints.  A text
    without words has a null topic.  Every row is judged by itself, whatever its id.  A column
    to ``carry`` comes back as ``carried``, with the ``text``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    centres = _centres(texts.select("text").mapInArrow(_describe, "n long, profiles binary").checkpoint(), topics)

    def assign(batches):
        for batch in batches:
            profiles, sizes = _word_profiles(batch.column("text"))
            nearest = (profiles.astype(float) @ centres.T).argmax(1) if len(centres) else np.zeros(len(sizes), np.int64)
            found = {"id": batch.column("id"), "topic": pa.array(nearest.astype(np.int32), mask=sizes == 0), "n_tokens": pa.array(sizes)}
            yield pa.RecordBatch.from_pydict(passed_on(batch, found))

    rows = texts if carry is None else documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), carry.alias("carried"))
    return rows.mapInArrow(assign, result_type("id long, topic int, n_tokens long", rows))


def _targets(tokens: np.ndarray, temper: float, total: float) -> np.ndarray:
    """Target tokens of each category: shares to the power ``temper``, never above what there is."""
    wish = np.where(tokens > 0, np.maximum(tokens, 1e-9) ** temper, 0)
    target = np.zeros(len(tokens))
    free = tokens > 0
    while free.any():
        target[free] = wish[free] / wish[free].sum() * max(total - tokens[~free].sum(), 0)
        over = free & (target > tokens)
        if not over.any():
            break
        target[over] = tokens[over]
        free &= ~over
    return target


def rake(tokens: np.ndarray, categories: list[np.ndarray], keep: float, temper: float, rounds: int = 200) -> np.ndarray:
    """Chance of each combination, so that expected tokens meet the targets of every marginal.

    ``categories`` gives, per marginal, the category number of each combination.
    """
    total = keep * tokens.sum()
    goals = [_targets(np.bincount(c, tokens), temper, total) for c in categories]
    chance = np.full(len(tokens), keep)
    for _ in range(rounds):
        before = chance
        for category, goal in zip(categories, goals, strict=True):
            now = np.bincount(category, chance * tokens)
            chance = np.minimum(chance * (goal / np.maximum(now, 1e-9))[category], 1)
        if np.abs(chance - before).max(initial=0) < 1e-6:
            break
    return np.where(tokens > 0, chance, keep)


def mix(documents: DataFrame, margins: tuple[str, ...] = MARGINS, tokens_col: str = "n_tokens", id_col: str = "id", keep: float = 0.7, temper: float = 0.7, seed: int = 1) -> DataFrame:
    """Add ``probability`` and ``selected`` to a table of documents with their margins.

    About the share ``keep`` of all tokens is selected.  A category's target is its share of
    tokens to the power ``temper``, so values below 1 raise small categories.  Selection is
    by a hash of the id and ``seed``: rows with one id are selected together where their chances
    agree.  Null is a category of its own.  Documents without tokens are kept with the chance
    ``keep``.  The driver holds one number per combination of categories that occurs.
    """
    cells = documents.groupBy(*margins).agg(F.sum(tokens_col).cast("double").alias("tokens")).orderBy(*margins).collect()
    if not cells:
        return documents.withColumns({"probability": F.lit(None).cast("double"), "selected": F.lit(None).cast("boolean")})
    categories = []
    for margin in margins:
        numbers = {value: k for k, value in enumerate(dict.fromkeys(r[margin] for r in cells))}
        categories.append(np.array([numbers[r[margin]] for r in cells]))
    chances = rake(np.array([r["tokens"] or 0.0 for r in cells]), categories, keep, temper)
    spark = documents.sparkSession
    schema = ", ".join(f"cell_{m} {documents.schema[m].dataType.simpleString()}" for m in margins)
    rows = [(*(r[m] for m in margins), float(p)) for r, p in zip(cells, chances, strict=True)]
    table = spark.createDataFrame(rows, f"{schema}, probability double")
    table = F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 40)) / F.lit(float(1 << 40))
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in margins]
    return documents.join(table, same, "left").drop(*(f"cell_{m}" for m in margins)).withColumn("selected", draw < F.col("probability"))


def mixed(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance and selection of each document by its source, language and topic.

    Returns one row per input row, repeated and null ids included: ``id``, ``text``, ``source``,
    ``lang``, ``topic``, ``n_tokens``, ``probability``, ``selected`` and ``carried``, a struct of
    the document's other columns.  Null categories count as categories; rows with equal id and
    categories are selected together.
    """
    own = F.struct(*[F.col(c) for c in documents.columns if c != text_col])
    rows = with_topics(documents, id_col, text_col, carry=own)
    return mix(rows.select("id", "text", "carried.source", "carried.lang", "topic", "n_tokens", "carried"))


def document_mixture(spark, sf_dir: str) -> DataFrame:
    """Sampling chance and selection of every document of the ``documents`` table."""
    found = mixed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.drop("text", "carried").withColumnRenamed("id", "doc_id")
