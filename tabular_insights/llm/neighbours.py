"""Nearest vectors by inner product, through cross-polytope hashing.

Pseudo-rotations (random signs and a Hadamard transform, three times) turn the vectors; a
vector's bucket in a table is the signed axis nearest to its rotated form.  A query probes
the buckets of its nearest axes in several tables, and what it finds there is ranked by the
exact inner product.  Vectors of unequal length get one more coordinate that gives them all
the same length, so that the nearest direction is the largest inner product.

Every vector is indexed.  Tables are built per slice of vectors and meet the queries in
blocks, so no group grows with the corpus or with the copies of one vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLES = 4
PROBED = 0.3
SLICE = 20_000
QUERY_BLOCK = 5_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of each row; the row length is a power of two."""
    rows, size = vectors.shape
    signs = np.random.default_rng([7, table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        vectors = vectors * flip
        step = 1
        while step < size:
            pairs = vectors.reshape(rows, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, size)
            step *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def _padded(vectors: np.ndarray, length: float, query: bool) -> np.ndarray:
    """Vectors brought to a common length by one more coordinate where they differ, and to a power of two."""
    missing = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    extra = 0 if missing.max(initial=0) < 1e-3 * length and not query else 1
    size = 1 << int(np.ceil(np.log2(vectors.shape[1] + 1)))
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    if extra and not query:
        out[:, vectors.shape[1]] = missing
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _search(k: int, tables: int, probed: float, length: float):
    def search(members: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(members) and len(queries):
            ids, vectors = members["id"].to_numpy(), _matrix(members["vector"])
            asked, questions = queries["id"].to_numpy(), _matrix(queries["vector"])
            held, asking = _padded(vectors, length, False), _padded(questions, length, True)
            # Rows that repeat an id may outrank others, but fill one place together.
            repeated = len(ids) - len(np.unique(ids))
            probes = max(1, round(2 * held.shape[1] * probed))
            buckets, opened = [], []
            for table in range(tables):
                turned = rotate(held, table)
                axis = np.abs(turned).argmax(1)
                buckets.append(2 * axis + (turned[np.arange(len(axis)), axis] < 0))
                turned = rotate(asking, table)
                nearness = np.stack([turned, -turned], 2).reshape(len(turned), -1)
                opens = np.zeros(nearness.shape, bool)
                np.put_along_axis(opens, np.argpartition(-nearness, probes - 1, 1)[:, :probes], True, 1)
                opened.append(opens)
            for i, (query, question) in enumerate(zip(asked, questions, strict=True)):
                hit = np.logical_or.reduce([opens[i][bucket] for opens, bucket in zip(opened, buckets, strict=True)]) & (ids != query)
                if hit.sum() < k:
                    hit = ids != query
                near = np.flatnonzero(hit)
                score = (vectors[near] * question).sum(1)
                if len(near) > k + repeated:
                    top = score >= np.partition(score, len(score) - k - repeated)[len(score) - k - repeated]
                    near, score = near[top], score[top]
                best = np.lexsort((ids[near], -score))
                best = best[np.sort(np.unique(ids[near[best]], return_index=True)[1])[:k]]
                found.append((query, ids[near[best]], score[best]))
        return pa.table({
            "query_id": pa.array([q for q, *_ in found], pa.int64()), "ids": pa.array([i for _, i, _ in found], pa.list_(pa.int64())),
            "scores": pa.array([s for *_, s in found], pa.list_(pa.float64())),
        })

    return search


def nearest(vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``asks`` is true.

    Nearness is the inner product in double precision; ties go to the smaller id.  Each query
    opens the share ``probed`` of the buckets in each of ``tables`` tables, and all buckets of
    a slice that would yield fewer than ``k`` rows.  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``.  Vectors that are null, zero, empty or hold a null or non-finite
    component, and null ids, take no part; vectors are compared with those of their own
    dimension.  Rows with the query's id are never its neighbours; rows that repeat an id
    count as one neighbour, at the best of their scores.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable)
    rows = rows.withColumn("dimension", F.size("vector"))
    n, queries, length = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    slices, query_blocks = -(-n // SLICE) or 1, -(-queries // QUERY_BLOCK) or 1
    part = lambda key, parts: F.pmod(F.xxhash64(F.lit(key), "id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    members = rows.select("dimension", part("member", slices).alias("slice"), every(query_blocks).alias("block"), "id", "vector")
    asking = rows.where("asks").select("dimension", every(slices).alias("slice"), part("query", query_blocks).alias("block"), "id", "vector")
    keys = ["dimension", "slice", "block"]
    found = members.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(_search(k, tables, probed, length or 1.0), "query_id long, ids array<long>, scores array<double>")
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("far"), x["ids"].alias("id")))
    scored = found.select("query_id", F.inline(pairs)).groupBy("query_id", "id").agg(F.min("far").alias("far"))
    best = scored.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("far", "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "one")).select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("id"), (-F.col("one.far")).alias("score"))


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    found = nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
