import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabular_insights.llm import fingerprints as fp
from tabular_insights.llm.neighbours import embedding_neighbours, nearest, rotate


def test_recall_against_brute_force(spark, data_root):
    path = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{path}/embeddings.parquet").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = {}
    for r in embedding_neighbours(spark, path).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(ids[ids % 20 == 0])
    hits = 0
    for query, rows in found.items():
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -np.inf
        hits += len({i for i, _ in rows} & set(ids[np.argsort(-score)[:20]]))
        assert len(rows) == 20 and all(np.isclose(score[ids == i][0], s) for i, s in rows[:3])
    assert hits / (20 * len(found)) >= 0.9


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 5.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (None, [1.0, 1.0]), (8, [1.0]), (9, [])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, id int")
    got = [tuple(r) for r in nearest(frame, F.col("vec_id") == 0, k=3).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_rotation_keeps_inner_products():
    x = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(rotate(x, 3) @ rotate(x, 3).T, x @ x.T)


def test_edited_texts_follow_descending_ids(spark, data_root, monkeypatch):
    monkeypatch.setattr("tabular_insights.llm.blocks.BLOCK_BYTES", 300_000)
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        texts = dict(sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{path}/documents.parquet").collect()), reverse=True))
        rows, ids = {r.doc_id: r for r in fp.document_fingerprints(spark, path).collect()}, list(texts)
        assert set(rows) == set(ids)
        for i, j in zip(ids, [*ids[1:], ids[0]], strict=True):
            half = len(texts[i]) // 2
            edited = texts[i][: len(texts[i]) - half] + texts[j][:half]
            assert rows[i].n_chars == len(texts[i]) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert np.mean([r.near_edited > r.near_next for r in rows.values()]) > 0.9


def test_sketches_estimate_similarity_and_containment():
    words = [f"w{i}" for i in range(9_000)]
    long, part, short = fp.sketches(pa.array([" ".join(words), " ".join(words[:3_000]), " ".join(words[:12])]))
    assert fp.compare(long, part) == (pytest.approx(1 / 3, abs=0.06), pytest.approx(1, abs=0.01))
    assert fp.compare(long, short)[1] == 1 and fp.compare(short, short) == (1, 1)
    none, one = fp.sketches(pa.array([None, "word"]))
    assert fp.compare(none, none) == (1, 1) and fp.compare(none, one) == (0, 0) and fp.as_text(none) == ""


def test_fingerprints_of_few_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (1, None), (1, "c d e f")], "doc_id long, text string")
    assert sorted(r.n_chars for r in fp.edit_sensitivity(frame).collect()) == [0, 3, 7]
    assert fp.edit_sensitivity(frame.limit(0)).count() == 0
    assert fp.fingerprint(frame).count() == 3
