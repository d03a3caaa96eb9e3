import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.llm import language_model as lm


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def test_base_score_is_exact_and_the_model_is_better_on_held_out_texts(spark, sf001, monkeypatch):
    monkeypatch.setattr("tabular_insights.llm.blocks.BLOCK_BYTES", 400_000)
    monkeypatch.setattr("tabular_insights.llm.blocks.FRAGMENT_BYTES", 700_000)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, x in texts.items() if i not in held for t in tokens(x))
    n, v = sum(counts.values()), len(counts)
    rows = lm.document_scores(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > 0.9 * sum(r.base_score for r in out)


def test_probabilities_sum_to_one(spark):
    # Invented texts; every possible next word after "a b", a new word and the end included.
    frame = spark.createDataFrame([(1, "a b a c d", True), (2, "a b", True), (3, None, True)], "doc_id long, text string, learn boolean")
    ends = ["a b", *(f"a b {w}" for w in ("a", "b", "c", "d", "new"))]
    frame = frame.union(spark.createDataFrame([(10 + i, t, False) for i, t in enumerate(ends)], frame.schema))
    got = {r.id: r.score for r in lm.score_texts(frame, F.col("learn"), head_words=2, dimensions=4).collect()}
    assert got[3] < 0
    table = lm._fit(np.array([[5, 1, 0], [0, 3, 9]]), 4, 10, 200)
    assert np.allclose((10**table).sum(1), 1)
    assert table[0].argmax() == 0 and table[1].argmax() == 2


def test_all_words_and_the_unknown_one_share_the_whole_probability(spark):
    # Invented texts.  Without head words every token but the first has the same context.
    learnt = ["a b a c d", "a b", "b c a a", None]
    asked = ["", *(x + w for x in ("", "a ") for w in ("a", "b", "c", "d", "new"))]
    frame = spark.createDataFrame([(i, t, i < len(learnt)) for i, t in enumerate(learnt + asked)], "doc_id long, text string, learn boolean")
    got = {r.id - len(learnt): 10**r.score for r in lm.score_texts(frame, F.col("learn"), head_words=0, dimensions=4).collect()}
    end = 1 - sum(got[i] for i in range(6, 11)) / got[1]
    assert sum(got[i] for i in range(1, 6)) == pytest.approx((1 - got[0]) * end)


def test_words_of_one_class_of_contexts_are_likelier_there():
    classes = lm.ContextClasses(np.arange(2), np.array([[1.0, -1.0], [1.0, 1.0]]), np.array([500, 500]))
    one, other, both, rare = lm.word_vectors(np.array([[200, 0], [0, 200], [100, 100], [1, 0]]), classes) @ classes.vectors.T
    assert one[0] - one[1] > 3 and other[1] - other[0] > 3 and abs(both[0] - both[1]) < 0.5
    assert 0 < rare[0] - rare[1] < one[0] - one[1]


def test_the_head_holds_the_words_most_frequent_overall(spark):
    # Invented texts; "all" is rare in each of them, but the most frequent word of the eight together.
    own = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda k: F.concat(F.lit("w"), "id", F.lit("x"), k)), " ")
    frame = spark.range(0, 8, 1, 8).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("all"), own, own).alias("text"))
    apart, together = ({r.id: r.score for r in lm.score_texts(x, F.lit(True), head_words=1).collect()} for x in (frame, frame.coalesce(1)))
    assert apart == pytest.approx(together)


def test_no_rows_and_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    rows = lm.score_texts(frame, F.lit(None).cast("boolean")).collect()
    assert len(rows) == 3 and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
    assert lm.score_texts(frame.limit(0), F.lit(True)).count() == 0


def test_texts_are_shuffled_once_for_asking_and_scoring(spark):
    # Invented texts.
    frame = spark.range(200).selectExpr("id doc_id", "concat('word', id % 7, ' and word', id) text")
    scores = lm.score_texts(frame, F.lit(True))
    assert scores.count() == 200
    scores.collect()
    assert "ReusedExchange" in scores._jdf.queryExecution().executedPlan().toString()
