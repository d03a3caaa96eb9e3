import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tabular_insights.llm.languages import SYMBOLS, document_languages, identify, kneser_ney, trigrams
from tabular_insights.llm.toxicity import document_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    out = [r for r in rows if r.held_out and any(c.isalpha() for c in truth[r.doc_id].text or "")]
    assert np.mean([r.lang_pred == truth[r.doc_id].lang for r in out]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts_and_empty_training(spark):
    frame = spark.createDataFrame([(1, "abc abd", "x"), (2, None, "x"), (3, "12 ?", None), (4, "абв", "y"), (None, "", "y")], "doc_id long, text string, lang string")
    got = {r.id: r for r in identify(frame, F.lit(True)).collect()}
    assert [got[i].lang_pred for i in (2, 3, None)] == ["und"] * 3 and got[1].lang_pred in ("x", "y")
    assert {r.lang_pred for r in identify(frame, F.lit(False)).collect()} == {"und"}
    assert identify(frame.limit(0), F.lit(True)).count() == 0


def test_a_rare_language_keeps_all_its_texts(spark):
    # Invented texts: three of 5,000 are in a language of their own.
    rare = F.col("id").isin(11, 2_500, 4_000)
    frame = spark.range(5_000).select(F.col("id").alias("doc_id"), F.when(rare, "zuk vozuk kvoz").otherwise("the cat and the hat").alias("text"), F.when(rare, "z").otherwise("e").alias("lang"))
    found = identify(frame, F.lit(True), sample_texts=50).where("lang_pred = 'z'").collect()
    assert sorted(r.id for r in found) == [11, 2_500, 4_000]


def test_probabilities_of_each_context_sum_to_one():
    ((_, text, codes, letters),) = trigrams(pa.array(["the cat, the hat", None, "é"]))
    assert letters.tolist() == [12, 0, 1] and text[-1] == 2 and codes[-1] < SYMBOLS
    model = kneser_ney(*np.unique(codes, return_counts=True))
    for before in (codes[3] // SYMBOLS, 5000):
        assert np.isclose(np.exp(model.score(before * SYMBOLS + np.arange(SYMBOLS))).sum(), 1)


def test_toxicity_of_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = document_toxicity(spark, path).collect()
    out = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    caught, wrong = np.mean([p for t, p in out if t]), np.mean([p for t, p in out if not t])
    assert caught > 0.85 and wrong < 0.025, (caught, wrong)


def test_toxicity_without_examples_and_odd_rows(spark):
    # Invented texts; "vile" stands for any word of toxic texts.
    texts = [(i, "vile words here" if i % 4 == 0 else f"good words {i}") for i in range(80)] + [(90, None), (None, "vile")]
    frame = spark.createDataFrame([(*r, 0.5) for r in texts], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    got = {r.id: r.predicted for r in score_toxicity(frame, labels, F.lit(True)).collect()}
    assert got[44] == 1 and got[None] == 1 and got[45] == 0 and got[90] == 0
    assert {r.score for r in score_toxicity(frame, labels, F.lit(False)).collect()} == {0.0}
    assert score_toxicity(frame.limit(0), labels, F.lit(True)).count() == 0
