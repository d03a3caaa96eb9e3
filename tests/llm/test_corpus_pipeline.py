from corpus_pipeline import STAGES, run


def test_every_stage_keeps_the_columns_and_passes_on_what_it_kept(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
        before = docs.count()
    assert {r.doc_id for r in run(spark, sf001).select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_stages_keep_their_rows_whatever_the_ids(spark, sf001):
    # Made-up rows: copies under repeated and null ids, and texts without a likeness under one id.
    words = lambda start: " ".join(f"w{i}" for i in range(start, start + 40))
    rows = [(5, words(0)), (5, words(0)), (None, words(0)), (9, words(0)), (7, words(100)), (7, words(200)), (None, words(300)), (None, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(i, text, "en", "s", None) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    texts = lambda found: sorted(r.text or "" for r in found.collect())
    toxicity, near_duplicates, passages, mixture = (stage for _, stage in STAGES[:4])
    assert texts(toxicity(spark, docs, sf001)) == texts(docs)
    assert texts(near_duplicates(spark, docs, sf001)) == sorted(["", "", "", words(0), words(100), words(200), words(300)])
    left = passages(spark, docs, sf001)
    assert left.columns == docs.columns and texts(left) == sorted(["", "", "", words(0), words(0), words(100), words(200), words(300)])
    chosen = texts(mixture(spark, docs, sf001))
    assert len(chosen) <= len(rows) and all(chosen.count(t) <= texts(docs).count(t) for t in chosen)
