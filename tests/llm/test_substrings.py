import hashlib
import random
import re

from tabular_insights.llm.substrings import documents_without_repeats, without_repeats


def brute_force(rows, width=13):
    first, split = {}, {}
    for i, text in rows:
        split[i] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(split[i]) - width + 1):
            run = tuple(split[i][k : k + width])
            first[run] = min(i, first.get(run, i))
    result = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone.update(range(k, k + width))
        result[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return result


def test_given_tables_match_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
        expected = {i: (n, k, hashlib.sha256(t.encode()).hexdigest()) for i, (n, k, t) in brute_force(rows).items()}
        assert {r[0]: tuple(r[1:]) for r in documents_without_repeats(spark, path).collect()} == expected


def test_passages_of_every_length_and_offset(spark, monkeypatch):
    # Invented texts: pieces of one passage between random words.
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for i in range(150):
        start, size = rng.randrange(50), rng.randrange(5, 40)
        fill = lambda: [f"r{rng.randrange(9999)}é" for _ in range(rng.randrange(20))]
        rows.append((i, "\n ".join([*fill(), *passage[start : start + size], *fill()])))
    rows += [(200, None), (201, "  \t "), (202, "a b")]
    monkeypatch.setattr("tabular_insights.llm.blocks.BLOCK_BYTES", 4_000)
    monkeypatch.setattr("tabular_insights.llm.blocks.FRAGMENT_BYTES", 9_000)
    monkeypatch.setattr("tabular_insights.llm.words.CHUNK_BYTES", 1_000)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    assert {r[0]: tuple(r[1:]) for r in without_repeats(frame).collect()} == brute_force(rows)


def test_repeated_ids_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    frame = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    assert sorted(((r.id or 0), r.n_removed) for r in without_repeats(frame).collect()) == [(0, 20), (5, 0), (5, 0)]
    assert without_repeats(frame.limit(0)).count() == 0
