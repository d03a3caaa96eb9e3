import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabular_insights.llm.packing import default_tokenizer, pack, pack_histogram, packed_documents


def check(rows, texts, length=2048):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r[0]].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= length
    return sum(r.length for r in rows) / (length * len(sequences))


def test_given_documents_round_trip(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
        assert check(packed_documents(spark, path).collect(), texts) > 0.97


def test_odd_texts(spark):
    texts = ["A<|endoftext|>b c", "<|ENDOFTEXT|>", "it's DON'T. x1,2.. ¡Olé!, İstanbul éa. n.", None, "", "a b c\x1cd", "ÀÉ Straße, “so”.", "word " * 5000, "can't,"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    check(pack(frame, default_tokenizer()).collect(), dict(enumerate(texts)))
    assert pack(frame.limit(0), default_tokenizer()).count() == 0


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 1000), min_size=1))
def test_patterns_hold_the_whole_histogram(histogram):
    held = Counter()
    for count, pattern in pack_histogram(histogram, 50):
        assert sum(pattern) <= 50
        for size in pattern:
            held[size] += count
    assert held == histogram
