import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabular_insights.llm import words as w

BLANKS = re.compile(r"[\x20\x09-\x0D]+")


@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.none(), st.text("aB é\t\n\x0b \x1c", max_size=30)), max_size=12), st.booleans())
def test_words_match_a_plain_split(texts, lower):
    expected = []
    for text in texts:
        text = text or ""
        if lower:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        expected.append([x for x in BLANKS.split(text) if x])
    found, names = [], {}
    for part in w.words(pa.array(texts, pa.string()), lower):
        for i in range(len(part.first) - 1):
            own = range(part.first[i], part.first[i + 1])
            found.append([part.data[part.starts[j] : part.ends[j]].tobytes().decode() for j in own])
            for j in own:
                names.setdefault(found[-1][j - own.start], set()).add(int(part.hashes[j]))
    assert found == expected
    assert all(len(x) == 1 for x in names.values())
    assert len(set.union(set(), *names.values())) == len(names)


def test_runs_stay_within_a_text_and_equal_runs_agree():
    texts = pa.array(["a b c d", "x a b c", "a b", None, "b c d"])
    (part,) = w.words(texts)
    start, text, hashes = part.runs(3)
    assert text.tolist() == [0, 0, 1, 1, 4]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3
    text, hashes = part.shingles(3)
    assert sorted(text.tolist()) == [0, 0, 1, 1, 2, 4]


def test_slices_and_long_texts():
    long = "word " * 600_000
    texts = pa.array(["skipped", "a b", long, "a b"]).slice(1)
    counts = np.concatenate([part.counts for part in w.words(texts)])
    assert counts.tolist() == [2, 600_000, 2]
    first, *_, last = list(w.words(texts))
    assert first.hashes[:2].tolist() == last.hashes[-2:].tolist()
    (alone,) = w.words(pa.array(["c d a b"]))
    assert alone.hashes[-2:].tolist() == first.hashes[:2].tolist()
