import random
import re

import pytest

from tabular_insights.llm.components import connected_components
from tabular_insights.llm.near_duplicates import near_duplicate_groups, similar_sets


def brute_force(rows, width=5, percent=75):
    sets = {}
    for i, text in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids, holders = sorted(sets), {}
    for i in ids:
        near = {j for s in sets[i] for j in holders.setdefault(s, [])}
        for j in near:
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in ids}


def found(frame):
    return {r[0]: (r[1], r[2]) for r in frame.collect()}


def test_given_tables_match_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
        assert found(near_duplicate_groups(spark, path)) == brute_force(rows)


def test_edited_copies_and_boundaries(spark, monkeypatch):
    # Invented texts: one long passage with random edits, so that many pairs lie near the threshold.
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for k in range(260):
        base = words[(k % 3) * 100 : (k % 3) * 100 + 90]
        for _ in range(rng.randrange(6)):
            base[rng.randrange(90)] = f"x{rng.randrange(40)}"
        rows.append((k + 1, " ".join(base)))
    rows += [(900, None), (901, " \t"), (902, "one two"), (903, "One  two"), (904, "one two three")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    monkeypatch.setattr("tabular_insights.llm.near_duplicates.NODES_PER_BLOCK", 40)
    monkeypatch.setattr("tabular_insights.llm.blocks.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("tabular_insights.llm.blocks.FRAGMENT_BYTES", 30_000)
    assert found(similar_sets(frame)) == brute_force(rows)


def test_empty_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert similar_sets(spark.createDataFrame([], schema)).count() == 0
    rows = similar_sets(spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f")], schema)).collect()
    assert sorted(r.component_id for r in rows) == [5, 5, 5]


@pytest.mark.parametrize("order", [1, -1])
def test_components_of_chains_and_stars(spark, order):
    chain = [(i, i + 1) for i in range(1, 40)][::order]
    star = [(100, i) for i in range(50, 90)]
    rows = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 1 for i in range(1, 41)}, **{i: 50 for i in [*range(50, 90), 100]}}
