import hashlib

import pytest
from pyspark.sql import functions as F

from tabular_insights.llm.manifests import folded_root, merkle_manifest, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.lang, row.text)))


def fold(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout,slice_rows", [(2, 4), (3, 9), (2, 4096)])
def test_roots_and_proofs(spark, fanout, slice_rows):
    # Made-up rows: groups of 1, 2 and 41 rows, a null and an empty group, a null id and repeated rows.
    rows = [(i, "big", f"text {i}") for i in range(40)] + [(3, "big", "text 3")]
    rows += [(7, None, None), (8, "", "x" * 100_000), (None, "é", ""), (5, "é", "b"), (5, "é", "a")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clashes")).repartition(5)
    found = merkle_manifest(table, ["doc_id", "lang", "text"], fanout=fanout, slice_rows=slice_rows, carry=["text"])
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).withColumn("forged", folded_root(F.lit("0" * 64), F.col("proof"))).collect()
    assert len(found) == len(rows)

    groups = {}
    for row in found:
        assert row.leaf == leaf(row)
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, row.leaf))
    roots = {name: fold([x for *_, x in sorted(members)], fanout) for name, members in groups.items()}
    root = fold([roots[name] for name in sorted(roots, key=lambda n: (n is not None, (n or "").encode()))], fanout)
    for row in found:
        assert (row.subroot, row.root, row.folded) == (roots[row.lang], root, root)
        assert row.forged != root


def test_single_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a", "b")], "doc_id long, lang string, text string")
    only = merkle_manifest(table, ["text"]).first()
    assert only.leaf == only.subroot == only.root == digest("1:b") and only.proof == []
    assert merkle_manifest(table.limit(0), ["text"]).collect() == []
    assert table.select(row_digest([F.lit(None).cast("long"), "doc_id"]).alias("x")).first().x == digest("-", "1:1")
