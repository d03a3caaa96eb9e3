"""Documents that share most of their word n-grams: a set-similarity join by vertical partitioning.

The global order of n-grams is cut into fragments.  Fragments count separately in how many
distinct sets each n-gram occurs, and only documents whose share of n-grams found elsewhere
reaches the threshold go on; this drops nearly all of a normal corpus.  For the rest the
order runs from rare to frequent.  Overlaps of a document with all members of a block are
counted fragment by fragment along this order and summed per pair; a pair leaves as soon as
the fragments to come cannot lift it over the threshold.

Groups of copies need no list of all their pairs.  Equal sets are one node.  Nodes first ask
around their min-hash leaders; afterwards only nodes of different components that share an
n-gram of their rare prefixes are compared, so every link between components is found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.components import connected_components
from tabular_insights.llm.words import Words, mix, words
from tabular_insights.session import ensure_checkpoint_dir

WIDTH = 5
LEADERS = 16
NODES_PER_BLOCK = 2_000
_CODE = np.uint64((1 << b.CODE_BITS) - 1)


def shingle_sets(part: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle codes of each text: text and code, sorted by both."""
    text, hashes = part.shingles(width)
    keys = np.sort(text.astype(np.uint64) << np.uint64(b.CODE_BITS) | hashes & _CODE)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> np.uint64(b.CODE_BITS)).astype(np.int64), keys & _CODE


def _set_names(width: int):
    def name(batches):
        for batch in batches:
            sizes, names = [], []
            for part in words(batch.column(1), lower=True):
                text, codes = shingle_sets(part, width)
                n = len(part.first) - 1
                sizes.append(np.bincount(text, minlength=n))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes), dtype=np.uint64)])
                at = np.searchsorted(text, np.arange(n + 1))
                names.append((sums[at[1:]] - sums[at[:-1]]).view(np.int64))
            if sizes:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(names))], ["id", "n_shingles", "set_name"])

    return name


def _ask_frequencies(width: int, fragments: int):
    """Send the shingle codes of a block's representatives to their fragments."""

    def ask(documents: pa.Table, notes: pa.Table) -> pa.Table:
        chosen = documents.filter(pa.compute.is_in(documents["id"], notes["node"].combine_chunks(), skip_nulls=True))
        codes = [codes for part in words(chosen["text"], lower=True) for _, codes in [shingle_sets(part, width)]]
        codes, counts = np.unique(np.concatenate(codes) if codes else np.zeros(0, np.uint64), return_counts=True)
        cuts = [(f, s) for f, s in enumerate(b.cut(codes, fragments)) if s.start < s.stop]
        block = (notes["block"] if len(notes) else documents["block"])[0].as_py()
        return pa.table({
            "fragment": pa.array([f for f, _ in cuts], pa.int32()), "block": pa.array([block] * len(cuts), pa.int32()),
            "codes": pa.array([b.packed(codes[s].astype(np.uint32)) for _, s in cuts], pa.binary()),
            "counts": pa.array([b.packed(counts[s].astype(np.uint32)) for _, s in cuts], pa.binary()),
        })

    return ask


def _count_sets(asked: pa.Table) -> pa.Table:
    """In one fragment: the number of sets that hold each code, told to the blocks where it is above one."""
    codes, counts = b.unpacked(asked["codes"], np.uint32), b.unpacked(asked["counts"], np.uint32)
    _, inverse = np.unique(np.concatenate(codes), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(counts))[inverse].astype(np.uint32)
    ends = np.cumsum([len(x) for x in codes])
    shared = [(x[t > 1], t[t > 1]) for x, t in zip(codes, np.split(totals, ends[:-1]), strict=True)]
    return pa.table({
        "block": asked["block"], "node": pa.nulls(len(asked), pa.int64()), "fragment": asked["fragment"],
        "codes": pa.array([b.packed(x) for x, _ in shared], pa.binary()), "counts": pa.array([b.packed(t) for _, t in shared], pa.binary()),
    })


def _needed(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest overlap that a set of ``n`` needs with any set to reach the threshold."""
    return -(-n * percent // 100)


NODE = "node long, n long, prefix int, tokens array<long>, marks array<long>"


def _keep_candidates(width: int, fragments: int, percent: int):
    """Representatives of a block that can have a link, with their shared shingles from rare to frequent."""

    def keep(documents: pa.Table, notes: pa.Table) -> pa.Table:
        told = notes.filter(pa.compute.is_valid(notes["fragment"]))
        known = [(np.uint64(f) << np.uint64(32)) | codes for f, codes in zip(told["fragment"].to_pylist(), b.unpacked(told["codes"], np.uint32), strict=True)]
        known = np.concatenate(known) if known else np.zeros(0, np.uint64)
        order = np.argsort(known)
        known = np.append(known[order], np.uint64(2**64 - 1))
        counts = np.append(np.concatenate([np.zeros(0, np.uint32), *b.unpacked(told["counts"], np.uint32)])[order], np.uint32(1))
        chosen = documents.filter(pa.compute.is_in(documents["id"], notes["node"].combine_chunks(), skip_nulls=True))
        rows = []
        for part in words(chosen["text"], lower=True):
            text, codes = shingle_sets(part, width)
            keys = b.fragment_of(codes, fragments).astype(np.uint64) << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)
            at = np.searchsorted(known, keys)
            found = np.where(known[at] == keys, counts[at], 1)
            n = np.bincount(text, minlength=len(part.first) - 1)
            shared = np.bincount(text, found > 1, minlength=len(n)).astype(np.int64)
            for i in np.flatnonzero((n > 0) & (shared >= _needed(n, percent))):
                own = slice(*np.searchsorted(text, [i, i + 1]))
                codes_i, found_i = codes[own][found[own] > 1], found[own][found[own] > 1]
                tokens = codes_i[np.lexsort((codes_i, found_i))]
                marks = [int(mix(tokens ^ np.uint64(k << 50)).min() >> np.uint64(1)) for k in range(LEADERS)]
                prefix = int(n[i] - _needed(n[i], percent) + 1 - (n[i] - shared[i]))
                rows.append((chosen["id"][part.rows.start + int(i)].as_py(), int(n[i]), prefix, tokens.astype(np.int64), marks))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["node", "n", "prefix", "tokens", "marks"])

    return keep


def _overlaps(tokens: np.ndarray, prefix: int, order: np.ndarray, owners: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Overlap of one node with each member of a block; 0 where it cannot reach what is needed.

    ``order`` holds all tokens of the block, sorted, and ``owners`` their members.  The node's
    tokens run from rare to frequent; each fragment of them is counted separately.
    """
    total = np.zeros(len(needed), np.int64)
    cuts = [0, prefix, *np.linspace(prefix, len(tokens), 4).astype(int)[1:]]
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        part = tokens[start:stop]
        low, high = np.searchsorted(order, part), np.searchsorted(order, part, "right")
        sizes = high - low
        at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total += np.bincount(owners[at], minlength=len(total))
        total[(total == 0) | (total + len(tokens) - stop < needed)] = -len(tokens)
        if total.max(initial=-1) < 0:
            break
    return np.maximum(total, 0)


def _answer_links(percent: int):
    """Links between the nodes that ask and a block's members of other components.

    Links that join what an earlier link of this block has joined are left out.
    """

    def answer(members: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(members) and len(asking):
            nodes, sizes = members["node"].to_numpy(), members["n"].to_numpy()
            tokens = members["tokens"].combine_chunks()
            owners = np.repeat(np.arange(len(nodes)), np.diff(tokens.offsets.to_numpy()))
            order = tokens.flatten().to_numpy()
            rank = np.argsort(order, kind="stable")
            order, owners = order[rank], owners[rank]
            joined = members["component"].to_numpy().copy()
            for node, n, prefix, component, own in zip(*(asking[c].to_pylist() for c in ("node", "n", "prefix", "component")), asking["tokens"], strict=True):
                needed = -(-percent * (n + sizes) // (100 + percent))
                overlap = _overlaps(own.values.to_numpy(), prefix, order, owners, needed)
                linked = np.flatnonzero((overlap >= needed) & (joined != component) & (nodes != node))
                groups, first = np.unique(joined[linked], return_index=True)
                found += [(node, int(nodes[linked[i]])) for i in first]
                joined[np.isin(joined, groups)] = component
        a, c = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(c, pa.int64())})

    return answer


def _links(nodes: DataFrame, questions: DataFrame, percent: int) -> DataFrame:
    """Links found by putting each (node, block) of ``questions`` to that block's members."""
    columns = ["node", "n", "prefix", "component", "tokens"]
    asking = questions.join(nodes.select(*columns), "node").select("block", *columns)
    members = nodes.select(*(F.col(c).alias(c) for c in ["block", *columns]))
    return members.groupBy("block").cogroup(asking.groupBy("block")).applyInArrow(_answer_links(percent), "a long, b long")


def similar_sets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = 75) -> DataFrame:
    """Group documents whose sets of word shingles reach a Jaccard similarity of ``percent``.

    Texts are lower-cased (A-Z) and split at ASCII blanks.  Two documents link when
    100 * intersection >= percent * union; groups are the connected components of all links.
    Returns ``id`` (long), ``n_shingles`` (size of the set) and ``component_id`` (smallest id
    of the group) with one row per input row.  A text with fewer words than ``width`` counts
    as one shingle.  Texts that are null or have no word have size 0 and stay alone.  Rows
    that repeat an id count as one document; a null id keeps a null component.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = b.text_bytes(texts, "text")
    n_blocks, fragments = b.pieces(size, b.BLOCK_BYTES), min(b.pieces(size, b.FRAGMENT_BYTES), 1 << 16)

    sets = texts.mapInArrow(_set_names(width), "id long, n_shingles long, set_name long").checkpoint()
    copies = sets.where("n_shingles > 0 and id is not null").groupBy("set_name", "n_shingles").agg(F.min("id").alias("node"))
    chosen = copies.select(b.block_of(F.col("node"), n_blocks).alias("block"), "node", *(F.lit(None).cast(t).alias(c) for c, t in (("fragment", "int"), ("codes", "binary"), ("counts", "binary"))))
    dealt = texts.select(b.block_of(F.col("id"), n_blocks).alias("block"), "id", "text").groupBy("block")
    asked = dealt.cogroup(chosen.groupBy("block")).applyInArrow(_ask_frequencies(width, fragments), "fragment int, block int, codes binary, counts binary")
    told = asked.groupBy("fragment").applyInArrow(_count_sets, chosen.schema)
    nodes = dealt.cogroup(chosen.union(told).groupBy("block")).applyInArrow(_keep_candidates(width, fragments, percent), NODE).checkpoint()

    n_node_blocks = b.pieces(nodes.count(), NODES_PER_BLOCK)
    nodes = nodes.withColumn("block", b.block_of(F.col("node"), n_node_blocks))
    leaders = (
        nodes.select("node", "block", F.posexplode("marks"))
        .groupBy("pos", "col").agg(F.min("node").alias("node"), F.collect_set("block").alias("blocks"), F.count("*").alias("members"))
        .where("members > 1").select("node", F.explode("blocks").alias("block")).distinct()
    )
    near = _links(nodes.withColumn("component", F.col("node")), leaders, percent).checkpoint()
    nodes = nodes.join(connected_components(near), "node", "left").withColumn("component", F.coalesce("component", "node"))

    prefixes = nodes.select("node", "block", "component", F.explode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("token"))
    meeting = (
        prefixes.groupBy("token", "component").agg(F.count("*").alias("members"), F.collect_set("block").alias("blocks"))
        .groupBy("token").agg(F.count("*").alias("components"), F.max_by("component", F.struct("members", "component")).alias("largest"), F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks"))
        .where("components > 1").drop("components")
    )
    across = prefixes.drop("block").join(meeting, "token").where("component <> largest").select("node", F.explode("blocks").alias("block")).distinct()
    groups = connected_components(near.union(_links(nodes, across, percent)))

    return (
        sets.join(copies, ["set_name", "n_shingles"], "left").join(groups, "node", "left")
        .select("id", "n_shingles", F.coalesce("component", "node", "id").alias("component_id"))
    )


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return similar_sets(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
