"""Log-probabilities of whole texts under a log-bilinear model learned from a corpus.

Every word of the training texts has a vector of its own, so the model grows with the corpus.
The probability of a token is that of its *output*, and for most words that of the word
within it.  Outputs are the most frequent *head* words, the end of a text and all rarer
words together.  A context is the last head word and whether rarer words followed it.  Counts
of every context and output over all training texts are sufficient for noise-contrastive
estimation of their vectors in one bounded matrix.

Contexts with like vectors form classes.  The vectors of the rarer words are estimated against
these classes, from the word's own occurrences and drawn noise.  Given the contexts, no word
depends on another, so hash fragments of the vocabulary train theirs side by side (see
``blocks``), and their sums normalise the words of each class exactly.  Words that training
texts lack share one probability, estimated from the words seen once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import blocks as b
from tabular_insights.llm.words import Words, words
from tabular_insights.session import ensure_checkpoint_dir

HEAD_WORDS = 500
DIMENSIONS = 32
NOISE_SAMPLES = 10
STEPS = 300
CLASSES = 64
WORD_DIMENSIONS = 8
WORDS_AT_ONCE = 20_000
_END = np.uint64(0x5EED_0F_7E47)  # stands for the end of a text among the word hashes


def _outputs(part: Words, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Output, context and text of each token; each text ends with an end token."""
    size, texts = len(head), len(part.first) - 1
    at = np.minimum(np.searchsorted(head, part.hashes), max(size - 1, 0))
    known = head[at] == part.hashes if size else np.zeros(len(part.hashes), bool)
    text = part.text_of
    place = np.arange(len(text)) + text
    output = np.full(len(text) + texts, size + 1)
    output[place] = np.where(known, at, size)
    owner = np.empty(len(output), np.int64)
    owner[place] = text
    owner[part.first[1:] + np.arange(texts)] = np.arange(texts)
    opening = (part.first[:-1] + np.arange(texts))[owner]
    order = np.arange(len(output))
    last = np.maximum.accumulate(np.where(output < size, order, -1))
    last = np.concatenate([[-1], last[:-1]])[: len(output)]
    word = np.where(last >= opening, output[last], size)
    return output, 2 * word + ((order > opening) & (last != order - 1)), owner


def _count_contexts(head: np.ndarray, slices: int):
    shape = (2 * (len(head) + 1), len(head) + 2)

    def count(batches):
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for part in words(batch.column(0), lower=True):
                output, context, _ = _outputs(part, head)
                total += np.bincount(context * shape[1] + output, minlength=len(total))
        parts = np.array_split(total, slices)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array([b.packed(x) for x in parts], pa.binary())], ["slice", "counts"])

    return count


def _add(rows: pa.Table) -> pa.Table:
    total = sum(b.unpacked(rows["counts"], np.int64))
    return pa.table({"slice": rows["slice"][:1], "counts": pa.array([b.packed(total)], pa.binary())})


def _fit(counts: np.ndarray, dimensions: int, noise: int, steps: int, seed: int = 11) -> np.ndarray:
    """Log-probability (base 10) of each output (column) in each context (row).

    Noise-contrastive estimation of ``contexts @ outputs + bias`` from the pair counts, with
    the outputs' overall frequencies as noise; a softmax over all outputs normalises it.
    """
    rng = np.random.default_rng(seed)
    seen = counts / max(counts.sum(), 1)
    q = (counts.sum(0) + 1) / (counts.sum() + counts.shape[1])
    expected = noise * seen.sum(1, keepdims=True) * q
    contexts, outputs, bias = rng.normal(0, 0.1, (counts.shape[0], dimensions)), rng.normal(0, 0.1, (counts.shape[1], dimensions)), np.log(q)
    parameters = [contexts, outputs, bias]
    means, squares = [np.zeros_like(x) for x in parameters], [np.zeros_like(x) for x in parameters]
    for step in range(1, steps + 1):
        real = 1 / (1 + np.exp(np.clip(np.log(noise * q) - contexts @ outputs.T - bias, -50, 50)))
        slope = seen * (1 - real) - expected * real
        slopes = [slope @ outputs - 1e-7 * contexts, slope.T @ contexts - 1e-7 * outputs, slope.sum(0)]
        for x, g, m, v in zip(parameters, slopes, means, squares, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.05 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-10)
    scores = contexts @ outputs.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def _block_words(documents: pa.Table) -> tuple[list[Words], np.ndarray, np.ndarray]:
    """The block's texts, its distinct words with the end token, and their counts in training texts."""
    parts = list(words(documents["text"], lower=True))
    learn = documents["learn"].to_numpy()
    codes = np.unique(np.concatenate([np.array([_END]), *(part.hashes for part in parts)]))
    counts = np.zeros(len(codes), np.int64)
    for part in parts:
        counts += np.bincount(np.searchsorted(codes, part.hashes[learn[part.rows][part.text_of]]), minlength=len(codes))
    counts[np.searchsorted(codes, _END)] += learn.sum()
    return parts, codes, counts


def _send_counts(fragments: int):
    """Count the words of each batch where it is read and send the counts to their fragments."""

    def send(batches):
        for batch in batches:
            _, codes, counts = _block_words(pa.Table.from_batches([batch]))
            cuts = b.cut(codes >> np.uint64(64 - b.CODE_BITS), fragments)
            columns = [[b.packed(codes[s]) for s in cuts], [b.packed(counts[s].astype(np.uint32)) for s in cuts]]
            yield pa.RecordBatch.from_arrays([pa.array(range(fragments), pa.int32()), *(pa.array(x, pa.binary()) for x in columns)], ["fragment", "codes", "counts"])

    return send


def _total_counts(head_words: int):
    def total(asked: pa.Table) -> pa.Table:
        """A fragment's tokens, distinct words and most frequent words in training texts."""
        every, inverse = np.unique(np.concatenate(b.unpacked(asked["codes"], np.uint64)), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(b.unpacked(asked["counts"], np.uint32)), minlength=len(every)).astype(np.int64)
        seen = np.flatnonzero((totals > 0) & (every != _END))
        top = seen[np.lexsort((every[seen].view(np.int64), -totals[seen]))[:head_words]]
        whole = {"tokens": totals.sum(), "distinct": (totals > 0).sum()}
        return pa.table({**{k: pa.array([int(v)], pa.int64()) for k, v in whole.items()}, "word": pa.array([every[top].view(np.int64)], pa.list_(pa.int64())), "n": pa.array([totals[top]], pa.list_(pa.int64()))})

    return total


@dataclass
class ContextClasses:
    """Contexts with like vectors: the class of each context, and each class's vector and rarer words."""

    of: np.ndarray
    vectors: np.ndarray  # a constant first, then coordinates of mean 0 and variance 1
    rare: np.ndarray  # rarer words that follow in training texts

    @property
    def share(self) -> np.ndarray:
        return (self.rare + 1) / (self.rare + 1).sum()


def context_classes(counts: np.ndarray, table: np.ndarray, classes: int = CLASSES, dimensions: int = WORD_DIMENSIONS) -> ContextClasses:
    """Group contexts by what they make likely.

    The centred log-probabilities of a log-bilinear model span its context vectors; their
    leading directions, weighted by how often contexts and outputs occur, stand for them.
    """
    weight = np.sqrt(counts[:, -2] + 1.0)
    outputs = np.sqrt((counts.sum(0) + 1) / (counts.sum() + counts.shape[1]))
    centred = (table - np.average(table, 0, weight**2)) * outputs
    left, sizes, _ = np.linalg.svd(centred * weight[:, None], full_matrices=False)
    vectors = (left * sizes)[:, :dimensions] / weight[:, None]
    centres = vectors[np.argsort(-weight, kind="stable")[:classes]]
    for _ in range(20):
        of = ((vectors[:, None] - centres) ** 2).sum(2).argmin(1)
        mass = np.bincount(of, weight**2, minlength=len(centres))
        sums = np.stack([np.bincount(of, weight**2 * x, minlength=len(centres)) for x in vectors.T], 1)
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-9)[:, None], centres)
    found = ContextClasses(of, centres, np.bincount(of, counts[:, -2], minlength=len(centres)))
    centres = centres - found.share @ centres
    spread = np.sqrt(found.share @ centres**2)
    found.vectors = np.column_stack([np.ones(len(centres)), centres / np.where(spread > 1e-9, spread, 1)])
    return found


def word_vectors(seen: np.ndarray, classes: ContextClasses, noise: int = NOISE_SAMPLES, seed: int = 11) -> np.ndarray:
    """Vectors of words from how often each (row) occurs in each class of contexts (column).

    ``noise`` contexts are drawn for each occurrence.  A word's vector tells its occurrences
    from the drawn ones; a normal prior keeps words with few occurrences near their overall
    frequency.  Newton steps solve this for all words at once.
    """
    x = classes.vectors
    drawn = np.random.default_rng(seed).multinomial(noise * seen.sum(1), classes.share)
    found, squares = np.zeros((len(seen), x.shape[1])), (x[:, :, None] * x[:, None]).reshape(len(x), -1)
    for _ in range(8):
        real = 1 / (1 + noise * np.exp(-np.clip(found @ x.T, -30, 30)))
        slope = (seen * (1 - real) - drawn * real) @ x - found
        curve = ((seen + drawn) * real * (1 - real)) @ squares
        step = np.linalg.solve(curve.reshape(-1, x.shape[1], x.shape[1]) + np.eye(x.shape[1]), slope[:, :, None])[:, :, 0]
        found += step / np.maximum(1, np.abs(step).max(1, initial=0, keepdims=True))
    return found


def _ask_vectors(head: np.ndarray, classes: ContextClasses, fragments: int):
    """Send a block's words to their fragments, with the classes of contexts in which training texts have them."""
    width = len(classes.rare)

    def ask(documents: pa.Table) -> pa.Table:
        parts, codes, counts = _block_words(documents)
        learn, pairs = documents["learn"].to_numpy(), [np.zeros(0, np.int64)]
        for part in parts:
            output, context, _ = _outputs(part, head)
            place = np.arange(len(part.hashes)) + part.text_of
            chosen = (output[place] == len(head)) & learn[part.rows][part.text_of]
            pairs.append(np.searchsorted(codes, part.hashes[chosen]) * width + classes.of[context[place][chosen]])
        pairs, n = np.unique(np.concatenate(pairs), return_counts=True)
        cuts = b.cut(codes >> np.uint64(64 - b.CODE_BITS), fragments)
        own = [slice(*np.searchsorted(pairs, [s.start * width, s.stop * width])) for s in cuts]
        columns = {
            "codes": [codes[s] for s in cuts], "counts": [counts[s].astype(np.uint32) for s in cuts],
            # Sorted, so that their small differences compress well.
            "pairs": [np.diff(pairs[o] - s.start * width, prepend=0).astype(np.uint32) for s, o in zip(cuts, own, strict=True)], "n": [n[o].astype(np.uint32) for o in own],
        }
        keys = {"fragment": pa.array(range(fragments), pa.int32()), "block": pa.array([documents["block"][0].as_py()] * fragments, pa.int32())}
        return pa.table(keys | {k: pa.array([b.packed(x) for x in v], pa.binary()) for k, v in columns.items()})

    return ask


def _train_words(classes: ContextClasses):
    """In one fragment: train the vectors of its words and tell each block those that it asks for."""
    width = len(classes.rare)

    def train(asked: pa.Table) -> pa.Table:
        codes = b.unpacked(asked["codes"], np.uint64)
        every, inverse = np.unique(np.concatenate(codes), return_inverse=True)
        ends = np.cumsum([len(x) for x in codes])[:-1]
        totals = np.bincount(inverse, np.concatenate(b.unpacked(asked["counts"], np.uint32)), minlength=len(every)).astype(np.int64)
        asks = [np.cumsum(steps, dtype=np.int64) for steps in b.unpacked(asked["pairs"], np.uint32)]
        pairs = np.concatenate([own[p // width] * width + p % width for own, p in zip(np.split(inverse, ends), asks, strict=True)])
        order = np.argsort(pairs, kind="stable")
        pairs, n = pairs[order], np.concatenate(b.unpacked(asked["n"], np.uint32))[order]
        vectors = np.zeros((len(every), classes.vectors.shape[1]), np.float16)
        sums, once = np.zeros(width), np.zeros(width)
        for start in range(0, len(every), WORDS_AT_ONCE):
            rows = min(WORDS_AT_ONCE, len(every) - start)
            own = slice(*np.searchsorted(pairs, [start * width, (start + rows) * width]))
            seen = np.bincount(pairs[own] - start * width, n[own], minlength=rows * width).astype(np.int64).reshape(rows, width)
            known = np.flatnonzero(seen.any(1))
            vectors[start + known] = word_vectors(seen[known], classes)
            weights = np.exp(vectors[start + known].astype(float) @ classes.vectors.T)
            sums += seen[known].sum(1) @ weights
            once += seen[seen.sum(1) == 1].sum(0)
        return pa.table({
            "block": asked["block"], "fragment": asked["fragment"], "counts": pa.array([b.packed(x) for x in np.split(totals[inverse], ends)], pa.binary()),
            "vectors": pa.array([b.packed(vectors[x]) for x in np.split(inverse, ends)], pa.binary()),
            # Every block gets every fragment's sums and adds them up itself, so that nothing has to be stored for it.
            "sums": pa.array([b.packed(np.stack([sums, once]))] * len(asked), pa.binary()),
        })

    return train


def _score(head: np.ndarray, table: np.ndarray, classes: ContextClasses, tokens: int, distinct: int):
    def score(documents: pa.Table, told: pa.Table) -> pa.Table:
        parts, codes, _ = _block_words(documents)
        told = told.sort_by("fragment")
        sums, once = sum(b.unpacked(told["sums"], np.float64)).reshape(2, -1)
        # Words seen once tell how often a rarer word is new in each class of contexts.
        new = (once + 1) / (classes.rare + 2)
        known = np.log10(1 - new) - np.log10(np.maximum(sums, 1e-300))
        counts = np.concatenate(b.unpacked(told["counts"], np.int64))
        vectors = np.concatenate(b.unpacked(told["vectors"], np.float16)).reshape(len(codes), -1)
        end = counts[np.searchsorted(codes, _END)]
        columns = {k: [np.zeros(0)] for k in ("n_tokens", "n_known", "base_score", "score")}
        for part in parts:
            n, text, word = len(part.first) - 1, part.text_of, np.searchsorted(codes, part.hashes)
            own = counts[word]
            add = lambda values, of=text, n=n: np.bincount(of, values, minlength=n)
            columns["n_tokens"].append(part.counts + 1)
            columns["n_known"].append(add(own > 0) + (end > 0))
            columns["base_score"].append(add(np.log10(own + 1)) + np.log10(end + 1) - (part.counts + 1) * np.log10(tokens + distinct + 1))
            output, context, owner = _outputs(part, head)
            place = np.arange(len(text)) + text
            group = classes.of[context[place]]
            fit = (vectors[word] * classes.vectors[group]).sum(1) / np.log(10)
            within = np.where(own > 0, np.log10(np.maximum(own, 1)) + fit + known[group], np.log10(new[group]))
            columns["score"].append(add(table[context, output], owner) + add(np.where(output[place] == len(head), within, 0)))
        whole = {k: np.concatenate(v) for k, v in columns.items()}
        return pa.table({
            "id": documents["id"], "n_tokens": pa.array(whole["n_tokens"].astype(np.int64)), "n_known": pa.array(whole["n_known"].astype(np.int64)),
            "train_tokens": pa.array([tokens] * len(documents), pa.int64()), "base_score": pa.array(whole["base_score"], pa.float64()), "score": pa.array(whole["score"], pa.float64()),
        })

    return score


def score_texts(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", head_words: int = HEAD_WORDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` is true.

    Texts are lower-cased (A-Z) and split at ASCII blanks; an end token closes each text.
    Returns per input row ``id``, ``n_tokens``, ``n_known`` (tokens that occur in training
    texts), ``train_tokens``, ``base_score`` (add-one unigram model) and ``score``.  Both
    models treat all words that training texts lack as one.  Null texts count as empty.
    Without training rows every word is unknown.  Repeated rows are scored, and learned from,
    each time; other columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    ensure_checkpoint_dir(documents.sparkSession)
    size = b.text_bytes(texts, "text")
    blocks, fragments = b.pieces(size, b.BLOCK_BYTES), min(b.pieces(size, b.FRAGMENT_BYTES), 1 << 16)
    dealt = texts.withColumn("block", b.block_of(F.col("id"), blocks)).groupBy("block")
    training = texts.where("learn")
    counted = training.select("text", "learn").mapInArrow(_send_counts(fragments), "fragment int, codes binary, counts binary").groupBy("fragment")
    counted = counted.applyInArrow(_total_counts(head_words), "tokens long, distinct long, word array<long>, n array<long>").checkpoint()
    tokens, distinct = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("distinct")).first())
    frequent = counted.select(F.inline(F.arrays_zip("word", "n"))).orderBy(F.desc("n"), "word").limit(head_words)
    head = np.sort(np.array([r.word for r in frequent.collect()], np.int64).view(np.uint64))

    rows = training.select("text").mapInArrow(_count_contexts(head, 8), "slice int, counts binary").groupBy("slice").applyInArrow(_add, "slice int, counts binary").orderBy("slice").collect()
    shape = (2 * (len(head) + 1), len(head) + 2)
    contexts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]).reshape(shape) if rows else np.zeros(shape, np.int64)
    table = _fit(contexts, dimensions, NOISE_SAMPLES, STEPS)
    classes = context_classes(contexts, table)
    asked = dealt.applyInArrow(_ask_vectors(head, classes, fragments), "fragment int, block int, codes binary, counts binary, pairs binary, n binary")
    told = asked.groupBy("fragment").applyInArrow(_train_words(classes), "block int, fragment int, counts binary, vectors binary, sums binary")
    # Asking and scoring are one query, so that both read the same shuffled texts.
    result = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.cogroup(told.groupBy("block")).applyInArrow(_score(head, table, classes, tokens, distinct), result)


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
