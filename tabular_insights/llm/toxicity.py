"""Toxic texts, learned from confirmed toxic examples and unlabelled text.

Toxic texts hide among the unlabelled ones, so treating those as clean would teach the
classifier to miss them.  The non-negative positive-unlabelled risk corrects for them with
the class prior, and clips the estimated risk on clean texts at zero so that a flexible model
cannot push it below.  A text is described by the words and word beginnings that it holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.words import passed_on, result_type, words
from tabular_insights.session import ensure_checkpoint_dir

POSITIVE_TEXTS = 6_000
UNLABELLED_TEXTS = 12_000
FEATURES = 4_096
LEAST_TEXTS = 6
STEM = 5
_SLOTS = np.uint64((1 << 20) - 1)
_MODULUS = 1_000_003


def _features(texts, among: np.ndarray | None = None):
    """Per chunk of texts: number of texts, and the text and hash of each distinct feature.

    With ``among`` (sorted hashes), only these features are returned.
    """
    if among is not None:
        maybe = np.zeros(int(_SLOTS) + 1, bool)
        maybe[among & _SLOTS] = True
    for part in words(texts, lower=True):
        text, found = np.tile(part.text_of, 2), np.concatenate([part.hashes, part.prefixes(STEM) + np.uint64(1)])
        if among is not None:
            near = maybe[found & _SLOTS]
            text, found = text[near], found[near]
            known = among[np.minimum(np.searchsorted(among, found), max(len(among) - 1, 0))] == found if len(among) else np.zeros(len(found), bool)
            text, found = text[known], found[known]
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[: len(text)]
        yield len(part.first) - 1, text[new], found[new]


def _describe(batches):
    for batch in batches:
        at = 0
        for n, text, found in _features(batch.column("text")):
            offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("positive").slice(at, n), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.view(np.int64)))], ["positive", "features"])
            at += n


def _count_features(batches):
    """How many confirmed and other texts of each batch hold each feature."""
    for batch in batches:
        positive, lists = batch.column("positive").to_numpy(zero_copy_only=False), batch.column("features")
        features, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        confirmed = np.bincount(columns, np.repeat(positive, lists.value_lengths().to_numpy()), len(features)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(confirmed), pa.array(np.bincount(columns, minlength=len(features)) - confirmed)], ["feature", "confirmed", "others"])


def _keep_features(among: np.ndarray):
    """Number the chosen features of each text and leave the others out."""

    def keep(batches):
        for batch in batches:
            lists = batch.column("features")
            found = lists.flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(among, found), max(len(among) - 1, 0))
            known = among[at] == found if len(among) else np.zeros(len(found), bool)
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[known]
            offsets = np.searchsorted(rows, np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(at[known].astype(np.int32)))], ["positive", "columns"])

    return keep


def fit_non_negative(rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, features: int, prior: float, steps: int = 400) -> np.ndarray:
    """Weights, the bias last, of a logistic model under the non-negative positive-unlabelled risk.

    ``rows`` and ``columns`` say which feature each text holds; ``positive`` marks the confirmed
    texts.  Where the estimated risk on negative texts falls below zero, a step raises it again.
    """
    weights, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share = np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(rows, weights[columns], len(positive))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_negative = share * np.where(positive, -prior, 1)
        slope = as_negative * chance
        if (as_negative * np.logaddexp(0, score)).sum() >= 0:
            slope = slope + np.where(positive, prior * share * (chance - 1), 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(columns, slope[rows], features), slope.sum()) + 1e-6 * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights


def _sampled(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the id."""
    return rows.where(F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(_MODULUS)) < min(1, size / max(rows.count(), 1)) * _MODULUS)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    positive_texts: int = POSITIVE_TEXTS, unlabelled_texts: int = UNLABELLED_TEXTS, carry: Column | None = None,
) -> DataFrame:
    """Chance that each text is toxic, learned from the labelled rows where ``learn`` is true.

    ``labels`` holds ids and labels (1 toxic, 0 not, null unknown); ``learn`` is a condition on
    its id.  At most about ``positive_texts`` confirmed texts and ``unlabelled_texts`` others
    train the model; the share of 1 among the labels is the class prior.  Returns ``id``,
    ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), one row per row of ``documents``.
    Null texts and texts without words get the score of a text without any feature.  Without
    a confirmed text every score is 0.  An id labelled more than once takes its highest label;
    null ids are scored and not learned from; other columns are ignored.  A column to ``carry``
    comes back as ``carried``, with the ``text``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = labels.where(learn).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).alias("label")).where("label is not null and id is not null")
    prior = known.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    if prior:
        prior = min(prior, 0.9)
        confirmed = texts.join(F.broadcast(_sampled(known.where("label = 1"), positive_texts).select("id")), "id", "left_semi").select("text", F.lit(True).alias("positive"))
        other = _sampled(texts.withColumn(id_col, F.col("id")).where(learn), unlabelled_texts).select("text", F.lit(False).alias("positive"))
        described = confirmed.union(other).mapInArrow(_describe, "positive boolean, features array<long>").checkpoint()
        n_confirmed, n_others = described.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
        counted = described.mapInArrow(_count_features, "feature long, confirmed long, others long").groupBy("feature").agg(F.sum("confirmed").alias("confirmed"), F.sum("others").alias("others"))
        counted = counted.where(F.col("confirmed") > LEAST_TEXTS).toArrow()
        with_it, without = counted["confirmed"].to_numpy() / max(n_confirmed, 1), counted["others"].to_numpy() / max(n_others, 1)
        # Features that point to toxic texts: far more often there than chance explains, given their rate in clean texts.
        clean = np.maximum(without - prior * with_it, 0) / (1 - prior) + 1 / max(n_others, 1)
        by_chance = clean * n_confirmed
        strength = np.where((with_it * n_confirmed > by_chance + 4 * np.sqrt(by_chance) + LEAST_TEXTS) & (with_it > 10 * clean), with_it - clean, 0)
        features = counted["feature"].to_numpy().view(np.uint64)
        among = np.sort(features[np.lexsort((features, -strength))[: min(FEATURES, int((strength > 0).sum()))]])
        table = described.mapInArrow(_keep_features(among), "positive boolean, columns array<int>").toArrow()
        positive, lists = table["positive"].to_numpy(), table["columns"].combine_chunks()
        rows = np.repeat(np.arange(len(positive)), lists.value_lengths().to_numpy())
        weights = fit_non_negative(rows, lists.flatten().to_numpy(), positive, len(among), prior)

    def score(batches):
        for batch in batches:
            scores = [np.zeros(0)]
            if prior:
                for n, text, found in _features(batch.column("text"), among):
                    scores.append(1 / (1 + np.exp(-np.clip(weights[-1] + np.bincount(text, weights[np.searchsorted(among, found)], n), -30, 30))))
            values = np.concatenate(scores) if prior else np.zeros(batch.num_rows)
            found = {"id": batch.column("id"), "score": pa.array(values), "predicted": pa.array((values >= 0.5).astype(np.int32))}
            yield pa.RecordBatch.from_pydict(passed_on(batch, found))

    scored = texts if carry is None else documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), carry.alias("carried"))
    return scored.mapInArrow(score, result_type("id long, score double, predicted int", scored))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of them are held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scores = score_toxicity(documents, labels, ~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
