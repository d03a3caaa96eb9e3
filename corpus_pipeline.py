"""From raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it
kept, and returns documents with their original columns; the last returns packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.mixing import mixed
from tabular_insights.llm.near_duplicates import similar_sets
from tabular_insights.llm.packing import default_tokenizer, pack
from tabular_insights.llm.substrings import without_repeats
from tabular_insights.llm.toxicity import score_toxicity
from tabular_insights.session import ensure_checkpoint_dir


def _others(docs: DataFrame) -> Column:
    """All columns but the text, to be carried through a step."""
    return F.struct(*[F.col(c) for c in docs.columns if c != "text"])


def _documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the text that a step returned."""
    return found.select(*[F.col("text") if c == "text" else F.col("carried")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _documents(score_toxicity(docs, labels, F.lit(True), carry=_others(docs)).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Rows are told apart by a hash of all their columns, so repeated and null ids do no harm; of
    rows that are equal throughout, one stays.
    """
    rows = docs.withColumn("row_id", F.xxhash64(*docs.columns))
    groups = similar_sets(rows, "row_id").checkpoint()
    kept = rows.join(groups.where("id <> component_id").select(F.col("id").alias("row_id")).distinct(), "row_id", "left_anti")
    repeated = groups.where("id = component_id and n_shingles > 0").groupBy(F.col("id").alias("row_id")).count().where("count > 1").select("row_id")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "row_id", "left_anti").union(kept.join(repeated, "row_id", "left_semi").dropDuplicates(["row_id"]))
    return kept.drop("row_id")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those left without a word go."""
    found = without_repeats(docs, carry=_others(docs)).where("n_removed = 0 or text <> ''")
    return _documents(found, docs).withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")))


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens meet the target shares of sources, languages and topics."""
    return _documents(mixed(docs).where("selected"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, packed into training sequences."""
    return pack(docs, default_tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixture", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written beside the checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
