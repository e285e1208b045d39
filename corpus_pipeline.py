"""A training corpus from raw documents, in five stages.

Each stage reads what the stage before it kept, as Parquet, and its decisions take effect:
documents that the quality model rejects go, recurring lines are cut, one document of each
near-duplicate group stays, sources are mixed to target weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import byte_bpe, jobs, line_dedup, mixing, near_dedup, quality
from podium.operators.joins import materialize


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being good reaches one half, by a model fitted on the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality_model(docs, jobs.graded_ratings(labels))
    return quality.keep_good(docs, model, jobs.GOOD_CHANCE)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those that held nothing else go."""
    cleaned = line_dedup.drop_recurring_lines(docs).where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    others = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix reads them; the last one of a source may be cut short."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def byte_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode_texts(docs, jobs.byte_ranks())


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_deduplication),
    ("MinHash near-dedup", near_deduplication),
    ("mixing sources to target weights", source_mixing),
    ("byte-level BPE encoding", byte_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
