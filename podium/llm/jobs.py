"""Runnable jobs of the text operators: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as
``<table>.parquet``. Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (
    byte_bpe,
    fingerprints,
    line_dedup,
    mixing,
    near_dedup,
    nearest,
    pair_index,
    periodic_runs,
    quality,
    token_counts,
    token_output,
    url_filter,
    whitening,
)
from podium.operators.joins import scratch_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
GOOD_CHANCE = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_ranks() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], BYTE_RANKS).read_bytes()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the longest fitting rule and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a weighted mix of all sources takes, and in which slot it first comes."""
    documents, pieces = mixing.mix_sources(_table(spark, folder, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("order").alias("first_slot"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source",
        "first_slot",
    )


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Ratings as ordered grades: 0 toxic, 1 poor text, 2 good text."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chance that it is good, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality_model(docs, graded_ratings(_table(spark, folder, "labels")))
    scored = quality.score_quality(docs, model)
    return scored.withColumn("kept", F.coalesce(F.col("top_chance") >= GOOD_CHANCE, F.lit(True)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited form, and how alike they are."""
    trees = fingerprints.fingerprint_edits(_table(spark, folder, "documents"))
    return trees.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint("tree").alias("fingerprint"),
        fingerprints.fingerprint("edited_tree").alias("edited_fingerprint"),
        fingerprints.likeness("tree", "edited_tree").alias("near_edited"),
        fingerprints.likeness("tree", "next_tree").alias("near_next"),
        F.col("next_id").alias("next_doc_id"),
    )


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    ranks = byte_ranks()
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks)
    decoded = byte_bpe.decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document over four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=4)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every line of every document, from one encoding of the whole document."""
    return token_counts.count_section_tokens(_table(spark, folder, "documents"), byte_ranks())


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs over the corpus."""
    return line_dedup.drop_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as directly addressable token files, reads them back, and returns
    each document's place, length and checksum."""
    definition = Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER).read_text()
    files = f"{scratch_folder(spark, 'tokens')}/ids"
    token_output.write_token_files(_table(spark, folder, "documents"), definition, files, END_ID)
    return token_output.read_documents(spark, files).select(
        "doc_id", "start", F.floor(F.octet_length("ids_le") / 4).alias("n_tokens"), F.crc32("ids_le").alias("ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the four leading components of all distinct vectors."""
    return whitening.whitened_components(_table(spark, folder, "embeddings"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids of the word vocabulary and of the text decoded from them."""
    definition = Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER).read_text()
    encoded = pair_index.encode_texts(_table(spark, folder, "documents"), definition)
    decoded = pair_index.decode_ids(encoded, definition)
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of its runs, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    length, period = -F.col("longest.l"), F.col("longest.p")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.s").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
