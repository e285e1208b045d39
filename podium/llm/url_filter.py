"""Allow and block lists for URLs: a blocked Bloom filter before an exact join.

A rule names a host and the start of a path and covers that host, all its subdomains and
every path that starts so. For a URL, the canonical forms a rule could have are its host
suffixes combined with its path prefixes. Nearly all of them are on no list, so each worker
first asks a Bloom filter of the listed forms, and only possible hits take part in the hash
join with the list, which removes the false ones. The longest listed form wins.

The filter is split into blocks of 512 bits; a form sets and tests ``PROBES`` bits of one
block. It has a fixed size whatever the list's length: a longer list only lets more false
hits through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from podium.operators.joins import materialize

FILTER_BLOCKS = 1 << 16  # 4 MB
PROBES = 6


def split_url(url: str | None) -> tuple[str, str]:
    """(host with A-Z lower-cased, path) of a URL; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


def bloom_places(forms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(block, 8 words of bits) that each form sets in the filter."""
    hashes = np.fromiter((xxh3_64_intdigest(f.encode()) for f in forms), np.uint64, len(forms))
    bits = np.zeros((len(forms), 8), np.uint64)
    probe = hashes.copy()
    for _ in range(PROBES):
        probe = probe * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
        place = (probe >> np.uint64(55)).astype(np.int64)
        bits[np.arange(len(forms)), place >> 6] |= np.uint64(1) << (place & 63).astype(np.uint64)
    return (hashes % np.uint64(FILTER_BLOCKS)).astype(np.int64), bits


def build_filter(rules: DataFrame) -> np.ndarray:
    """The Bloom filter of the listed forms, built in parallel: tasks turn forms into blocks
    of bits, and equal blocks are merged with OR before they reach the driver."""
    words = [f"w{i}" for i in range(8)]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = bloom_places(batch.column("form").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), *(pa.array(np.ascontiguousarray(bits[:, i]).view(np.int64)) for i in range(8))],
                names=["block", *words],
            )

    set_bits = rules.select("form").mapInArrow(places, "block long, " + ", ".join(f"{w} long" for w in words))
    merged = set_bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]).toArrow()
    out = np.zeros((FILTER_BLOCKS, 8), np.int64)
    out[np.asarray(merged.column("block"))] = np.stack([np.asarray(merged.column(w)) for w in words], 1)
    return out.view(np.uint64)


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(``id_col``, host, path, rule, verdict): one row per input row.

    ``rules`` has (host, path, verdict); ``rule`` is host and path of the longest fitting
    one, or null where none fits and ``default`` is the verdict. Rules with a null host or
    path fit nothing; of equal rules with different verdicts ``block`` holds. Ids may be
    null or repeat; other columns of ``pages`` are not read.
    """
    listed = materialize(
        rules.dropna(subset=["host", "path"])
        .select(F.concat("host", F.lit("\n"), "path").alias("form"), F.concat("host", "path").alias("rule"),
                F.length("path").alias("path_length"), "verdict")
        .groupBy("form", "rule", "path_length").agg(F.max("verdict").alias("verdict"))
    )
    lengths = sorted(row[0] for row in listed.select("path_length").distinct().collect())
    bloom = build_filter(listed)

    def canonical_forms(host: str, path: str) -> list[str]:
        labels = host.split(".")
        suffixes = [".".join(labels[i:]) for i in range(len(labels))]
        return [f"{s}\n{path[:n]}" for n in lengths if n <= len(path) for s in suffixes]

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [split_url(u) for u in batch.column("url").to_pylist()]
            forms = [canonical_forms(*s) if s != ("", "") else [] for s in split]
            flat = [f for own in forms for f in own]
            block, bits = bloom_places(flat)
            hit = iter(((bloom[block] & bits) == bits).all(1).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array([h for h, _ in split], pa.string()),
                    pa.array([p for _, p in split], pa.string()),
                    pa.array([[f for f in own if next(hit)] for own in forms], pa.list_(pa.string())),
                ],
                names=["id", "host", "path", "forms"],
            )

    schema = T.StructType(
        [T.StructField("id", pages.schema[id_col].dataType), T.StructField("host", T.StringType()),
         T.StructField("path", T.StringType()), T.StructField("forms", T.ArrayType(T.StringType()))]
    )
    urls = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url")).mapInArrow(possible, schema)
    rows = materialize(urls.withColumn("row", F.monotonically_increasing_id()))
    hits = rows.select("row", F.explode("forms").alias("form")).join(listed, "form")
    best = hits.groupBy("row").agg(
        F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    )
    return rows.join(best, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
