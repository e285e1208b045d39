"""URL lists, source mixing and the quality model."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest
from tests.conftest import data_dir

from pyspark.sql import functions as F

from podium.llm import jobs, mixing, quality, url_filter

URLS = [
    "https://WWW.Example.NET/en/1?x#y", "http://example.net/fr/", "http://a.example.com/de/9", "http://example.com/den",
    "https://x.org/fr/1", "https://x.org/en/1", "http://net", "http://net/", "http://notexample.net/en/", "ftp://org/fr/",
    "no scheme.net/", None, "", "http://a.b.c.d.example.net/en/", "http://example.net?q=/en/", "http://ÉXAMPLE.net/É",
]


def brute_verdict(host: str, path: str, rules) -> tuple[str | None, str]:
    fits = [
        (len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[1:] if fits else (None, "allow")


def test_url_verdicts_against_brute_force(spark):
    pages = spark.createDataFrame([(i % 7, u, "rule") for i, u in enumerate(URLS * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS) * 2
    for r in rows:
        assert (r.rule, r.verdict) == brute_verdict(r.host, r.path, jobs.URL_RULES)
    assert collections.Counter((r.host, r.path) for r in rows) == collections.Counter(map(url_filter.split_url, URLS * 2))
    assert url_filter.split_url(URLS[0]) == ("www.example.net", "/en/1")
    assert url_filter.split_url("http://ÉA.net") == ("Éa.net", "")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_filter_never_misses_a_listed_form(spark):
    forms = [f"host{i}.example\n/p{i % 9}/" for i in range(3_000)]
    bloom = url_filter.build_filter(spark.createDataFrame([(f,) for f in forms], "form string"))
    block, bits = url_filter.bloom_places(forms)
    assert ((bloom[block] & bits) == bits).all()
    block, bits = url_filter.bloom_places([f"other{i}" for i in range(10_000)])
    assert ((bloom[block] & bits) == bits).all(1).mean() < 0.01


def brute_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, stop those above their cap, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, stopped = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in stopped)
        open_ = [s for s in names if s not in stopped]
        total = sum(weight[s] for s in open_)
        target = {s: 2 * sizes[s] if s in stopped else left * weight[s] / total for s in names}
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return target
        stopped |= above


def test_mix_meets_its_targets(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.choice([0, 5, 300, 4_000]), draw.choice(["b", "a", "é", None, "z", "hot", "hot", "hot"])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    documents, pieces = mixing.mix_sources(docs)
    taken = {r.row: r.taken for r in pieces.groupBy("row").agg({"words": "sum"}).toDF("row", "taken").collect()}
    found = documents.collect()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    expected, totals = brute_targets(sizes), collections.Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert 0 <= taken.get(r.row, 0) <= 2 * r.size
        totals[r.source] += taken.get(r.row, 0)
    for source, target in expected.items():
        assert totals[source] == round(target)


def test_schedule_is_even_from_the_start(spark):
    targets = spark.createDataFrame([("a", 0, 10**6, 6e5), ("b", 1, 10**6, 3e5), ("c", 2, 10**6, 1e5)], "source string, source_no int, source_size long, target double")
    order = [r.source_no for r in sorted(mixing._schedule(targets).collect(), key=lambda r: r.order)]
    for part in (50, 100, 250):
        shares = np.bincount(order[:part], minlength=3) / part
        assert np.abs(shares - [0.6, 0.3, 0.1]).max() < 0.05


def test_mixed_documents_repeat_and_cut(spark, odd, none):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(50)), "ab"[i % 4 == 0], "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shuffle string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    found = mixed.collect()
    whole = [r for r in found if r.text == texts[r.doc_id]]
    assert all(r.text.strip() in texts[r.doc_id] for r in found) and len(found) - len(whole) <= 4
    assert sum(len(r.text.split()) for r in found) == pytest.approx(1.5 * 200 * 50, abs=2)
    assert {r.doc_id for r in mixing.mixed_documents(odd).collect()} <= {1, None, 5, 7, 8}
    assert mixing.mixed_documents(none).count() == 0


def test_every_stretch_of_the_mix_holds_the_sources_at_their_weights(spark, monkeypatch):
    """Three invented sources of equal size: words per source in any tenth of the mix, by position."""
    docs = spark.range(6_000).selectExpr("id AS doc_id", "repeat('word ', 200) AS text", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) AS source")

    def worst_share() -> float:
        rows = mixing.mixed_documents(docs.withColumn("text", F.concat("text", F.col("doc_id").cast("string"))), position_col="at").collect()
        assert [r["at"] for r in rows] == sorted(r["at"] for r in rows)
        size = len(rows) // 10
        weights = {s: sum(r.source == s for r in rows) / len(rows) for s in "abc"}
        stretches = [rows[i * size : (i + 1) * size] for i in range(10)]
        return max(abs(sum(r.source == s for r in part) / size - weight) for part in stretches for s, weight in weights.items())

    assert worst_share() < 0.06
    monkeypatch.setattr(mixing, "GOLDEN", 0.001)
    monkeypatch.setattr(mixing, "GOLDEN_BUCKET", mixing.SLOT_BUCKET * 0.001 % 1)
    assert worst_share() > 0.2


def test_mix_is_the_same_on_reruns(odd):
    runs = [
        sorted(map(str, mixing.mixed_documents(odd.repartition(n)).collect())) for n in (2, 5)
    ]
    assert runs[0] == runs[1]


def test_quality_model_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    ratings = jobs.graded_ratings(labels)
    model = quality.fit_quality_model(docs, ratings.where("doc_id % 4 != 0"))
    assert (np.diff(model.thresholds) >= 0).all()
    held = quality.score_quality(docs, model).join(ratings.where("doc_id % 4 = 0"), "doc_id").toPandas()
    kept = (held.top_chance >= jobs.GOOD_CHANCE).groupby(held.grade).mean()
    assert kept[2] > 0.98 and kept[1] < 0.05 and kept[0] < 0.08
    means = held.groupby("grade").expected_grade.mean()
    assert means[2] > means[1] > means[0]


def test_fit_reaches_the_highest_likelihood():
    """Against plain uphill steps on the penalised likelihood, with slopes by differences."""
    draw = np.random.default_rng(3)
    has = draw.random((400, 3)) < 0.5
    score = has @ [2.0, -1.5, 0.5] + draw.logistic(size=400)
    grades = (score > -0.5).astype(int) + (score > 1)
    slots = np.array([10, 20, 30])

    def likelihood(p: np.ndarray) -> float:
        tail = 1 / (1 + np.exp(p[3:] - (has @ p[:3])[:, None]))
        tail = np.column_stack([np.ones(400), tail, np.zeros(400)])
        chance = tail[np.arange(400), grades] - tail[np.arange(400), grades + 1]
        return np.log(chance).sum() - (p[:3] ** 2).sum() / 2

    best = np.array([0, 0, 0, -1.0, 1.0])
    for _ in range(1_500):
        best += 0.005 * np.array([likelihood(best + s) - likelihood(best - s) for s in np.eye(5) * 1e-4]) / 2e-4
    model = quality.fit_ordinal([slots[h] for h in has], np.zeros((400, 4), np.float32), grades, min_gap=0, steps=600)
    fitted = np.concatenate([model.weights[slots], model.thresholds])
    assert fitted == pytest.approx(best, abs=0.02) and likelihood(fitted) == pytest.approx(likelihood(best), abs=0.01)


def test_quality_of_odd_rows(spark, odd, none):
    ratings = odd.selectExpr("doc_id", "cast(doc_id % 3 as int) as grade")
    model = quality.fit_quality_model(odd, ratings)
    assert model.grades == (0, 1, 2)
    assert quality.score_quality(odd, model).where("top_chance between 0 and 1").count() == odd.count()
    single = quality.fit_quality_model(odd, ratings.where("grade = 1"))
    assert {r.expected_grade for r in quality.score_quality(odd, single).collect()} == {1.0}
    unfitted = quality.fit_quality_model(none, ratings)
    assert quality.keep_good(odd, unfitted).count() == odd.count()
    assert quality.score_quality(none, model).count() == 0
