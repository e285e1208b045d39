"""Nearest neighbours and fingerprints against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from tests.conftest import data_dir
from tests.llm.conftest import ODD_ROWS

from podium.llm import fingerprints, jobs, nearest


def test_recall_against_brute_force(spark):
    folder = data_dir("sf0.1")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    vectors = np.vstack(table.embedding).astype(float)
    found = jobs.nearest_vectors(spark, folder).toPandas()
    hits = 0
    for query in table.vec_id[table.vec_id % 20 == 0]:
        scores = (vectors * vectors[table.vec_id == query]).sum(1)
        scores[table.vec_id == query] = -np.inf
        best = set(table.vec_id.to_numpy()[np.lexsort((table.vec_id, -scores))[:20]])
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and own.score.is_monotonic_decreasing
        assert np.allclose(own.score, [scores[table.vec_id == v][0] for v in own.vec_id], atol=1e-12)
        hits += len(best & set(own.vec_id))
    assert hits / len(found) >= 0.9


def test_unusable_vectors_take_no_part_and_ties_go_by_id(spark):
    good = [[1.0, 0.0, 0.0], [2.0, 1.0, 0.0], [0.5, 0.5, 0.5]]
    rows = [(i, good[i % 3], "v") for i in range(30)]
    rows += [(100, None, "v"), (101, [0.0] * 3, "v"), (102, [1.0, None, 1.0], "v"), (103, [math.nan, 1.0, 1.0], "v")]
    rows += [(104, [math.inf, 1.0, 1.0], "v"), (105, [1.0], "v"), (106, [], "v"), (None, good[0], "v")]
    rows += [(20, good[2], "v"), (4, good[1], "v")]  # repeated rows: of a query and of another vector
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=40, probed_share=1.0)
    by_query = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for query in (0, 20):
        others = [i for i in [*range(30), 4, 20] if i != query]
        expected = sorted((-float(np.dot(good[query % 3], good[i % 3])), i) for i in others)
        assert by_query[query] == expected
    assert set(by_query) == {0, 20}
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_few_vectors_in_uneven_lists_are_all_in_reach(spark):
    """Sixty invented vectors, half of them in one tight cluster: every query finds twenty others."""
    for seed in range(6):
        draw = np.random.default_rng(seed)
        vectors = draw.standard_normal((60, 8))
        vectors[:30] = vectors[0] + 0.01 * vectors[:30]
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = nearest.nearest_neighbours(table, table, probed_share=0.2).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [20] * 60


def expected_edits(rows: list[tuple[int | None, str | None]]) -> dict[int | None, str]:
    ordered = sorted({(i is not None, i or 0, t or "") for i, t in rows})
    out = {}
    for (known, i, text), (_, _, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        n = len(text) // 4
        out[i if known else None] = text[: len(text) - n] + following[:n]
    return out


def test_edits_and_fingerprints(spark, odd, none):
    rows = fingerprints.fingerprint_edits(odd).withColumn("print", fingerprints.fingerprint("tree")).withColumn(
        "near", fingerprints.likeness("tree", "edited_tree")
    ).collect()
    assert len(rows) == odd.count()
    expected = expected_edits([r[:2] for r in ODD_ROWS])
    assert {r.doc_id: r.edited for r in rows} == expected
    prints = {}
    for r in rows:
        text = next(o[1] or "" for o in ODD_ROWS if o[0] == r.doc_id)
        assert r.n_chars == len(text) and 0 <= r.near <= 1
        assert prints.setdefault(r.print, text) == text
    assert len(prints) == len({r[1] or "" for r in ODD_ROWS})
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_edited_documents_stay_alike(spark):
    rows = jobs.document_fingerprints(spark, data_dir("sf0.001")).toPandas()
    longer = rows[rows.n_chars > 400]
    assert longer.near_edited.mean() > 0.6 and (longer.near_edited >= longer.near_next).mean() > 0.95


def smallest_marks(codes: set[int]) -> set[int]:
    return set(sorted(codes)[: fingerprints.MARKS])


def test_likeness_follows_from_the_two_fingerprints(spark):
    """Invented texts from one word to many paragraphs; short ones are compared run by run."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdef", k=draw.randint(1, 9))) for _ in range(3_000)]
    pairs = [
        ("one two three four five six seven eight", "one two three four five six other words"),
        ("Hello.", "HelloA"), ("one two three four five six", "nothing of this is in there"), ("", ""), ("", "a"), (" ", "  "),
        (" ".join(words[:900]), " ".join(words[:600] + words[1_000:1_300])),
        ("\n".join(words[:2_000]), "\n".join(words[500:2_500])),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    trees = fingerprints.with_tree(fingerprints.with_tree(df, "a", "ta"), "b", "tb")
    found = trees.select(fingerprints.fingerprint("ta"), fingerprints.fingerprint("tb"), fingerprints.likeness("ta", "tb")).collect()
    for one, two, near in found:
        (root, *left), (other, *right) = one.split("-"), two.split("-")
        left, right = ({int(mark, 16) for mark in marks} for marks in (left, right))
        together = smallest_marks(left | right)
        common = len(together & left & right)
        assert near == pytest.approx(1.0 if root == other else 2 * common / max(len(together) + common, 1))
    assert [round(r[2], 2) for r in found[:6]] == [0.69, 0.5, 0.0, 1.0, 0.0, 0.0]
    assert found[6][2] == pytest.approx(2 / 3, abs=0.12) and found[7][2] == pytest.approx(3 / 4, abs=0.12)


def test_marks_are_the_smallest_of_all_paragraphs(spark):
    """The root of many paragraphs has the marks that all of their runs have together."""
    lines = [f"line {i} has {i * i} in it" for i in range(60)]
    rows = spark.createDataFrame([("\n".join(lines),), *((line,) for line in lines)], "text string")
    marks = [set(r[0]) for r in fingerprints.with_tree(rows, "text", "tree").select("tree.marks").collect()]
    assert marks[0] == smallest_marks(set().union(*marks[1:])) and len(marks[0]) == fingerprints.MARKS


def test_changed_paragraphs_are_located(spark):
    lines = [f"paragraph number {i} of the text" for i in range(50)]
    changed = [*lines[:20], "something else", *lines[21:]]
    pairs = [("\n".join(lines), "\n".join(changed)), ("\n".join(lines), "\n".join(lines[:48])), ("same", "same")]
    df = spark.createDataFrame(pairs, "a string, b string")
    trees = fingerprints.with_tree(fingerprints.with_tree(df, "a", "ta"), "b", "tb")
    found = [r[0] for r in trees.select(fingerprints.changed_paragraphs("ta", "tb")).collect()]
    assert found == [[20], [48, 49], []]
