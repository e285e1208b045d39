"""Runs of repeated words against a brute-force search over all periods."""

from __future__ import annotations

import random

import pytest
from tests.llm.conftest import ODD_ROWS

from podium.llm import periodic_runs


def brute_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, without those that a smaller period explains."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                part = words[start : i + period]
                smaller = any(part[q:] == part[:-q] for q in range(1, period))
                if len(part) >= max(least, 2 * period) and not smaller:
                    found.append((start, len(part), period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(draw: random.Random) -> list[bytes]:
    """Words over a small vocabulary, half of them with a repeated tail."""
    words = [b"w%d" % draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randint(0, 50))]
    if words and draw.random() < 0.5:
        words += (words[-draw.randint(1, len(words)) :] * 4)[: draw.randint(0, 70)]
    return words


@pytest.mark.parametrize("least", [2, 3, 7, 12])
def test_runs_equal_brute_force(least):
    draw = random.Random(least)
    texts = [made_up_words(draw) for _ in range(400)]
    assert periodic_runs.text_runs(texts, least) == [brute_runs(words, least) for words in texts]


def test_long_repeats_of_one_word_and_of_a_long_passage():
    passage = [b"%d" % i for i in range(3_000)]
    texts = [[b"a"] * 20_000, passage + passage + passage[:10], passage]
    assert periodic_runs.text_runs(texts) == [[(0, 20_000, 1)], [(0, 6_010, 3_000)], []]


def test_documents_lose_what_a_run_repeats(spark, odd, none):
    text = "start " + "one two three " * 5 + "end"
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, runs string")
    row = periodic_runs.periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 15, 3)]
    assert row.collapsed == "start one two three end"

    found = periodic_runs.periodic_runs(odd).collect()
    expected = {(r[0], " ".join((r[1] or "").split()) if r[0] != 5 else "word") for r in ODD_ROWS}
    assert len(found) == len(ODD_ROWS) and {(r.doc_id, r.collapsed) for r in found} == expected
    assert periodic_runs.periodic_runs(none).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(odd, min_words=1)
