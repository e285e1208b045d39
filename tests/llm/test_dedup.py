"""Near-duplicate groups and recurring lines against brute force on made-up documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from pyspark.sql import functions as F

from podium.llm import line_dedup, near_dedup


def brute_groups(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        parts = text.encode().lower().split()
        n = min(words, len(parts))
        sets[i] = {tuple(parts[j : j + n]) for j in range(len(parts) - n + 1)} if parts else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(texts, 2):
        common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and sets[a] and sets[b] and 100 * common >= percent * union:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: find(i) for i in texts}


def edited_copies(seed: int, families: int, most: int) -> dict[int, str]:
    """Families of texts whose members differ from the first by a few replaced words."""
    draw, texts = random.Random(seed), {}
    vocabulary = [f"w{i}" for i in range(900)]
    for _ in range(families):
        first = draw.choices(vocabulary, k=draw.choice([3, 20, 80, 200]))
        for _ in range(draw.randint(1, most)):
            words = list(first)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4, 8])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts[len(texts)] = " ".join(words)
    return texts


@pytest.mark.parametrize("list_rows", [2_000, 7])
def test_groups_equal_brute_force(spark, monkeypatch, list_rows):
    """Also with lists and groups that are cut into many blocks."""
    monkeypatch.setattr(near_dedup, "LIST_ROWS", list_rows)
    texts = edited_copies(4, 40, 25)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, words=4).collect()}
    expected = brute_groups(texts, 4, 80)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.kept == (i == expected[i]) for i, r in found.items())


def test_connected_members_of_a_long_group_meet_once(spark):
    """900 ids in 30 blocks, linked if equal modulo 1 or 2 groups: how often each is handed to a comparison."""

    def handed(kinds: int) -> int:
        seen = []

        def compare(met):
            seen.append(met.count())
            same = met.withColumn("kind", F.col("id") % kinds)
            first = same.groupBy("meeting", "kind").agg(F.min("id").alias("dst"))
            return same.join(first, ["meeting", "kind"]).selectExpr("id AS src", "dst")

        members = spark.range(900).selectExpr("id", "7L AS key", "30L AS blocks", "1 AS weight")
        stars = near_dedup._block_links(members, 100, compare).collect()
        assert len(stars) == 900 - kinds and all(r.dst == r.src % kinds for r in stars)
        return sum(seen)

    assert handed(1) < 2.5 * 900
    assert handed(2) > 10 * 900


def test_links_at_the_exact_threshold(spark):
    """8 of 10 shingles in common are a link, 7 of 9 are none."""
    base = [f"a{i}" for i in range(9)]
    texts = {1: " ".join(base), 2: " ".join([*base, "x"]), 3: "b " * 3, 4: "B b b"}
    flat, counts = near_dedup.shingle_sets([t.encode() for t in texts.values()], 1)
    assert counts.tolist() == [9, 10, 1, 1]
    assert near_dedup.confirmed_groups(flat, counts, 90).tolist() == [0, 0, 2, 2]
    assert near_dedup.confirmed_groups(flat, counts, 91).tolist() == [0, 1, 2, 2]


def test_odd_documents_have_defined_groups(odd, none):
    rows = near_dedup.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].n_shingles == by_id[3].n_shingles == by_id[6].n_shingles == 0
    assert by_id[5].n_shingles == by_id[8].n_shingles == 1
    assert all(r.component_id == r.doc_id and r.kept for r in rows)
    assert near_dedup.near_duplicates(none).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(2)
    shared, a, b = (draw.integers(0, 2**63, n, np.uint64) for n in (8_000, 1_000, 1_000))
    one, two = np.sort(np.concatenate([shared, a])), np.sort(np.concatenate([shared, b]))
    marks = near_dedup.signatures(np.concatenate([one, two]), np.array([9_000, 9_000]))
    assert 18 <= (marks[0] == marks[1]).sum() <= near_dedup.COORDINATES


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice("abcdefghij") + str(draw.choice(["on", "ir", "at"])) + draw.choice("xyzuvw") * 2 for _ in range(n))


def test_recurring_templates_go_and_copies_stay(spark):
    draw = random.Random(6)
    notice = "this page was last changed on {} by the editors of the local town paper and friends"
    bodies = [prose(draw, 40) for _ in range(8)]
    texts = [f"{notice.format(2000 + i)}\n{body}\n{prose(draw, 12)}" for i, body in enumerate(bodies)]
    copied = "\n".join(prose(draw, 30) for _ in range(3))
    texts += [copied] * 6 + [bodies[0] + " tail"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    for i in range(8):
        assert rows[i].text == texts[i].split("\n", 1)[1] and rows[i].dropped_lines == 1
    for i in range(8, len(texts)):
        assert rows[i].text == texts[i] and rows[i].dropped_lines == 0


def test_long_shared_lines_go_from_unrelated_documents(spark):
    """Two notices, each longer than anything else in the made-up texts that hold them. The
    edited copies of one text share long lines too, and keep them."""
    draw = random.Random(8)
    notice, terms = prose(draw, 250), prose(draw, 120)
    bodies = [f"{prose(draw, 60)}\n{prose(draw, 50)}" for _ in range(30)]
    texts = [f"{notice}\n{body}\n{terms}" for body in bodies]
    copied = [prose(draw, n).split() for n in (90, 70, 60, 40)]
    for _ in range(12):
        lines = [list(words) for words in copied]
        for line in draw.choices(lines, k=4):
            line[draw.randrange(len(line))] = "edited"
        texts.append("\n".join(map(" ".join, lines)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert rows == dict(enumerate(bodies + texts[30:]))


@pytest.mark.parametrize("own_words", [8, 10, 40, 200])
def test_pages_of_mostly_boilerplate_lose_it(spark, own_words):
    """Made-up pages share six long lines and have one line of their own, however short."""
    draw = random.Random(own_words)
    shared, own = [prose(draw, 40) for _ in range(6)], [prose(draw, own_words) for _ in range(50)]
    texts = ["\n".join([*shared[:3], line, *shared[3:]]) for line in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()} == dict(enumerate(own))


def test_footers_that_fill_a_document_go(spark):
    """Each made-up document holds twenty lines of one template."""
    draw = random.Random(9)
    pages = [[prose(draw, 30) for _ in range(20)] for _ in range(6)]
    texts = ["\n".join(f"{page}\nPage {n} of 20" for n, page in enumerate(book, 1)) for book in pages]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert all(rows[i].text == "\n".join(book) and rows[i].dropped_lines == 20 for i, book in enumerate(pages))


def test_templates_generalise_one_part():
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    other = [*words[:10], "changed", "twelve"]
    assert set(line_dedup.templates(" ".join(words))) & set(line_dedup.templates(" ".join(other)))
    far = [*words[:4], "changed", *words[5:10], "changed", "twelve"]
    assert not set(line_dedup.templates(" ".join(words))) & set(line_dedup.templates(" ".join(far)))
    assert line_dedup.templates("page 12 of 80") == line_dedup.templates("page 7 of 9")


def test_odd_rows_keep_their_columns(odd, none):
    rows = line_dedup.drop_recurring_lines(odd)
    assert rows.columns == [*odd.columns, "dropped_lines"]
    before, after = (sorted(map(str, df.select(*odd.columns).collect())) for df in (odd, rows))
    assert before == after
    assert line_dedup.drop_recurring_lines(none).count() == 0
