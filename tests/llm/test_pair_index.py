"""The pair index against the tokenizers library on whole texts."""

from __future__ import annotations

import json

import numpy as np
import pytest
from tests.conftest import data_dir
from tests.llm.conftest import ODD_ROWS
from tests.llm.test_tokens import mixed_texts
from tokenizers import Tokenizer

from podium.llm import pair_index


@pytest.fixture(scope="module")
def definition(tokenizers):
    return (tokenizers / "word_bpe_49k.json").read_text()


def test_ids_and_decoded_text_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    texts += [*mixed_texts(150), "z" * 3_000, "ab" * 500, "", None, "<|endoftext|>", "a<|startoftext|><|endoftext|>b", "é \x85x\xa0y"]
    bpe = pair_index.PairIndexBpe(definition)
    ids, counts = bpe.encode([None if t is None else t.encode() for t in texts])
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for own in expected for i in own]
    assert counts.tolist() == [len(own) for own in expected]
    raw, sizes = bpe.decode(ids, counts)
    ends = np.cumsum(sizes)
    decoded = [raw[a : max(a, b - 1)].tobytes().decode() for a, b in zip(ends - sizes, ends, strict=True)]
    assert decoded == [library.decode(own, skip_special_tokens=False) for own in expected]


def test_an_earlier_merge_that_becomes_possible_goes_first(definition):
    """Made-up merges: 'abc' arises by a late merge and then takes part in an earlier one."""
    merges = [["a", "b"], ["ab", "c"], ["abc", "a"], ["b", "c"], ["a", "bc"], ["x", "b"], ["x", "a"]]
    letters = ["a", "b", "c", "x"]
    tokens = letters + [a + b for a, b in merges if a + b != "abc"] + ["abc"]
    for order in (merges, merges[::-1], merges[3:] + merges[:3], [*merges[2:], *merges[:2]]):
        own = json.loads(definition)
        own["model"] |= {"vocab": {t: i for i, t in enumerate(tokens)}, "merges": order, "end_of_word_suffix": ""}
        own["added_tokens"] = []
        library, bpe = Tokenizer.from_str(json.dumps(own)), pair_index.PairIndexBpe(json.dumps(own))
        for text in ("abcabc", "abcabcabcabca", "xabcabxcabcab", "aaabbbccc", "bcabcabca"):
            assert bpe.encode([text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_row_is_encoded_and_decoded(odd, none, definition):
    library = Tokenizer.from_str(definition)
    rows = pair_index.decode_ids(pair_index.encode_texts(odd, definition), definition).collect()
    expected = [(r[0] or 0, library.encode(r[1] or "", add_special_tokens=False).ids) for r in ODD_ROWS]
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(expected)
    assert all(r.decoded == library.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False) for r in rows)
    assert pair_index.decode_ids(pair_index.encode_texts(none, definition), definition).count() == 0


def test_other_kinds_of_tokenizers_are_refused(tokenizers):
    with pytest.raises(ValueError):
        pair_index.PairIndexBpe((tokenizers / "byte_bpe_50k.json").read_text())
