"""Token operators against the tokenizer libraries on whole texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import tiktoken
from tests.conftest import data_dir
from tests.llm.conftest import ODD_ROWS
from tokenizers import Tokenizer

from podium.llm import byte_bpe, token_counts, token_output
from podium.llm.pieces import PieceStore
from podium.operators.joins import scratch_folder

RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return (tokenizers / RANKS).read_bytes()


@pytest.fixture(scope="module")
def library(ranks):
    table = byte_bpe.bpe_of(ranks).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def mixed_texts(n: int) -> list[str]:
    """Made-up texts of word parts, blanks, digits, symbols and other scripts."""
    draw = random.Random(3)
    parts = ["a", "ing", "the", " ", "  ", "é", "\n", "7", "!!", "Ω", "'s", "日本", "\x1c", "\x01", "T", "<|endoftext|>", "<|ENDOFTEXT|>", "Σ", "ΑΣ", "İ"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 400))) for _ in range(n)]


def test_byte_ids_equal_the_library_and_decode_to_the_text(ranks, library):
    texts = [*mixed_texts(150), "z" * 3_000, "ab" * 500, "", None]
    bpe = byte_bpe.bpe_of(ranks)
    ids, counts = bpe.encode(texts)
    expected = [library.encode_ordinary(t or "") for t in texts]
    assert ids.tolist() == [i for own in expected for i in own]
    assert counts.tolist() == [len(own) for own in expected]
    raw, _ = bpe.decode(ids, counts)
    assert raw.tobytes() == "".join(t or "" for t in texts).encode()


def test_merges_follow_ranks_not_length():
    ranks = {bytes([b]): 1000 + b for b in range(256)} | {b"abc": 1, b"bc": 2, b"ab": 3, b"aa": 4, b"aaa": 5}
    own = byte_bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abcd", "aaaaa", "aabcab", "xabcabcx", "a" * 300 + "bc"):
        assert own.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_encoding_documents_keeps_every_row(odd, none, ranks, library):
    encoded = byte_bpe.encode_texts(odd, ranks)
    decoded = byte_bpe.decode_ids(encoded, ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in decoded) == sorted(
        (row[0] or 0, (row[1] or "").encode()) for row in ODD_ROWS
    )
    assert all(r.ids == library.encode_ordinary(bytes(r.decoded).decode()) for r in decoded)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(none, ranks), ranks).count() == 0


def test_packed_ids_round_trip_and_are_addressable():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 65_535, 65_536, 2**31 - 1], 5_000)
    levels = token_output.pack_ids(ids)
    assert (token_output.unpack_ids(levels) == ids).all()
    assert [token_output.id_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert len(token_output.unpack_ids(token_output.pack_ids(ids[:0]))) == 0


def test_token_files_hold_the_library_ids_in_order(spark, odd, none, tokenizers):
    definition = (tokenizers / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    folder = scratch_folder(spark, "tokens") + "/ids"
    token_output.write_token_files(odd, definition, folder, end_id=1)
    rows = sorted(token_output.read_documents(spark, folder).collect(), key=lambda r: r.start)
    expected = [
        [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in sorted(((r[0] or 0, r[1]) for r in ODD_ROWS), key=lambda r: r[0])
    ]
    assert [np.frombuffer(r.ids_le, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    stream = [i for own in expected for i in own]
    for place in (0, 7, 20_000, len(stream) - 1):
        assert token_output.token_at(spark, folder, place) == stream[place]
    assert token_output.token_at(spark, folder, len(stream)) is None
    empty = scratch_folder(spark, "tokens") + "/ids"
    token_output.write_token_files(none, definition, empty, end_id=1)
    assert token_output.read_documents(spark, empty).count() == 0


def test_word_by_word_encoding_equals_whole_texts(spark, tokenizers):
    definition = (tokenizers / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()] + mixed_texts(100)
    ids, counts = token_output.WordEncoder(definition).encode([t.encode() for t in texts])
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for own in expected for i in own]
    assert zlib.crc32(ids.tobytes()) and counts.sum() == len(ids)


def test_a_full_store_keeps_frequent_pieces_and_right_ids():
    encoded = []

    def lengths(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded.extend(new)
        return np.concatenate([np.full(len(p), ord(p[0])) for p in new]), np.array([len(p) for p in new])

    store = PieceStore(lengths, limit=8)
    for i in range(40):
        texts = [["aa", chr(200 + i) * 3, "b"], [], ["aa", "b"]]
        ids, counts = store.ids_of(texts)
        assert ids.tolist() == [ord(c) for pieces in texts for p in pieces for c in p] and counts.tolist() == [6, 0, 3]
        assert len(store.places) <= 9
    assert encoded.count("aa") == encoded.count("b") == 1


def brute_sections(library, text: str, rule: str) -> list[int]:
    """Tokens per line by walking over the bytes of every token."""
    owner, line = [], 0
    for char in text:
        owner += [line] * len(char.encode())
        line += char == "\n"
    counts, at = [0] * (max(owner, default=0) + 1), 0
    for token in library.encode_ordinary(text):
        held = owner[at : at + len(library.decode_single_token_bytes(token))]
        at += len(held)
        section = {"first": held[0], "last": held[-1], "most": max(sorted(set(held)), key=held.count)}[rule]
        counts[section] += 1
    return counts


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_against_brute_force(spark, ranks, library, rule):
    texts = [*mixed_texts(60), "a\n\n\n b", "\n", "é\n\n  x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in sorted(token_counts.count_section_tokens(docs, ranks, rule).collect(), key=lambda r: (r.doc_id, r.section)):
        found.setdefault(r.doc_id, []).append((r.start, r.end, r.n_tokens))
    for i, text in enumerate(texts):
        assert [n for _, _, n in found[i]] == brute_sections(library, text, rule)
        assert "".join(text[a:b] for a, b, _ in found[i]) == text


def test_section_counts_of_odd_rows(odd, none, ranks, library):
    rows = token_counts.count_section_tokens(odd, ranks).collect()
    assert sum(r.n_tokens for r in rows) == sum(len(library.encode_ordinary(r[1] or "")) for r in ODD_ROWS)
    assert {r.doc_id for r in rows} == {r[0] for r in ODD_ROWS}
    assert token_counts.count_section_tokens(none, ranks).count() == 0
