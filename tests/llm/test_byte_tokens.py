"""Byte-level tokens against another implementation and exact round trips."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from viewlytics.llm import byte_tokens, jobs

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_RANKS)
with open(RANKS, "rb") as file:
    ENCODER = byte_tokens.Encoder(file.read())
OTHER = tiktoken.Encoding("other", pat_str=byte_tokens.PATTERN, mergeable_ranks=ENCODER.machine.ranks, special_tokens={})
PIECES = [token.decode("utf-8", "ignore") for token in ENCODER.machine.ranks]


def ids(text):
    return np.frombuffer(ENCODER.encode(text), dtype="<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.lists(st.sampled_from(PIECES), max_size=9).map("".join),
                 st.text(alphabet="abth e'sn-=\n\t", max_size=80)))
def test_ids_equal_those_of_another_implementation(text):
    assert ids(text) == OTHER.encode_ordinary(text)
    assert "".join(byte_tokens.pieces(ENCODER.encode(text), ENCODER.machine.tokens)) == text


@pytest.mark.parametrize("lookahead", [byte_tokens.LOOKAHEAD, 16])
def test_any_ranks(monkeypatch, lookahead):
    """Ranks made up so that a pair formed late can be merged before others; nothing depends on their order."""
    monkeypatch.setattr(byte_tokens, "LOOKAHEAD", lookahead)
    rng = np.random.default_rng(3)
    letters = [bytes([i]) for i in range(256)]
    for _ in range(30):
        words = {bytes(rng.choice(list(b"abc"), rng.integers(2, 6))) for _ in range(25)}
        ranks = {t: i for i, t in enumerate([*letters, *rng.permutation(sorted(words)).tolist()])}
        machine = byte_tokens.Transducer(ranks)
        for _ in range(40):
            text = bytes(rng.choice(list(b"abc"), rng.integers(1, 30)))
            if text not in ranks:
                assert machine.encode(text) == [ranks[t] for t in machine.merged(text)]


def test_long_texts_are_split_where_it_changes_nothing(monkeypatch):
    text = " ".join(f"word{i}  x\n y" for i in range(300)) + "z" * 500 + "    " + "ab" * 500
    whole = ids(text)
    monkeypatch.setattr(byte_tokens, "SLICE", 37)
    assert "".join(byte_tokens.slices(text)) == text and len(list(byte_tokens.slices(text))) > 50
    assert ids(text) == whole
    assert "".join(byte_tokens.pieces(ENCODER.encode("é€😀" * 40), ENCODER.machine.tokens)) == "é€😀" * 40


def test_several_megabytes():
    text = "Some words, and 12345 numbers!\n" * 100_000 + "q" * 1_000_000
    assert "".join(byte_tokens.pieces(ENCODER.encode(text), ENCODER.machine.tokens)) == text


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "hello  world", "c"), (2, "hello  world", "c"), (None, "\ud7ff\x00", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, encoded_text string")
    encoded = byte_tokens.encode(docs, RANKS, keep=("doc_id", "text", "encoded_text"), decoded=True)
    found = byte_tokens.decode(encoded, RANKS, name="again").collect()
    assert sorted((r.doc_id or 0, r.text or "", r.encoded_text or "") for r in found) == sorted(
        (i or 0, t or "", c or "") for i, t, c in rows)
    assert all(r.decoded == r.again == (r.text or "") for r in found)
    assert [len(r.ids) for r in found if not r.text] == [0, 0]
    assert byte_tokens.decode(encoded.limit(0), RANKS).count() == 0
    broken = spark.createDataFrame([(bytearray(np.array([50256, 447], dtype="<u4").tobytes()),), (None,)], "ids binary")
    assert [r.decoded for r in byte_tokens.decode(broken, RANKS).collect()] == ["��", ""]
