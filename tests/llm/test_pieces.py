"""SentencePiece ids and decoded texts against the library's own."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcensus.llm import pieces

MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
VOCABULARY = pieces.load_vocabulary(MODEL)


def assert_like_library(texts):
    ids = pieces.encode(VOCABULARY, pa.array(texts, pa.string()))
    want = [[*LIBRARY.encode(t or ""), LIBRARY.eos_id()] for t in texts]
    assert ids.to_pylist() == want
    assert pieces.decode(VOCABULARY, ids).to_pylist() == [LIBRARY.decode(w) for w in want]


def test_odd_texts():
    assert_like_library(
        ["", None, " ", "   ", " a", "a ", "a  b", "▁", "a▁b", "\n", "\r\n\t", "日本語 テキスト", "😀😀 x", "<s> </s> <unk> <0x41>", "\x00a\x00", "ﬁ", "1234567890" * 30]
    )


def test_long_unbroken_runs():
    rng = random.Random(3)
    assert_like_library([" " * 3000, "a" * 5000, "x" + " " * 700 + "y", "." * 999, *("".join(rng.choice("athe ") for _ in range(4000)) for _ in range(5))])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60), st.text("the anoi\n▁.0é中", max_size=80)), max_size=6))
def test_any_text(texts):
    assert_like_library(texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 31_999) | st.integers(0, 300), max_size=12), min_size=1, max_size=4))
def test_any_ids_decode_like_the_library(ids):
    got = pieces.decode(VOCABULARY, pa.array(ids, pa.list_(pa.int32()))).to_pylist()
    assert got == [LIBRARY.decode(x) for x in ids]


def test_table_with_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "old"), (1, "a b", "old"), (None, None, None)], "doc_id long, text string, decoded string")
    got = pieces.with_pieces(rows, MODEL).collect()
    assert [(r.doc_id, r.decoded) for r in got] == [(1, "a b"), (1, "a b"), (None, "")]
    assert pieces.with_pieces(rows.limit(0), MODEL).count() == 0


def test_other_models_are_refused():
    with pytest.raises(ValueError, match="supported"):
        pieces.load_vocabulary(b"")
