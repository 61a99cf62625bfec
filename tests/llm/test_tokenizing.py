from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from candlemill.llm.piece_model import PieceModel
from candlemill.llm.tokenizing import (
    BatchDecoder,
    BatchEncoder,
    decode,
    encode,
    load_model,
)
from tests.llm.corpora import make_documents_df, make_corpus_with_duplicates

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "<s>",
    "<unk>",
    "<0x41>",
    "the",
    "ing",
    "a",
    "aaa",
]
FRAGMENTS += [
    "==",
    "-",
    ");",
    "*/",
    "1",
    "é",
    "語",
    "\x00",
    "\U0001f600",
    "\U00010348",
    "�",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4)), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return load_model(model_path)


@pytest.fixture(scope="module")
def encoder(model):
    return BatchEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return BatchDecoder(model)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_vocabulary_pieces_and_repeated_characters(
    model, encoder, library
):
    rng = random.Random(0)
    texts = [
        *model.pieces,
        *(
            "".join(rng.choices(model.pieces, k=6)).replace(" ", "")
            for _ in range(5000)
        ),
    ]
    texts += [
        character * count + "x" for character in " a=-" for count in (*range(70), 20001)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None, database=None)
@given(
    lists=st.lists(
        st.lists(st.one_of(st.integers(0, 3), st.integers(0, 300), st.just(28705))),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(decoder, library, lists):
    assert decoder.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(library.decode, lists)
    )


def test_null_and_out_of_range_ids_decode_as_unknown(decoder):
    token_ids = pa.array([None, [None], [-1, 32000]], pa.list_(pa.int64()))
    assert decoder.decode(token_ids).to_pylist() == ["", " ⁇ ", " ⁇  ⁇ "]


@pytest.mark.parametrize("rows", [make_corpus_with_duplicates(), []])
def test_dataframe_encode_decode_round_trip(small_blocks, model, library, rows):
    result = decode(
        encode(make_documents_df(small_blocks, rows, "ids", "decoded", "other"), model),
        model,
    )
    assert result.columns == ["doc_id", "text", "other", "ids", "decoded"]
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    )


def test_rejects_non_bpe_model(model_path):
    # Append a second trainer spec that only sets the model type to unigram.
    with pytest.raises(ValueError, match="BPE type"):
        PieceModel.parse(Path(model_path).read_bytes() + b"\x12\x02\x18\x01")
